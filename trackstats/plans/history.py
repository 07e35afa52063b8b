"""What became of every track over time: dated versions of its figures, and its runs on the chart.

A track is an exact (track_name, artist_name) pair, NULL equal to NULL. It has at most one
reading per export time, so its windows below hold no more rows than there were exports,
however many lines a track has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstats.plans.cleaning import clean_records
from trackstats.plans.jobs import LATEST_ORDER, TRACK
from trackstats.schema import CLEAN_COLUMNS, KEY
from trackstats.sources.snapshots import BUCKET, SnapshotStore

READINGS = "track_readings"
FIGURES = [c for c in CLEAN_COLUMNS if c not in (KEY, *TRACK)]
# Among the lines of one track and export, the one delivered last counts, then the greater file name and line number.
DELIVERY = [c for c in LATEST_ORDER if c != "exported_at"]


def readings(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One record per track and export time: (track_name, artist_name, exported_at, delivery columns, figures).

    The maximum of a struct gives the same record in whatever order and grouping records
    are merged. Columns ``within``, in which all records of a track agree, are kept in front.
    """
    best = records.groupBy(*within, *TRACK, "exported_at").agg(F.max(F.struct(*DELIVERY, *FIGURES)).alias("best"))
    return best.select(*within, *TRACK, "exported_at", "best.*")


def _dated(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Mark the readings that open a version (``opens``), and give those the time it ends (``valid_to``)."""
    figures = F.struct(*FIGURES)
    track = Window.partitionBy(*within, *TRACK).orderBy("exported_at")
    changed = ~figures.eqNullSafe(F.lag(figures).over(track)) | (F.row_number().over(track) == 1)
    marked = rows.withColumn("opens", changed)
    end = F.expr("lead(CASE WHEN opens THEN exported_at END) IGNORE NULLS").over(track)
    return marked.withColumn("valid_to", F.when(F.col("opens"), end))


def _merge_readings(stored: DataFrame | None, new: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Stored readings with ``new`` ones, one per track and export time, all dated.

    Rows are dealt once, by ``within`` if given and else by track, for the grouping and the windows alike.
    """
    deal = within or TRACK
    if stored is None:
        return _dated(new.repartition(*deal), within)
    return _dated(readings(stored.select(*new.columns).unionByName(new).repartition(*deal), within), within)


def merge_track_history(spark: SparkSession, lines: DataFrame, store: SnapshotStore, buckets: int = 64) -> None:
    """Bring export lines into the stored history of every track.

    The store keeps each track's reading at every export time, and which of them open a
    version. A late file takes its place in the past: it can split a version, join two or
    change nothing. Merging the same lines again, in any order or batches, gives the same
    history. Only buckets of tracks with new lines are read and written, each by one task.
    """
    new = readings(clean_records(lines, keep=LATEST_ORDER))
    change = store.begin(spark)
    change.merge(new, READINGS, TRACK, lambda stored, new: _merge_readings(stored, new, within=[BUCKET]), buckets, dealt=True)
    change.commit(spark)


def track_history(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """One row per version: the track and its figures, valid from ``valid_from`` until before ``valid_to``, NULL for its last."""
    versions = store.read(spark, READINGS).where("opens")
    return versions.select(*[c for c in CLEAN_COLUMNS if c != KEY], F.col("exported_at").alias("valid_from"), "valid_to")


def figures_at(history: DataFrame, moment) -> DataFrame:
    """The versions of ``track_history`` that were valid at ``moment``: one row per track exported by then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def chart_runs(lines: DataFrame) -> DataFrame:
    """Every unbroken run of a track on the chart: track_name, artist_name, run, entered_at, last_seen_at, exports, peak, still_on.

    A track's figure at an export time is its largest there, and it is on the chart when that
    is above 0. Runs follow the track's own export times: exports that lack it don't break
    them. Lines without a chart figure don't count. ``still_on`` marks the run that holds
    the track's last export time.
    """
    charted = clean_records(lines, keep=["exported_at"]).where("in_spotify_charts IS NOT NULL")
    figures = charted.groupBy(*TRACK, "exported_at").agg(F.max("in_spotify_charts").alias("figure"))
    track = Window.partitionBy(*TRACK)
    breaks = F.count_if(F.col("figure") <= 0).over(track.orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0))
    placed = figures.select("*", breaks.alias("after_breaks"), F.max("exported_at").over(track).alias("last"))
    runs = placed.where("figure > 0").groupBy(*TRACK, "after_breaks").agg(
        F.min("exported_at").alias("entered_at"),
        F.max("exported_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("exports"),
        F.max("figure").alias("peak"),
        F.max("last").alias("last"),
    )
    return runs.select(
        *TRACK,
        F.row_number().over(track.orderBy("entered_at")).alias("run"),
        "entered_at",
        "last_seen_at",
        "exports",
        "peak",
        (F.col("last_seen_at") == F.col("last")).alias("still_on"),
    )
