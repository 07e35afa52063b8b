"""Reports over landing export lines: typed scans, validation, audits and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.functions.counts import parse_grouped_int
from trackstats.functions.dates import date_from_parts
from trackstats.operators.topk import top_k, top_k_per_group
from trackstats.plans.cleaning import EXPORT_ORDER, add_export_key, clean_records
from trackstats.schema import GROUPED_COUNT_COLUMNS, KEY, LINE_ID_COLUMNS
from trackstats.sources.exports import check_lines, data_lines, typed_records, validate_lines


def csv_typed_scan(lines: DataFrame) -> DataFrame:
    """Every data line typed with the 24-column raw schema, after its line identity."""
    return typed_records(lines, keep=LINE_ID_COLUMNS)


def grouped_int_fields(lines: DataFrame) -> DataFrame:
    """Two rows per data line: the raw text and parsed value of each grouped count."""
    typed = typed_records(lines, keep=LINE_ID_COLUMNS)
    structs = [
        F.struct(F.lit(c).alias("field"), F.col(c).alias("raw"), parse_grouped_int(F.col(c)).alias("value"))
        for c in GROUPED_COUNT_COLUMNS
    ]
    return typed.select(*LINE_ID_COLUMNS, F.inline(F.array(*structs)))


def release_dates(lines: DataFrame) -> DataFrame:
    """Per data line: the three date parts as read and the date they make (or NULL)."""
    typed = typed_records(lines, keep=LINE_ID_COLUMNS)
    parts = ["released_year", "released_month", "released_day"]
    return typed.select(
        *LINE_ID_COLUMNS, *parts, date_from_parts(*[F.col(p) for p in parts]).alias("released_date")
    )


def dense_line_keys(lines: DataFrame) -> DataFrame:
    """A dense key 0..n-1 over data lines in export order (see ``EXPORT_ORDER``).

    Only the four ordering columns are read; the key does not depend on how the input is
    partitioned, and identical copies of a line take consecutive keys.
    """
    keyed = add_export_key(data_lines(lines).select(*EXPORT_ORDER))
    return keyed.select(KEY, "file_name", "received_at", "line_no")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a wrong field count or an unreadable field, with the reason."""
    checked = validate_lines(lines)
    # A filter on the reason would be copied below the projection (and below the
    # round-robin spread of a small scan), re-running the field split per reference.
    # Generating zero or one row per line keeps the check computed once, after it.
    flagged = F.when(F.col("reason").isNotNull(), F.array(F.struct("reason", "bad_field")))
    return checked.select(*LINE_ID_COLUMNS, "line", F.inline(flagged))


def passed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that pass validation, unchanged, ready for cleaning."""
    checked = validate_lines(lines)
    passing = F.when(F.col("reason").isNull(), F.array(F.struct(*[F.col(c) for c in lines.columns])))
    return checked.select(F.inline(passing))


def export_file_audit(lines: DataFrame) -> DataFrame:
    """One row per delivery (file_name, received_at): size, header, failures, lateness.

    One aggregation over the lines computes every count; the redelivery flag is a
    window over deliveries of the same file name, which hold few rows each.
    """
    checked = check_lines(lines)
    is_data = F.col("line_no") > 0
    per_delivery = checked.groupBy("file_name", "received_at").agg(
        F.max("exported_at").alias("exported_at"),
        F.count_if(is_data).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.count_if(F.col("reason") == "short").alias("short_lines"),
        F.count_if(F.col("reason") == "long").alias("long_lines"),
        F.count_if(F.col("reason") == "unreadable").alias("unreadable_lines"),
    )
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    # Wall-clock difference, with no time zone involved (no daylight-saving shifts).
    micros = F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("received_at"))
    return per_delivery.select(
        "file_name",
        "received_at",
        "exported_at",
        "data_lines",
        "header",
        "short_lines",
        "long_lines",
        "unreadable_lines",
        (micros / 3.6e9).cast("double").alias("lateness_hours"),
        (F.col("received_at") > first).alias("redelivered"),
    )


def daily_export_volume(lines: DataFrame) -> DataFrame:
    """Per export date: files, deliveries, data lines and late deliveries (>24 h).

    Lines are first reduced to one row per delivery, so the distinct counts per day
    run over deliveries rather than lines.
    """
    per_delivery = lines.groupBy(
        F.to_date("exported_at").alias("export_date"), "file_name", "received_at"
    ).agg(
        F.count_if(F.col("line_no") > 0).alias("_lines"),
        F.max((F.col("received_at") > F.col("exported_at") + F.expr("INTERVAL 24 HOURS")).cast("int")).alias("_late"),
    )
    return per_delivery.groupBy("export_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("_lines").cast("bigint").alias("data_lines"),
        F.sum("_late").cast("bigint").alias("late_deliveries"),
    )


def track_streams_growth(lines: DataFrame) -> DataFrame:
    """Per exact (track_name, artist_name): exports, first and latest export, streams
    at each and the growth between them. One aggregation with map-side combining: the
    earliest (time, smallest streams) and latest (time, largest streams) pairs are
    struct minima and maxima."""
    recs = clean_records(lines, keep=["exported_at"]).where(F.col("streams").isNotNull())
    agg = recs.groupBy("track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("exports"),
        F.min(F.struct("exported_at", "streams")).alias("_first"),
        F.max(F.struct("exported_at", "streams")).alias("_last"),
    )
    return agg.select(
        "track_name",
        "artist_name",
        "exports",
        F.col("_first.exported_at").alias("first_exported_at"),
        F.col("_last.exported_at").alias("last_exported_at"),
        F.col("_first.streams").alias("first_streams"),
        F.col("_last.streams").alias("last_streams"),
        (F.col("_last.streams") - F.col("_first.streams")).alias("growth"),
    )


def approx_distinct_tracks(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (track_name, artist_name) pairs in all exports;
    a pair with NULLs is still one track, so the pair is counted as a struct."""
    recs = clean_records(lines)
    track = F.struct("track_name", "artist_name")
    return recs.agg(F.approx_count_distinct(track, rsd).cast("double").alias("approx_tracks"))


def heavy_artists(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Credits holding at least ``share`` of all data lines, with their estimated line counts.

    One pass with bounded memory: every task keeps a sketch of the most frequent credits,
    and only these are merged. The sketch is wide enough to keep every count within a
    fiftieth of ``share`` of all lines. Credits are listed from 0.95 times ``share``, so none
    that holds ``share`` is missed and none below 0.9 times ``share`` appears. Lines without a
    credit count among all lines only.
    """
    most, tracked = int(1 / (0.9 * share)) + 2, int(140 / share)
    found = typed_records(lines).agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(artist_name, {most}, {tracked})").alias("top"))
    credits = found.select("n", F.inline("top").alias("artist_name", "est_records"))
    return credits.where(F.col("artist_name").isNotNull() & (F.col("est_records") >= 0.95 * share * F.col("n"))).select("artist_name", "est_records")


def track_movers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks whose streams rose most between their two latest exports.

    A track's records are reduced to its two latest distinct export times (largest
    streams at each) with a per-track top-2, which Spark limits inside every task before
    the shuffle, so a track on a third of the lines never lands whole in one task.
    Tracks exported only once have no change and are left out.
    """
    recs = clean_records(lines, keep=["exported_at"]).where(F.col("streams").isNotNull())
    per_export = recs.groupBy("track_name", "artist_name", "exported_at").agg(F.max("streams").alias("streams"))
    ranked = top_k_per_group(per_export, ["track_name", "artist_name"], "exported_at", 2, rank_col="_recent")
    pairs = ranked.groupBy("track_name", "artist_name").agg(
        F.max(F.when(F.col("_recent") == 1, F.col("exported_at"))).alias("latest_exported_at"),
        F.max(F.when(F.col("_recent") == 1, F.col("streams"))).alias("latest_streams"),
        F.max(F.when(F.col("_recent") == 2, F.col("exported_at"))).alias("previous_exported_at"),
        F.max(F.when(F.col("_recent") == 2, F.col("streams"))).alias("previous_streams"),
    )
    moved = pairs.where(F.col("previous_streams").isNotNull()).withColumn(
        "change", F.col("latest_streams") - F.col("previous_streams")
    )
    return top_k(moved, "change", k, tiebreak=["track_name", "artist_name"]).select(
        "track_name", "artist_name", "previous_exported_at", "previous_streams", "latest_exported_at",
        "latest_streams", "change",
    )
