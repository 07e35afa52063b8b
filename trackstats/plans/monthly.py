"""The seven dashboard reports as they stood at the end of every month, kept in one history table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstats.plans.cleaning import clean_records
from trackstats.plans.jobs import LATEST_ORDER, TRACK
from trackstats.plans.reports import long_report, record_reports
from trackstats.schema import PROFILE_PERCENT_COLUMNS
from trackstats.session import fresh_dir, remove_own
from trackstats.sources.snapshots import SnapshotStore

MONTHLY_REPORTS = "monthly_reports"
REPORTED = ["streams", "in_spotify_playlists", "in_spotify_charts", *PROFILE_PERCENT_COLUMNS]


def _next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def exported_months(lines: DataFrame) -> list[dt.date]:
    """First days of the calendar months from the earliest to the latest export, those without one included."""
    first, last = lines.agg(F.to_date(F.min("exported_at")), F.to_date(F.max("exported_at"))).first()
    months = [] if first is None else [first.replace(day=1)]
    while months and _next_month(months[-1]) <= last:
        months.append(_next_month(months[-1]))
    return months


def _spans(lines: DataFrame, end: dt.date) -> DataFrame:
    """Each track's last record of every month that exported it, and the month ``until`` which it stays current.

    A record is the greatest in ``LATEST_ORDER``, as for the current row of a track.
    ``until`` is the next month with a record of the track, or else ``end``.
    """
    records = clean_records(lines, keep=LATEST_ORDER)
    month = F.trunc(F.to_date("exported_at"), "month").alias("since")
    best = records.groupBy(*TRACK, month).agg(F.max(F.struct(*LATEST_ORDER, *REPORTED)).alias("best"))
    until = F.lead("since", 1).over(Window.partitionBy(*TRACK).orderBy("since"))
    return best.select(*TRACK, "since", F.coalesce(until, F.lit(end)).alias("until"), *[f"best.{c}" for c in REPORTED])


def backfill_reports(spark: SparkSession, lines: DataFrame, store: SnapshotStore, months: Sequence[dt.date] | None = None) -> None:
    """Rebuild the reports of ``months`` (first days; by default every month with or between exports) in ``store``.

    A month's reports are made from each track's newest record exported before the month's
    end, whenever its file landed. Lines are parsed and reduced once for all months. Rows of
    rebuilt months are replaced, those of other months stay as they are, and all changes go
    live together. A month before the first record has the reports of an empty catalogue.
    """
    wanted = sorted(exported_months(lines) if months is None else {m.replace(day=1) for m in months})
    end = _next_month(wanted[-1]) if wanted else dt.date(1970, 1, 1)
    staging = fresh_dir(spark, "monthly-staging")
    try:
        _spans(lines.where(F.col("exported_at") < F.lit(end).cast("timestamp_ntz")), end).write.parquet(staging)
        _replace_months(spark, _reports_by_month(spark.read.parquet(staging), wanted), store)
    finally:
        remove_own(spark, staging)


def _reports_by_month(spans: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """The reports of all ``months`` in the shared long shape, with their ``month``."""
    listed = lambda days: F.array(*[F.lit(day) for day in days]).cast("array<date>")
    current = F.filter(listed(months), lambda m: (m >= F.col("since")) & (m < F.col("until")))
    reports = record_reports(spans.select("*", F.explode(current).alias("month")), per=["month"])
    first = spans.agg(F.min("since")).first()[0]
    without = F.explode(listed([m for m in months if first is None or m < first])).alias("month")
    blank = record_reports(spans.where(F.lit(False)))
    parts = [long_report(name, df, keep=["month"]) for name, df in reports.items()]
    parts += [long_report(name, df.select("*", without), keep=["month"]) for name, df in blank.items()]
    return reduce(DataFrame.unionByName, parts)


def _replace_months(spark: SparkSession, reports: DataFrame, store: SnapshotStore) -> None:
    def replaced(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        if stored is None:
            return new
        return stored.join(new.select("month").distinct(), "month", "left_anti").select(*new.columns).unionByName(new)

    change = store.begin(spark)
    change.merge(reports, MONTHLY_REPORTS, ["month"], replaced)
    change.commit(spark)


def monthly_reports(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The stored history: month, report, track_name, artist_name, atribut, value."""
    return store.read(spark, MONTHLY_REPORTS).select("month", "report", *TRACK, "atribut", "value")
