"""How streams grow between exports: weekly gains of artists, and forecasts for tracks.

A track is an exact (track_name, artist_name) pair, NULL equal to NULL. Exports hold running
totals at irregular times; between two neighbouring ones a total is taken to change evenly.
A track has one total per export time, so the windows below hold no more rows than there
were exports, however many lines a track has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.plans.cleaning import clean_records
from trackstats.plans.collaboration import credit_names
from trackstats.plans.jobs import TRACK
from trackstats.session import shared_dir

DAY_SECONDS = 86_400.0
HORIZON_DAYS = 30
# Track-days without growth that every month starts from, so that a few odd readings can't set its growth.
CALM_DAYS = 30.0


def track_totals(lines: DataFrame) -> DataFrame:
    """Per track and export time the largest streams figure, ``total``, beside the track's total before it.

    Columns: track_name, artist_name, exported_at, total, since and before (NULL for a
    track's first total), early, true for its first two totals, and last, true for its latest. Lines without a streams
    figure don't count.
    """
    counted = clean_records(lines, keep=["exported_at"]).where("streams IS NOT NULL")
    totals = counted.groupBy(*TRACK, "exported_at").agg(F.max("streams").alias("total"))
    in_time = Window.partitionBy(*TRACK).orderBy("exported_at")
    return totals.select(
        "*",
        F.lag("exported_at").over(in_time).alias("since"),
        F.lag("total").over(in_time).alias("before"),
        F.lag("exported_at", 2).over(in_time).isNull().alias("early"),
        F.lead("exported_at").over(in_time).isNull().alias("last"),
    )


def _days(start: Column, end: Column) -> Column:
    """Days between two times without a zone, so that no change of clocks counts."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / DAY_SECONDS


def _by_period(totals: DataFrame, unit: str) -> DataFrame:
    """Cut the span before every total at the borders of calendar weeks or months.

    Adds ``period``, its first day, and ``days``, the time of the span that lies in it. A span
    that ends just where a period begins has no part in that period.
    """
    first, last = (F.trunc(F.to_date(c), unit) for c in ("since", "exported_at"))
    step = F.expr(f"INTERVAL 1 {unit}")
    spans = totals.where("since IS NOT NULL").select("*", F.explode(F.sequence(first, last, step)).alias("period"))
    begin, end = F.col("period").cast("timestamp_ntz"), (F.col("period") + step).cast("timestamp_ntz")
    days = _days(F.greatest(F.col("since"), begin), F.least("exported_at", end))
    return spans.withColumn("days", days).where("days > 0")


def artist_weekly_gains(lines: DataFrame) -> DataFrame:
    """Streams that each artist gained per week (Monday to Monday): artist, week_start, tracks, gained.

    Every artist of a joint credit gets the whole change of its tracks. ``tracks`` counts
    those with known totals on both sides of some time in the week; a week that none of an
    artist's tracks covers has no row. ``gained`` is negative where totals fell. Tracks
    exported once only, and tracks without a credit, give no row.
    """
    parts = _by_period(track_totals(lines), "week")
    share = F.col("days") / _days(F.col("since"), F.col("exported_at"))
    # A track counts in a week with the first of its spans there: no earlier one reaches into the week. So tracks need no grouping.
    first = F.col("early") | (F.col("since") <= F.col("period").cast("timestamp_ntz"))
    gained = (F.col("total") - F.col("before")) * share
    credited = parts.select(F.explode(credit_names(F.col("artist_name"))).alias("artist"), F.col("period").alias("week_start"), first.alias("first"), gained.alias("gained"))
    return credited.groupBy("artist", "week_start").agg(F.count_if("first").alias("tracks"), F.sum("gained").alias("gained"))


def _growth_curve(totals: DataFrame) -> DataFrame:
    """How the streams of all tracks together grow: per month, the growth up to its start and a day's growth in it.

    Growth is the logarithm of a ratio, so that it adds up. ``seen`` columns know nothing of
    any track's latest total, ``all`` columns use every total. Months without any
    growth to learn from repeat the month before, or else the first month that has some.
    One row per month, up to the end of the forecasts, so the windows and the result stay small.
    """
    grown = _by_period(totals.where("total > 0 AND before > 0"), "month")
    part = F.ln(F.col("total") / F.col("before")) * F.col("days") / _days(F.col("since"), F.col("exported_at"))
    daily = lambda counts: F.sum(F.when(counts, part)) / (F.sum(F.when(counts, F.col("days"))) + CALM_DAYS)
    rates = grown.groupBy(F.col("period").alias("month")).agg(daily(~F.col("last")).alias("seen"), daily(F.lit(True)).alias("all"))
    first, last = F.min("exported_at"), F.max("exported_at") + F.expr(f"INTERVAL {HORIZON_DAYS} DAY")
    months = totals.agg(F.trunc(F.to_date(first), "month").alias("first"), F.trunc(F.to_date(last), "month").alias("last"))
    months = months.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    in_time = Window.orderBy("month")
    so_far, onwards = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(0, Window.unboundedFollowing)
    filled = months.join(rates, "month", "left").select(
        "month",
        F.datediff(F.col("month") + F.expr("INTERVAL 1 MONTH"), "month").alias("length"),
        *[
            F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.first(c, ignorenulls=True).over(onwards), F.lit(0.0)).alias(f"{c}_daily")
            for c in ("seen", "all")
        ],
    )
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    until = lambda c: F.coalesce(F.sum(F.col(f"{c}_daily") * F.col("length")).over(earlier), F.lit(0.0)).alias(f"{c}_until")
    return filled.select("month", "seen_daily", "all_daily", until("seen"), until("all"))


def streams_forecast(lines: DataFrame) -> DataFrame:
    """Every track's streams 30 days after its latest total, and a forecast of that total to judge the method by.

    Tracks follow the growth that all tracks show together, month by month, from their own
    last total on. ``tested_forecast`` starts from the total before the latest
    (``known_streams``) and uses growth learnt without any track's latest total, so it can be
    held against ``actual_streams``; both are NULL for tracks exported once. Forecasts are
    never negative. Tracks without any streams figure have no row.
    """
    shared_dir(lines.sparkSession)
    totals = track_totals(lines).checkpoint()
    curve = _growth_curve(totals).checkpoint()
    latest = totals.where("last").withColumn("ahead", F.col("exported_at") + F.expr(f"INTERVAL {HORIZON_DAYS} DAY"))
    for time in ("since", "exported_at", "ahead"):
        # One row per calendar month.
        at = F.broadcast(curve.select(F.struct("*").alias(f"{time}_curve"), F.col("month").alias(f"{time}_month")))
        latest = latest.join(at, F.trunc(F.to_date(time), "month") == F.col(f"{time}_month"), "left")

    def grown(time: str, known: str) -> Column:
        month = F.col(f"{time}_curve")
        return month[f"{known}_until"] + month[f"{known}_daily"] * _days(month["month"].cast("timestamp_ntz"), F.col(time))

    def forecast(total: str, start: str, end: str, known: str) -> Column:
        grows = F.greatest(F.col(total), F.lit(0)) * F.exp(grown(end, known) - grown(start, known))
        return F.when(F.col(total).isNotNull(), grows)

    return latest.select(
        *TRACK,
        "exported_at",
        F.col("before").alias("known_streams"),
        F.col("total").alias("actual_streams"),
        forecast("before", "since", "exported_at", "seen").alias("tested_forecast"),
        forecast("total", "exported_at", "ahead", "all").alias("next_forecast"),
    )
