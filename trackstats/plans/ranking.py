"""Catalogue-wide ranks and quantile buckets, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.joins import join_sized
from trackstats.operators.keys import ordered_positions
from trackstats.schema import KEY, PROFILE_PERCENT_COLUMNS


def track_streams_rank(songs: DataFrame) -> DataFrame:
    """Rank of every song with streams: competition rank, dense rank and share of total.

    Ranks are positions in the list of distinct streams values, largest first: the
    dense rank is that position, the competition rank the number of songs before it.
    The distinct values are range-partitioned and numbered (see ``ordered_positions``)
    and joined back to the songs on streams; the value table is broadcast only when its
    row count is small enough, else adaptive execution splits hot streams values.
    """
    valued = songs.where(F.col("streams").isNotNull()).select(KEY, "streams")
    freq = valued.groupBy("streams").agg(F.count(F.lit(1)).alias("_songs"))
    numbered = ordered_positions(
        freq, [F.col("streams").desc()], name="_pos", weight="_songs", weight_before="_songs_before"
    )
    summary = numbered.agg(F.count(F.lit(1)).alias("values"), F.sum(F.col("streams").cast("decimal(38,0)") * F.col("_songs")).alias("total")).first()
    total = float(summary["total"]) if summary["total"] is not None else None
    ranks = numbered.select(
        "streams",
        (F.col("_songs_before") + 1).cast("bigint").alias("stream_rank"),
        (F.col("_pos") + 1).cast("bigint").alias("dense_rank"),
    )
    joined = join_sized(valued, ranks, "streams", small_rows=summary["values"])
    share = F.col("streams").cast("double") / F.lit(total) if total else F.lit(None).cast("double")
    return joined.select(KEY, "streams", "stream_rank", "dense_rank", share.alias("share"))


def streams_decile_profile(songs: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Audio profile per streams decile of songs joined to characteristics.

    Rows are numbered 0..n-1 by ascending streams (ties broken by song_id) with
    ``ordered_positions``; row i is in decile floor(10*i/n)+1.
    """
    joined = (
        songs.where(F.col("streams").isNotNull())
        .select(KEY, "streams")
        .join(characteristics.select(KEY, *PROFILE_PERCENT_COLUMNS), KEY, "inner")
    )
    numbered = ordered_positions(joined, ["streams", KEY], name="_pos")
    n = numbered.count()
    if n == 0:
        return numbered.select(
            F.lit(None).cast("int").alias("decile"),
            F.lit(None).cast("bigint").alias("songs"),
            F.col("streams").alias("min_streams"),
            F.col("streams").alias("max_streams"),
            *[F.col(c).alias(f"avg_{c}") for c in PROFILE_PERCENT_COLUMNS],
        )
    decile = (F.floor(F.col("_pos") * 10 / F.lit(n)) + 1).cast("int")
    return numbered.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("songs"),
        F.min("streams").alias("min_streams"),
        F.max("streams").alias("max_streams"),
        *[F.avg(c).alias(f"avg_{c}") for c in PROFILE_PERCENT_COLUMNS],
    )
