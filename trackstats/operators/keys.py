"""Surrogate keys and global positions in a stated order.

A global ``row_number()`` over an unpartitioned window pushes every row through one
task. ``ordered_positions`` instead range-partitions the rows on the order, fixes that
layout with a reliable checkpoint (so partition boundaries cannot change between the
passes below), counts rows per partition, turns the counts into start offsets with a
window over one row per partition, and adds each row's offset within its partition.
Work and memory per task stay bounded by the partition size, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.session import shared_dir

_PART = "_part"
_ROW = "_row"
_TIE = "_tie"


def add_unique_key(df: DataFrame, name: str = "song_id") -> DataFrame:
    """A unique, non-NULL 64-bit id per row, computed without any shuffle.

    Ids are unique but not dense and depend on how the input is split, so a table keyed
    this way must be materialised once before it is used in more than one plan.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def _as_order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    start: int = 0,
    partitions: int | None = None,
    weight: str | None = None,
    weight_before: str | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based position (plus ``start``) in the order ``order_by``.

    Rows that tie on every order column take consecutive positions in an unspecified
    order; a hidden tie-breaker lets such a run spread over several partitions, so a
    key holding a large share of the rows does not load one task. With ``weight``, also
    add ``weight_before``: the sum of ``weight`` over all rows ordered before this one.
    Positions do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_order(order_by) + [F.col(_TIE).asc()]
    sorted_rows = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .persist()
    )
    ranged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    local = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sums = [F.count(F.lit(1)).alias("_n")]
    if weight:
        sums.append(F.sum(weight).alias("_w"))
    sizes = local.groupBy(_PART).agg(*sums)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        *([F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_wstart")] if weight else []),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    out = local.join(F.broadcast(offsets), _PART).withColumn(name, F.lit(start) + F.col("_start") + F.col(_ROW))
    if weight:
        within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(
            weight_before or f"{weight}_before",
            F.col("_wstart") + F.coalesce(F.sum(weight).over(within), F.lit(0)),
        )
    return out.drop(_PART, _ROW, _TIE, "_start", "_wstart")


def add_dense_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "song_id",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A dense id ``start .. start+n-1`` in the order ``order_by``, reproducible across runs."""
    out = ordered_positions(df, order_by, name=name, start=start, partitions=partitions)
    return out.select(name, *[c for c in out.columns if c != name])
