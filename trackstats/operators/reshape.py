"""Vertical splits, reunions on a key, unpivot and side-by-side scalars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_table(df: DataFrame, key: str, groups: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Cut one wide table into narrow tables that share ``key``; every row is kept in each.

    ``groups`` maps a table name to its columns (the key may be listed or not).
    """
    out = {}
    for name, cols in groups.items():
        cols = [c for c in cols if c != key]
        out[name] = df.select(key, *cols)
    return out


def unite_on_key(tables: Mapping[str, DataFrame], key: str, flags: bool = False) -> DataFrame:
    """One row per key present in any table, with every table's non-key columns.

    Equivalent to a chain of full outer joins on a key that is unique in each table,
    but planned as one union and one aggregation: a single shuffle on the key instead of
    one per join, and one sort. Columns of a table without a row for the key are NULL. With ``flags``,
    adds ``in_<name>`` booleans telling which tables hold the key.
    """
    parts = []
    for name, df in tables.items():
        part = df
        if flags:
            part = part.withColumn(f"in_{name}", F.lit(True))
        parts.append(part)
    # Keys are unique within each table, so a map-side partial aggregate would sort for
    # nothing: partition on the key first and aggregate within partitions.
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition(key)
    aggs = []
    for name, df in tables.items():
        aggs += [F.max(c).alias(c) for c in df.columns if c != key]
    if flags:
        aggs += [F.coalesce(F.max(f"in_{n}"), F.lit(False)).alias(f"in_{n}") for n in tables]
    return union.groupBy(key).agg(*aggs)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, str] | Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot: one row per input row and value column, NULL values kept as rows.

    ``values`` is a list of columns, or a mapping from column to the label it gets.
    """
    mapping = dict(values) if isinstance(values, Mapping) else {c: c for c in values}
    renamed = df.select(*ids, *[F.col(c).alias(label) for c, label in mapping.items()])
    return renamed.unpivot(list(ids), list(mapping.values()), label_col, value_col)


def combine_scalars(parts: Sequence[tuple[DataFrame, Mapping[str, tuple[str, str | None]]]]) -> DataFrame:
    """One row of figures computed over different tables, side by side.

    ``parts`` pairs a DataFrame with ``{output: (function, column)}`` where function is
    count, sum, avg, min or max, and column is None for a row count. Instead of joining
    one-row aggregates, the inputs are tagged, unioned and aggregated once, so the plan
    has a single aggregation and no join. Empty inputs still give one row.
    """
    selects = []
    aggs = []
    for i, (df, figures) in enumerate(parts):
        tag = f"_p{i}"
        cols = {c for _, c in figures.values() if c is not None}
        selects.append(df.select(F.lit(1).alias(tag), *[F.col(c).alias(f"{tag}_{c}") for c in sorted(cols)]))
        for out, (func, col) in figures.items():
            if col is None:
                aggs.append(F.count(tag).alias(out))
            else:
                aggs.append(getattr(F, func)(f"{tag}_{col}").alias(out))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), selects)
    return union.agg(*aggs)
