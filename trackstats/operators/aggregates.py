"""Grouped counts, column means and correlation as single aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions.stats import pearson, pearson_n


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; NULL keys form one group. Partial counts combine map-side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def column_means(df: DataFrame, cols: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """One row: the mean of each column over its own non-NULL values (NULL if none)."""
    return df.agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def correlation(df: DataFrame, y: str, x: str, name: str = "correlation_value", with_n: str | None = None) -> DataFrame:
    """One row: Pearson correlation of ``y`` and ``x`` over complete pairs, NULL if undefined."""
    aggs = [pearson(y, x).alias(name)]
    if with_n:
        aggs.insert(0, pearson_n(y, x).alias(with_n))
    return df.agg(*aggs)
