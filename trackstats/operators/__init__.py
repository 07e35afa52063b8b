"""Reusable DataFrame operators. They know nothing about music: they take DataFrames and
column names and return lazy DataFrames."""

from trackstats.operators.aggregates import column_means, count_by, correlation
from trackstats.operators.joins import join_on_key, join_sized
from trackstats.operators.keys import add_dense_key, add_unique_key, ordered_positions
from trackstats.operators.reshape import combine_scalars, melt, split_table, unite_on_key
from trackstats.operators.topk import top_k, top_k_per_group

__all__ = [
    "add_dense_key",
    "add_unique_key",
    "column_means",
    "combine_scalars",
    "correlation",
    "count_by",
    "join_on_key",
    "join_sized",
    "melt",
    "ordered_positions",
    "split_table",
    "top_k",
    "top_k_per_group",
    "unite_on_key",
]
