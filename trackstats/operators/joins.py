"""Key joins, with broadcasting only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor by ``join_sized``.
BROADCAST_MAX_ROWS = 2_000_000


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "full") -> DataFrame:
    """Equi-join on one key column shared by both sides; the key is coalesced from both.

    The default ``full`` keeps unmatched rows of both sides, with NULL in the columns of
    the missing side. Spark plans a sort-merge join shuffling both sides on the key.
    """
    return left.join(right, on=key, how=how)


def join_sized(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    small_rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven.

    ``small_rows`` is the caller's known row count of ``small``; if not given it is
    counted. Above ``max_rows`` the join is a shuffle join, where adaptive execution
    splits skewed keys of ``big``.
    """
    n = small.count() if small_rows is None else small_rows
    if n <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
