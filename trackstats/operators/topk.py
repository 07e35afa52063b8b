"""Top-k rows, globally and per group, without a full sort or a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str | Sequence[str], tiebreak: Sequence[str | Column]) -> list[Column]:
    cols = [by] if isinstance(by, str) else list(by)
    order = [F.col(c).desc_nulls_last() for c in cols]
    for t in tiebreak:
        order.append(t if isinstance(t, Column) else F.col(t).asc_nulls_last())
    return order


def top_k(df: DataFrame, by: str | Sequence[str], k: int = 10, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, NULLs after all values.

    Sort directly under the limit, so Spark plans ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final merge. ``tiebreak`` columns
    (ascending, NULLs last) make the cut deterministic when values tie.
    """
    return df.orderBy(*_order(by, tiebreak)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    by: str | Sequence[str],
    k: int,
    tiebreak: Sequence[str | Column] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``by`` in each group, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` over a window lets Spark insert a partial WindowGroupLimit
    before the shuffle, so every map task forwards at most k rows per group and a group
    holding a large share of the input does not land whole in one task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(by, tiebreak))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
