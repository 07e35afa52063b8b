"""Aggregate expressions: correlation that never returns NaN, and sums that never overflow unseen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation of x and y over rows where both are non-NULL.

    Built from the centred sums regr_sxy, regr_sxx and regr_syy, which count only
    complete pairs. Fewer than two pairs or a constant side give NULL instead of a
    division error (ANSI on) or NaN; rounding noise is clamped to [-1, 1].
    """
    y, x = _col(y), _col(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_n(y: str | Column, x: str | Column) -> Column:
    """Number of rows where both values are non-NULL."""
    return F.regr_count(_col(y), _col(x))


def whole_sum(c: str | Column) -> Column:
    """Sum of a bigint column as a decimal, which no number of rows can overflow; NULL if there is none."""
    return F.sum(_col(c).cast("decimal(20,0)"))


def as_bigint(total: Column) -> Column:
    """A whole decimal as bigint; an error, never NULL or 0, if it does not fit."""
    fits = total.isNull() | (F.abs(total) <= F.lit(2**63 - 1))
    return F.when(fits, total.cast("bigint")).otherwise(F.raise_error(F.concat(F.lit("total exceeds bigint: "), total.cast("string"))))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
