"""Calendar dates from separate year, month and day fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, or NULL when a part is missing or the date does not exist.

    Years run from 1000 to 9999. The date is built arithmetically from the first of the
    month, which is always valid once year and month are in range, so nothing is parsed
    from text and nothing raises under ANSI mode.
    """
    in_range = (
        year.isNotNull()
        & month.isNotNull()
        & day.isNotNull()
        & year.between(1000, 9999)
        & month.between(1, 12)
        & (day >= 1)
    )
    first = F.make_date(year, month, F.lit(1))
    fits = day <= F.dayofmonth(F.last_day(first))
    return F.when(in_range, F.when(fits, F.date_add(first, day - 1)))
