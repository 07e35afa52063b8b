"""Comma-grouped count text such as "1,234" read as an integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# After commas are removed and spaces trimmed: a signed whole part, optionally followed by
# a dot and fraction digits that are dropped.
GROUPED_INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def parse_grouped_int(text: Column) -> Column:
    """Integer value of comma-grouped text, or NULL.

    Every comma is removed wherever it stands ("1,2,3" is 123), spaces are trimmed, and a
    fraction is cut off ("12.7" is 12). Empty text, words, exponents, a bare fraction and
    values outside 32 bits give NULL. Never raises, with ANSI mode on or off.
    """
    cleaned = F.trim(F.replace(text, F.lit(","), F.lit("")))
    # Text that does not match gives an empty whole part, which is no integer.
    return F.regexp_extract(cleaned, GROUPED_INT_PATTERN, 1).try_cast(T.IntegerType())
