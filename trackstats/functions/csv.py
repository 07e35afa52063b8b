"""Split one CSV line into fields and bind fields to types, leniently.

A line is split on commas outside double quotes. A quoted field runs to the next lone
quote; a doubled quote inside it stands for one quote, and the enclosing quotes are not
part of the value. An empty field is missing (NULL). Typed fields that do not read
cleanly become NULL without failing the row, whatever the session's ANSI setting.

Splitting uses Spark's own CSV parser (``from_csv``) with every field read as text, so
the type rules below stay in one place and apply the same way to every caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options: comma separated, double-quoted fields with "" for a quote inside,
# spaces kept, and a bad record never failing the query.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted run: a quote that starts a field, then anything with doubled quotes allowed,
# up to the closing quote or, when the quote is never closed, the end of the line (as
# Spark's CSV parser reads it). Commas inside do not separate fields.
# The possessive quantifiers never step back, so a field of any length needs no stack.
QUOTED_RUN = r'(?:^|(?<=,))"(?:[^"]++|"")*+(?:"|$)'

# Whole-value patterns for typed fields: integers are an optional sign and digits with no
# spaces; doubles are a plain decimal number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def csv_record(line: Column, names: Sequence[str]) -> Column:
    """Struct of the line's first ``len(names)`` fields as text, unquoted.

    Missing trailing fields are NULL and extra fields are dropped.
    """
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(line, ddl, CSV_OPTIONS)


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: one more than its commas outside quoted runs."""
    bare = F.regexp_replace(line, QUOTED_RUN, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def present(value: Column) -> Column:
    """The field's text, or NULL when it is empty."""
    return F.when(value != "", value)


def parse_typed(value: Column, data_type: T.DataType) -> Column:
    """Bind a field's text to ``data_type``; text that does not read cleanly gives NULL."""
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(data_type))
    raise TypeError(f"unsupported field type: {data_type}")


def read_field(value: Column, data_type: T.DataType) -> Column:
    """A field as ``data_type``, or NULL when it is empty or does not read cleanly.

    Empty text never reads as a number, so only text fields are checked for it. A record has
    many fields, and the JVM compiles the code that reads them only while it stays short.
    """
    return present(value) if isinstance(data_type, T.StringType) else parse_typed(value, data_type)
