"""Column expressions built only from Spark's own functions, so they stay in generated code."""

from trackstats.functions.counts import parse_grouped_int
from trackstats.functions.csv import csv_record, field_count, parse_typed, present
from trackstats.functions.dates import date_from_parts
from trackstats.functions.stats import pearson, pearson_n

__all__ = [
    "csv_record",
    "date_from_parts",
    "field_count",
    "parse_grouped_int",
    "parse_typed",
    "pearson",
    "pearson_n",
    "present",
]
