"""Landing export lines: read them, bind their fields to the raw schema, validate them.

Each landed export file is stored as rows of (file_name, exported_at, received_at,
line_no, line); line 0 is the file's header, whose names differ between files and are
ignored. Fields bind by position to the 24 raw columns (see ``trackstats.schema``).
Everything here is a projection over the lines, so it runs as one narrow stage and
column pruning keeps the scan to the columns a caller needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackstats.functions.csv import CSV_OPTIONS, csv_record, field_count, parse_typed, read_field
from trackstats.schema import EXPORT_LINES_SCHEMA, GROUPED_COUNT_COLUMNS, RAW_FIELDS

RECORD = "_record"
SPLIT = "_split"
RAW_NAMES = [n for n, _ in RAW_FIELDS]


def read_export_lines(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """The landing table of export lines stored as Parquet at ``path``.

    Parsing a line costs far more than reading it, so with ``spread`` a scan that
    yields fewer splits than the cluster has cores (a few large row groups) is
    redistributed round-robin over all cores. A large landing table already has more
    splits than cores and is read with no shuffle. Spread rows are sorted within their
    partition by line identity, so the layout and order (and any key derived from
    them) are the same on every run, whatever order the shuffle blocks arrive in.
    """
    df = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)
    if spread:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            return df
        if splits < cores:
            df = df.repartition(cores).sortWithinPartitions("file_name", "received_at", "line_no")
    return df


def read_csv_records(spark: SparkSession, path: str, header: bool = True, **options: str) -> DataFrame:
    """Export records straight from CSV files at ``path``, typed like ``typed_records``.

    Fields bind by position to the 24 raw columns whatever the header says; every field
    is read as text by Spark's CSV source and then typed with the same lenient rules as
    landing lines, so a bad field is NULL and its row is kept. ``options`` are passed to
    the CSV reader (for example an encoding).
    """
    text_schema = ", ".join(f"`{n}` string" for n in RAW_NAMES)
    reader = spark.read.schema(text_schema).option("header", str(header).lower())
    for k, v in {**CSV_OPTIONS, **options}.items():
        reader = reader.option(k, v)
    raw = reader.csv(path)
    return raw.select(*[read_field(F.col(n), t).alias(n) for n, t in RAW_FIELDS])


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: the header (line 0) of every file is dropped."""
    return lines.where(F.col("line_no") > 0)


def typed_records(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per data line with the 24 raw columns typed as in ``RAW_SCHEMA``.

    Missing trailing fields are NULL and extra ones are dropped; a field that does not
    read as its type is NULL and the row is kept. ``keep`` names landing columns
    (file_name, exported_at, received_at, line_no) carried in front of the raw columns.
    """
    record = F.col(RECORD)
    typed = [read_field(record[name], dtype).alias(name) for name, dtype in RAW_FIELDS]
    parsed = data_lines(lines).withColumn(RECORD, csv_record(F.col("line"), RAW_NAMES))
    return parsed.select(*[F.col(c) for c in keep], *typed)


def _checked_kinds() -> list[str | None]:
    """Per raw column: the type name checked for readability, or None (text fields)."""
    return [
        None if isinstance(t, T.StringType) or n in GROUPED_COUNT_COLUMNS else t.simpleString()
        for n, t in RAW_FIELDS
    ]


def _unreadable(value: Column, kind: Column) -> Column:
    """True when a non-empty field of a checked kind does not parse as that kind."""
    parsed_null = (
        F.when(kind == "int", parse_typed(value, T.IntegerType()).isNull())
        .when(kind == "bigint", parse_typed(value, T.LongType()).isNull())
        .when(kind == "double", parse_typed(value, T.DoubleType()).isNull())
    )
    return kind.isNotNull() & value.isNotNull() & (value != "") & parsed_null


def _plain_line() -> str:
    """A pattern that only lines with all 24 fields, every one readable or empty, match.

    It leaves out rare forms that are fine too (signs, very long numbers, quotes within a
    value). Its possessive quantifiers never step back, so a line is read once.
    """
    text = r'(?:[^",\r\n\x00]*+|"[^"\r\n\x00]*+")'
    kinds = {None: text, "int": "[0-9]{0,9}+", "bigint": "[0-9]{0,18}+", "double": "(?:[0-9]{1,15}+(?:[.][0-9]{1,15}+)?+)?+"}
    return "^" + ",".join(kinds[k] for k in _checked_kinds()) + r"\z"


def check_lines(lines: DataFrame) -> DataFrame:
    """Add validation columns to every line; header lines (line 0) get NULLs.

    ``field_count`` is the number of fields, ``reason`` is 'short' (under 24 fields),
    'long' (over 24) or 'unreadable' (a non-empty field that does not parse as its
    type), first that applies, else NULL; ``bad_field`` names the first unreadable
    column in schema order, else NULL. The two grouped-count fields are text and are
    never unreadable; empty fields are missing values, not failures. One pattern passes
    the many plain lines whole; only the others are split. Their check walks
    the fields once against a literal array of column kinds, which keeps the
    expression small enough for generated code.
    """
    record = F.col(RECORD)
    n_raw = len(RAW_FIELDS)
    values = F.array(*[record[n] for n in RAW_NAMES])
    kinds = F.array(*[F.lit(k).cast("string") for k in _checked_kinds()])
    flags = F.zip_with(values, kinds, _unreadable)
    first_bad = F.array_position(flags, True)
    names = F.array(*[F.lit(n) for n, _ in RAW_FIELDS])
    split = F.col(SPLIT)
    bad_field = F.when(split, F.when(first_bad > 0, F.element_at(names, first_bad.cast("int"))))
    is_data = F.col("line_no") > 0
    count = F.when(split, field_count(F.col("line"))).when(is_data, F.lit(n_raw))
    counted, bad = F.col("field_count"), F.col("bad_field")
    reason = (
        F.when(counted.isNull(), F.lit(None).cast("string"))
        .when(counted < n_raw, F.lit("short"))
        .when(counted > n_raw, F.lit("long"))
        .when(bad.isNotNull(), F.lit("unreadable"))
    )
    marked = lines.withColumn(SPLIT, is_data & ~F.coalesce(F.col("line").rlike(_plain_line()), F.lit(False)))
    checked = marked.withColumn(RECORD, F.when(split, csv_record(F.col("line"), RAW_NAMES))).select(
        *lines.columns, count.alias("field_count"), bad_field.alias("bad_field")
    )
    return checked.withColumn("reason", reason)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Data lines only, with the validation columns of ``check_lines``."""
    return check_lines(data_lines(lines))
