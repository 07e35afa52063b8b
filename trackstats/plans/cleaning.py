"""Typed export records to clean, keyed records and the four entity tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.functions.counts import parse_grouped_int
from trackstats.functions.dates import date_from_parts
from trackstats.operators.keys import add_dense_key, add_unique_key
from trackstats.operators.reshape import split_table
from trackstats.schema import CLEAN_COLUMNS, ENTITY_TABLES, GROUPED_COUNT_COLUMNS, KEY
from trackstats.sources.exports import data_lines, typed_records

# Order of export lines used for dense, reproducible keys: export time, then file, then
# delivery, then position in the file.
EXPORT_ORDER = ["exported_at", "file_name", "received_at", "line_no"]


def clean_columns(typed: DataFrame) -> list[Column]:
    """The 22 clean non-key columns computed from the typed raw columns."""
    out = []
    for name in CLEAN_COLUMNS[1:]:
        if name == "released_date":
            out.append(
                date_from_parts(F.col("released_year"), F.col("released_month"), F.col("released_day")).alias(name)
            )
        elif name in GROUPED_COUNT_COLUMNS:
            out.append(parse_grouped_int(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return out


def clean_typed(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean records from already typed raw records (``keep`` columns carried in front)."""
    return typed.select(*[F.col(c) for c in keep], *clean_columns(typed))


def clean_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean records without a key: ``keep`` landing columns, then the 22 clean columns.

    Every data line gives one record; nothing is filtered or deduplicated.
    """
    return clean_typed(typed_records(lines, keep=list(keep)), keep)


# Lines of one file that are numbered together, as a power of two.
STRETCH_BITS = 17


def add_export_key(lines: DataFrame, start: int = 0) -> DataFrame:
    """``lines`` with a dense key from ``start`` in ``EXPORT_ORDER``, which orders whole files before lines.

    The lines of every delivery are counted, in stretches if it is long. Running sums of the
    counts, within each day and then over the days, tell where a stretch begins, and a
    line's key is its place there: no line is sorted against those of other files. The four
    columns are never NULL in landing lines.
    """
    stretch = ["exported_at", "file_name", "received_at", "stretch"]
    cut = lines.withColumn("stretch", F.shiftright("line_no", STRETCH_BITS))
    day = F.to_date("exported_at").alias("day")
    sizes = cut.groupBy(*stretch).agg(F.count(F.lit(1)).alias("n")).select("*", day)
    earlier = (Window.unboundedPreceding, -1)
    in_day = F.coalesce(F.sum("n").over(Window.partitionBy("day").orderBy(*stretch).rowsBetween(*earlier)), F.lit(0))
    # One row per day.
    days = sizes.groupBy("day").agg(F.sum("n").alias("n")).select("day", F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    begins = sizes.select(*stretch, "day", in_day.alias("in_day")).join(F.broadcast(days), "day").select(*stretch, (F.col("before") + F.col("in_day")).alias("begin"))
    place = F.row_number().over(Window.partitionBy(*stretch).orderBy("line_no")) - 1
    placed = cut.withColumn("place", place).join(begins, stretch)
    return placed.select((F.lit(start) + F.col("begin") + F.col("place")).cast("bigint").alias(KEY), *lines.columns)


def keyed_clean_records(
    lines: DataFrame, key_order: Sequence[str], start: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean records keyed densely from ``start`` in the order of landing columns.

    The key is assigned to the raw data lines, before parsing, so every line is parsed
    once, after its key is fixed.
    """
    needed = list(dict.fromkeys([*key_order, *keep, "line_no", "line"]))
    rows = data_lines(lines).select(*needed)
    keyed = add_export_key(rows, start) if list(key_order) == EXPORT_ORDER else add_dense_key(rows, key_order, name=KEY, start=start)
    return clean_records(keyed, keep=[KEY, *keep])


def clean_tracks(lines: DataFrame, key_order: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean, keyed records: ``song_id`` then the 22 clean columns (then ``keep`` columns).

    Without ``key_order`` the key is unique but not dense and is computed with no
    shuffle; materialise the result once before cutting it into several tables. With
    ``key_order`` (landing column names, such as ``EXPORT_ORDER``) the key is dense
    from 0 in that order and the same on every run.
    """
    if key_order:
        return keyed_clean_records(lines, key_order, keep=keep).select(*CLEAN_COLUMNS, *keep)
    keyed = add_unique_key(clean_records(lines, keep=list(keep)), name=KEY)
    return keyed.select(*CLEAN_COLUMNS, *keep)


def normalize(clean: DataFrame) -> dict[str, DataFrame]:
    """The four entity tables cut from clean records; each keeps every record."""
    return split_table(clean, KEY, ENTITY_TABLES)
