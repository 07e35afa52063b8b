"""Column functions on hand-written edge cases, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from trackstats.functions import date_from_parts, parse_grouped_int, pearson
from trackstats.sources.exports import check_lines, typed_records


def test_grouped_int_cases(spark, ansi):
    cases = {
        "1,234": 1234, "1,2,3": 123, " 12 ": 12, "+5": 5, "12.7": 12, "-12.7": -12, "7.": 7,
        None: None, "": None, "n/a": None, "1e3": None, ".5": None, "3,000,000,000": None, "1 2": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_grouped_int(F.col("t")).alias("v")).collect()}
    assert got == cases


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-(2**31), max_value=2**31 - 1))
def test_grouped_int_round_trip(spark, v):
    text = f"{v:,}"
    assert spark.range(1).select(parse_grouped_int(F.lit(text)).alias("v")).first()["v"] == v


def test_date_cases(spark, ansi):
    cases = [
        ((2023, 7, 4), dt.date(2023, 7, 4)), ((2024, 2, 29), dt.date(2024, 2, 29)),
        ((2023, 2, 30), None), ((2023, 13, 1), None), ((2023, 7, None), None), ((999, 1, 1), None),
        ((2023, 0, 1), None), ((2023, 1, 0), None), ((9999, 12, 31), dt.date(9999, 12, 31)), ((None, 1, 1), None),
    ]
    df = spark.createDataFrame([(*p, i) for i, (p, _) in enumerate(cases)], "y int, m int, d int, i int")
    got = {r["i"]: r["v"] for r in df.select("i", date_from_parts(F.col("y"), F.col("m"), F.col("d")).alias("v")).collect()}
    assert got == {i: e for i, (_, e) in enumerate(cases)}


def test_pearson_cases(spark, ansi):
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (3.0, 5.0), (9.0, None), (None, 70.0)], "x double, y double")
    assert round(pairs.agg(pearson("y", "x")).first()[0], 6) == 0.866025
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("y", "x")).first()[0] is None
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert const.agg(pearson("y", "x")).first()[0] is None
    empty = spark.createDataFrame([], "x double, y double")
    assert empty.agg(pearson("y", "x")).first()[0] is None


# Made-up export lines for the test, with the odd shapes landing files can have.
ODD_LINES = [
    "Header,Names,Differ,From,The,Schema",
    'Song A,"Say ""hi"", ok",1,2023,7,4,10,2,"1,234",5,6,"2,000",7,"1,5",120,C,Major,1,2,3,4,5,6,7',
    "Song B,Artist,1,2023,7,4,10,2,oops,5,6,100,7,n/a, 12 ,C,Minor,1.5,2,3,4,5,.5,7",
    "Short,Artist,1",
    "Long,Artist,1,2023,7,4,10,2,99,5,6,100,7,8,120,C,Major,1,2,3,4,5,6,7,extra1,extra2",
    "",
    " Spaced , Artist ,1,2023,2,30,10,2,3000000000,5,6,,7,,+5,,Major,1,2,3,4,5,,7",
]


def _lines_df(spark):
    rows = [("landing/f.csv", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), i, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, received_at timestamp_ntz, line_no int, line string")


def test_typed_records_odd_lines(spark, ansi):
    got = typed_records(_lines_df(spark), keep=["line_no"]).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, len(ODD_LINES)))
    for r in got:
        assert list(r)[1:] == brute.typed_row(ODD_LINES[r["line_no"]]), r["line_no"]
    a = got[0]
    assert a["artist_name"] == 'Say "hi", ok' and a["streams"] is None and a["in_deezer_playlists"] == "2,000"
    b = got[1]
    assert b["streams"] is None and b["bpm"] is None and b["danceability_percent"] == 1.5 and b["liveness_percent"] == 0.5
    spaced = got[5]
    assert spaced["track_name"] == " Spaced " and spaced["bpm"] == 5 and spaced["streams"] == 3_000_000_000


def test_line_reasons(spark, ansi):
    got = {r["line_no"]: (r["reason"], r["bad_field"]) for r in check_lines(_lines_df(spark)).collect()}
    assert got[0] == (None, None)
    for i in range(1, len(ODD_LINES)):
        assert got[i] == brute.reason(ODD_LINES[i]), i
    assert got[3][0] == "short" and got[4][0] == "long" and got[2] == ("unreadable", "streams")


def test_field_count_follows_the_parser_on_bad_quotes(spark):
    from trackstats.functions.csv import csv_record, field_count

    # Made-up malformed lines: an unclosed quote, a quote inside a field, an empty line.
    cases = {'a,"b,c': 2, 'a,b"c,d': 3, '"a""b",c': 2, 'a,,': 3, "x": 1, '"",x': 2}
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = {r["line"]: r["n"] for r in df.select("line", field_count(F.col("line")).alias("n")).collect()}
    assert got == cases
    parsed = df.select("line", csv_record(F.col("line"), ["a", "b", "c", "d"]).alias("r")).collect()
    for r in parsed:
        present = sum(v is not None for v in r["r"]) if r["line"] not in ('a,,', '"",x') else None
        if present is not None:
            assert present == cases[r["line"]], r
