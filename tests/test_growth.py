"""Weekly gains and forecasts against a plain reading of every track's totals, and the monthly reports."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics

import pytest
from pyspark.sql import functions as F

from trackstats import queries as Q
from trackstats.plans import growth, jobs, monthly
from trackstats.plans.cleaning import clean_records
from trackstats.schema import EXPORT_LINES_SCHEMA
from trackstats.sources.snapshots import SnapshotStore


def made_up_lines(spark, readings):
    """Export lines of (track, credit, export time, streams) readings, made up for this test."""
    rows = [(f"f{at}", at, at, n, f'{track},"{credit}",1,2020,1,1,1,1,{streams}' + "," * 15) for n, (track, credit, at, streams) in enumerate(readings, 1)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def plain_totals(lines):
    totals = {}
    for r in clean_records(lines, keep=["exported_at"]).where("streams IS NOT NULL").collect():
        track = totals.setdefault((r["track_name"], r["artist_name"]), {})
        track[r["exported_at"]] = max(track.get(r["exported_at"], r["streams"]), r["streams"])
    return {track: sorted(t.items()) for track, t in totals.items()}


def total_at(totals, moment):
    """The total at ``moment``, on straight lines between the known totals and level outside them."""
    if moment <= totals[0][0]:
        return totals[0][1]
    for (t0, y0), (t1, y1) in zip(totals, totals[1:]):
        if moment <= t1:
            return y0 + (y1 - y0) * ((moment - t0) / (t1 - t0))
    return totals[-1][1]


def plain_gains(lines):
    gains = {}
    for (_, credit), totals in plain_totals(lines).items():
        monday = dt.datetime.combine(totals[0][0].date() - dt.timedelta(days=totals[0][0].weekday()), dt.time())
        while monday < totals[-1][0]:
            after = monday + dt.timedelta(days=7)
            if len(totals) > 1 and after > totals[0][0]:
                for artist in {name.strip(" ") for name in (credit or "").split(",")} - {""}:
                    n, gained = gains.get((artist, monday.date()), (0, 0.0))
                    gains[artist, monday.date()] = n + 1, gained + total_at(totals, after) - total_at(totals, monday)
            monday = after
    return gains


def weekly(df):
    rows = df.collect()
    found = {(r["artist"], r["week_start"]): (r["tracks"], r["gained"]) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same_gains(found, expected):
    assert found.keys() == expected.keys()
    for key, (tracks, gained) in expected.items():
        assert found[key][0] == tracks and math.isclose(found[key][1], gained, rel_tol=1e-6, abs_tol=1.0), key


def test_weekly_gains(spark, sf0001, ansi):
    lines = Q.table(spark, sf0001, "export_lines")
    expected = plain_gains(lines)
    assert len(expected) > 1000
    assert_same_gains(weekly(growth.artist_weekly_gains(lines)), expected)
    assert_same_gains(weekly(growth.artist_weekly_gains(lines.unionByName(lines))), expected)


def test_weeks_begin_on_monday_and_joint_credits_count_in_full(spark):
    day = lambda n, hour=0: dt.datetime(2023, 1, 2, hour) + dt.timedelta(days=n)
    lines = made_up_lines(spark, [
        ("Up", "A, B,A", day(0), 100), ("Up", "A, B,A", day(14), 300), ("Up", "A, B,A", day(14), 200),
        ("Down", "B", day(6, 12), 50), ("Down", "B", day(7, 12), 40),
        ("Once", "C", day(3), 10), ("None", "D", day(3), "n/a"),
    ])
    week = [dt.date(2023, 1, 2), dt.date(2023, 1, 9)]
    assert weekly(growth.artist_weekly_gains(lines)) == {
        ("A", week[0]): (1, 100.0), ("A", week[1]): (1, 100.0), ("B", week[0]): (2, 95.0), ("B", week[1]): (2, 95.0),
    }


def forecasts(df):
    rows = df.collect()
    found = {(r["track_name"], r["artist_name"]): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_forecasts_beat_the_last_known_total(spark, data_root):
    lines = Q.table(spark, f"{data_root}/sf0.1", "export_lines")
    rows = growth.streams_forecast(lines).where("tested_forecast IS NOT NULL AND actual_streams > 0").collect()
    missed = lambda c: statistics.median(abs(r[c] / r["actual_streams"] - 1) for r in rows)
    assert len(rows) > 10_000 and missed("tested_forecast") < 0.4 * missed("known_streams")


def test_forecast_rows(spark, sf0001, ansi):
    lines = Q.table(spark, sf0001, "export_lines")
    found, totals = forecasts(growth.streams_forecast(lines)), plain_totals(lines)
    assert found.keys() == totals.keys()
    for track, known in totals.items():
        r = found[track]
        assert (r["exported_at"], r["actual_streams"]) == known[-1]
        assert r["known_streams"] == (known[-2][1] if len(known) > 1 else None)
        assert (r["tested_forecast"] is None) == (len(known) == 1)
        assert r["next_forecast"] >= 0 and (r["tested_forecast"] or 0) >= 0


def test_latest_totals_change_no_tested_forecast(spark):
    day = lambda n: dt.datetime(2023, 1, 5) + dt.timedelta(days=n)
    known = [(f"T{i}", "A", day(20 * n + i), 1000 + 100 * n) for i in range(5) for n in range(4)]
    latest = lambda streams: [(f"T{i}", "A", day(90 + i), streams * i) for i in range(5)]
    low, high = (forecasts(growth.streams_forecast(made_up_lines(spark, known + latest(s)))) for s in (-7, 10**12))
    assert all(low[t]["tested_forecast"] == high[t]["tested_forecast"] > low[t]["known_streams"] for t in low)
    assert low["T1", "A"]["next_forecast"] == 0 < high["T1", "A"]["next_forecast"]


def by_month(df):
    found = {}
    for r in df.collect():
        found.setdefault(r["month"], []).append((r["report"], r["track_name"], r["artist_name"], r["atribut"], None if r["value"] is None else round(r["value"], 6)))
    return {month: sorted(rows, key=repr) for month, rows in found.items()}


def reports_before(spark, lines, scratch, moment):
    """The seven reports of a dashboard that saw only what was exported before ``moment``."""
    store = SnapshotStore(f"{scratch}/{moment:%Y-%m}")
    jobs.refresh_dashboard(spark, lines.where(F.col("exported_at") < F.lit(moment)), store, buckets=2)
    return by_month(jobs.read_reports(spark, store).withColumn("month", F.lit(moment)))[moment]


def test_monthly_reports(spark, sf0001, scratch):
    # The exports of May are left out, so that a month without any lies between others.
    lines = Q.table(spark, sf0001, "export_lines").where("month(exported_at) <> 5")
    store = SnapshotStore(f"{scratch}/monthly")
    monthly.backfill_reports(spark, lines, store)
    found = by_month(monthly.monthly_reports(spark, store))
    months = monthly.exported_months(lines)
    assert sorted(found) == months and dt.date(2023, 5, 1) in months
    assert found[dt.date(2023, 5, 1)] == found[dt.date(2023, 4, 1)]
    for month in (months[0], dt.date(2023, 6, 1), months[-1]):
        after = dt.datetime.combine(month + dt.timedelta(days=32), dt.time()).replace(day=1)
        assert found[month] == reports_before(spark, lines, scratch, after)

    monthly.backfill_reports(spark, lines.unionByName(lines), store)
    assert by_month(monthly.monthly_reports(spark, store)) == found


def test_one_month_is_rebuilt_alone(spark, scratch):
    at = lambda month: dt.datetime(2023, month, 9)
    old = made_up_lines(spark, [("T", "A", at(m), 100 * m) for m in (1, 2, 3)])
    new = made_up_lines(spark, [("T", "A", at(m), 7 * m) for m in (1, 2, 3)])
    store = SnapshotStore(scratch)
    monthly.backfill_reports(spark, old, store)
    monthly.backfill_reports(spark, new, store, months=[dt.date(2023, 2, 1)])
    streams = monthly.monthly_reports(spark, store).where("report = 'top10_songs_streams'").orderBy("month").collect()
    assert [r["value"] for r in streams] == [100.0, 14.0, 300.0]


@pytest.mark.parametrize("header", [True, False])
def test_months_without_records(spark, scratch, header):
    rows = [("f", dt.datetime(2023, 1, 31), dt.datetime(2023, 2, 1), 0, "track")] if header else []
    lines = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    store = SnapshotStore(scratch)
    monthly.backfill_reports(spark, lines, store)
    assert [r["value"] for r in monthly.monthly_reports(spark, store).collect()] == [None] * (8 if header else 0)
    assert growth.artist_weekly_gains(lines).count() == growth.streams_forecast(lines).count() == 0


def test_weekly_gains_group_by_artist_only(spark, sf0001):
    """Tracks and weeks are far more numerous than artists and weeks, so no task gathers them."""
    plan = growth.artist_weekly_gains(Q.table(spark, sf0001, "export_lines"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[track_name[^]]*period", plan)
