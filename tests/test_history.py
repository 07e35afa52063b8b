"""Dated versions and chart runs against a plain reading of every track's lines."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from trackstats import queries as Q
from trackstats.plans import history, jobs
from trackstats.plans.cleaning import clean_records
from trackstats.schema import CLEAN_COLUMNS, EXPORT_LINES_SCHEMA
from trackstats.sources.snapshots import BUCKET, SnapshotStore

FIGURES = CLEAN_COLUMNS[3:]


def plain_records(lines):
    rows = clean_records(lines, keep=jobs.LATEST_ORDER).collect()
    tracks = {}
    for r in rows:
        tracks.setdefault((r["track_name"], r["artist_name"]), []).append(r)
    return tracks


def plain_history(lines):
    out = set()
    for track, rows in plain_records(lines).items():
        counting = {}
        for r in sorted(rows, key=lambda r: (r["received_at"], r["file_name"], r["line_no"])):
            counting[r["exported_at"]] = tuple(r[c] for c in FIGURES)
        versions = [(t, f) for i, (t, f) in enumerate(sorted(counting.items(), key=lambda p: p[0])) if i == 0 or f != sorted(counting.items(), key=lambda p: p[0])[i - 1][1]]
        ends = [t for t, _ in versions[1:]] + [None]
        out |= {(*track, *f, t, end) for (t, f), end in zip(versions, ends, strict=True)}
    return out


def plain_runs(lines):
    out = set()
    for track, rows in plain_records(lines).items():
        figures = {}
        for r in rows:
            if r["in_spotify_charts"] is not None:
                figures[r["exported_at"]] = max(figures.get(r["exported_at"], -(2**31)), r["in_spotify_charts"])
        times, run = sorted(figures), 0
        for on, group in itertools.groupby(times, key=lambda t: figures[t] > 0):
            group = list(group)
            if on:
                run += 1
                out.add((*track, run, group[0], group[-1], len(group), max(figures[t] for t in group), group[-1] == times[-1]))
    return out


def made_up_lines(spark):
    """One track whose figures change and return, with late, repeated and re-delivered lines, made up for this test."""
    day = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(days=n)
    rows = []
    for n, (streams, chart) in enumerate([(10, 5), (10, 5), (20, 0), (10, 5), (10, 7), (10, 7)]):
        line = f"Song,Band,1,2020,1,1,1,{chart},{streams}" + "," * 15
        rows += [(f"f{n}", day(n), day(9 - n), k, line) for k in (1, 2)]
    rows.append(("f2", day(2), day(30), 1, "Song,Band,1,2020,1,1,1,5,10" + "," * 15))
    rows.append(("f9", day(4), day(1), 1, ",,1,2020,1,1,1,,10" + "," * 15))
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


@pytest.mark.parametrize("order", ["one run", "as received", "latest first"])
def test_history_is_the_same_in_any_batches(spark, scratch, sf0001, order):
    lines = made_up_lines(spark).unionByName(Q.table(spark, sf0001, "export_lines"))
    expected = plain_history(lines)
    store = SnapshotStore(scratch)
    cuts = [] if order == "one run" else [dt.datetime(2023, 1, 7), dt.datetime(2023, 7, 1)]
    edges = list(zip([dt.datetime.min.replace(year=1900), *cuts], [*cuts, dt.datetime(2100, 1, 1)], strict=True))
    for low, high in edges if order != "latest first" else [*edges[::-1], edges[0]]:
        history.merge_track_history(spark, lines.where(F.col("received_at").between(F.lit(low), F.lit(high))), store, buckets=5)
    found = history.track_history(spark, store)
    assert found.columns == [*CLEAN_COLUMNS[1:], "valid_from", "valid_to"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_a_late_file_joins_versions(spark, scratch):
    lines, store = made_up_lines(spark), SnapshotStore(scratch)
    song = lambda: history.track_history(spark, store).where("track_name = 'Song'").count()
    history.merge_track_history(spark, lines.where("received_at < '2023-01-20'"), store)
    assert song() == 4
    history.merge_track_history(spark, lines.where("received_at > '2023-01-20'"), store)
    assert song() == 2


def test_last_versions_carry_the_latest_figures(spark, sf0001):
    versions = Q.track_stats_history(spark, sf0001)
    last = history.figures_at(versions, dt.datetime(2100, 1, 1)).select(*CLEAN_COLUMNS[1:])
    latest = Q.upsert_latest_track_stats(spark, sf0001).select(*CLEAN_COLUMNS[1:])
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in latest.collect()}


def test_only_touched_buckets_are_written(spark, scratch, sf0001):
    store = SnapshotStore(scratch)
    history.merge_track_history(spark, Q.table(spark, sf0001, "export_lines"), store, buckets=8)
    before = store.files(spark, store.version(spark))[history.READINGS]
    history.merge_track_history(spark, made_up_lines(spark).where("file_name = 'f1'"), store)
    after = store.files(spark, store.version(spark))[history.READINGS]
    assert len(before) == 8 and sum(before[b] != after[b] for b in after) == 1


def test_chart_runs(spark, sf0001):
    lines = made_up_lines(spark).unionByName(Q.table(spark, sf0001, "export_lines"))
    rows = [tuple(r) for r in history.chart_runs(lines).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_runs(lines)
    assert [r for r in rows if r[0] == "Song"][0][5] == 6


def test_merges_shuffle_readings_once(spark):
    """New readings are unique already, and merged ones are dealt by track for grouping and windows alike."""
    new = spark.createDataFrame([], f"track_name string, artist_name string, exported_at timestamp, received_at timestamp, file_name string, line_no int, {', '.join(f'{c} int' for c in history.FIGURES)}")
    plan = history._merge_readings(None, new)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan
    merged = history._merge_readings(history._merge_readings(None, new), new)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*exported_at", merged)


def test_a_merge_reads_and_shuffles_every_reading_once(spark, scratch):
    """Dealt by bucket, stored and new readings are grouped, dated and written with no join and no other shuffle or sort."""
    fields = f"{BUCKET} int, track_name string, artist_name string, exported_at timestamp, received_at timestamp, file_name string, line_no int, {', '.join(f'{c} int' for c in history.FIGURES)}"
    spark.createDataFrame([], fields).write.parquet(f"{scratch}/rows")
    rows = spark.read.schema(fields).parquet(f"{scratch}/rows")
    plan = history._merge_readings(rows, rows, within=[BUCKET])._jdf.queryExecution().executedPlan().toString()
    assert [len(re.findall(rf"\b{node}\b", plan)) for node in ("FileScan", "Exchange", "Sort", "SortMergeJoin", "BroadcastHashJoin")] == [2, 1, 1, 0, 0]


def test_merges_without_lines(spark, scratch):
    lines, store = made_up_lines(spark), SnapshotStore(scratch)
    history.merge_track_history(spark, lines.limit(0), store)
    assert history.track_history(spark, store).collect() == []
    for part in (lines, lines.limit(0)):
        history.merge_track_history(spark, part, store)
        assert {tuple(r) for r in history.track_history(spark, store).collect()} == plain_history(lines)
