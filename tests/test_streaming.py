"""Streams over a landing folder that grows between runs: restarts lose and repeat nothing."""

from __future__ import annotations

import collections
import os
import pathlib
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from trackstats.streaming import jobs as streams


@pytest.fixture(scope="module")
def deliveries(data_root):
    """The sf0.01 landing lines as one Parquet table per delivery, in arrival order."""
    table = pq.read_table(f"{data_root}/sf0.01/export_lines.parquet")
    rows = table.to_pylist()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["received_at"], r["file_name"])].append(r)
    return [pa.Table.from_pylist(groups[k], schema=table.schema) for k in sorted(groups)], rows


def _land(folder, tables):
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, t in enumerate(tables):
        pq.write_table(t, f"{folder}/delivery-{start + i:05d}.parquet")


def _two_phase(run, deliveries):
    tables, rows = deliveries
    base = tempfile.mkdtemp(prefix="trackstats-stream-")
    src, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    half = len(tables) // 2
    _land(src, tables[:half])
    run(src, out, ckpt)
    _land(src, tables[half:])
    run(src, out, ckpt)
    return out, [r for r in rows if r["line_no"] > 0]


def test_ingest_resumes_without_loss_or_repeat(spark, deliveries):
    out, data = _two_phase(lambda s, o, c: streams.stream_ingest_exports(spark, s, o, c, max_files_per_trigger=2), deliveries)
    got = streams.ingested_records(spark, out).collect()
    assert len(got) == len(data)
    ids = [r["song_id"] for r in got]
    assert len(set(ids)) == len(ids) and min(ids) == 0 and max(ids) == len(ids) - 1
    key = collections.Counter((r["file_name"], r["received_at"], r["line_no"], r["track_name"], r["streams"]) for r in got)
    expected = collections.Counter(
        (r["file_name"], r["received_at"], r["line_no"], brute.clean_row(r["line"])["track_name"],
         brute.clean_row(r["line"])["streams"]) for r in data
    )
    assert key == expected


def test_replayed_ingest_batch_rewrites_the_same_rows(spark, deliveries):
    tables, _ = deliveries
    base = tempfile.mkdtemp(prefix="trackstats-replay-")
    _land(f"{base}/landing", tables[:2])
    lines = spark.read.parquet(f"{base}/landing").where("line_no > 0")
    writer = streams._ingest_writer(spark, f"{base}/out")
    writer(lines, 0)
    first = sorted(tuple(r) for r in streams.ingested_records(spark, f"{base}/out").collect())
    writer(lines, 0)
    again = sorted(tuple(r) for r in streams.ingested_records(spark, f"{base}/out").collect())
    assert first == again and len(first) == lines.count()


def test_artist_counts_after_restart(spark, deliveries):
    out, data = _two_phase(lambda s, o, c: streams.stream_artist_counts(spark, s, o, c, max_files_per_trigger=2), deliveries)
    got = {r["artist_name"]: r["records"] for r in streams.artist_counts(spark, out).collect()}
    expected = collections.Counter(brute.typed_row(r["line"])[1] for r in data)
    assert got == dict(expected)
    assert sum(got.values()) == len(data)


def test_top_tracks_after_restart(spark, deliveries):
    out, data = _two_phase(lambda s, o, c: streams.stream_top_tracks(spark, s, o, c, max_files_per_trigger=2), deliveries)
    got = streams.top_tracks(spark, out).collect()
    best = collections.defaultdict(lambda: None)
    for r in data:
        c = brute.clean_row(r["line"])
        if c["streams"] is not None:
            k = (c["track_name"], c["artist_name"])
            best[k] = c["streams"] if best[k] is None else max(best[k], c["streams"])
    assert sorted((r["max_streams"] for r in got), reverse=True) == sorted(best.values(), reverse=True)[:10]
    for r in got:
        assert best[(r["track_name"], r["artist_name"])] == r["max_streams"]


def test_hourly_counts_after_restart(spark, deliveries):
    out, data = _two_phase(
        lambda s, o, c: streams.stream_hourly_export_counts(spark, s, o, c, max_files_per_trigger=2), deliveries
    )
    got = {r["window_start"]: (r["window_end"], r["data_lines"], r["deliveries"]) for r in streams.hourly_export_counts(spark, out).collect()}
    lines = collections.Counter()
    dels = collections.defaultdict(set)
    for r in data:
        hour = r["exported_at"].replace(minute=0, second=0, microsecond=0)
        lines[hour] += 1
        dels[hour].add((r["file_name"], r["received_at"]))
    assert set(got) == set(lines)
    for hour, n in lines.items():
        end, data_lines, deliveries_n = got[hour]
        assert (end - hour).total_seconds() == 3600 and data_lines == n and deliveries_n == len(dels[hour])


def test_compacted_changelog_reads_the_same(spark, deliveries):
    tables, _ = deliveries
    base = tempfile.mkdtemp(prefix="trackstats-compact-")
    src, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    _land(src, tables[:3])
    streams.stream_artist_counts(spark, src, out, ckpt, max_files_per_trigger=1)
    assert streams.compact_changelog(spark, out, streams.ARTIST_COUNTS_SCHEMA, ["artist_name"], {"records": "max"}) is not None
    _land(src, tables[3:])
    streams.stream_artist_counts(spark, src, out, ckpt, max_files_per_trigger=1)
    compacted = sorted((r["artist_name"] or "", r["records"]) for r in streams.artist_counts(spark, out).collect())
    fresh_out = f"{base}/fresh"
    streams.stream_artist_counts(spark, src, fresh_out, f"{base}/ckpt2")
    fresh = sorted((r["artist_name"] or "", r["records"]) for r in streams.artist_counts(spark, fresh_out).collect())
    assert compacted == fresh


def test_hourly_counts_keep_files_landing_weeks_late(spark):
    import datetime as dt

    base = tempfile.mkdtemp(prefix="trackstats-late-")
    src, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    schema = pa.schema([("file_name", pa.string()), ("exported_at", pa.timestamp("us")), ("received_at", pa.timestamp("us")),
                        ("line_no", pa.int32()), ("line", pa.string())])

    def delivery(name, exported, received, n):
        # Made-up export lines: a header and n data lines.
        rows = [(name, exported, received, i, "h" if i == 0 else f"t{i},a,1") for i in range(n + 1)]
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    recent = dt.datetime(2023, 6, 30, 12, 5)
    late = dt.datetime(2023, 5, 21, 9, 30)  # exported 40 days before, landing after
    _land(src, [delivery("recent.csv", recent, recent + dt.timedelta(hours=1), 3)])
    streams.stream_hourly_export_counts(spark, src, out, ckpt, max_files_per_trigger=1)
    _land(src, [delivery("late.csv", late, recent + dt.timedelta(days=2), 2)])
    streams.stream_hourly_export_counts(spark, src, out, ckpt, max_files_per_trigger=1)
    got = {r["window_start"]: (r["data_lines"], r["deliveries"]) for r in streams.hourly_export_counts(spark, out).collect()}
    assert got == {dt.datetime(2023, 6, 30, 12): (3, 1), dt.datetime(2023, 5, 21, 9): (2, 1)}


def test_hourly_counts_do_not_depend_on_the_order_of_files(spark, deliveries):
    tables, _ = deliveries
    newest_first = sorted(tables, key=lambda t: t["exported_at"][0].as_py(), reverse=True)
    base = tempfile.mkdtemp(prefix="trackstats-order-")
    src, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    for table in newest_first:  # one file per batch, the stream stopped after each
        _land(src, [table])
        streams.stream_hourly_export_counts(spark, src, out, ckpt, max_files_per_trigger=1, compact_every=2)
    expected = sum(sum(n > 0 for n in t["line_no"].to_pylist()) for t in tables)
    total = lambda: sum(r["data_lines"] for r in streams.hourly_export_counts(spark, out).collect())
    assert total() == expected
    fold = (streams.HOURLY_SCHEMA, ["window_start", "file_name", "received_at"], {"lines": "sum"})
    streams.compact_changelog(spark, out, *fold)
    # The last batch is written and folded again, as after a stop before its commit.
    last = max(int(p.name.split("=")[1]) for p in pathlib.Path(out).glob("batch_id=*"))
    batch = spark.read.parquet(f"{out}/batch_id={last}").toPandas()
    spark.createDataFrame(batch, "window_start timestamp_ntz, file_name string, received_at timestamp_ntz, lines long").write.mode("overwrite").parquet(f"{out}/batch_id={last}")
    streams.compact_changelog(spark, out, *fold)
    assert total() == expected


def test_streams_compacting_every_batch_give_the_same_results(spark, deliveries):
    out, data = _two_phase(
        lambda s, o, c: streams.stream_top_tracks(spark, s, o, c, max_files_per_trigger=1, compact_every=1), deliveries
    )
    got = sorted(r["max_streams"] for r in streams.top_tracks(spark, out).collect())
    out2, _ = _two_phase(
        lambda s, o, c: streams.stream_top_tracks(spark, s, o, c, max_files_per_trigger=1, compact_every=None), deliveries
    )
    assert got == sorted(r["max_streams"] for r in streams.top_tracks(spark, out2).collect())
    hourly, _ = _two_phase(
        lambda s, o, c: streams.stream_hourly_export_counts(spark, s, o, c, max_files_per_trigger=2, compact_every=1), deliveries
    )
    assert sum(r["data_lines"] for r in streams.hourly_export_counts(spark, hourly).collect()) == len(data)
