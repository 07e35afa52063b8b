"""Jobs over several runs, reruns after stops, and the table stores."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from trackstats import queries as Q
from trackstats.plans import jobs
from trackstats.schema import CLEAN_COLUMNS, ENTITY_NAMES
from trackstats.sources.store import JdbcStore, ParquetStore


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def _cutoffs(lines):
    times = sorted({r["received_at"] for r in lines.select("received_at").distinct().collect()})
    return [times[len(times) // 3], times[2 * len(times) // 3], times[-1]]


def test_incremental_runs_equal_one_load(spark, sf001):
    lines = Q.table(spark, sf001, "export_lines")
    root = tempfile.mkdtemp(prefix="trackstats-inc-")
    cuts = _cutoffs(lines)
    runs = [jobs.load_new_export_files(spark, lines, root, upto=c, since=p) for c, p in zip(cuts, [None, *cuts[:-1]])]
    assert [r for r in runs if r is not None] == sorted(r for r in runs if r is not None)
    assert jobs.load_new_export_files(spark, lines, root) is None
    loaded = jobs.loaded_records(spark, root)
    ids = [r["song_id"] for r in loaded.select("song_id").collect()]
    assert len(ids) == len(set(ids)) == lines.where("line_no > 0").count()
    one = Q.load_new_export_files(spark, sf001)
    cols = [c for c in loaded.columns if c != "song_id"]
    assert _rows(loaded, cols) == _rows(one, cols)
    ledger = jobs.loaded_ledger(spark, root)
    assert ledger.count() == ledger.select("file_name", "received_at").distinct().count()


def test_stopped_run_is_invisible_and_rerun_loads_once(spark, sf001):
    lines = Q.table(spark, sf001, "export_lines")
    root = tempfile.mkdtemp(prefix="trackstats-stop-")
    first = _cutoffs(lines)[0]
    jobs.load_new_export_files(spark, lines, root, upto=first)
    before = jobs.loaded_records(spark, root).count()
    # A stopped run: records written for run 1, ledger never written.
    lines.where(F.col("line_no") > 0).limit(5).select(F.lit(None).cast("long").alias("song_id")).write.mode(
        "overwrite").parquet(f"{root}/{jobs.RECORDS}/run=1")
    assert jobs.loaded_records(spark, root).count() == before
    assert jobs.load_new_export_files(spark, lines, root) == 1
    assert jobs.loaded_records(spark, root).count() == lines.where("line_no > 0").count()


def test_upsert_in_runs_equals_one_run(spark, sf001):
    lines = Q.table(spark, sf001, "export_lines")
    root = tempfile.mkdtemp(prefix="trackstats-latest-")
    # Offer newer deliveries first, then older (late) ones: older exports must not win.
    cut = _cutoffs(lines)[1]
    jobs.upsert_latest_track_stats(spark, lines.where(F.col("received_at") > F.lit(cut)), root)
    jobs.upsert_latest_track_stats(spark, lines.where(F.col("received_at") <= F.lit(cut)), root)
    jobs.upsert_latest_track_stats(spark, lines.where(F.col("received_at") <= F.lit(cut)), root)
    merged = jobs.current_track_stats(spark, root)
    assert _rows(merged) == _rows(Q.upsert_latest_track_stats(spark, sf001))


def test_etl_tables_restore_clean_records(spark, sf001):
    out = Q.etl_job(spark, sf001)
    assert out.columns == CLEAN_COLUMNS
    clean = Q.clean_tracks_query(spark, sf001)
    cols = CLEAN_COLUMNS[1:]
    assert _rows(out, cols) == _rows(clean, cols)
    assert out.select("song_id").distinct().count() == out.count()


def test_parquet_store_overwrite(spark, sf001):
    store = ParquetStore(tempfile.mkdtemp(prefix="trackstats-store-"))
    songs = Q.table(spark, sf001, "songs")
    store.write(songs, "songs")
    store.write(songs.limit(2), "songs")
    assert store.read(spark, "songs").count() == 2
    assert store.exists(spark, "songs") and not store.exists(spark, "charts")


@pytest.fixture(scope="module")
def derby(spark):
    folder = tempfile.mkdtemp(prefix="trackstats-derby-")
    return JdbcStore(
        f"jdbc:derby:{folder}/db;create=true",
        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        partition_column="song_id",
        num_partitions=4,
        read_options={"pushDownPredicate": "false"},
        write_partitions=2,
    )


def test_jdbc_store_round_trip_and_overwrite(spark, sf001, derby):
    songs = Q.table(spark, sf001, "songs")
    derby.write(songs, "SONGS")
    back = derby.read(spark, "SONGS")
    back = back.toDF(*[c.lower() for c in back.columns])
    assert back.rdd.getNumPartitions() == 4
    assert _rows(back) == _rows(songs)
    derby.write(songs.where(F.col("streams").isNull()), "SONGS")
    again = derby.read(spark, "SONGS")
    assert again.count() == songs.where(F.col("streams").isNull()).count()


def test_full_refresh_twice_same_reports(spark, sf001):
    store = ParquetStore(tempfile.mkdtemp(prefix="trackstats-refresh-"))
    lines = Q.table(spark, sf001, "export_lines")
    first = _rows(jobs.full_refresh(spark, lines, store))
    second = _rows(jobs.full_refresh(spark, lines, store))
    assert first == second
    assert all(store.exists(spark, n) for n in ENTITY_NAMES)


def test_failed_etl_publishes_no_report(spark, sf001):
    store = ParquetStore(tempfile.mkdtemp(prefix="trackstats-fail-"))

    def stop(name):
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        jobs.full_refresh(spark, Q.table(spark, sf001, "export_lines"), store, on_table_written=stop)
    assert not store.exists(spark, "top10_songs_streams")


def test_csv_files_round_trip(spark, sf001, scratch):
    """Export lines written as CSV files read back as the same typed records."""
    from trackstats.sources.exports import read_csv_records, typed_records

    lines = Q.table(spark, sf001, "export_lines")
    folder = f"{scratch}/csv"
    rows = lines.orderBy("file_name", "received_at", "line_no").select("file_name", "received_at", "line_no", "line").collect()
    import os

    os.makedirs(folder)
    files = {}
    for r in rows:
        content = files.setdefault((r["file_name"], r["received_at"]), [])
        # A delivery of two identical copies has two header lines; a file has one.
        if r["line_no"] > 0 or not content:
            content.append(r["line"])
    for i, content in enumerate(files.values()):
        with open(f"{folder}/export-{i}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(line for line in content if line != "") + "\n")
    got = read_csv_records(spark, folder)
    expected = typed_records(lines.where(F.col("line") != ""))
    assert _rows(got) == _rows(expected.select(*got.columns))
    store = ParquetStore(f"{scratch}/store")
    tables = jobs.run_etl_csv(spark, folder, store)
    assert tables["songs"].count() == got.count()


def test_bucketed_entity_tables_join_without_shuffle(spark, sf001, scratch):
    from trackstats.plans import reports
    from trackstats.sources.store import CatalogStore

    spark.sql("CREATE DATABASE IF NOT EXISTS trackstats_test")
    store = CatalogStore(f"{scratch}/catalog", database="trackstats_test", buckets=8)
    lines = Q.table(spark, sf001, "export_lines")
    tables = jobs.run_etl(spark, lines, store)
    joined = reports.attribute_profile_by(tables["songs"], tables["characteristics"], "mode")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    before_join = plan.split("SortMergeJoin")[1] if "SortMergeJoin" in plan else ""
    assert "Exchange hashpartitioning(song_id" not in before_join
    parquet = ParquetStore(f"{scratch}/plain")
    for n, t in tables.items():
        parquet.write(t, n)
    same = reports.attribute_profile_by(parquet.read(spark, "songs"), parquet.read(spark, "characteristics"), "mode")
    assert _rows(joined) == _rows(same)
    reports_long = jobs.publish_reports(spark, store)
    assert reports_long.count() > 0


def test_quarantine_job_splits_every_line(spark, sf001, scratch):
    lines = Q.table(spark, sf001, "export_lines")
    out = jobs.run_quarantine(spark, lines, ParquetStore(f"{scratch}/q"))
    bad, good = out[jobs.QUARANTINE], out[jobs.VALID_RECORDS]
    assert bad.count() + good.count() == lines.where("line_no > 0").count()
    assert bad.columns == ["file_name", "received_at", "line_no", "line", "reason", "bad_field"]
    assert good.select("song_id").distinct().count() == good.count()
    from trackstats.plans import landing

    assert _rows(bad) == _rows(landing.quarantine_bad_lines(lines))


def test_jdbc_truncating_overwrite_keeps_table(spark, sf001, scratch):
    store = JdbcStore(
        f"jdbc:derby:{scratch}/db;create=true",
        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        read_options={"pushDownPredicate": "false"},
        truncate=True,
    )
    charts = Q.table(spark, sf001, "charts")
    store.write(charts, "CHARTS")
    store.write(charts.limit(3), "CHARTS")
    assert store.read(spark, "CHARTS").count() == 3
