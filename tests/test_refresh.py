"""Refreshes by stream, from CSV files and as one set give the reports that a plain refresh gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackstats import queries as Q
from trackstats.plans import jobs, reports
from trackstats.plans.reports import dashboard_reports, record_reports
from trackstats.schema import ENTITY_NAMES, PROFILE_PERCENT_COLUMNS, REPORT_NAMES
from trackstats.sources.snapshots import SnapshotStore
from trackstats.sources.store import JdbcStore, ParquetStore, open_store
from trackstats.streaming import jobs as streams


def values(reports):
    """The figures of every report; which of several tied rows makes a top ten is open."""
    rows = [(r["report"], r["atribut"] or "", None if r["value"] is None else round(r["value"], 6)) for r in reports.collect()]
    return sorted(rows, key=lambda r: (*r[:2], r[2] is None, r[2] or 0))


def test_reports_over_records_equal_those_over_entity_tables(spark, sf0001):
    current = Q.upsert_latest_track_stats(spark, sf0001).withColumn("song_id", F.monotonically_increasing_id()).checkpoint()
    wide, split = record_reports(current), dashboard_reports(*[current] * 4)
    for name in REPORT_NAMES:
        assert wide[name].columns == split[name].columns
        assert values(jobs.long_report(name, wide[name])) == values(jobs.long_report(name, split[name]))


def odd_entity_tables(spark):
    """Entity tables with repeated ids, ids found in one table only, and missing names and figures, made up for this test."""
    ids = spark.range(40).select((F.col("id") % 30).alias("song_id"), F.col("id").cast("int").alias("n"))
    some = lambda value, every: F.when(F.col("n") % every != 0, value)
    songs = ids.select("song_id", some(F.format_string("t%d", "n"), 7).alias("track_name"), some(F.format_string("a%d", F.col("n") % 4), 5).alias("artist_name"), some(F.col("n") * F.col("n"), 3).cast("bigint").alias("streams"))
    facts = ids.withColumn("song_id", F.col("song_id") + 5)
    profile = facts.select("song_id", *[some(F.col("n") * 1.5, 4).alias(c) for c in PROFILE_PERCENT_COLUMNS])
    return songs, profile, facts.select("song_id", some(F.col("n"), 6).alias("in_spotify_playlists")), facts.select("song_id", some(50 - F.col("n"), 9).alias("in_spotify_charts"))


@pytest.mark.parametrize("rows", ["all", "few streams", "none"])
def test_published_reports_equal_single_ones(spark, rows):
    songs, profile, playlists, charts = odd_entity_tables(spark)
    if rows == "few streams":
        songs = songs.withColumn("streams", F.when(F.col("song_id") < 3, F.col("streams")))
    if rows == "none":
        songs = songs.limit(0)
    single = {
        "top10_songs_streams": reports.top10_songs_streams(songs),
        "top10_songs_playlists": reports.top10_songs_playlists(songs, playlists),
        "top10_songs_charts": reports.top10_songs_charts(songs, charts),
        "top10_artists_songs": reports.top10_artists_songs(songs),
        "avg_atribut_top10songs": reports.avg_atribut_top10songs(songs, profile),
        "correlation_streams_playlists": reports.correlation_streams_playlists(songs, playlists),
        "correlation_streams_charts": reports.correlation_streams_charts(songs, charts),
    }
    published = dashboard_reports(songs, profile, playlists, charts)
    assert list(published) == REPORT_NAMES
    for name, df in single.items():
        assert published[name].dtypes == df.dtypes
        assert values(jobs.long_report(name, published[name])) == values(jobs.long_report(name, df))


def test_most_streamed_songs_are_found_once(spark, sf0001):
    """Both reports on them start from the same ten rows; only the audio profile of these is read from a table."""
    tables = {name: Q.table(spark, sf0001, name) for name in ENTITY_NAMES}
    published = dashboard_reports(**tables)
    scans = [published[name]._jdf.queryExecution().executedPlan().toString().count("FileScan") for name in ("top10_songs_streams", "avg_atribut_top10songs")]
    assert scans == [0, 1]


def test_correlations_shuffle_songs_once(spark, scratch):
    store = ParquetStore(scratch)
    for name, df in zip(ENTITY_NAMES, odd_entity_tables(spark), strict=True):
        store.write(df, name)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.both_correlations(*[store.read(spark, name) for name in ("songs", "playlists", "charts")])
        assert len(found.collect()) == 2
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stream_in_any_order_with_stops(spark, scratch, sf0001):
    lines = Q.table(spark, sf0001, "export_lines")
    expected = values(Q.stream_dashboard_refresh(spark, sf0001))
    store = SnapshotStore(f"{scratch}/store")
    parts = lines.withColumn("part", F.pmod(F.xxhash64("line"), F.lit(4)))
    # Every line belongs to one of four files; the first lands again at the end.
    for i, part in enumerate((3, 1, 0, 2, 3)):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        if i in (1, 4):
            streams.stream_dashboard_refresh(spark, f"{scratch}/landing/*", store, f"{scratch}/checkpoint", max_files_per_trigger=1, buckets=3)
    assert values(jobs.read_reports(spark, store)) == expected
    current = store.read(spark, jobs.CURRENT_TRACKS)
    assert current.count() == current.select("track_name", "artist_name").distinct().count()


@pytest.mark.parametrize("files", [1, 5])
def test_csv_files_give_the_reports_of_their_lines(spark, scratch, sf0001, files):
    lines = Q.table(spark, sf0001, "export_lines").where("line_no > 0")
    for i in range(files):
        part = [r["line"] for r in lines.where(F.pmod(F.xxhash64("line"), F.lit(files)) == i).collect()]
        with open(f"{scratch}/{i}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([part[0], *part]) + "\n")
    store = ParquetStore(f"{scratch}/store")
    for _ in range(2):
        found = jobs.refresh_from_csv(spark, [f"{scratch}/{i}.csv" for i in range(files)], store)
    assert values(found) == values(Q.full_refresh(spark, sf0001))
    assert store.read(spark, "songs").count() == lines.count()


def test_readers_find_one_whole_set(spark, scratch, sf0001):
    store = SnapshotStore(scratch)
    lines = Q.table(spark, sf0001, "export_lines")
    jobs.refresh_as_one_set(spark, lines.limit(50), store)
    old = values(jobs.read_reports(spark, store))

    def stop(name):
        if name in ("charts", "top10_songs_charts"):
            raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        jobs.refresh_as_one_set(spark, lines, store, on_table_written=stop)
    assert values(jobs.read_reports(spark, store)) == old
    assert {store.read(spark, n).count() for n in ENTITY_NAMES} == {lines.limit(50).where("line_no > 0").count()}
    late = store.begin(spark)
    new = values(jobs.refresh_as_one_set(spark, lines, store))
    assert new == values(Q.full_refresh(spark, sf0001)) != old
    with pytest.raises(RuntimeError, match="has changed"):
        late.commit(spark)


def test_store_addresses():
    database = open_store("jdbc:postgresql://db/charts", {"user": "reader"})
    assert isinstance(database, JdbcStore) and database.properties == {"user": "reader"}
    assert isinstance(open_store("/data/charts"), ParquetStore)
    with pytest.raises(ValueError):
        open_store("/data/charts", {"user": "reader"})
