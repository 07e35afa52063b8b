"""Generic operators on small made-up tables: ties, NULLs, orphans, keys, reshaping."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackstats.operators import (
    add_dense_key,
    combine_scalars,
    count_by,
    melt,
    ordered_positions,
    split_table,
    top_k,
    top_k_per_group,
    unite_on_key,
)
from trackstats.plans import reports


def test_top_k_ties_and_nulls(spark):
    equal = spark.createDataFrame([(i, 5) for i in range(12)], "song_id long, streams long")
    assert sorted(r["song_id"] for r in top_k(equal, "streams", 10, ["song_id"]).collect()) == list(range(10))
    three = spark.createDataFrame([(1, None), (2, 7), (3, 9)], "song_id long, streams long")
    assert [r["streams"] for r in top_k(three, "streams", 10, ["song_id"]).collect()] == [9, 7, None]


def test_top_k_plan_has_no_full_sort(spark):
    df = spark.range(1000).withColumnRenamed("id", "song_id").withColumn("streams", F.col("song_id") % 7)
    plan = top_k(df, "streams", 10, ["song_id"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_k_per_group(df, "g", "v", 3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = sorted((r["g"], r["rank"], r["v"]) for r in out.collect())
    assert got[:3] == [(0, 1, 999), (0, 2, 996), (0, 3, 993)] and len(got) == 9


def test_dense_key_independent_of_partitioning(spark):
    base = spark.createDataFrame([(f"t{i % 37}", i % 5) for i in range(300)] + [("same", 1)] * 4, "a string, b int")
    one = add_dense_key(base.coalesce(1), ["a", "b"], name="k", partitions=3)
    seven = add_dense_key(base.repartition(7), ["a", "b"], name="k", partitions=5)
    r1 = sorted((r["k"], r["a"], r["b"]) for r in one.collect())
    r7 = sorted((r["k"], r["a"], r["b"]) for r in seven.collect())
    assert r1 == r7
    assert [k for k, _, _ in r1] == list(range(base.count()))
    ordered = sorted((r["a"], r["b"]) for r in base.collect())
    assert [(a, b) for _, a, b in r1] == ordered


def test_weighted_positions(spark):
    freq = spark.createDataFrame([(10, 2), (30, 1), (20, 3)], "v long, w long")
    out = ordered_positions(freq, [F.col("v").desc()], name="pos", weight="w", weight_before="before", partitions=2)
    got = sorted((r["v"], r["pos"], r["before"]) for r in out.collect())
    assert got == [(10, 2, 4), (20, 1, 1), (30, 0, 0)]


def test_split_and_unite_restore_table(spark):
    wide = spark.createDataFrame([(1, "a", 1.0, None), (2, None, 2.0, 5), (3, "c", None, 6)], "k long, s string, d double, i int")
    parts = split_table(wide, "k", {"p1": ["s"], "p2": ["d", "i"]})
    back = unite_on_key(parts, "k").select("k", "s", "d", "i")
    assert sorted(back.collect()) == sorted(wide.collect())


def test_unite_flags_orphans(spark):
    a = spark.createDataFrame([(1,), (2,)], "k long")
    b = spark.createDataFrame([(2,), (3,)], "k long")
    got = sorted(tuple(r) for r in unite_on_key({"a": a, "b": b}, "k", flags=True).collect())
    assert got == [(1, True, False), (2, True, True), (3, False, True)]


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "k long, x double, y double")
    got = sorted(tuple(r) for r in melt(df, ["k"], {"x": "X", "y": "Y"}, "label", "value").collect())
    assert got == [(1, "X", 1.0), (1, "Y", None)]


def test_combine_scalars_on_empty_tables(spark):
    empty = spark.createDataFrame([], "v double")
    row = combine_scalars([(empty, {"n": ("count", None), "m": ("avg", "v")}), (empty, {"x": ("max", "v")})]).collect()
    assert [tuple(r) for r in row] == [(0, None, None)]


def test_count_by_null_group(spark):
    df = spark.createDataFrame([("A",), ("A",), ("A, B",), (None,)], "artist_name string")
    got = sorted(((r["artist_name"] or ""), r["n"]) for r in count_by(df, "artist_name", "n").collect())
    assert got == [("", 1), ("A", 2), ("A, B", 1)]


def _empty_tables(spark):
    songs = spark.createDataFrame([], "song_id long, track_name string, artist_name string, artist_count int, released_date date, streams long")
    chars = spark.createDataFrame([], "song_id long, bpm int, key string, mode string, danceability_percent double, valence_percent double, energy_percent double, acousticness_percent double, instrumentalness_percent double, liveness_percent double, speechiness_percent double")
    pl = spark.createDataFrame([], "song_id long, in_spotify_playlists int, in_apple_playlists int, in_deezer_playlists int")
    ch = spark.createDataFrame([], "song_id long, in_spotify_charts int, in_apple_charts int, in_deezer_charts int, in_shazam_charts int")
    return songs, chars, pl, ch


def test_reports_on_empty_tables(spark, ansi):
    songs, chars, pl, ch = _empty_tables(spark)
    out = reports.dashboard_reports(songs, chars, pl, ch)
    for name in ["top10_songs_streams", "top10_songs_playlists", "top10_songs_charts", "top10_artists_songs"]:
        assert out[name].count() == 0
    prof = out["avg_atribut_top10songs"].collect()
    assert [r["atribut"] for r in prof] == ["Danceability", "Valence", "Energy", "Acousticness", "Liveness", "Speechiness"]
    assert all(r["avg_value"] is None for r in prof)
    for name in ["correlation_streams_playlists", "correlation_streams_charts"]:
        assert [tuple(r) for r in out[name].collect()] == [(None,)]


def test_playlist_orphan_ranks_first(spark):
    songs, chars, pl, ch = _empty_tables(spark)
    songs = spark.createDataFrame([(i, f"t{i}", "a", 1, None, i * 10) for i in range(12)], songs.schema)
    pl = spark.createDataFrame([(i, i, 0, 0) for i in range(12)] + [(99, 10**6, 0, 0)], pl.schema)
    got = reports.top10_songs_playlists(songs, pl).collect()
    assert got[0]["track_name"] is None and got[0]["in_spotify_playlists"] == 10**6
    assert len(got) == 10
    few = spark.createDataFrame([(1, 5, 0, 0), (2, None, 0, 0)], pl.schema)
    got = reports.top10_songs_playlists(songs, few).collect()
    assert len(got) == 10
    assert got[0]["in_spotify_playlists"] == 5 and all(r["in_spotify_playlists"] is None for r in got[1:])


def test_cluster_settings_scale_with_input():
    from trackstats.session import cluster_settings

    small = cluster_settings(10 * 1024**2, 8)
    big = cluster_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_per_metric_top_k_mixes_fast_and_full_join_paths(spark):
    songs, chars, pl, ch = _empty_tables(spark)
    songs = spark.createDataFrame([(i, f"t{i}", "a", 1, None, i) for i in range(15)], songs.schema)
    # Made-up facts: apple playlists has only two values, so songs without a row must fill in.
    pl = spark.createDataFrame(
        [(i, 100 - i, 5 if i < 2 else None, i % 3) for i in range(12)] + [(40, 1000, None, 1)], pl.schema
    )
    ch = spark.createDataFrame([(i, i, i, i, i) for i in range(15)], ch.schema)
    got = reports.top10_per_platform_metric(songs, pl, ch).collect()
    by = {}
    for r in got:
        by.setdefault(r["metric"], []).append(r)
    assert all(len(v) == 10 for v in by.values()) and len(by) == 7
    apple = by["in_apple_playlists"]
    assert sorted((r["value"] is None, r["value"] or 0) for r in apple)[:2] == [(False, 5), (False, 5)]
    assert sum(r["value"] is None for r in apple) == 8
    spotify = by["in_spotify_playlists"]
    assert spotify[0]["value"] == 1000 or max(r["value"] for r in spotify) == 1000
    assert any(r["track_name"] is None for r in spotify)
