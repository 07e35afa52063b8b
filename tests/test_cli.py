"""The command line runs named queries and jobs against folders of tables."""

from __future__ import annotations

from trackstats.__main__ import main, query_names


def test_query_names_cover_reports():
    names = query_names()
    assert {"top10_songs_streams", "full_refresh", "stream_ingest_exports"} <= set(names)


def test_query_command_writes_parquet(spark, sf0001, scratch):
    assert main(["query", "top10_artists_songs", "--tables", sf0001, "--out", f"{scratch}/out"]) == 0
    got = spark.read.parquet(f"{scratch}/out")
    assert got.columns == ["artist_name", "songs_total"] and got.count() == 10


def test_load_command_twice_loads_once(spark, sf0001, scratch, capsys):
    lines = f"{sf0001}/export_lines.parquet"
    assert main(["load", "--lines", lines, "--root", f"{scratch}/loaded"]) == 0
    assert main(["load", "--lines", lines, "--root", f"{scratch}/loaded"]) == 0
    out = capsys.readouterr().out
    assert "loaded run 0" in out and "nothing new" in out
