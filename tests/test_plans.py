"""Physical plans: top-k without a full sort, pruned scans, no Python in report plans."""

from __future__ import annotations

import re

import pytest

from trackstats import queries as Q
from trackstats.plans.cleaning import clean_tracks
from trackstats.sources.exports import read_export_lines, typed_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    "top10_songs_streams", "top10_songs_playlists", "top10_songs_charts", "top10_artists_songs",
    "avg_atribut_top10songs", "correlation_streams_playlists", "correlation_streams_charts",
    "group_count", "column_means", "unpivot_metrics", "cross_join_scalars", "full_outer_join",
    "entity_key_consistency", "duplicate_track_report", "streams_correlation_matrix",
    "audio_feature_correlations", "attribute_profile_by_mode", "releases_per_year",
    "top10_per_release_year", "top10_artists_streams", "top_tracks_per_artist", "track_streams_rank",
    "streams_decile_profile", "platform_presence_summary", "solo_vs_collab_profile",
    "csv_typed_scan", "clean_tracks_query", "quarantine_bad_lines", "export_file_audit",
    "daily_export_volume", "track_streams_growth",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top10_songs_streams", "top10_artists_songs", "top10_artists_streams",
                                  "top10_songs_playlists", "top10_songs_charts"])
def test_top_k_plans_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(Q, name)(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = _explain(Q.top10_songs_streams(spark, sf0001))
    schemas = [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", text)]
    assert schemas == [{"song_id", "track_name", "artist_name", "streams"}]
    text = _explain(Q.correlation_streams_charts(spark, sf0001))
    schemas = sorted(sorted(s) for s in (set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", text)))
    assert schemas == [["in_spotify_charts", "song_id"], ["song_id", "streams"]]
    assert "IsNotNull(streams)" in text


def test_landing_scan_skips_unused_columns(spark, sf0001):
    text = _explain(Q.csv_typed_scan(spark, sf0001))
    schema = set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)))
    assert "exported_at" not in schema and {"line", "line_no"} <= schema


@pytest.mark.parametrize("typing", [typed_records, clean_tracks])
def test_generated_code_of_line_typing_is_compiled(spark, sf0001, typing):
    # The JVM interprets methods of more than 8000 bytes for ever, several times slower.
    lines = read_export_lines(spark, f"{sf0001}/export_lines.parquet", spread=False)
    stages = typing(lines)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000


def test_per_group_top_k_limits_before_exchange(spark, sf0001):
    plan = _plan(Q.top_tracks_per_artist(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2


def test_top_track_profile_joins_once(spark, sf0001):
    plan = _plan(Q.avg_atribut_top10songs(spark, sf0001))
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin"))
    assert joins == 1
    assert "CartesianProduct" not in plan
