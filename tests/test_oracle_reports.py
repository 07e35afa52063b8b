"""Every query with reference SQL returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trackstats import queries as Q
from trackstats.oracles import ORACLE_SQL

QUERY_FUNCTIONS = {
    "top10_songs_streams": Q.top10_songs_streams,
    "top10_songs_playlists": Q.top10_songs_playlists,
    "top10_songs_charts": Q.top10_songs_charts,
    "top10_artists_songs": Q.top10_artists_songs,
    "avg_atribut_top10songs": Q.avg_atribut_top10songs,
    "correlation_streams_playlists": Q.correlation_streams_playlists,
    "correlation_streams_charts": Q.correlation_streams_charts,
    "group_count": Q.group_count,
    "column_means": Q.column_means,
    "unpivot_metrics": Q.unpivot_metrics,
    "cross_join_scalars": Q.cross_join_scalars,
    "full_outer_join": Q.full_outer_join,
    "entity_key_consistency": Q.entity_key_consistency,
    "duplicate_track_report": Q.duplicate_track_report,
    "top10_per_platform_metric": Q.top10_per_platform_metric,
    "streams_correlation_matrix": Q.streams_correlation_matrix,
    "audio_feature_correlations": Q.audio_feature_correlations,
    "attribute_profile_by_mode": Q.attribute_profile_by_mode,
    "attribute_profile_by_key": Q.attribute_profile_by_key,
    "releases_per_year": Q.releases_per_year,
    "top10_per_release_year": Q.top10_per_release_year,
    "top10_artists_streams": Q.top10_artists_streams,
    "top_tracks_per_artist": Q.top_tracks_per_artist,
    "track_streams_rank": Q.track_streams_rank,
    "streams_decile_profile": Q.streams_decile_profile,
    "platform_presence_summary": Q.platform_presence_summary,
    "solo_vs_collab_profile": Q.solo_vs_collab_profile,
    "store_table_scan": Q.store_table_scan,
    "store_overwrite": Q.store_overwrite,
    "rejoin_entity_tables": Q.rejoin_entity_tables,
    "daily_export_volume": Q.daily_export_volume,
    "surrogate_key_dense": Q.surrogate_key_dense,
    "key_mode_matrix": Q.key_mode_matrix,
    "tempo_profile": Q.tempo_profile,
    "artist_release_span": Q.artist_release_span,
}


def test_every_sql_has_a_query():
    assert set(ORACLE_SQL) == set(QUERY_FUNCTIONS)


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
@pytest.mark.parametrize("folder,ansi_mode", [("sf0.01", "true"), ("odd", "true"), ("sf0.01", "false")])
def test_matches_reference_sql(spark, data_root, name, folder, ansi_mode):
    tables_dir = f"{data_root}/{folder}"
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi_mode)
    try:
        assert_same(QUERY_FUNCTIONS[name](spark, tables_dir), tables_dir, ORACLE_SQL[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
