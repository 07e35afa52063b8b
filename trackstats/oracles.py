"""Reference SQL by query name, for comparing queries with DuckDB over the same tables."""

from trackstats.plans import reference_sql as R

ORACLE_SQL: dict[str, str] = {
    "top10_songs_streams": R.TOP10_SONGS_STREAMS_SQL,
    "top10_songs_playlists": R.TOP10_SONGS_PLAYLISTS_SQL,
    "top10_songs_charts": R.TOP10_SONGS_CHARTS_SQL,
    "top10_artists_songs": R.TOP10_ARTISTS_SONGS_SQL,
    "avg_atribut_top10songs": R.AVG_ATRIBUT_TOP10SONGS_SQL,
    "correlation_streams_playlists": R.CORRELATION_STREAMS_PLAYLISTS_SQL,
    "correlation_streams_charts": R.CORRELATION_STREAMS_CHARTS_SQL,
    "group_count": R.GROUP_COUNT_SQL,
    "column_means": R.COLUMN_MEANS_SQL,
    "unpivot_metrics": R.UNPIVOT_METRICS_SQL,
    "cross_join_scalars": R.CROSS_JOIN_SCALARS_SQL,
    "full_outer_join": R.FULL_OUTER_JOIN_SQL,
    "entity_key_consistency": R.ENTITY_KEY_CONSISTENCY_SQL,
    "duplicate_track_report": R.DUPLICATE_TRACK_REPORT_SQL,
    "top10_per_platform_metric": R.TOP10_PER_PLATFORM_METRIC_SQL,
    "streams_correlation_matrix": R.STREAMS_CORRELATION_MATRIX_SQL,
    "audio_feature_correlations": R.AUDIO_FEATURE_CORRELATIONS_SQL,
    "attribute_profile_by_mode": R.ATTRIBUTE_PROFILE_BY_MODE_SQL,
    "attribute_profile_by_key": R.ATTRIBUTE_PROFILE_BY_KEY_SQL,
    "releases_per_year": R.RELEASES_PER_YEAR_SQL,
    "top10_per_release_year": R.TOP10_PER_RELEASE_YEAR_SQL,
    "top10_artists_streams": R.TOP10_ARTISTS_STREAMS_SQL,
    "top_tracks_per_artist": R.TOP_TRACKS_PER_ARTIST_SQL,
    "track_streams_rank": R.TRACK_STREAMS_RANK_SQL,
    "streams_decile_profile": R.STREAMS_DECILE_PROFILE_SQL,
    "platform_presence_summary": R.PLATFORM_PRESENCE_SUMMARY_SQL,
    "solo_vs_collab_profile": R.SOLO_VS_COLLAB_PROFILE_SQL,
    "store_table_scan": R.STORE_TABLE_SCAN_SQL,
    "store_overwrite": R.STORE_OVERWRITE_SQL,
    "rejoin_entity_tables": R.REJOIN_ENTITY_TABLES_SQL,
    "daily_export_volume": R.DAILY_EXPORT_VOLUME_SQL,
    "surrogate_key_dense": R.SURROGATE_KEY_DENSE_SQL,
    "key_mode_matrix": R.KEY_MODE_MATRIX_SQL,
    "tempo_profile": R.TEMPO_PROFILE_SQL,
    "artist_release_span": R.ARTIST_RELEASE_SPAN_SQL,
}
