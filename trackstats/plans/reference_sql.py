"""Reference SQL for DuckDB stating what the reports and landing summaries return.

Each constant is one query over tables registered as views under their own names
(songs, characteristics, playlists, charts, export_lines). Top-k ties are broken the
same way as the Spark reports (song_id, or the credit, ascending), so results compare
row for row. Correlations use the centred sums and give NULL where Pearson's r is
undefined, as the Spark expression does.
"""

from __future__ import annotations

from trackstats.schema import AUDIO_PERCENT_COLUMNS, CHART_METRICS, PLAYLIST_METRICS, PROFILE_PERCENT_COLUMNS


def _pearson(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
        f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


TOP10_SONGS_STREAMS_SQL = """
SELECT track_name, artist_name, streams
FROM songs ORDER BY streams DESC NULLS LAST, song_id LIMIT 10
"""

TOP10_SONGS_PLAYLISTS_SQL = """
SELECT s.track_name, s.artist_name, p.in_spotify_playlists
FROM songs s FULL OUTER JOIN playlists p ON s.song_id = p.song_id
ORDER BY p.in_spotify_playlists DESC NULLS LAST, coalesce(s.song_id, p.song_id) LIMIT 10
"""

TOP10_SONGS_CHARTS_SQL = """
SELECT s.track_name, s.artist_name, c.in_spotify_charts
FROM songs s FULL OUTER JOIN charts c ON s.song_id = c.song_id
ORDER BY c.in_spotify_charts DESC NULLS LAST, coalesce(s.song_id, c.song_id) LIMIT 10
"""

TOP10_ARTISTS_SONGS_SQL = """
SELECT artist_name, count(*) AS songs_total
FROM songs GROUP BY artist_name
ORDER BY songs_total DESC, artist_name NULLS LAST LIMIT 10
"""

AVG_ATRIBUT_TOP10SONGS_SQL = """
WITH best AS (
  SELECT s.streams, c.*
  FROM songs s FULL OUTER JOIN characteristics c ON s.song_id = c.song_id
  ORDER BY s.streams DESC NULLS LAST, coalesce(s.song_id, c.song_id) LIMIT 10
)
SELECT 'Danceability' AS atribut, avg(danceability_percent) AS avg_value FROM best
UNION ALL SELECT 'Valence', avg(valence_percent) FROM best
UNION ALL SELECT 'Energy', avg(energy_percent) FROM best
UNION ALL SELECT 'Acousticness', avg(acousticness_percent) FROM best
UNION ALL SELECT 'Liveness', avg(liveness_percent) FROM best
UNION ALL SELECT 'Speechiness', avg(speechiness_percent) FROM best
"""

CORRELATION_STREAMS_PLAYLISTS_SQL = f"""
SELECT {_pearson('s.streams', 'p.in_spotify_playlists')} AS correlation_value
FROM songs s FULL OUTER JOIN playlists p ON s.song_id = p.song_id
"""

CORRELATION_STREAMS_CHARTS_SQL = f"""
SELECT {_pearson('s.streams', 'c.in_spotify_charts')} AS correlation_value
FROM songs s FULL OUTER JOIN charts c ON s.song_id = c.song_id
"""

GROUP_COUNT_SQL = "SELECT artist_name, count(*) AS songs_total FROM songs GROUP BY artist_name"

COLUMN_MEANS_SQL = "SELECT " + ", ".join(
    f"avg({c}) AS avg_{c}" for c in ["bpm", *AUDIO_PERCENT_COLUMNS]
) + " FROM characteristics"

UNPIVOT_METRICS_SQL = "\nUNION ALL ".join(
    f"SELECT song_id, '{c.removesuffix('_percent')}' AS atribut, {c} AS value FROM characteristics"
    for c in AUDIO_PERCENT_COLUMNS
)

CROSS_JOIN_SCALARS_SQL = """
SELECT (SELECT count(*) FROM songs) AS songs_rows,
       (SELECT avg(streams) FROM songs) AS avg_streams,
       (SELECT avg(in_spotify_playlists) FROM playlists) AS avg_in_spotify_playlists,
       (SELECT avg(in_spotify_charts) FROM charts) AS avg_in_spotify_charts
"""

FULL_OUTER_JOIN_SQL = """
SELECT coalesce(s.song_id, p.song_id) AS song_id, s.track_name, s.artist_name, s.streams,
       p.in_spotify_playlists, p.in_apple_playlists, p.in_deezer_playlists
FROM songs s FULL OUTER JOIN playlists p ON s.song_id = p.song_id
"""

ENTITY_KEY_CONSISTENCY_SQL = """
WITH ids AS (
  SELECT song_id FROM songs UNION SELECT song_id FROM characteristics
  UNION SELECT song_id FROM playlists UNION SELECT song_id FROM charts
), flags AS (
  SELECT i.song_id,
         i.song_id IN (SELECT song_id FROM songs) AS in_songs,
         i.song_id IN (SELECT song_id FROM characteristics) AS in_characteristics,
         i.song_id IN (SELECT song_id FROM playlists) AS in_playlists,
         i.song_id IN (SELECT song_id FROM charts) AS in_charts
  FROM ids i
)
SELECT * FROM flags WHERE NOT (in_songs AND in_characteristics AND in_playlists AND in_charts)
"""

DUPLICATE_TRACK_REPORT_SQL = """
SELECT track_name, artist_name, count(*) AS copies, min(song_id) AS min_song_id,
       max(song_id) AS max_song_id, max(streams) AS max_streams
FROM songs GROUP BY track_name, artist_name HAVING count(*) >= 2
"""


def _top_metric_sql(table: str, alias: str, metric: str) -> str:
    return f"""SELECT * FROM (
  SELECT '{metric}' AS metric, s.track_name, s.artist_name, {alias}.{metric} AS value
  FROM songs s FULL OUTER JOIN {table} {alias} ON s.song_id = {alias}.song_id
  ORDER BY {alias}.{metric} DESC NULLS LAST, coalesce(s.song_id, {alias}.song_id) LIMIT 10)"""


TOP10_PER_PLATFORM_METRIC_SQL = "\nUNION ALL\n".join(
    [_top_metric_sql("playlists", "p", m) for m in PLAYLIST_METRICS]
    + [_top_metric_sql("charts", "c", m) for m in CHART_METRICS]
)


def _corr_metric_sql(table: str, metric: str) -> str:
    return (
        f"SELECT '{metric}' AS metric, regr_count(s.streams, t.{metric}) AS n, "
        f"{_pearson('s.streams', 't.' + metric)} AS correlation_value "
        f"FROM songs s JOIN {table} t ON s.song_id = t.song_id"
    )


STREAMS_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    [_corr_metric_sql("playlists", m) for m in PLAYLIST_METRICS] + [_corr_metric_sql("charts", m) for m in CHART_METRICS]
)

_FEATURES = ["bpm", *AUDIO_PERCENT_COLUMNS]

AUDIO_FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, regr_count({b}, {a}) AS n, {_pearson(b, a)} AS correlation_value "
    "FROM characteristics"
    for i, a in enumerate(_FEATURES)
    for b in _FEATURES[i + 1:]
)

_PROFILE_AVGS = ", ".join(f"avg(c.{c}) AS avg_{c}" for c in PROFILE_PERCENT_COLUMNS)

ATTRIBUTE_PROFILE_BY_MODE_SQL = f"""
SELECT c.mode, count(*) AS songs, avg(s.streams) AS avg_streams, {_PROFILE_AVGS}
FROM characteristics c JOIN songs s ON s.song_id = c.song_id GROUP BY c.mode
"""

ATTRIBUTE_PROFILE_BY_KEY_SQL = f"""
SELECT c.key, count(*) AS songs, avg(s.streams) AS avg_streams, {_PROFILE_AVGS}
FROM characteristics c JOIN songs s ON s.song_id = c.song_id GROUP BY c.key
"""

RELEASES_PER_YEAR_SQL = """
SELECT CAST(year(released_date) AS INTEGER) AS released_year, count(*) AS songs,
       CAST(sum(streams) AS BIGINT) AS total_streams, avg(streams) AS avg_streams
FROM songs GROUP BY 1
"""

TOP10_PER_RELEASE_YEAR_SQL = """
SELECT released_year, rank, song_id, track_name, artist_name, streams FROM (
  SELECT CAST(year(released_date) AS INTEGER) AS released_year,
         CAST(row_number() OVER (PARTITION BY year(released_date)
                                 ORDER BY streams DESC NULLS LAST, song_id) AS INTEGER) AS rank,
         song_id, track_name, artist_name, streams
  FROM songs WHERE released_date IS NOT NULL) WHERE rank <= 10
"""

TOP10_ARTISTS_STREAMS_SQL = """
SELECT artist_name, count(*) AS songs_total, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM songs WHERE artist_name IS NOT NULL GROUP BY artist_name
ORDER BY total_streams DESC, artist_name LIMIT 10
"""

TOP_TRACKS_PER_ARTIST_SQL = """
SELECT artist_name, rank, song_id, track_name, streams FROM (
  SELECT artist_name,
         CAST(row_number() OVER (PARTITION BY artist_name ORDER BY streams DESC, song_id) AS INTEGER) AS rank,
         song_id, track_name, streams
  FROM songs WHERE artist_name IS NOT NULL AND streams IS NOT NULL) WHERE rank <= 3
"""

TRACK_STREAMS_RANK_SQL = """
SELECT song_id, streams,
       rank() OVER (ORDER BY streams DESC) AS stream_rank,
       dense_rank() OVER (ORDER BY streams DESC) AS dense_rank,
       streams / sum(streams) OVER () AS share
FROM songs WHERE streams IS NOT NULL
"""

STREAMS_DECILE_PROFILE_SQL = """
WITH j AS (
  SELECT s.song_id, s.streams, c.* EXCLUDE (song_id)
  FROM songs s JOIN characteristics c ON s.song_id = c.song_id WHERE s.streams IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY streams, song_id) - 1 AS pos, count(*) OVER () AS n FROM j
)
SELECT CAST(floor(10 * pos / n) + 1 AS INTEGER) AS decile, count(*) AS songs,
       min(streams) AS min_streams, max(streams) AS max_streams,
""" + ", ".join(f"avg({c}) AS avg_{c}" for c in PROFILE_PERCENT_COLUMNS) + """
FROM numbered GROUP BY 1
"""


def _presence_sql(table: str, metric: str) -> str:
    return (
        f"SELECT '{metric}' AS metric, count(*) AS rows, count(*) FILTER (WHERE {metric} > 0) AS present, "
        f"count(*) FILTER (WHERE {metric} = 0) AS absent, count(*) FILTER (WHERE {metric} IS NULL) AS missing, "
        f"max({metric}) AS max_value FROM {table}"
    )


PLATFORM_PRESENCE_SUMMARY_SQL = "\nUNION ALL\n".join(
    [_presence_sql("playlists", m) for m in PLAYLIST_METRICS] + [_presence_sql("charts", m) for m in CHART_METRICS]
)

SOLO_VS_COLLAB_PROFILE_SQL = f"""
SELECT CASE WHEN s.artist_count = 1 THEN 'solo' WHEN s.artist_count > 1 THEN 'collab' ELSE 'unknown' END
         AS credit_type,
       count(*) AS songs, avg(s.streams) AS avg_streams, {_PROFILE_AVGS}
FROM songs s JOIN characteristics c ON s.song_id = c.song_id GROUP BY 1
"""

STORE_TABLE_SCAN_SQL = "SELECT * FROM songs"

STORE_OVERWRITE_SQL = "SELECT * FROM songs WHERE streams IS NULL"

REJOIN_ENTITY_TABLES_SQL = """
SELECT coalesce(s.song_id, c.song_id, p.song_id, h.song_id) AS song_id,
       s.track_name, s.artist_name, s.artist_count, s.released_date, s.streams,
       c.bpm, c.key, c.mode, c.danceability_percent, c.valence_percent, c.energy_percent,
       c.acousticness_percent, c.instrumentalness_percent, c.liveness_percent, c.speechiness_percent,
       p.in_spotify_playlists, p.in_apple_playlists, p.in_deezer_playlists,
       h.in_spotify_charts, h.in_apple_charts, h.in_deezer_charts, h.in_shazam_charts
FROM songs s
FULL OUTER JOIN characteristics c ON c.song_id = s.song_id
FULL OUTER JOIN playlists p ON p.song_id = coalesce(s.song_id, c.song_id)
FULL OUTER JOIN charts h ON h.song_id = coalesce(s.song_id, c.song_id, p.song_id)
"""

DAILY_EXPORT_VOLUME_SQL = """
SELECT CAST(exported_at AS DATE) AS export_date,
       count(DISTINCT file_name) AS files,
       count(DISTINCT (file_name, received_at)) AS deliveries,
       count(*) FILTER (WHERE line_no > 0) AS data_lines,
       count(DISTINCT (file_name, received_at)) FILTER (WHERE received_at > exported_at + INTERVAL 24 HOUR)
         AS late_deliveries
FROM export_lines GROUP BY 1
"""

SURROGATE_KEY_DENSE_SQL = """
SELECT row_number() OVER (ORDER BY exported_at, file_name, received_at, line_no) - 1 AS song_id,
       file_name, received_at, line_no
FROM export_lines WHERE line_no > 0
"""

KEY_MODE_MATRIX_SQL = """
SELECT c.key,
       count(*) FILTER (WHERE c.mode = 'Major') AS major_songs,
       count(*) FILTER (WHERE c.mode = 'Minor') AS minor_songs,
       avg(s.streams) FILTER (WHERE c.mode = 'Major') AS major_avg_streams,
       avg(s.streams) FILTER (WHERE c.mode = 'Minor') AS minor_avg_streams
FROM characteristics c JOIN songs s ON s.song_id = c.song_id GROUP BY c.key
"""

TEMPO_PROFILE_SQL = """
SELECT CAST(floor(c.bpm / 10) * 10 AS INTEGER) AS bpm_from, count(*) AS songs,
       avg(s.streams) AS avg_streams, avg(c.danceability_percent) AS avg_danceability_percent,
       avg(c.energy_percent) AS avg_energy_percent
FROM characteristics c JOIN songs s ON s.song_id = c.song_id GROUP BY 1
"""

ARTIST_RELEASE_SPAN_SQL = """
SELECT artist_name, count(*) AS songs, min(released_date) AS first_release, max(released_date) AS last_release,
       CAST(year(max(released_date)) - year(min(released_date)) AS INTEGER) AS span_years,
       CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams
FROM songs WHERE artist_name IS NOT NULL GROUP BY artist_name
"""
