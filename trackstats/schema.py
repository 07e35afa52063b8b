"""Column names and types of the export records and the four entity tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 fields of one export data line, in file order, with the type each binds to.
# The two grouped counts stay text at scan time because exports write them as "1,234".
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("track_name", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_count", T.IntegerType()),
    ("released_year", T.IntegerType()),
    ("released_month", T.IntegerType()),
    ("released_day", T.IntegerType()),
    ("in_spotify_playlists", T.IntegerType()),
    ("in_spotify_charts", T.IntegerType()),
    ("streams", T.LongType()),
    ("in_apple_playlists", T.IntegerType()),
    ("in_apple_charts", T.IntegerType()),
    ("in_deezer_playlists", T.StringType()),
    ("in_deezer_charts", T.IntegerType()),
    ("in_shazam_charts", T.StringType()),
    ("bpm", T.IntegerType()),
    ("key", T.StringType()),
    ("mode", T.StringType()),
    ("danceability_percent", T.DoubleType()),
    ("valence_percent", T.DoubleType()),
    ("energy_percent", T.DoubleType()),
    ("acousticness_percent", T.DoubleType()),
    ("instrumentalness_percent", T.DoubleType()),
    ("liveness_percent", T.DoubleType()),
    ("speechiness_percent", T.DoubleType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Count fields that exports write with comma groups; cleaned to int.
GROUPED_COUNT_COLUMNS = ["in_deezer_playlists", "in_shazam_charts"]
DATE_PART_COLUMNS = ["released_year", "released_month", "released_day"]

# Landing table of raw export lines.
EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
LINE_ID_COLUMNS = ["file_name", "received_at", "line_no"]

KEY = "song_id"

# Column order of a cleaned record.
CLEAN_COLUMNS = [
    KEY,
    "track_name",
    "artist_name",
    "artist_count",
    "released_date",
    "in_spotify_playlists",
    "in_spotify_charts",
    "streams",
    "in_apple_playlists",
    "in_apple_charts",
    "in_deezer_playlists",
    "in_deezer_charts",
    "in_shazam_charts",
    "bpm",
    "key",
    "mode",
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "instrumentalness_percent",
    "liveness_percent",
    "speechiness_percent",
]

AUDIO_PERCENT_COLUMNS = [
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "instrumentalness_percent",
    "liveness_percent",
    "speechiness_percent",
]
# The six attributes the dashboard profiles report (instrumentalness is stored, not reported).
PROFILE_PERCENT_COLUMNS = [
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "liveness_percent",
    "speechiness_percent",
]

PLAYLIST_METRICS = ["in_spotify_playlists", "in_apple_playlists", "in_deezer_playlists"]
CHART_METRICS = ["in_spotify_charts", "in_apple_charts", "in_deezer_charts", "in_shazam_charts"]

# The four entity tables: each is the key plus one group of clean columns.
ENTITY_TABLES: dict[str, list[str]] = {
    "songs": [KEY, "track_name", "artist_name", "artist_count", "released_date", "streams"],
    "characteristics": [KEY, "bpm", "key", "mode", *AUDIO_PERCENT_COLUMNS],
    "playlists": [KEY, *PLAYLIST_METRICS],
    "charts": [KEY, *CHART_METRICS],
}
ENTITY_NAMES = list(ENTITY_TABLES)

# The seven dashboard reports, in publishing order.
REPORT_NAMES = [
    "top10_songs_streams",
    "top10_songs_playlists",
    "top10_songs_charts",
    "top10_artists_songs",
    "avg_atribut_top10songs",
    "correlation_streams_playlists",
    "correlation_streams_charts",
]
