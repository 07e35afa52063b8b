"""Named queries over a folder of tables, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per name: ``export_lines`` (landing export
lines) and the four stored entity tables ``songs``, ``characteristics``, ``playlists``
and ``charts``. Queries that write (jobs, stores, streams) write into a fresh folder
under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.plans import artists, growth, history, jobs, landing, monthly, ranking, reports
from trackstats.plans.cleaning import clean_tracks
from trackstats.schema import ENTITY_TABLES
from trackstats.session import fresh_dir
from trackstats.sources.exports import read_export_lines
from trackstats.sources.snapshots import SnapshotStore
from trackstats.sources.store import ParquetStore
from trackstats.streaming import jobs as streams


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    if name == "export_lines":
        return read_export_lines(spark, f"{tables_dir}/export_lines.parquet")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _lines(spark, d):
    return table(spark, d, "export_lines")


def _entities(spark, d) -> dict[str, DataFrame]:
    return {n: table(spark, d, n) for n in ENTITY_TABLES}


# --- landing export lines --------------------------------------------------------------


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export data lines typed with the fixed 24-column schema."""
    return landing.csv_typed_scan(_lines(spark, tables_dir))


def clean_tracks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, keyed records, one per export data line."""
    return clean_tracks(_lines(spark, tables_dir))


def parse_grouped_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and parsed values of the two grouped count fields of every data line."""
    return landing.grouped_int_fields(_lines(spark, tables_dir))


def date_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release date parts of every data line and the date they make."""
    return landing.release_dates(_lines(spark, tables_dir))


def surrogate_key_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys over data lines in export order."""
    return landing.dense_line_keys(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route failing data lines to a quarantine table (and clean the rest); return the
    quarantine table read back."""
    store = ParquetStore(fresh_dir(spark, "quarantine"))
    return jobs.run_quarantine(spark, _lines(spark, tables_dir), store)[jobs.QUARANTINE]


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: size, header, failures and lateness."""
    return landing.export_file_audit(_lines(spark, tables_dir))


def daily_export_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, deliveries, data lines and late deliveries per export date."""
    return landing.daily_export_volume(_lines(spark, tables_dir))


def track_streams_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: streams at first and latest export and the growth between them."""
    return landing.track_streams_growth(_lines(spark, tables_dir))


def track_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks whose streams rose most between their two latest exports."""
    return landing.track_movers(_lines(spark, tables_dir))


def approx_distinct_tracks_in_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tracks in all exports."""
    return landing.approx_distinct_tracks(_lines(spark, tables_dir))


def approx_heavy_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits holding at least 1% of all export data lines."""
    return landing.heavy_artists(_lines(spark, tables_dir))


# --- jobs --------------------------------------------------------------------------------


def _etl_tables(spark: SparkSession, tables_dir: str, label: str) -> dict[str, DataFrame]:
    store = ParquetStore(fresh_dir(spark, label))
    return jobs.run_etl(spark, _lines(spark, tables_dir), store)


def table_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songs table cut from the clean export records, written and read back."""
    return jobs.write_entity_table(spark, _lines(spark, tables_dir), ParquetStore(fresh_dir(spark, "etl")), "songs")


def table_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The characteristics table cut from the clean export records, written and read back."""
    return jobs.write_entity_table(spark, _lines(spark, tables_dir), ParquetStore(fresh_dir(spark, "etl")), "characteristics")


def table_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The playlists table cut from the clean export records, written and read back."""
    return jobs.write_entity_table(spark, _lines(spark, tables_dir), ParquetStore(fresh_dir(spark, "etl")), "playlists")


def table_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charts table cut from the clean export records, written and read back."""
    return jobs.write_entity_table(spark, _lines(spark, tables_dir), ParquetStore(fresh_dir(spark, "etl")), "charts")


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL job and return the four written tables joined back on song_id."""
    return jobs.rejoined(_etl_tables(spark, tables_dir, "etl"))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seven reports from the given entity tables; return them read back."""
    tables = ParquetStore(tables_dir, suffix=".parquet")
    return jobs.publish_reports(spark, tables, report_store=ParquetStore(fresh_dir(spark, "reports")))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines to entity tables to reports, in one refresh; reports read back."""
    store = ParquetStore(fresh_dir(spark, "refresh"))
    return jobs.full_refresh(spark, _lines(spark, tables_dir), store)


def load_new_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery once through the ledger (a second run finds nothing new)."""
    root = fresh_dir(spark, "incremental")
    lines = _lines(spark, tables_dir)
    jobs.load_new_export_files(spark, lines, root)
    jobs.load_new_export_files(spark, lines, root)
    return jobs.loaded_records(spark, root)


def upsert_latest_track_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per track after merging all export records."""
    root = fresh_dir(spark, "latest")
    jobs.upsert_latest_track_stats(spark, _lines(spark, tables_dir), root)
    return jobs.current_track_stats(spark, root)


def top10_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-streamed tracks by their latest exported figures."""
    current = upsert_latest_track_stats(spark, tables_dir)
    best = reports.top_k(current, "streams", 10, tiebreak=["track_name", "artist_name"])
    return best.select("track_name", "artist_name", "streams", "exported_at")


def track_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every track's figures, merged from the deliveries of the first half of the time and then the rest."""
    store = SnapshotStore(fresh_dir(spark, "history"))
    lines = _lines(spark, tables_dir)
    first, last = lines.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None or first == last:
        history.merge_track_history(spark, lines, store)
        return history.track_history(spark, store)
    middle = F.lit(first + (last - first) / 2)
    history.merge_track_history(spark, lines.where(F.col("received_at") <= middle), store)
    history.merge_track_history(spark, lines.where(F.col("received_at") > middle), store)
    return history.track_history(spark, store)


def chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of a track on the chart, with entry, end and peak."""
    return history.chart_runs(_lines(spark, tables_dir))


def artist_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the artists behind all credits and the songs of each; return the two tables joined."""
    store = SnapshotStore(fresh_dir(spark, "artists"))
    artists.update_artist_catalogue(spark, table(spark, tables_dir, "songs"), store)
    return artists.artist_songs(spark, store)


# --- stores ------------------------------------------------------------------------------


def store_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored songs table, read whole."""
    return ParquetStore(tables_dir, suffix=".parquet").read(spark, "songs")


def store_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store songs, overwrite it with only the songs lacking streams, read it back."""
    store = ParquetStore(fresh_dir(spark, "store"))
    songs = table(spark, tables_dir, "songs")
    store.write(songs, "songs")
    store.write(songs.where(F.col("streams").isNull()), "songs")
    return store.read(spark, "songs")


# --- reports over entity tables ----------------------------------------------------------


def top10_songs_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-streamed songs with title and credit."""
    return reports.top10_songs_streams(table(spark, tables_dir, "songs"))


def top10_songs_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows of songs and playlists (full join) in the most Spotify playlists."""
    return reports.top10_songs_playlists(table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"))


def top10_songs_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows of songs and charts (full join) with the largest Spotify chart figure."""
    return reports.top10_songs_charts(table(spark, tables_dir, "songs"), table(spark, tables_dir, "charts"))


def top10_artists_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artist credits with the most songs rows."""
    return reports.top10_artists_songs(table(spark, tables_dir, "songs"))


def avg_atribut_top10songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of six audio attributes over the ten most-streamed songs, as six rows."""
    return reports.avg_atribut_top10songs(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"))


def correlation_streams_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of streams and Spotify playlist count."""
    return reports.correlation_streams_playlists(table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"))


def correlation_streams_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of streams and Spotify chart figure."""
    return reports.correlation_streams_charts(table(spark, tables_dir, "songs"), table(spark, tables_dir, "charts"))


def full_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs joined to playlist counts, keeping unmatched rows of both sides."""
    return reports.songs_with_playlists(table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs per exact artist credit."""
    return reports.group_count(table(spark, tables_dir, "songs"))


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue-wide mean of tempo and of each audio percentage."""
    return reports.catalogue_means(table(spark, tables_dir, "characteristics"))


def unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song and audio attribute."""
    return reports.unpivot_metrics(table(spark, tables_dir, "characteristics"))


def cross_join_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and means from three tables, side by side in one row."""
    return reports.summary_scalars(
        table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"), table(spark, tables_dir, "charts")
    )


def rejoin_entity_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per song id found in any of the four entity tables."""
    return reports.rejoin_entity_tables(**_entities(spark, tables_dir))


def entity_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ids missing from at least one entity table, with presence flags."""
    return reports.entity_key_consistency(**_entities(spark, tables_dir))


def duplicate_track_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles stored more than once under the same credit."""
    return reports.duplicate_track_report(table(spark, tables_dir, "songs"))


def top10_per_platform_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading tracks on each of the seven playlist and chart figures."""
    return reports.top10_per_platform_metric(
        table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"), table(spark, tables_dir, "charts")
    )


def streams_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of streams with each playlist and chart figure."""
    return reports.streams_correlation_matrix(
        table(spark, tables_dir, "songs"), table(spark, tables_dir, "playlists"), table(spark, tables_dir, "charts")
    )


def audio_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlations among tempo and the audio percentages."""
    return reports.audio_feature_correlations(table(spark, tables_dir, "characteristics"))


def attribute_profile_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio profile and streams per musical mode."""
    return reports.attribute_profile_by(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"), "mode")


def attribute_profile_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio profile and streams per musical key."""
    return reports.attribute_profile_by(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"), "key")


def releases_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs and streams per release year."""
    return reports.releases_per_year(table(spark, tables_dir, "songs"))


def top10_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-streamed songs of each release year."""
    return reports.top10_per_release_year(table(spark, tables_dir, "songs"))


def top10_artists_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artist credits with the most total streams."""
    return reports.top10_artists_streams(table(spark, tables_dir, "songs"))


def top_tracks_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credit's three most-streamed songs."""
    return reports.top_tracks_per_artist(table(spark, tables_dir, "songs"))


def track_streams_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue-wide rank, dense rank and share of streams of every song."""
    return ranking.track_streams_rank(table(spark, tables_dir, "songs"))


def streams_decile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio profile per streams decile."""
    return ranking.streams_decile_profile(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"))


def platform_presence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, absence and missing values per playlist and chart figure."""
    return reports.platform_presence_summary(table(spark, tables_dir, "playlists"), table(spark, tables_dir, "charts"))


def solo_vs_collab_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solo songs compared with collaborations."""
    return reports.solo_vs_collab_profile(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"))


def approx_distinct_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct artist credits."""
    return reports.approx_distinct_artists(table(spark, tables_dir, "songs"))


def approx_streams_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate streams percentiles."""
    return reports.approx_streams_percentiles(table(spark, tables_dir, "songs"))


def key_mode_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs and mean streams per key, Major and Minor side by side."""
    return reports.key_mode_matrix(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"))


def tempo_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs, streams, danceability and energy per 10-bpm tempo bucket."""
    return reports.tempo_profile(table(spark, tables_dir, "songs"), table(spark, tables_dir, "characteristics"))


def artist_release_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit: songs, first and last release and total streams."""
    return reports.artist_release_span(table(spark, tables_dir, "songs"))


def artist_weekly_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams that each artist gained in every week."""
    return growth.artist_weekly_gains(_lines(spark, tables_dir))


def streams_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track's streams in 30 days, and a tested forecast of its latest total."""
    return growth.streams_forecast(_lines(spark, tables_dir))


def monthly_dashboard_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history of the seven reports month by month; return it."""
    store = SnapshotStore(fresh_dir(spark, "monthly-reports"))
    monthly.backfill_reports(spark, _lines(spark, tables_dir), store)
    return monthly.monthly_reports(spark, store)


# --- streams -----------------------------------------------------------------------------


def _landing_glob(tables_dir: str) -> str:
    # A file stream reads a folder or a glob; the one-name glob also accepts a single file.
    return f"{tables_dir}/{{export_lines.parquet}}"


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the artist-count stream over all landed lines; return the current counts."""
    out, ckpt = _stream_dirs(spark, "stream-artists")
    streams.stream_artist_counts(spark, _landing_glob(tables_dir), out, ckpt)
    return streams.artist_counts(spark, out)


def stream_top10_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the top-tracks stream over all landed lines; return the live top ten."""
    out, ckpt = _stream_dirs(spark, "stream-top")
    streams.stream_top_tracks(spark, _landing_glob(tables_dir), out, ckpt)
    return streams.top_tracks(spark, out)


def stream_hourly_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly-count stream over all landed lines; return the hourly counts."""
    out, ckpt = _stream_dirs(spark, "stream-hourly")
    streams.stream_hourly_export_counts(spark, _landing_glob(tables_dir), out, ckpt)
    return streams.hourly_export_counts(spark, out)


def stream_ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over all landed lines; return the appended records."""
    out, ckpt = _stream_dirs(spark, "stream-ingest")
    streams.stream_ingest_exports(spark, _landing_glob(tables_dir), out, ckpt)
    return streams.ingested_records(spark, out)


def stream_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the dashboard stream over all landed lines; return the seven reports it published."""
    root, ckpt = _stream_dirs(spark, "stream-dashboard")
    store = SnapshotStore(root)
    streams.stream_dashboard_refresh(spark, _landing_glob(tables_dir), store, ckpt)
    return jobs.read_reports(spark, store)
