"""Dashboard reports over the four entity tables (songs, characteristics, playlists, charts).

Each report is a function of DataFrames returning a lazy DataFrame. Reference SQL for
DuckDB stating the same results sits beside this module in ``reference_sql.py``; the
tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions.stats import as_bigint, pearson, pearson_n, whole_sum
from trackstats.operators.aggregates import column_means, correlation, count_by
from trackstats.operators.joins import join_on_key
from trackstats.operators.reshape import combine_scalars, melt, unite_on_key
from trackstats.operators.topk import top_k, top_k_per_group
from trackstats.schema import (
    AUDIO_PERCENT_COLUMNS,
    CHART_METRICS,
    ENTITY_TABLES,
    KEY,
    PLAYLIST_METRICS,
    PROFILE_PERCENT_COLUMNS,
)

# Labels of the six profiled attributes, in report order.
PROFILE_LABELS = {
    "danceability_percent": "Danceability",
    "valence_percent": "Valence",
    "energy_percent": "Energy",
    "acousticness_percent": "Acousticness",
    "liveness_percent": "Liveness",
    "speechiness_percent": "Speechiness",
}


def top_k_over_full_join(ranked: DataFrame, other: DataFrame, key: str, metric: str, k: int = 10) -> DataFrame:
    """Top ``k`` rows by ``metric`` (a column of ``ranked``) of ``ranked`` FULL JOIN ``other``.

    Rows of ``other`` without a partner have a NULL metric and can only rank when fewer
    than k rows carry a value. So the k best rows of ``ranked`` are found first with a
    top-k that needs no shuffle (at most k rows reach the driver); if all k carry a
    value, only their partners are fetched from ``other`` through an IN filter that
    reaches the Parquet scan. Only otherwise is the full outer join planned.
    """
    spark = ranked.sparkSession
    best = top_k(ranked, metric, k, tiebreak=[key])
    rows = best.collect()
    if len(rows) == k and rows[-1][metric] is not None:
        local = spark.createDataFrame(rows, schema=best.schema)
        partners = other.where(F.col(key).isin([r[key] for r in rows]))
        joined = local.join(partners, key, "left")
    else:
        joined = join_on_key(ranked, other, key, "full")
    return top_k(joined, metric, k, tiebreak=[key])


# --- the seven published reports -----------------------------------------------------


def top10_songs_streams(songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most-streamed songs: track_name, artist_name, streams."""
    ranked = top_k(songs.select(KEY, "track_name", "artist_name", "streams"), "streams", k, tiebreak=[KEY])
    return ranked.select("track_name", "artist_name", "streams")


def top10_songs_playlists(songs: DataFrame, playlists: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of songs FULL JOIN playlists with most Spotify playlists."""
    out = top_k_over_full_join(
        playlists.select(KEY, "in_spotify_playlists"), songs.select(KEY, "track_name", "artist_name"), KEY,
        "in_spotify_playlists", k,
    )
    return out.select("track_name", "artist_name", "in_spotify_playlists")


def top10_songs_charts(songs: DataFrame, charts: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of songs FULL JOIN charts with the largest Spotify chart figure."""
    out = top_k_over_full_join(
        charts.select(KEY, "in_spotify_charts"), songs.select(KEY, "track_name", "artist_name"), KEY,
        "in_spotify_charts", k,
    )
    return out.select("track_name", "artist_name", "in_spotify_charts")


def top10_artists_songs(songs: DataFrame, k: int = 10) -> DataFrame:
    """The k artist credits (exact text, NULL one group) with the most songs rows."""
    counts = count_by(songs, "artist_name", "songs_total")
    return top_k(counts, "songs_total", k, tiebreak=["artist_name"])


def avg_atribut_top10songs(songs: DataFrame, characteristics: DataFrame, k: int = 10) -> DataFrame:
    """Mean of six audio attributes over the k most-streamed rows of songs FULL JOIN
    characteristics, as six labelled rows (atribut, avg_value). One top-k feeds all six
    means, so they always describe the same rows."""
    best = top_k_over_full_join(
        songs.select(KEY, "streams"), characteristics.select(KEY, *PROFILE_PERCENT_COLUMNS), KEY, "streams", k
    )
    means = best.agg(*[F.avg(c).alias(c) for c in PROFILE_PERCENT_COLUMNS])
    return melt(means, [], PROFILE_LABELS, "atribut", "avg_value")


def correlation_streams_playlists(songs: DataFrame, playlists: DataFrame) -> DataFrame:
    """Pearson correlation of streams and in_spotify_playlists over songs joined to
    playlists. Unmatched rows of a full join lack one value and never count, so an inner
    join of the non-NULL values gives the same number with less data shuffled."""
    return _streams_correlation(songs, playlists, "in_spotify_playlists")


def correlation_streams_charts(songs: DataFrame, charts: DataFrame) -> DataFrame:
    """Pearson correlation of streams and in_spotify_charts (see the playlists variant)."""
    return _streams_correlation(songs, charts, "in_spotify_charts")


def _streams_correlation(songs: DataFrame, facts: DataFrame, metric: str) -> DataFrame:
    s = songs.where(F.col("streams").isNotNull()).select(KEY, "streams")
    f = facts.where(F.col(metric).isNotNull()).select(KEY, metric)
    return correlation(s.join(f, KEY, "inner"), "streams", metric)


def both_correlations(songs: DataFrame, playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """The two correlation reports as one query (report, correlation_value), which reads and shuffles the songs once."""
    reports = {
        "correlation_streams_playlists": correlation_streams_playlists(songs, playlists),
        "correlation_streams_charts": correlation_streams_charts(songs, charts),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()])


def dashboard_reports(songs: DataFrame, characteristics: DataFrame, playlists: DataFrame, charts: DataFrame) -> dict[str, DataFrame]:
    """The seven published reports by table name."""
    spark = songs.sparkSession
    # Two rows.
    correlations = both_correlations(songs, playlists, charts).collect()
    # Ten rows, which both reports on the most-streamed songs start from. Only if fewer songs have streams do others count.
    best = top_k(songs.select(KEY, "track_name", "artist_name", "streams"), "streams", 10, tiebreak=[KEY])
    rows = best.collect()
    leading = spark.createDataFrame(rows, best.schema).coalesce(1)
    enough = len(rows) == 10 and rows[-1]["streams"] is not None
    return {
        "top10_songs_streams": top10_songs_streams(leading),
        "top10_songs_playlists": top10_songs_playlists(songs, playlists),
        "top10_songs_charts": top10_songs_charts(songs, charts),
        "top10_artists_songs": top10_artists_songs(songs),
        "avg_atribut_top10songs": avg_atribut_top10songs(leading if enough else songs, characteristics),
        **{r["report"]: spark.createDataFrame([r[1:]], "correlation_value double").coalesce(1) for r in correlations},
    }


def record_reports(records: DataFrame, k: int = 10, per: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The seven published reports over whole records, each standing for one song that every entity table holds.

    All columns are in one table, so no report needs a join. With ``per``, every group of
    records that agree in these columns has its own reports, which carry the columns.
    """
    name, per = ["track_name", "artist_name"], list(per)

    def first(rows: DataFrame, metric: str, tiebreak: list[str]) -> DataFrame:
        if per:
            return top_k_per_group(rows, per, metric, k, tiebreak=tiebreak, rank_col="_rank").drop("_rank")
        return top_k(rows, metric, k, tiebreak=tiebreak)

    def best(metric: str, *columns: str) -> DataFrame:
        return first(records.select(*per, *name, metric, *columns), metric, name)

    def related(metric: str) -> DataFrame:
        return records.groupBy(*per).agg(pearson("streams", metric).alias("correlation_value"))

    means = best("streams", *PROFILE_PERCENT_COLUMNS).groupBy(*per).agg(*[F.avg(c).alias(c) for c in PROFILE_PERCENT_COLUMNS])
    return {
        "top10_songs_streams": best("streams"),
        "top10_songs_playlists": best("in_spotify_playlists"),
        "top10_songs_charts": best("in_spotify_charts"),
        "top10_artists_songs": first(count_by(records, [*per, "artist_name"], "songs_total"), "songs_total", ["artist_name"]),
        "avg_atribut_top10songs": melt(means, per, PROFILE_LABELS, "atribut", "avg_value"),
        "correlation_streams_playlists": related("in_spotify_playlists"),
        "correlation_streams_charts": related("in_spotify_charts"),
    }


# Number each report carries into the long table, by report name.
REPORT_VALUE = {
    "top10_songs_streams": "streams",
    "top10_songs_playlists": "in_spotify_playlists",
    "top10_songs_charts": "in_spotify_charts",
    "top10_artists_songs": "songs_total",
    "avg_atribut_top10songs": "avg_value",
    "correlation_streams_playlists": "correlation_value",
    "correlation_streams_charts": "correlation_value",
}


def long_report(name: str, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A report in the shared long shape (report, track_name, artist_name, atribut, value), after its columns ``keep``."""

    def carried(c: str):
        return F.col(c) if c in df.columns else F.lit(None).cast("string")

    return df.select(
        *keep,
        F.lit(name).alias("report"),
        carried("track_name").alias("track_name"),
        carried("artist_name").alias("artist_name"),
        carried("atribut").alias("atribut"),
        F.col(REPORT_VALUE[name]).cast("double").alias("value"),
    )


# --- catalogue reports ---------------------------------------------------------------


def group_count(songs: DataFrame) -> DataFrame:
    """Songs per exact artist credit; all NULL credits are one group."""
    return count_by(songs, "artist_name", "songs_total")


def catalogue_means(characteristics: DataFrame) -> DataFrame:
    """One row: mean tempo and mean of each audio percentage (avg_<column>)."""
    return column_means(characteristics, ["bpm", *AUDIO_PERCENT_COLUMNS])


def unpivot_metrics(characteristics: DataFrame) -> DataFrame:
    """Seven rows per song: (song_id, atribut, value) for each audio percentage."""
    labels = {c: c.removesuffix("_percent") for c in AUDIO_PERCENT_COLUMNS}
    return melt(characteristics, [KEY], labels, "atribut", "value")


def summary_scalars(songs: DataFrame, playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """One row of figures over three whole tables, without any join on the key."""
    return combine_scalars(
        [
            (songs, {"songs_rows": ("count", None), "avg_streams": ("avg", "streams")}),
            (playlists, {"avg_in_spotify_playlists": ("avg", "in_spotify_playlists")}),
            (charts, {"avg_in_spotify_charts": ("avg", "in_spotify_charts")}),
        ]
    ).select("songs_rows", "avg_streams", "avg_in_spotify_playlists", "avg_in_spotify_charts")


def songs_with_playlists(songs: DataFrame, playlists: DataFrame) -> DataFrame:
    """songs FULL JOIN playlists on song_id, keeping unmatched rows of both sides."""
    return join_on_key(
        songs.select(KEY, "track_name", "artist_name", "streams"), playlists.select(KEY, *PLAYLIST_METRICS), KEY, "full"
    )


def rejoin_entity_tables(songs: DataFrame, characteristics: DataFrame, playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """One wide row per song_id found in any entity table (one shuffle, no join chain)."""
    tables = {"songs": songs, "characteristics": characteristics, "playlists": playlists, "charts": charts}
    united = unite_on_key({n: t.select(*ENTITY_TABLES[n]) for n, t in tables.items()}, KEY)
    cols = [KEY] + [c for n in tables for c in ENTITY_TABLES[n] if c != KEY]
    return united.select(*cols)


def entity_key_consistency(songs: DataFrame, characteristics: DataFrame, playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """Every song_id missing from at least one of the four tables, with presence flags."""
    tables = {"songs": songs, "characteristics": characteristics, "playlists": playlists, "charts": charts}
    flags = unite_on_key({n: t.select(KEY) for n, t in tables.items()}, KEY, flags=True)
    present = [F.col(f"in_{n}") for n in tables]
    everywhere = present[0] & present[1] & present[2] & present[3]
    return flags.where(~everywhere).select(KEY, *[f"in_{n}" for n in tables])


def duplicate_track_report(songs: DataFrame) -> DataFrame:
    """Titles stored two or more times under the same credit (NULL equal to NULL)."""
    return (
        songs.groupBy("track_name", "artist_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(KEY).alias("min_song_id"),
            F.max(KEY).alias("max_song_id"),
            F.max("streams").alias("max_streams"),
        )
        .where(F.col("copies") >= 2)
    )


def top_k_per_metric_over_full_join(
    facts: DataFrame, metrics: list[str], other: DataFrame, key: str, k: int = 10
) -> DataFrame:
    """For each metric column of ``facts``: the top ``k`` rows of ``facts`` FULL JOIN
    ``other`` by that metric, as (metric, key, value, other's columns).

    All metrics of a table are ranked in one scan: the metric columns are unpivoted and
    a per-metric top-k keeps at most k rows per metric in every task before the shuffle.
    Metrics whose k best rows all carry a value fetch their partners from ``other`` with
    one IN filter; a metric with fewer than k values falls back to the full join.
    """
    spark = facts.sparkSession
    long = melt(facts.select(key, *metrics), [key], metrics, "metric", "value")
    best = top_k_per_group(long, "metric", "value", k, tiebreak=[key]).drop("rank")
    rows = best.collect()
    by_metric: dict[str, list] = {m: [] for m in metrics}
    for r in rows:
        by_metric[r["metric"]].append(r)
    complete = [m for m in metrics if len(by_metric[m]) == k and all(r["value"] is not None for r in by_metric[m])]
    parts = []
    if complete:
        chosen = [r for m in complete for r in by_metric[m]]
        local = spark.createDataFrame(chosen, schema=best.schema)
        partners = other.where(F.col(key).isin(sorted({r[key] for r in chosen})))
        parts.append(local.join(partners, key, "left"))
    for m in metrics:
        if m in complete:
            continue
        joined = join_on_key(facts.select(key, F.col(m).alias("value")), other, key, "full")
        parts.append(top_k(joined, "value", k, tiebreak=[key]).withColumn("metric", F.lit(m)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top10_per_platform_metric(songs: DataFrame, playlists: DataFrame, charts: DataFrame, k: int = 10) -> DataFrame:
    """The k leading rows of songs FULL JOIN each metric's table, for all seven metrics."""
    names = songs.select(KEY, "track_name", "artist_name")
    parts = [
        top_k_per_metric_over_full_join(facts, metrics, names, KEY, k)
        for facts, metrics in ((playlists, PLAYLIST_METRICS), (charts, CHART_METRICS))
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("metric", "track_name", "artist_name", F.col("value").cast("int").alias("value"))


def _metric_rows(agg_row: DataFrame, metrics: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one row of per-metric aggregates ``<field>_<metric>`` into one row per metric."""
    structs = [
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{f}__{m}").alias(f) for f in fields]) for m in metrics
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def streams_correlation_matrix(songs: DataFrame, playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """Pearson correlation of streams with each of the seven playlist and chart figures.

    One join and one aggregation per table computes all of its metrics at once.
    """
    s = songs.where(F.col("streams").isNotNull()).select(KEY, "streams")
    out = None
    for facts, metrics in ((playlists, PLAYLIST_METRICS), (charts, CHART_METRICS)):
        joined = s.join(facts.select(KEY, *metrics), KEY, "inner")
        aggs = []
        for m in metrics:
            aggs += [pearson_n("streams", m).alias(f"n__{m}"), pearson("streams", m).alias(f"correlation_value__{m}")]
        rows = _metric_rows(joined.agg(*aggs), metrics, {"n": "bigint", "correlation_value": "double"})
        out = rows if out is None else out.unionByName(rows)
    return out.select("metric", "n", "correlation_value")


# Features of the pairwise correlation table, in order.
AUDIO_FEATURES = ["bpm", *AUDIO_PERCENT_COLUMNS]


def audio_feature_correlations(characteristics: DataFrame) -> DataFrame:
    """All 28 pairwise correlations among tempo and the seven percentages, in one pass."""
    pairs = [(a, b) for i, a in enumerate(AUDIO_FEATURES) for b in AUDIO_FEATURES[i + 1:]]
    aggs = []
    for a, b in pairs:
        aggs += [pearson_n(b, a).alias(f"n__{a}__{b}"), pearson(b, a).alias(f"r__{a}__{b}")]
    row = characteristics.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.col(f"n__{a}__{b}").alias("n"),
            F.col(f"r__{a}__{b}").alias("correlation_value"),
        )
        for a, b in pairs
    ]
    return row.select(F.inline(F.array(*structs)))


def _profile_aggs() -> list:
    return [F.avg(c).alias(f"avg_{c}") for c in PROFILE_PERCENT_COLUMNS]


def _songs_with_characteristics(songs: DataFrame, characteristics: DataFrame, song_cols: list[str], char_cols: list[str]) -> DataFrame:
    return songs.select(KEY, *song_cols).join(characteristics.select(KEY, *char_cols), KEY, "inner")


def attribute_profile_by(songs: DataFrame, characteristics: DataFrame, group: str) -> DataFrame:
    """Average profile per exact value of a characteristics column (NULL one group)."""
    joined = _songs_with_characteristics(songs, characteristics, ["streams"], [group, *PROFILE_PERCENT_COLUMNS])
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("songs"), F.avg("streams").alias("avg_streams"), *_profile_aggs()
    )


def releases_per_year(songs: DataFrame) -> DataFrame:
    """Songs, total and mean streams per release year (NULL year for undated songs)."""
    return songs.groupBy(F.year("released_date").alias("released_year")).agg(
        F.count(F.lit(1)).alias("songs"),
        as_bigint(whole_sum("streams")).alias("total_streams"),
        F.avg("streams").alias("avg_streams"),
    )


def top10_per_release_year(songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most-streamed songs of each release year, ranked 1..k."""
    dated = songs.where(F.col("released_date").isNotNull()).select(
        F.year("released_date").alias("released_year"), KEY, "track_name", "artist_name", "streams"
    )
    ranked = top_k_per_group(dated, "released_year", "streams", k, tiebreak=[KEY])
    return ranked.select("released_year", F.col("rank").cast("int").alias("rank"), KEY, "track_name", "artist_name", "streams")


def top10_artists_streams(songs: DataFrame, k: int = 10) -> DataFrame:
    """The k credited artists (non-NULL credit) with the most total streams."""
    per_artist = (
        songs.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("songs_total"), F.coalesce(whole_sum("streams"), F.lit(0)).alias("total_streams"))
    )
    return top_k(per_artist, "total_streams", k, tiebreak=["artist_name"]).select(
        "artist_name", "songs_total", as_bigint(F.col("total_streams")).alias("total_streams")
    )


def top_tracks_per_artist(songs: DataFrame, k: int = 3) -> DataFrame:
    """Each credit's k most-streamed songs (songs without streams left out)."""
    valued = songs.where(F.col("artist_name").isNotNull() & F.col("streams").isNotNull()).select(
        "artist_name", KEY, "track_name", "streams"
    )
    ranked = top_k_per_group(valued, "artist_name", "streams", k, tiebreak=[KEY])
    return ranked.select("artist_name", F.col("rank").cast("int").alias("rank"), KEY, "track_name", "streams")


def platform_presence_summary(playlists: DataFrame, charts: DataFrame) -> DataFrame:
    """Per metric: rows, rows above 0, rows at 0, NULL rows and the largest value."""
    fields = {"rows": "bigint", "present": "bigint", "absent": "bigint", "missing": "bigint", "max_value": "int"}
    out = None
    for facts, metrics in ((playlists, PLAYLIST_METRICS), (charts, CHART_METRICS)):
        aggs = [F.count(F.lit(1)).alias(f"rows__{m}") for m in metrics]
        for m in metrics:
            aggs += [
                F.count_if(F.col(m) > 0).alias(f"present__{m}"),
                F.count_if(F.col(m) == 0).alias(f"absent__{m}"),
                F.count_if(F.col(m).isNull()).alias(f"missing__{m}"),
                F.max(m).alias(f"max_value__{m}"),
            ]
        rows = _metric_rows(facts.agg(*aggs), metrics, fields)
        out = rows if out is None else out.unionByName(rows)
    return out


def solo_vs_collab_profile(songs: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Profile of solo songs, collaborations and songs with an unknown artist count."""
    joined = _songs_with_characteristics(songs, characteristics, ["artist_count", "streams"], PROFILE_PERCENT_COLUMNS)
    credit = (
        F.when(F.col("artist_count") == 1, "solo").when(F.col("artist_count") > 1, "collab").otherwise("unknown")
    )
    return joined.groupBy(credit.alias("credit_type")).agg(
        F.count(F.lit(1)).alias("songs"), F.avg("streams").alias("avg_streams"), *_profile_aggs()
    )


def approx_distinct_artists(songs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL credits (relative error about ``rsd``)."""
    return songs.agg(F.approx_count_distinct("artist_name", rsd).cast("double").alias("approx_artists"))


# Percentiles shown on the dashboard's distribution view.
STREAM_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_streams_percentiles(songs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate streams percentiles: each value is an input value whose rank is within
    n/accuracy of the exact one. One pass with mergeable sketches; no sort."""
    qs = F.percentile_approx("streams", STREAM_PERCENTILES, accuracy)
    row = songs.agg(qs.alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in STREAM_PERCENTILES]).alias("percentile"), F.col("values").alias("value"))
    return row.select(F.inline(pairs)).select(F.col("percentile").cast("double"), F.col("value").cast("bigint"))


# Modes compared side by side in the key-by-mode table.
MODES = ["Major", "Minor"]


def key_mode_matrix(songs: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Per musical key (NULL one group): songs and mean streams in Major and in Minor.

    The pivot values are fixed, so Spark plans one aggregation without a first job
    to find the distinct modes; rows with another or no mode count in neither column.
    """
    joined = _songs_with_characteristics(songs, characteristics, ["streams"], ["key", "mode"])
    pivot = joined.groupBy("key").pivot("mode", MODES).agg(
        F.count(F.lit(1)).alias("songs"), F.avg("streams").alias("avg_streams")
    )
    return pivot.select(
        "key",
        *[F.coalesce(F.col(f"{m}_songs"), F.lit(0)).alias(f"{m.lower()}_songs") for m in MODES],
        *[F.col(f"{m}_avg_streams").alias(f"{m.lower()}_avg_streams") for m in MODES],
    )


def tempo_profile(songs: DataFrame, characteristics: DataFrame, width: int = 10) -> DataFrame:
    """Songs per tempo bucket of ``width`` bpm (NULL tempo one bucket), with mean
    streams, danceability and energy: how tempo relates to popularity."""
    joined = _songs_with_characteristics(
        songs, characteristics, ["streams"], ["bpm", "danceability_percent", "energy_percent"]
    )
    bucket = (F.floor(F.col("bpm") / width) * width).cast("int")
    return joined.groupBy(bucket.alias("bpm_from")).agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("streams").alias("avg_streams"),
        F.avg("danceability_percent").alias("avg_danceability_percent"),
        F.avg("energy_percent").alias("avg_energy_percent"),
    )


def artist_release_span(songs: DataFrame) -> DataFrame:
    """Per exact credit (non-NULL): songs, first and last release date, years between
    them and total streams (0 when none)."""
    return (
        songs.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count(F.lit(1)).alias("songs"),
            F.min("released_date").alias("first_release"),
            F.max("released_date").alias("last_release"),
            as_bigint(F.coalesce(whole_sum("streams"), F.lit(0))).alias("total_streams"),
        )
        .select(
            "artist_name",
            "songs",
            "first_release",
            "last_release",
            (F.year("last_release") - F.year("first_release")).alias("span_years"),
            "total_streams",
        )
    )
