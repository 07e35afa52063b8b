"""The catalogue of single artists: joint credits split, spelling variants merged, ids that stay.

Names that are equal in lower case are one artist; accents and inner spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.operators.keys import add_dense_key
from trackstats.schema import KEY
from trackstats.session import shared_dir
from trackstats.sources.snapshots import SnapshotStore

ARTISTS = "artists"
SONG_ARTISTS = "song_artists"


def listed_names(credit: Column) -> Column:
    """The names of a credit as written: split at commas, spaces trimmed, empty ones dropped."""
    return F.filter(F.transform(F.split(credit, ","), lambda x: F.trim(x)), lambda x: x != "")


def mentions(songs: DataFrame) -> DataFrame:
    """One row per song and artist: (song_id, position, artist_key, credited_as), for the artist's first mention."""
    names = songs.where(F.col("artist_name").isNotNull()).select(KEY, listed_names(F.col("artist_name")).alias("names"))
    keys = names.select(KEY, "names", F.transform("names", lambda x: F.lower(x)).alias("keys"))
    every = F.transform("names", lambda x, i: F.struct((i + 1).alias("position"), F.get("keys", i).alias("artist_key"), x.alias("credited_as")))
    first = F.filter(every, lambda m: F.array_position("keys", m["artist_key"]) == m["position"])
    return keys.select(KEY, F.inline(first))


def preferred_spellings(songs: DataFrame) -> DataFrame:
    """(artist_key, artist): the spelling found in the most songs, the first in code point order of equal ones."""
    names = songs.where(F.col("artist_name").isNotNull()).select(F.explode(F.array_distinct(listed_names(F.col("artist_name")))).alias("name"))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("name").alias("artist_key")).agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("artist"))


def update_artist_catalogue(spark: SparkSession, songs: DataFrame, store: SnapshotStore) -> None:
    """Write the tables ``artists`` (artist_id, artist) and ``song_artists`` (song_id, artist_id, position, credited_as).

    Both go live together. An artist that the store knows keeps its id, also when another
    spelling has become the usual one; new artists get the next free ids.
    """
    shared_dir(spark)
    found = preferred_spellings(songs).checkpoint()
    change = store.begin(spark)
    known, start = None, 1
    if change.exists(spark, ARTISTS):
        known = change.read(spark, ARTISTS).select("artist_id", F.lower("artist").alias("artist_key"), F.col("artist").alias("earlier"))
        start = (known.agg(F.max("artist_id")).first()[0] or 0) + 1
        new = found.join(known, "artist_key", "left_anti")
    else:
        new = found
    artists = add_dense_key(new, ["artist_key"], name="artist_id", start=start)
    if known is not None:
        # Artists without songs today stay, so that their ids are never given to others.
        kept = known.join(found, "artist_key", "left").select("artist_id", "artist_key", F.coalesce("artist", "earlier").alias("artist"))
        artists = artists.unionByName(kept)
    artists = artists.checkpoint()
    change.write(artists.select("artist_id", "artist"), ARTISTS)
    change.write(mentions(songs).join(artists, "artist_key").select(KEY, "artist_id", "position", "credited_as"), SONG_ARTISTS)
    change.commit(spark)


def artist_songs(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The stored catalogue, one row per song and artist: (song_id, position, artist_id, artist, credited_as)."""
    view = store.begin(spark)
    return view.read(spark, SONG_ARTISTS).join(view.read(spark, ARTISTS), "artist_id").select(KEY, "position", "artist_id", "artist", "credited_as")
