"""The artist catalogue against a plain reading of the credits, and its ids over several runs."""

from __future__ import annotations

from collections import Counter

from trackstats import queries as Q
from trackstats.plans.artists import ARTISTS, artist_songs, update_artist_catalogue
from trackstats.sources.snapshots import SnapshotStore

SONGS = "song_id long, artist_name string"
# Credits made up for this test: case variants, repeated names, empty pieces.
CREDITS = ["Ana, Bo", "ANA,ana , Cy", "ana", " Bo ,, bo", "Ána", "A na", None, "", " , ", "bo, Ana, BO", "Éa", "éa"]


def plain_catalogue(rows):
    """{(song_id, position): (lower-case name, spelling in use, credited_as)}"""
    names = {i: [n for n in (p.strip(" ") for p in (credit or "").split(",")) if n] for i, credit in rows}
    counts = Counter(n for listed in names.values() for n in set(listed))
    usual = {}
    for name, n in counts.items():
        usual[name.lower()] = min(usual.get(name.lower(), (0, "")), (-n, name))
    out = {}
    for i, listed in names.items():
        lower = [n.lower() for n in listed]
        out |= {(i, at + 1): (n.lower(), usual[n.lower()][1], n) for at, n in enumerate(listed) if lower.index(n.lower()) == at}
    return out


def check(df, rows):
    found = {(r["song_id"], r["position"]): r for r in df.collect()}
    expected = plain_catalogue(rows)
    assert found.keys() == expected.keys()
    ids = {}
    for key, (lower, artist, credited) in expected.items():
        assert (found[key]["artist"], found[key]["credited_as"]) == (artist, credited)
        assert ids.setdefault(lower, found[key]["artist_id"]) == found[key]["artist_id"]
    assert len(set(ids.values())) == len(ids) and None not in ids.values()
    return ids


def test_catalogue_of_all_songs(spark, sf0001):
    rows = [(r["song_id"], r["artist_name"]) for r in Q.table(spark, sf0001, "songs").select("song_id", "artist_name").collect()]
    check(Q.artist_catalogue(spark, sf0001), rows)


def test_ids_stay_when_songs_come_and_go(spark, scratch):
    store, rows = SnapshotStore(scratch), list(enumerate(CREDITS))
    update_artist_catalogue(spark, spark.createDataFrame(rows, SONGS), store)
    before = check(artist_songs(spark, store), rows)
    # Ana disappears, the others change case, and new artists join.
    later = [(i, c.upper()) for i, c in rows if c and "ana" not in c.lower()] + [(99, "Dee, Bo")]
    update_artist_catalogue(spark, spark.createDataFrame(later, SONGS), store)
    after = check(artist_songs(spark, store), later)
    assert all(after[name] == before[name] for name in after.keys() & before.keys())
    assert after["dee"] > max(before.values())
    assert store.read(spark, ARTISTS).count() == len(before.keys() | after.keys())


def test_no_songs(spark, scratch):
    store = SnapshotStore(scratch)
    update_artist_catalogue(spark, spark.createDataFrame([], SONGS), store)
    assert artist_songs(spark, store).collect() == []
