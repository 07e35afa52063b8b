"""Export-line queries against brute-force Python over the whole sf0.01 landing table."""

from __future__ import annotations

import collections
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import normalized
from trackstats import queries as Q
from trackstats.plans import cleaning, jobs, landing as plans
from trackstats.schema import CLEAN_COLUMNS
from trackstats.sources import exports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def landing(folder):
    return pq.read_table(f"{folder}/export_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def data(landing):
    return [r for r in landing if r["line_no"] > 0]


def test_csv_typed_scan(spark, folder, data):
    got = Q.csv_typed_scan(spark, folder)
    assert got.columns[:3] == ["file_name", "received_at", "line_no"]
    expected = [(r["file_name"], r["received_at"], r["line_no"], *brute.typed_row(r["line"])) for r in data]
    assert normalized([tuple(x) for x in got.collect()]) == normalized(expected)


def test_clean_tracks_rows_and_key(spark, folder, data):
    got = Q.clean_tracks_query(spark, folder)
    assert got.columns == CLEAN_COLUMNS
    rows = got.collect()
    ids = [r["song_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids) == len(data)
    expected = [tuple(brute.clean_row(r["line"])[c] for c in CLEAN_COLUMNS[1:]) for r in data]
    assert normalized([tuple(r)[1:] for r in rows]) == normalized(expected)


def test_parse_grouped_int_rows(spark, folder, data):
    got = Q.parse_grouped_int(spark, folder).collect()
    assert len(got) == 2 * len(data)
    for r in got:
        assert r["value"] == brute.grouped_int(r["raw"]), r


def test_date_from_parts_rows(spark, folder, data):
    got = Q.date_from_parts(spark, folder).collect()
    assert len(got) == len(data)
    for r in got:
        assert r["released_date"] == brute.make_date(r["released_year"], r["released_month"], r["released_day"]), r


def test_quarantine(spark, folder, data):
    got = Q.quarantine_bad_lines(spark, folder)
    expected = []
    for r in data:
        why, bad = brute.reason(r["line"])
        if why:
            expected.append((r["file_name"], r["received_at"], r["line_no"], r["line"], why, bad))
    assert normalized([tuple(x) for x in got.collect()]) == normalized(expected)
    assert {x[4] for x in expected} >= {"short", "long", "unreadable"}


def test_export_file_audit(spark, folder, landing):
    got = {(r["file_name"], r["received_at"]): r for r in Q.export_file_audit(spark, folder).collect()}
    deliveries = collections.defaultdict(list)
    for r in landing:
        deliveries[(r["file_name"], r["received_at"])].append(r)
    assert set(got) == set(deliveries)
    for key, rows in deliveries.items():
        g = got[key]
        data = [r for r in rows if r["line_no"] > 0]
        reasons = collections.Counter(brute.reason(r["line"])[0] for r in data)
        assert g["data_lines"] == len(data)
        assert g["header"] == next(r["line"] for r in rows if r["line_no"] == 0)
        assert (g["short_lines"], g["long_lines"], g["unreadable_lines"]) == (
            reasons["short"], reasons["long"], reasons["unreadable"]
        )
        exported = rows[0]["exported_at"]
        assert g["exported_at"] == exported
        assert g["lateness_hours"] == pytest.approx((key[1] - exported).total_seconds() / 3600)
        earlier = any(k[0] == key[0] and k[1] < key[1] for k in deliveries)
        assert g["redelivered"] == earlier


def _tracks(data):
    out = collections.defaultdict(list)
    for r in data:
        c = brute.clean_row(r["line"])
        out[(c["track_name"], c["artist_name"])].append((r, c))
    return out


def test_track_streams_growth(spark, folder, data):
    got = {(r["track_name"], r["artist_name"]): r for r in Q.track_streams_growth(spark, folder).collect()}
    expected = {}
    for key, recs in _tracks(data).items():
        valued = [(r["exported_at"], c["streams"]) for r, c in recs if c["streams"] is not None]
        if not valued:
            continue
        first_t = min(t for t, _ in valued)
        last_t = max(t for t, _ in valued)
        first = min(s for t, s in valued if t == first_t)
        last = max(s for t, s in valued if t == last_t)
        expected[key] = (len(valued), first_t, last_t, first, last, last - first)
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g["exports"], g["first_exported_at"], g["last_exported_at"], g["first_streams"], g["last_streams"], g["growth"]) == e


def test_upsert_latest_and_snapshot(spark, folder, data):
    got = {(r["track_name"], r["artist_name"]): r for r in Q.upsert_latest_track_stats(spark, folder).collect()}
    tracks = _tracks(data)
    assert set(got) == set(tracks)
    for key, recs in tracks.items():
        r, c = max(recs, key=lambda rc: (rc[0]["exported_at"], rc[0]["received_at"], rc[0]["file_name"], rc[0]["line_no"]))
        g = got[key]
        assert g["exported_at"] == r["exported_at"]
        for col in CLEAN_COLUMNS[1:]:
            assert g[col] == c[col], (key, col)
    snap = Q.top10_latest_snapshot(spark, folder).collect()
    values = sorted((g["streams"] for g in got.values() if g["streams"] is not None), reverse=True)[:10]
    assert sorted((r["streams"] for r in snap), reverse=True) == values


def test_heavy_artists(spark, folder, data):
    counts = collections.Counter(brute.typed_row(r["line"])[1] for r in data)
    n = len(data)
    got = {r["artist_name"]: r["est_records"] for r in Q.approx_heavy_artists(spark, folder).collect()}
    must = {a for a, c in counts.items() if a is not None and c >= 0.01 * n}
    assert must <= set(got)
    for a, est in got.items():
        assert counts[a] >= 0.009 * n
        assert abs(est - counts[a]) <= 0.001 * n


def test_approx_distinct(spark, folder, data):
    tracks = {(c["track_name"], c["artist_name"]) for c in (brute.clean_row(r["line"]) for r in data)}
    est = Q.approx_distinct_tracks_in_exports(spark, folder).first()["approx_tracks"]
    assert abs(est - len(tracks)) <= 0.05 * len(tracks)


def test_audit_lateness_ignores_session_time_zone(spark, folder):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = {(r["file_name"], r["received_at"]): r["lateness_hours"] for r in Q.export_file_audit(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = {(r["file_name"], r["received_at"]): r["lateness_hours"] for r in Q.export_file_audit(spark, folder).collect()}
    assert ny == utc


def test_track_movers(spark, folder, data):
    got = Q.track_movers(spark, folder).collect()
    per_track = collections.defaultdict(dict)
    for r in data:
        c = brute.clean_row(r["line"])
        if c["streams"] is None:
            continue
        times = per_track[(c["track_name"], c["artist_name"])]
        times[r["exported_at"]] = max(times.get(r["exported_at"], c["streams"]), c["streams"])
    changes = []
    for key, times in per_track.items():
        if len(times) >= 2:
            (t1, s1), (t2, s2) = sorted(times.items())[-2:]
            changes.append((key, s2 - s1, t1, t2))
    best = sorted((c for _, c, _, _ in changes), reverse=True)[:10]
    assert sorted((r["change"] for r in got), reverse=True) == best
    lookup = {key: (c, t1, t2) for key, c, t1, t2 in changes}
    for r in got:
        c, t1, t2 = lookup[(r["track_name"], r["artist_name"])]
        assert (r["change"], r["previous_exported_at"], r["latest_exported_at"]) == (c, t1, t2)


@pytest.mark.parametrize("name", ["csv_typed_scan", "quarantine_bad_lines", "track_streams_growth", "upsert_latest_track_stats"])
def test_landing_results_do_not_depend_on_ansi_mode(spark, sf0001, name):
    def rows(df):
        return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())

    before = spark.conf.get("spark.sql.ansi.enabled")
    out = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            out[mode] = rows(getattr(Q, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert out["true"] == out["false"]


def test_entity_tables_written_one_by_one_agree(spark, sf0001):
    single = {name: getattr(Q, f"table_{name}")(spark, sf0001) for name in ("songs", "characteristics", "playlists", "charts")}
    columns = CLEAN_COLUMNS[1:]
    joined = jobs.rejoined(single).select(*columns)
    clean = Q.clean_tracks_query(spark, sf0001).select(*columns)
    assert joined.count() == clean.count()
    assert joined.exceptAll(clean).isEmpty() and clean.exceptAll(joined).isEmpty()


def test_dense_keys_need_no_range_sort(spark, sf0001, monkeypatch):
    monkeypatch.setattr(cleaning, "STRETCH_BITS", 5)
    lines = Q.table(spark, sf0001, "export_lines")
    lines = lines.unionByName(lines.limit(40))
    keyed = plans.dense_line_keys(lines)
    assert "rangepartitioning" not in keyed._jdf.queryExecution().toString().lower()
    rows = lines.where("line_no > 0").select("exported_at", "file_name", "received_at", "line_no").collect()
    expected = [tuple(r)[1:] for r in sorted(rows)]
    assert [tuple(r)[1:] for r in sorted(keyed.collect())] == expected
    assert sorted(r[0] for r in keyed.collect()) == list(range(len(expected)))


def test_heavy_artists_stay_within_their_bounds(spark, sf0001):
    for share in (0.01, 0.002):
        lines = Q.table(spark, sf0001, "export_lines")
        exact = Counter(r["artist_name"] for r in Q.csv_typed_scan(spark, sf0001).select("artist_name").collect())
        n = exact.total()
        found = {r["artist_name"]: r["est_records"] for r in plans.heavy_artists(lines, share).collect()}
        assert None not in found and found
        assert {a for a, c in exact.items() if a is not None and c >= share * n} <= found.keys()
        assert all(exact[a] >= 0.9 * share * n and abs(exact[a] - c) <= 0.1 * share * n for a, c in found.items())


def test_plain_lines_are_checked_whole(spark, monkeypatch):
    """Made-up lines: the pattern for plain lines changes no verdict, and spares plain lines the split."""
    good = ["Song", '"A, B"', "2", "2020", "1", "2", "10", "0", "123456789012", "3", "", '"1,234"', "0", "12", "120", "C#", "Major", "50", "1.5", "", "7", "0", "9", "10"]
    change = lambda at, value: ",".join([*good[:at], value, *good[at + 1 :]])
    odd = [change(2, v) for v in ("x", "+2", "-1", "99999999999", '"2"', '"1,234"', " 2", "2.0", "٣")]
    odd += [change(18, v) for v in (".", "5.", ".5", "1e3", "NaN", "5.5.5", "-0.5")] + [change(8, "9" * 30), change(0, '"a ""b"" c"'), change(0, 'a"b'), change(0, '"open'), change(0, "a\nb"), change(23, "1\n")]
    odd += ["", ",", "," * 23, "," * 24, ",".join(good[:20]), ",".join([*good, ""]), ",".join([*good, "x"]), None]
    rows = [(i, line) for i, line in enumerate([",".join(good), ",".join(good), *odd])]
    lines = spark.createDataFrame(rows, "line_no int, line string")
    found = exports.check_lines(lines).collect()
    assert lines.where(F.col("line").rlike(exports._plain_line())).count() >= 2
    assert "_split" in exports.check_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(exports, "_plain_line", lambda: "(?!)")
    assert found == exports.check_lines(lines).collect()
