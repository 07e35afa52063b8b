"""Fingerprints against whole sets of shingles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackstats.llm import fingerprints as fp


def shingle_set(text, words=5):
    found = (text or "").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def made_up_pairs():
    rng = np.random.default_rng(2)
    out = []
    for n in (3, 40, 100, 3000, 3000):
        a, b = rng.integers(0, 10**6, (2, n)).astype(str)
        cut = n * 2 // 3
        out.append((" ".join(a), " ".join([*a[:cut], *b[cut:]])))
    same = "one two three four five six"
    return out + [(same, same), ("", None), (" \n", ""), ("", same), (same, "  one two\nthree four five six "), ("a " * 100_000, "a a a a a")]


def test_estimates(spark):
    pairs = made_up_pairs()
    frame = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "i int, a string, b string, fingerprint string")
    both = frame.select("i", fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    rows = both.select("i", "a", "b", fp.resemblance(a, b).alias("r"), fp.containment(a, b).alias("c"), fp.distinct_shingles(a).alias("n")).orderBy("i").collect()
    for row, (x, y) in zip(rows, pairs, strict=True):
        s, t = shingle_set(x), shingle_set(y)
        exact = len(s | t) < fp.SIZE
        assert row["a"] == sorted(set(row["a"])) and len(row["a"]) == min(len(s), fp.SIZE)
        assert row["r"] == pytest.approx(len(s & t) / len(s | t) if s | t else 1, abs=1e-9 if exact else 0.15)
        assert row["c"] == pytest.approx(len(s & t) / len(s) if s else 1, abs=1e-9 if exact else 0.25)
        assert row["n"] == pytest.approx(len(s), rel=1e-9 if exact else 0.3)
        assert (row["a"] == row["b"]) or s != t


def test_long_texts_in_parts_have_the_same_fingerprint(monkeypatch):
    texts = [" ".join(str(i * i % 997) for i in range(n)) for n in (1, 4, 5, 6, 200, 333)] + ["", " \n ", "x" * 500 + " y", "y " + "é" * 500]
    whole = fp.text_fingerprints(texts)
    monkeypatch.setattr(fp, "LONG", 0)
    monkeypatch.setattr(fp, "PART", 3)
    for a, b in zip(whole, fp.text_fingerprints(texts), strict=True):
        assert a.tolist() == b.tolist()


def test_a_group_has_the_fingerprint_of_all_its_texts(spark):
    texts = [(["web", "news", None][i % 3], " ".join(str(i * j % 991) for j in range(50))) for i in range(300)] + [("web", None), ("none", "")]
    frame = spark.createDataFrame(texts, "source string, text string").repartition(7)
    merged = fp.merge_groups(frame.select("source", fp.fingerprint(F.col("text")).alias("fingerprint")), "source")
    found = {r["source"]: r["fingerprint"] for r in merged.collect()}
    assert len(found) == 4 and found["none"] == []
    for source in ("web", "news", None):
        parts = fp.text_fingerprints([t or "" for s, t in texts if s == source])
        assert found[source] == fp.smallest(parts).tolist()


def test_empty_table(spark):
    none = spark.createDataFrame([], "source string, text string").select("source", fp.fingerprint(F.col("text")).alias("fingerprint"))
    assert fp.merge_groups(none, "source").collect() == []
