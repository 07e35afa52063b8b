"""The manifest's roots, proofs and places against a plain tree built in order."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackstats.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, id string, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])


def plain_tree(digests):
    """The root, and per leaf the digests beside its way up, level by level."""
    ways = [[] for _ in digests]
    at, level = list(range(len(digests))), digests
    while len(level) > 1:
        for i, a in enumerate(at):
            run = level[a - a % 3 : a - a % 3 + 3]
            ways[i] += ["".join(run[: a % 3]), "".join(run[a % 3 + 1 :])]
        at = [a // 3 for a in at]
        level = [h(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


def plain_manifest(rows):
    """doc_id: (leaf, subroot, root, proof)."""
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in {r[1] for r in rows}}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: plain_tree([leaf(r) for r in trees[s]]) for s in order}
    root, over = plain_tree([below[s][0] for s in order])
    return {r[0]: (leaf(r), below[s][0], root, way + over[i]) for i, s in enumerate(order) for r, way in zip(trees[s], below[s][1])}


def made_up_rows(sizes):
    rng = np.random.default_rng(5)
    ids = iter(rng.permutation(np.concatenate([np.arange(-300, 1200), rng.integers(-(2**62), 2**62, 300)])).tolist())
    texts = ["one\ntwo", "", None, "Straße\n", "x" * 5000]
    return [(next(ids), s, None if i % 7 == 0 else "en", None if i % 5 == 0 else i, texts[i % 5], "a", "b", "c") for s, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"web": 700, None: 82, "é": 81, "": 1, "z": 3, "Z": 4}, {f"s{i}": 1 for i in range(100)}, {"one": 1}])
def test_manifest_and_checks(spark, sizes):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    stored = merkle.manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in merkle.verify(stored, changed).collect()}
    expected = plain_manifest(rows)
    assert got.keys() == expected.keys()
    for row in rows:
        found = got[row[0]]
        assert (found["leaf"], found["subroot"], found["root"], found["proof"]) == expected[row[0]]
        spoilt = row[0] % 2 == 0 and "\n" in (row[4] or "")
        assert found["verified"] is not spoilt
        assert (found["folded_root"] == found["root"]) is not spoilt


def test_rows_that_share_an_id_are_one_leaf(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (1, "a", "en", 1, "y"), (2, "a", "en", 1, "z"), (None, "a", None, None, None), (None, "a", None, None, "q")]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, schema)
    stored = merkle.manifest(docs)
    again = merkle.verify(stored, spark.createDataFrame(rows[::-1], schema)).collect()
    assert sorted(str(r["doc_id"]) for r in again) == ["1", "2", "None"] and all(r["verified"] for r in again)
    fewer = {r["doc_id"]: r["verified"] for r in merkle.verify(stored, spark.createDataFrame(rows[1:], schema)).collect()}
    assert fewer == {1: False, 2: True, None: True}
    gone = {r["doc_id"]: (r["folded_root"], r["verified"]) for r in merkle.verify(stored, docs.where("doc_id = 1")).collect()}
    assert gone[2] == (None, False) and gone[1][1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert merkle.verify(merkle.manifest(docs), docs).collect() == []
