"""Ranked lexical search against a plain scoring of every document."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from trackstats.llm import lexical_search
from trackstats.llm.lexical_search import search, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank string, score string, item string"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item_id, query in items:
        ranked = []
        for doc_id, c in counts:
            score = 0
            for t in terms(query):
                if c[t]:
                    m = 100 - 75 + 75 * c.total() * n_docs // n_words
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if missing else doc_id, -score) for i, (score, missing, doc_id) in enumerate(sorted(ranked)[:k])]
    return sorted(out, key=str)


def made_up_docs(n=400):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "été", "x-y"]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 80), p=weights / weights.sum())) for _ in range(n)]
    texts += ["", None, " -- ", texts[5], texts[5], texts[5].upper(), "w1 " * 50_000, "w59"]
    return [(i, t, "a", "b", "c") for i, t in enumerate(texts)] + [(None, texts[7], None, None, None), (3, texts[9], None, None, None)]


@pytest.mark.parametrize("k", [1, 10])
def test_equals_scoring_every_document(spark, k):
    docs = made_up_docs()
    items = [(1, "w50 w3 W3 w2 w1"), (2, docs[5][1]), (3, None), (4, "unknown"), (5, "ÉTÉ Straße w0"), (None, "w59 w58 w57")]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    found = search(frame, spark.createDataFrame(items + items[:1], "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, k)


def test_small_parts_and_several_passes_change_nothing(spark, monkeypatch):
    docs = made_up_docs(100)
    items = [(i, f"w{i} w{i + 1} w0") for i in range(20)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 5)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(none, items).collect() == []
    assert search(spark.createDataFrame([(1, "w1", "", "", "")], DOCS), items.limit(0)).collect() == []


def test_few_accumulators_give_the_best_documents():
    """Only documents with a rare term get an accumulator, and still the best are exact."""
    rng = np.random.default_rng(1)
    n = 2000
    texts = [{0: 1, **({1: 1} if i % 50 == 0 else {}), **({2: int(rng.integers(1, 5))} if i % 2 else {})} for i in range(n)]
    keys, values = [np.array(list(t)) for t in texts], [np.array(list(t.values())) for t in texts]
    lengths = np.array([v.sum() for v in values])
    postings = lexical_search.build_postings(lengths, keys, values, 3, n, int(lengths.sum()))
    query = lexical_search.Query(np.array([1, 2, 0]), np.array([4000, 600, 1]))
    found = lexical_search.scores(query, postings, 10)
    every = lexical_search.scores(query, postings, n + 1)
    assert np.count_nonzero(found) == 40 and np.count_nonzero(every) == n
    ids, missing = np.arange(n), np.zeros(n, bool)
    assert lexical_search.best(found, ids, missing, 10).tolist() == lexical_search.best(every, ids, missing, 10).tolist()


def test_long_text_is_taken_whole(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 7)
    text = "Ab,cd " * 1000 + "é" * 50
    assert term_counts(text.encode()) == Counter({b"ab": 1000, b"cd": 1000, ("é" * 50).encode(): 1})
