"""Texts that repeat one thing a great many times, empty tables, and guess costs against a search over all cuts."""

import itertools
import time
from math import log10

import pytest
from pyspark.sql import functions as F

from trackstats.llm import secrets, toxicity
from trackstats.llm.embedding_join import near_duplicate_vectors
from trackstats.llm.minhash import near_duplicates
from trackstats.llm.quality_model import score_quality, statistics
from trackstats.llm.secrets import WORDS, common_words, find_secrets, guess_cost, scan_secrets
from trackstats.llm.url_filter import filter_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).collect() == []
    assert scan_secrets(docs).collect() == []
    assert filter_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
    assert toxicity.score_toxicity(docs, toxicity.train(docs, docs)).collect() == []
    assert score_quality(statistics(docs), None).collect() == []


def test_no_usable_vector(spark):
    vectors = spark.createDataFrame([(1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0], None)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_duplicate_vectors(vectors).collect())) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def test_repetitive_texts_end_soon(spark):
    began = time.monotonic()
    word = spark.createDataFrame([(1, "word " * 1_000_000), (2, "other " * 1_000_000)], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates(word).where("kept").collect()} == {1, 2}
    host = "a." * 60_000 + "example.com"
    found = filter_urls(spark.createDataFrame([(f"http://{host}/en/x",)], "url string"), RULES).first()
    assert (found.rule, found.verdict) == ("example.com/en/", "block")
    # Credentials made up for this test.
    spans = find_secrets("pwd: Xk9#vQ2!mZ7& " * 100_000, {})
    assert len(spans) == 100_000
    assert time.monotonic() - began < 240


def test_values_behind_several_names_and_common_words(spark):
    # Credentials made up for this test.
    texts = ["secret = token: Xk9vQ2mZ7wLp0Rt4", "Credentials: Registered Nurse", "pwd: 1qaz2wsx3edc", *["a registered nurse"] * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert common_words(docs) == ["nurse", "registered"]
    spans = {r.doc_id: r.spans for r in scan_secrets(docs).collect()}
    assert spans[0] == "guess:16:32" and not any(spans[i] for i in range(1, len(texts)))


@pytest.mark.parametrize("value", ["dragon99", "Love2019", "qwer12ab", "zzzz", "xkcdvqmz", "1qaz", "aSdF", "ababab", "pass1999"])
def test_guess_cost_is_the_least_over_all_cuts(value):
    ranks = {w: i + 1 for i, w in enumerate(WORDS)}
    known = {}
    for start, end, cost in secrets._segments(value, ranks):
        known[start, end] = min(cost, known.get((start, end), 99))
    least = 99.0
    for n in range(len(value)):
        for cuts in itertools.combinations(range(1, len(value)), n):
            ends = [0, *cuts, len(value)]
            cost = 0.0
            for a, b in itertools.pairwise(ends):
                single = secrets._alphabet(value[a]) if b == a + 1 else 99.0
                cost += min(single, known.get((a, b), 99.0) + log10(2))
            least = min(least, cost)
    assert guess_cost(value, ranks) == pytest.approx(least)


def test_turns_and_columns_of_a_keyboard_walk():
    cost = {v: guess_cost(v, {}) for v in ("qwertyui", "qwertrew", "1qaz2wsx", "qpwoeiru")}
    assert cost["qwertyui"] < cost["qwertrew"] < cost["qpwoeiru"] and cost["1qaz2wsx"] < 7
