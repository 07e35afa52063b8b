"""Ranked lexical search: every query takes its terms one at a time, the rarest first, with few accumulators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.topk import top_k_per_group

# Bytes of query texts searched in one pass over the documents; their terms go to every task.
QUERY_BYTES = 8 << 20
# Postings held by a task at once.
POSTINGS = 1 << 22
# Bytes of one text split into terms at once.
PIECE = 1 << 20

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z are lower-cased.
# The table works on UTF-8 bytes and turns every separator into a space.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))

FOUND = "item int, doc_id long, score long"
FOUND_BATCH = pa.schema({"item": pa.int32(), "doc_id": pa.int64(), "score": pa.int64()})


def term_counts(text: bytes | None) -> Counter[bytes]:
    """Occurrences of every term of a UTF-8 text; none for NULL. Long texts are taken piece by piece."""
    counts: Counter[bytes] = Counter()
    plain, begin = (text or b"").translate(TERM_BYTES), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + PIECE)
        end = len(plain) if end < 0 else end
        counts.update(plain[begin:end].split())
        begin = end
    return counts


class Query(NamedTuple):
    """The terms of a query, the rarest first, and what one full unit of impact of each is worth."""

    terms: np.ndarray
    weights: np.ndarray


class Postings(NamedTuple):
    """The documents that hold each term, in order: those of term t are ``start[t]`` to ``start[t + 1]``."""

    start: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    highest: np.ndarray
    n_docs: int


def build_postings(lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], n_terms: int, n_docs: int, n_words: int) -> Postings:
    """Postings of some documents, of which ``n_docs`` with ``n_words`` terms exist in all.

    A term's impact grows with its count and shrinks with the length of the document.
    """
    doc = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    term, count = np.concatenate(terms), np.concatenate(counts)
    damping = 100 - 75 + (75 * lengths * n_docs) // n_words
    impact = (1_000_000_000 * count) // (1000 * count + 8 * damping[doc])
    order = np.argsort(term, kind="stable")
    start = np.searchsorted(term[order], np.arange(n_terms + 1))
    highest = np.zeros(n_terms, np.int64)
    np.maximum.at(highest, term, impact)
    return Postings(start, doc[order], impact[order], highest, len(terms))


def scores(query: Query, postings: Postings, k: int) -> np.ndarray:
    """The score of every document that can be among the ``k`` best; others may stay at 0 or below their due.

    Each term opens an accumulator for every document that holds it, until ``k`` partial
    scores exceed all that the remaining terms can add. No other document can overtake
    those, so from then on only the documents with an accumulator are looked up.
    """
    score = np.zeros(postings.n_docs, np.int64)
    bounds = query.weights * postings.highest[query.terms]
    remaining = bounds.sum() - np.cumsum(bounds)
    at = 0
    while at < len(query.terms):
        run = slice(*postings.start[query.terms[at] : query.terms[at] + 2])
        score[postings.doc[run]] += query.weights[at] * postings.impact[run]
        at += 1
        if np.count_nonzero(score > remaining[at - 1]) >= k:
            break
    opened = np.flatnonzero(score)
    for term, weight in zip(query.terms[at:], query.weights[at:], strict=True):
        run = slice(*postings.start[term : term + 2])
        doc = postings.doc[run]
        if len(doc):
            place = np.minimum(np.searchsorted(doc, opened), len(doc) - 1)
            held = doc[place] == opened
            score[opened[held]] += weight * postings.impact[run][place[held]]
    return score


def best(score: np.ndarray, ids: np.ndarray, missing: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` documents with the highest scores above 0, ties by id, those without an id last."""
    some = np.flatnonzero(score)
    if len(some) > k:
        some = some[score[some] >= np.partition(score[some], -k)[-k]]
    return some[np.lexsort((ids[some], missing[some], -score[some]))][:k]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """How many documents hold each term; then how many hold any, and the length of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                held[[vocabulary[t] for t in counts if t in vocabulary]] += 1
                held[-2:] += bool(counts), counts.total()
        some = np.flatnonzero(held)
        yield pa.record_batch([some, held[some]], ["term", "n"])

    held = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in _texts(docs).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return held


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(item, doc_id, score, rank) for the queries ``texts``, each known by its place in the list."""
    wanted = [term_counts(None if text is None else text.encode()) for text in texts]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for counts in wanted for term in counts))}
    *held, n_docs, n_words = _frequencies(docs, vocabulary).tolist()
    weight = [floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in held]
    queries = []
    for counts in wanted:
        terms = sorted((vocabulary[t] for t in counts), key=lambda t: (held[t], t))
        repeats = {vocabulary[t]: n for t, n in counts.items()}
        queries.append(Query(np.array(terms, np.int64), np.array([weight[t] * repeats[t] for t in terms], np.int64)))

    def answer(ids: list[int | None], lengths: list[int], terms: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        postings = build_postings(np.array(lengths), terms, counts, len(vocabulary), n_docs, n_words)
        missing = np.array([i is None for i in ids])
        known = np.array([i or 0 for i in ids], np.int64)
        found = []
        for item, query in enumerate(queries):
            score = scores(query, postings, k)
            found += [{"item": item, "doc_id": ids[d], "score": score[d]} for d in best(score, known, missing, k)]
        return pa.RecordBatch.from_pylist(found, FOUND_BATCH)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = ([], [], [], []), 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                counts = term_counts(text.as_py())
                known = [(vocabulary[t], n) for t, n in counts.items() if t in vocabulary]
                if not known:
                    continue
                pairs = np.array(known, np.int64)
                for column, value in zip(part, (doc_id.as_py(), counts.total(), pairs[:, 0], pairs[:, 1]), strict=True):
                    column.append(value)
                held += len(known)
                if held >= POSTINGS:
                    yield answer(*part)
                    part, held = ([], [], [], []), 0
        if held:
            yield answer(*part)

    return top_k_per_group(_texts(docs).mapInArrow(search, FOUND), "item", "score", k, tiebreak=["doc_id"])


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that rank highest for each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` has item_id and text, the query. Ranks run from
    1; equal scores rank by doc_id, documents without an id last. Documents with a score
    of 0 are not listed, so a query without terms, or with unknown ones only, has no rows.
    NULL texts hold no terms. Rows of ``docs`` that share an id rank as documents of their own;
    equal rows of ``items`` are one query.

    Documents are never shuffled: one pass counts in how many of them each query term
    occurs, and a second scores them where they lie. A task returns its ``k`` best
    documents per query. Query texts beyond ``QUERY_BYTES`` take further passes.
    """
    spark = docs.sparkSession
    queries = items.select("item_id", "text").distinct()
    passes = (queries.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = _search(docs, [row["text"] for row in rows], k).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
