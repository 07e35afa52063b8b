"""Toxic texts by compression distance: how much shorter a window gets with toxic text in zstandard's dictionary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts of each label that a model is fitted on: half for the dictionaries, half for the thresholds.
SAMPLE = 2500
# Of a longer text, windows from all over it make up this many bytes of the sample. Scoring takes whole texts.
SAMPLE_BYTES = 20_000
# Windows that the ordinary dictionary is trained on, taken evenly from that half of the sample.
ORDINARY_WINDOWS = 40_000
WINDOW = 56
ORDINARY_BYTES, TOXIC_BYTES = 8192, 1024
# Beginnings of words that tell toxic texts: their lengths, with the space before and after the word.
HEADS = range(4, 13)
# Share of the toxic texts that must hold one.
TELLING_SHARE = 0.05


class Model(NamedTuple):
    """Two dictionaries and the weights that turn a text's gains into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def windows(text: str, size: int = WINDOW) -> Iterator[bytes]:
    """The whole text in pieces of about ``size`` bytes, cut after a space if one is near."""
    data, at = text.lower().encode(), 0
    while at < len(data):
        end = at + size
        if end < len(data):
            space = data.find(b" ", end, end + 40)
            end = space + 1 if space >= 0 else end
        yield data[at:end]
        at = end


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    """Compresses short windows against a dictionary of plain text, with no optional headers."""
    shape = dict(window_log=14, hash_log=12, chain_log=12, search_log=6, min_match=3, strategy=zstd.STRATEGY_GREEDY)
    params = zstd.ZstdCompressionParameters(**shape, write_content_size=False, write_dict_id=False, write_checksum=False)
    return zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT), compression_params=params)


def gains(text: str, ordinary: bytes, toxic: bytes) -> list[float]:
    """What toxic text in the dictionary saves, over all windows: mean bytes, shares saving 2 to 5 bytes or more, most bytes.

    The second dictionary is the toxic one in front of the ordinary one, so that ordinary
    words compress alike under both. An empty text gains nothing.
    """
    plain, both = compressor(ordinary), compressor(toxic + ordinary)
    saved = np.array([len(plain.compress(w)) - len(both.compress(w)) for w in windows(text)] or [0])
    return [float(saved.mean()), *(float((saved >= n).mean()) for n in (2, 3, 4, 5)), min(float(saved.max()), 10.0)]


def evenly(items: list, most: int) -> list:
    """At most ``most`` of ``items``, at equal distances."""
    return items if len(items) <= most else [items[i * len(items) // most] for i in range(most)]


def telling_heads(texts: DataFrame) -> set[str]:
    """Beginnings of words that many toxic texts (``toxic`` = 1) hold, ten times the share of ordinary ones.

    Counted by Spark over (text, toxic), the sample.
    """

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {f" {w} " for w in text.lower().split()}
                counts[toxic].update({w[:n] for w in words for n in HEADS if n <= len(w)})
            yield pd.DataFrame([(p, n, t) for t in (0, 1) for p, n in counts[t].items()], columns=["head", "n", "toxic"])

    sizes = dict(texts.groupBy("toxic").count().collect())
    held = texts.mapInPandas(heads, "head string, n long, toxic int").groupBy("head").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    share = F.col("bad") / float(sizes.get(1, 1))
    telling = held.where((F.col("bad") >= 3) & (share >= TELLING_SHARE) & (share > 10 * (F.col("good") + 0.5) / float(sizes.get(0, 1))))
    return {r["head"] for r in telling.select("head").collect()}


def telling_words(text: str, heads: set[str]) -> bytes:
    """The words of a text that begin with one of ``heads``: what is left of it without the words that ordinary texts use."""
    words = [f" {w} " for w in text.lower().split()]
    return "".join(w for w in words if any(w[:n] in heads for n in HEADS)).encode()


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary trained on ``texts``; with too little text to train on, the text as it is."""
    try:
        return zstd.train_dictionary(size, texts).as_bytes()
    except zstd.ZstdError:
        return b"".join(texts)[-size:] or b" "


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-5) -> np.ndarray:
    """Weights (first the constant) of a logistic model, both labels counting alike, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + ridge * w
        w -= np.linalg.solve(x.T * (share * p * (1 - p)) @ x + ridge * np.eye(len(w)), gradient)
    return w


def _sample(docs: DataFrame, labels: DataFrame, sample: int) -> pd.DataFrame:
    """(at, toxic, text) of at most ``sample`` texts per label.

    The ids are chosen from the labels alone, so documents are read once and not shuffled.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("at"))
    chosen = [r for t in (0, 1) for r in known.where(F.col("toxic") == t).distinct().orderBy("at").limit(sample).collect()]
    ids = docs.sparkSession.createDataFrame(chosen, known.schema)

    @F.pandas_udf("string")
    def excerpt(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if len(t) <= SAMPLE_BYTES else b"".join(evenly(list(windows(t)), SAMPLE_BYTES // WINDOW)).decode(errors="ignore"))

    texts = docs.where(F.col("text") != "").select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("at", "toxic", excerpt("text").alias("text"))
    return texts.dropDuplicates(["at", "toxic"]).toPandas().sort_values(["at", "toxic"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit a model on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic), on at most ``sample`` texts of each label.

    Both dictionaries are trained by zstandard: the ordinary one on windows of ordinary
    texts, the toxic one on what toxic texts hold beyond those. NULL and empty texts and
    labels other than 0 and 1 are left out. None without texts of both labels.
    """
    rows = _sample(docs, labels, sample)
    if rows["toxic"].nunique() < 2:
        return None
    first = rows["at"] % 2 == 0
    halves = [rows[first], rows[~first]] if rows[first]["toxic"].nunique() == rows[~first]["toxic"].nunique() == 2 else [rows, rows]
    heads = telling_heads(docs.sparkSession.createDataFrame(halves[0][["text", "toxic"]]).repartition(8))
    beyond = [telling_words(text, heads) for text in halves[0].query("toxic == 1")["text"]]
    toxic = dictionary([words for words in beyond if words], TOXIC_BYTES)
    ordinary = dictionary(evenly([w for text in halves[0].query("toxic == 0")["text"] for w in windows(text)], ORDINARY_WINDOWS), ORDINARY_BYTES)
    x = np.array([gains(text, ordinary, toxic) for text in halves[1]["text"]])
    return Model(ordinary, toxic, tuple(fit_logistic(x, halves[1]["toxic"].to_numpy())))


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score): 0 to 1 for every whole text, higher for likelier toxic. NULL counts as empty.

    Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([gains(text, model.ordinary, model.toxic) for text in texts]).reshape(-1, len(model.weights) - 1)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30))))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))
