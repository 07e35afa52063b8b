"""Quality classifier: gradient-boosted trees over document statistics, scored as flat arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.quality_rules import measure

STATISTICS = ("n_words", "mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_ratio", "n_lines")


class Trees(NamedTuple):
    """A forest in arrays: node k of tree t asks whether feature[t, k] <= limit[t, k].

    ``left`` and ``right`` are the next nodes; a leaf leads to itself and adds ``value``.
    """

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int


def flatten(description: str, weights: list[float]) -> Trees:
    """Arrays from a fitted model's ``toDebugString`` and tree weights."""
    trees = []
    for text, weight in zip(re.split(r"Tree \d+ \(weight [^)]*\):", description)[1:], weights, strict=True):
        lines = iter([line.strip() for line in text.splitlines() if line.strip()])
        nodes: list[list[float]] = []

        def read(lines=lines, nodes=nodes, weight=weight) -> tuple[int, int]:
            """Read one subtree; its first node and its depth."""
            at, line = len(nodes), next(lines)
            nodes.append([0, np.inf, at, at, 0.0])
            if line.startswith("Predict:"):
                nodes[at][4] = weight * float(line.removeprefix("Predict:"))
                return at, 0
            feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            left, a = read()
            next(lines)  # Else
            right, b = read()
            nodes[at] = [int(feature), float(limit), left, right, 0.0]
            return at, 1 + max(a, b)

        trees.append((read()[1], nodes))
    most = max(len(nodes) for _, nodes in trees)
    table = np.array([nodes + [[0, np.inf, 0, 0, 0.0]] * (most - len(nodes)) for _, nodes in trees])
    whole = [table[:, :, k].astype(np.int64) for k in (0, 2, 3)]
    return Trees(whole[0], table[:, :, 1], whole[1], whole[2], table[:, :, 4], max(depth for depth, _ in trees))


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of ``x``: all rows go down one level of a tree at a time."""
    margin, rows = np.zeros(len(x)), np.arange(len(x))
    for t in range(len(trees.value)):
        at = np.zeros(len(x), np.int64)
        for _ in range(trees.depth):
            below = x[rows, trees.feature[t, at]] <= trees.limit[t, at]
            at = np.where(below, trees.left[t, at], trees.right[t, at])
        margin += trees.value[t, at]
    return 1 / (1 + np.exp(-2 * margin))


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text, as doubles."""
    return measure(docs).select("doc.doc_id", *[F.col(c).cast("double").alias(c) for c in STATISTICS])


def train(labelled: DataFrame, trees: int = 10, depth: int = 4) -> Trees | None:
    """Fit on all rows of statistics with a ``quality`` of 0 or 1; None without both labels."""
    rows = labelled.where(F.col("quality").isin(0, 1)).withColumn("label", F.col("quality").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, stepSize=0.3, seed=1, cacheNodeIds=False).fit(vectors.select("features", "label"))
    return flatten(model.toDebugString, model.treeWeights)


def score_quality(measured: DataFrame, trees: Trees | None) -> DataFrame:
    """(doc_id, score): 0 to 1, higher for likelier good quality. Without a model every score is 0.5."""
    if trees is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": predict(trees, batch[list(STATISTICS)].to_numpy())})

    return measured.mapInPandas(score, "doc_id long, score double")
