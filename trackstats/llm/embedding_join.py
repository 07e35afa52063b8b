"""Near-duplicate embeddings: an epsilon grid order join on leading principal directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.graph import linked_components
from trackstats.session import shared_dir

# Vectors in one interval of the sequence; a task holds two intervals at a time.
INTERVAL = 2048
# Vectors compared by one matrix product.
LEAF = 256
# Intervals below each node of the hierarchy, as a power of two.
FANOUT_BITS = 3
DIRECTIONS = 8

INTERVALS = "label int, dim int, at long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"


def principal_directions(vectors: DataFrame, most: int = DIRECTIONS) -> np.ndarray | None:
    """Leading directions (dim x k) of the vectors of the commonest length; None if there is nothing to fit."""
    lengths = vectors.groupBy("dim").count().orderBy(F.desc("count"), "dim").limit(1).collect()
    if not lengths or lengths[0]["count"] < 2:
        return None
    dim = lengths[0]["dim"]
    unit = F.transform("embedding", lambda x: x / F.col("norm"))
    same = vectors.where(F.col("dim") == dim).select(array_to_vector(unit).alias("v"))
    return PCA(k=min(most, dim), inputCol="v", outputCol="p").fit(same).pc.toArray()


def _units(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def project(units: np.ndarray, directions: np.ndarray | None) -> np.ndarray:
    """Coordinates on the directions. Vectors of another length get zeros: never skipped, always compared."""
    if directions is None or units.shape[1] != len(directions):
        return np.zeros((len(units), 1 if directions is None else directions.shape[1]))
    return units @ directions


def _apart(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two runs of points are farther apart than ``reach``."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > reach * reach


def join_intervals(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i in a, j in b) of unit vectors with ``cosine`` or more; each pair once, i < j if ``same``.

    Splits the longer run in two until both are leaves, and drops a pair of runs as soon
    as their boxes are provably too far apart.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if same and m <= i or _apart(pa[i:j], pb[k:m], reach):
            continue
        if max(j - i, m - k) > LEAF:
            if j - i >= m - k:
                half = (i + j) // 2
                todo += [(i, half, k, m), (half, j, k, m)]
            else:
                half = (k + m) // 2
                todo += [(i, j, k, half), (i, j, half, m)]
            continue
        x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
        x, y = x + i, y + k
        found.append((x[x < y], y[x < y]) if same else (x, y))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n points with links i-j: the smallest point that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _intervals(vectors: DataFrame, directions: np.ndarray | None, cosine: float) -> DataFrame:
    """The vectors in epsilon grid order, cut into intervals of one label with a bounding box each."""
    cell = max(1e-6, float(np.sqrt(max(0.0, 2 - 2 * cosine))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.zeros((len(batch), DIRECTIONS), np.int64)
            for _, rows in batch.reset_index(drop=True).groupby("dim"):
                at = project(_units(np.stack(rows["embedding"].to_numpy())), directions)
                cells[rows.index, : at.shape[1]] = np.floor(at / cell)
            yield batch.assign(cells=list(cells))

    placed = vectors.select("node", "label", "dim", "n", "embedding").mapInPandas(
        place, "node long, label int, dim int, n long, embedding array<float>, cells array<long>"
    ).checkpoint()
    order = ["label", "dim", *[F.col("cells")[k] for k in range(DIRECTIONS)], "node"]
    parts = max(1, -(-placed.count() // (4 * INTERVAL)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = 0
        for batch in batches:
            for (label, dim), rows in batch.groupby(["label", "dim"], sort=False):
                for begin in range(0, len(rows), INTERVAL):
                    part = rows.iloc[begin : begin + INTERVAL]
                    raw = np.stack(part["embedding"].to_numpy()).astype("<f4")
                    box = project(_units(raw), directions)
                    nodes, copies = (part[c].to_numpy().astype("<i8").tobytes() for c in ("node", "n"))
                    yield pd.DataFrame([(label, dim, at, box.min(0), box.max(0), nodes, copies, raw.tobytes())], columns=["label", "dim", "at", "low", "high", "nodes", "copies", "vectors"])
                    at += 1

    cuts = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(cut, INTERVALS)
    return cuts.withColumn("part", F.spark_partition_id().cast("long")).checkpoint()


def near_intervals(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of intervals of one label whose boxes lie within ``reach``.

    Works down a hierarchy over the sequence: a pair of nodes is opened only if the boxes
    around all their intervals are near, so distant stretches are skipped as a whole.
    """
    top = int(boxes.agg(F.max("at")).first()[0] or 0).bit_length()
    levels = range(-(-top // FANOUT_BITS) * FANOUT_BITS, -1, -FANOUT_BITS)
    width = boxes.select(F.max(F.size("low"))).first()[0] or 0
    flat = boxes.select("label", "dim", "at", *[F.col("low")[k].alias(f"l{k}") for k in range(width)], *[F.col("high")[k].alias(f"h{k}") for k in range(width)])
    pairs = flat.select("label", "dim", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for shift in levels:
        nodes = flat.groupBy("label", "dim", F.shiftright("at", shift).alias("id")).agg(
            *[F.min(f"l{k}").alias(f"l{k}") for k in range(width)], *[F.max(f"h{k}").alias(f"h{k}") for k in range(width)]
        )
        up = F.shiftright("id", FANOUT_BITS)
        left, right = nodes.withColumn("a", up).alias("x"), nodes.withColumn("b", up).alias("y")
        gaps = [F.greatest(F.lit(0.0), F.col(f"x.l{k}") - F.col(f"y.h{k}"), F.col(f"y.l{k}") - F.col(f"x.h{k}")) for k in range(width)]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach
        opened = pairs.join(left, ["label", "dim", "a"]).join(right, ["label", "dim", "b"]).where((F.col("x.id") <= F.col("y.id")) & near)
        pairs = opened.select("label", "dim", F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return pairs


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors (``embedding``) are linked when their labels are equal and not NULL and their
    cosine is ``cosine`` or more. ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id reachable by links, and that vector is ``kept``.
    NULL vectors, zero vectors and those with NULL or non-finite components link with
    nothing, and neither do vectors of different lengths.

    Equal vectors are compared once. A task counts the links of two intervals and returns
    one row per linked vector with the component it has there, never the pairs, so a
    group of near copies costs rows in proportion to its size.
    """
    shared_dir(vectors.sparkSession)
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    sound = vectors.where(F.col("label").isNotNull() & x.isNotNull()).where(~odd).where(norm > 0).select("vec_id", F.col("label").cast("int").alias("label"), x.cast("array<float>").alias("embedding"))
    classes = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")).select("*", F.size("embedding").alias("dim"), norm.alias("norm")).checkpoint()
    if classes.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    directions = principal_directions(classes)
    cuts = _intervals(classes, directions, cosine)
    bits = int(cuts.agg(F.max("at")).first()[0] or 0).bit_length()
    cuts = cuts.withColumn("at", F.shiftleft("part", bits) + F.col("at")).drop("part")
    pairs = near_intervals(cuts.select("label", "dim", "at", "low", "high"), float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9)

    def links(two: pd.DataFrame) -> pd.DataFrame:
        two = two.sort_values("at")
        sides = []
        for row in (two.iloc[0], two.iloc[-1]):
            units = _units(np.frombuffer(row["vectors"], "<f4").reshape(-1, row["dim"]))
            sides.append((units, project(units, directions), np.frombuffer(row["nodes"], "<i8"), np.frombuffer(row["copies"], "<i8")))
        (ua, pa, na, ca), (ub, pb, nb, cb) = sides
        same = len(two) == 1
        i, j = join_intervals(ua, ub, pa, pb, cosine, same)
        shift = 0 if same else len(na)
        nodes, size = (na, len(na)) if same else (np.concatenate([na, nb]), len(na) + len(nb))
        count = np.bincount(i, cb[j], size) + np.bincount(j + shift, ca[i], size)
        some = np.flatnonzero(count)
        return pd.DataFrame({"node": nodes[some], "links": count[some].astype(np.int64), "root": nodes[_roots(size, i, j + shift)[some]]})

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("at"))
    held = sides.join(cuts.select("at", "dim", "nodes", "copies", "vectors"), "at")
    linked = held.groupBy("a", "b").applyInPandas(links, "node long, links long, root long").checkpoint()
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    components = linked_components(linked.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    known = classes.join(components, "node", "left").join(counts, "node", "left").select("label", "embedding", F.coalesce("component", "node").alias("component"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = sound.join(known, ["label", "embedding"]).select(F.col("vec_id").alias("of"), "component", "n_links").distinct()
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
