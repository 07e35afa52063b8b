"""Merkle manifest of a dataset: one root for all documents, and for each one a short proof that it is unchanged.

Documents form one tree per source, in the order of their ids, and the roots of these form
the tree above. Where a document stands in its tree follows from bitmaps of the ids: its
place is the number of ids below its own. Documents are thus never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.operators.keys import ordered_positions
from trackstats.session import shared_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Consecutive nodes that make one node of the next level.
RUN = 3
# Nodes that one array holds and one task reduces: four levels.
BLOCK = RUN**4
# Words of the bitmap below one entry of its directory, as a power of two.
DIRECTORY_BITS = 20


def combine(digests: Sequence[str]) -> str:
    """The node above ``digests``."""
    return sha256("".join(digests).encode()).hexdigest()


def levels(digests: Sequence[str], alone: bool) -> list[Sequence[str]]:
    """The nodes of a block level by level. A block alone in its tree ends with one node, others have all levels."""
    found, size = [digests], BLOCK
    while len(found[-1]) > 1 or not alone and size > 1:
        below = found[-1]
        found.append([combine(below[i : i + RUN]) for i in range(0, len(below), RUN)])
        size //= RUN
    return found


def siblings(nodes: list[Sequence[str]], slot: int) -> list[str]:
    """The way from a slot to the top of its block: per level, what stands left and right of the node in its run."""
    way = []
    for level in nodes[:-1]:
        first = slot - slot % RUN
        way += ["".join(level[first:slot]), "".join(level[slot + 1 : first + RUN])]
        slot //= RUN
    return way


def fold(digest: str, way: Sequence[str]) -> str:
    """The root that follows from a leaf and its way up."""
    for left, right in zip(way[::2], way[1::2], strict=True):
        digest = combine([left, digest, right])
    return digest


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """sha256 of the fields, each written as its length in UTF-8 bytes, a colon and its value; NULL as a dash."""
    written = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in written]), 256)


def leaf_digests(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """(tree, id, digest, n_rows): one leaf per source and doc_id.

    Rows that share both are one leaf, whose digest covers the number of rows and the sum of
    their digests, in four parts: any order of them gives the same. Rows without an id
    take the lowest id there is.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), row_digest(fields).alias("digest"))
    parts = [F.sum(F.conv(F.substring("digest", at, 16), 16, 10).cast("decimal(20,0)")).cast("string") for at in (1, 17, 33, 49)]
    one = rows.groupBy("tree", "id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("digest").alias("digest"), F.concat_ws(",", *parts).alias("sums"))
    several = F.sha2(F.concat_ws(",", F.col("n_rows").cast("string"), "sums"), 256)
    return one.select("tree", "id", F.when(F.col("n_rows") > 1, several).otherwise(F.col("digest")).alias("digest"), "n_rows")


def _counts_before(nodes: DataFrame, levels_above: int = 2) -> DataFrame:
    """(tree, node, before): for ``nodes`` (tree, node, n), the sum of n over all lower nodes of the tree.

    Sums run inside stretches of 2^DIRECTORY_BITS nodes, then over the stretches in the
    same way, so that no task orders a whole tree.
    """
    above = F.shiftright("node", DIRECTORY_BITS) if levels_above else F.lit(0).cast("long")
    lower = Window.partitionBy("tree", "above").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    inside = nodes.withColumn("above", above).select("tree", "node", "above", "n", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"))
    if not levels_above:
        return inside.select("tree", "node", "before")
    stretches = nodes.groupBy("tree", above.alias("node")).agg(F.sum("n").alias("n"))
    starts = _counts_before(stretches, levels_above - 1).select("tree", F.col("node").alias("above"), F.col("before").alias("start"))
    return inside.join(starts, ["tree", "above"]).select("tree", "node", (F.col("before") + F.col("start")).alias("before"))


def places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place``: how many ids of the same tree are lower.

    A tree's ids are kept as the non-empty 64-bit words of a bitmap, merged from all parts of
    the table, with the number of ids before each word. The place is that number and the
    bits below the id's own in its word.
    """
    words = leaves.groupBy("tree", F.shiftright("id", 6).alias("node")).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 AS int)))").alias("bits")).checkpoint()
    before = _counts_before(words.select("tree", "node", F.bit_count("bits").cast("long").alias("n")))
    index = words.join(before, ["tree", "node"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 AS int)))")
    return leaves.withColumn("node", F.shiftright("id", 6)).join(index, ["tree", "node"]).select(*leaves.columns, (F.col("before") + below).alias("place"))


def _top(digests: str, alone: str) -> Column:
    """The node that a block leaves for the next round."""

    @F.pandas_udf("string")
    def top(digests: pd.Series, alone: pd.Series) -> pd.Series:
        return pd.Series([levels(d, a)[-1][0] for d, a in zip(digests, alone, strict=True)], dtype=object)

    return top(digests, alone)


def _ways(blocks: DataFrame) -> DataFrame:
    """(tree, block, way, root) for each node of ``blocks``, which is itself a block one step below."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                nodes = levels(row.digests, row.alone)
                ways = [siblings(nodes, slot) + list(row.way) for slot in range(len(row.ids))]
                yield pd.DataFrame({"tree": row.tree, "block": row.ids, "way": ways, "root": row.root})

    return blocks.select("tree", "ids", "digests", "alone", "way", "root").mapInPandas(spread, "tree string, block long, way array<string>, root string")


def grow(nodes: DataFrame) -> DataFrame:
    """Trees over ``nodes`` (tree, place, id, digest), as blocks of up to BLOCK nodes in the order of their places.

    Returns (tree, block, ids, digests, alone, way, root): the nodes of a block, whether it is
    the whole tree, and the way from its top to the tree's root. Every round gathers the
    nodes into arrays by their places and leaves one node per block for the next round.
    """
    sizes = nodes.groupBy("tree").agg((F.max("place") < BLOCK).alias("alone"))
    slots = F.sort_array(F.collect_list(F.struct("place", "id", "digest")))
    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(slots.alias("slots")).join(sizes, "tree")
    blocks = blocks.select("tree", "block", F.col("slots.id").alias("ids"), F.col("slots.digest").alias("digests"), "alone")
    blocks = blocks.withColumn("top", _top("digests", "alone")).checkpoint()
    ready = blocks.where("alone").select("tree", "block", "ids", "digests", "alone", F.array().cast("array<string>").alias("way"), F.col("top").alias("root"))
    rest = blocks.where("NOT alone")
    if rest.isEmpty():
        return ready
    above = _ways(grow(rest.select("tree", F.col("block").alias("place"), F.col("block").alias("id"), F.col("top").alias("digest"))))
    return ready.unionByName(rest.drop("top").join(above, ["tree", "block"]))


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """The stored manifest of ``docs``: (tree, block, ids, digests, alone, way, subroot, root).

    A row holds the digests of up to BLOCK documents of one source and the way from there to
    the root, which is the same in every row. ``tree`` is the source after an equals
    sign, empty for NULL; ``subroot`` is the root of the source. Sources stand in the order
    of their UTF-8 bytes, NULL first. An empty table has no rows.
    See ``leaf_digests`` for rows that share an id or have none.
    """
    shared_dir(docs.sparkSession)
    leaves = places(leaf_digests(docs, fields).checkpoint())
    sources = grow(leaves.select("tree", "place", "id", "digest")).withColumnRenamed("root", "subroot").checkpoint()
    roots = sources.groupBy("tree").agg(F.min("subroot").alias("digest"))
    ordered = ordered_positions(roots, ["tree"], name="place").select(F.col("tree").alias("source"), "place", "digest").checkpoint()
    above = _ways(grow(ordered.select(F.lit("").alias("tree"), "place", F.col("place").alias("id"), "digest")))
    above = above.join(ordered, F.col("block") == F.col("place")).select(F.col("source").alias("tree"), F.col("way").alias("over"), "root")
    return sources.join(above, "tree").select(
        "tree", "block", "ids", "digests", "alone", F.concat("way", "over").alias("way"), "subroot", "root"
    ).checkpoint()


CHECKED = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"


def verify(stored: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check ``docs`` against a manifest: one row per leaf of the manifest.

    Returns doc_id, leaf, subroot, root and ``proof``, all from the manifest; ``folded_root``,
    which follows from the document as it is now and the proof; and whether that is the
    root. A proof lists, level by level up to the root, the digests left and right of the
    node in its run, as two strings. A document that is gone, or has moved to another
    source, has no ``folded_root`` and is not verified. Documents that the manifest doesn't
    know have no rows.

    Only digests are shuffled: they are brought to the manifest's blocks, and proofs are
    worked out there.
    """
    now = leaf_digests(docs, fields).select("tree", "id", F.col("digest").alias("now"))
    known = stored.select("tree", "block", F.posexplode("ids").alias("slot", "id"))
    found = known.join(now, ["tree", "id"]).groupBy("tree", "block").agg(F.collect_list("slot").alias("slots"), F.collect_list("now").alias("now"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                nodes = levels(row.digests, row.alone)
                now = {} if row.slots is None else dict(zip(row.slots, row.now, strict=True))
                rows = []
                for slot, (doc_id, leaf) in enumerate(zip(row.ids, row.digests, strict=True)):
                    proof = siblings(nodes, slot) + list(row.way)
                    folded = fold(now[slot], proof) if slot in now else None
                    rows.append((doc_id, leaf, row.subroot, row.root, proof, folded, folded == row.root))
                yield pd.DataFrame(rows, columns=[part.split()[0] for part in CHECKED.split(", ")])

    checked = stored.join(found, ["tree", "block"], "left").select("ids", "digests", "alone", "way", "subroot", "root", "slots", "now").mapInPandas(check, CHECKED)
    return checked.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
