"""Near-duplicate documents: DartMinHash signatures of word shingles, banded, then checked exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.graph import linked_components
from trackstats.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 6
# Texts of a band's group that are listed as pairs; larger groups compare with their ends, then in blocks.
SMALL_GROUP = 8
# Hash orders that decide which texts are the ends of a larger group.
ORDERS = 4
# Shingles per block of a larger group; two blocks are compared in one task.
BLOCK_SHINGLES = 1 << 18
# Shingles whose texts are multiplied at once.
COLUMNS = 4096
# Bytes of text hashed at once.
CHUNK_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(0, n - 1), base, np.uint64))])


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit hash) of every run of ``words`` words, over all texts at once.

    A word is a run of characters other than ASCII white space. A text of fewer words has
    one shingle, all its words; a text without words has none. Word hashes are
    differences of one running polynomial sum over the bytes.
    """
    data = b" ".join(t.encode() for t in texts) + b" "
    raw = np.frombuffer(data, np.uint8)
    solid = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.flatnonzero(np.diff(solid.view(np.int8), prepend=0))
    start, end = edge[::2], edge[1::2]
    powers = _powers(_BASE, len(raw))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[raw] * powers)])
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    word = scramble((total[end] - total[start]) * _powers(inverse, len(raw))[start])
    text_end = np.cumsum([len(t.encode()) + 1 for t in texts])
    owner = np.searchsorted(text_end, start, side="right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    place = np.arange(len(word)) - first[owner]
    whole = (place + words <= count[owner]) | (place == 0)
    at = np.flatnonzero(whole)
    length = np.minimum(words, count[owner[at]])
    mixed = np.zeros(len(at), np.uint64)
    for k in range(words):
        mixed = np.where(k < length, mixed * _WORD_BASE + padded[at + k], mixed)
    return owner[at], scramble(mixed)


def counted(owner: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element of a set once, with the number of times it occurs."""
    order = np.lexsort((element, owner))
    owner, element = owner[order], element[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (element[1:] != element[:-1])
    first = np.flatnonzero(new)
    return owner[first], element[first], np.diff(first, append=len(owner))


def occurrences(element: np.ndarray) -> np.ndarray:
    """The elements of one set, sorted, with a hash of its own for each repetition.

    Common elements of two such sets number the sum of the smaller weights of both.
    """
    _, element, count = counted(np.zeros(len(element), np.int8), element)
    repetition = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    every = np.repeat(element, count)
    return np.sort(np.where(repetition == 0, every, scramble(every + repetition.astype(np.uint64) * _BASE)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the high bits of 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """``size`` signature values for each weighted set (DartMinHash).

    Darts are thrown, by hashing alone, at the plane of weight and time above each
    element, one per unit of area. A region of an element is a range of weights: [0, 1),
    then [1, 2), [2, 4) and so on. In each region darts arrive in order of time; those at
    or above the element's weight miss. A hit belongs to a hashed coordinate, and each
    coordinate keeps its earliest hit. Equal elements throw equal darts, so two sets agree
    in a coordinate with the probability of their weighted Jaccard similarity, and a set
    needs about size * log(size) darts however many elements it has.

    Sets with a coordinate still empty at the time limit start again with twice the time.
    Sets without elements keep zeros.
    """
    out = np.zeros((n_sets, size), np.uint64)
    mass = np.bincount(owner, weight, minlength=n_sets)
    horizon = size * (np.log(size) + 3) / np.maximum(mass, 1e-300)
    todo = mass > 0
    while todo.any():
        best = np.full(n_sets * size, np.inf)
        hits = []
        active = np.flatnonzero(todo[owner])
        level, low, high = 0, 0.0, 1.0
        while active.size:
            own, limit = owner[active], horizon[owner[active]]
            state, heavy, time = scramble(element[active] + np.uint64(level * int(_BASE) % 2**64)), weight[active], np.zeros(active.size)
            while state.size:
                state = scramble(state + _BASE)
                time = time - np.log(_uniform(state)) / (high - low)
                live = time < limit
                own, limit, state, heavy, time = own[live], limit[live], state[live], heavy[live], time[live]
                dart = scramble(state ^ _WORD_BASE)
                hit = slice(None) if level == 0 and (heavy >= 1).all() else low + _uniform(dart) * (high - low) <= heavy
                cell = own[hit] * size + (scramble(dart[hit]) % np.uint64(size)).astype(np.int64)
                np.minimum.at(best, cell, time[hit])
                hits.append((cell, time[hit], dart[hit]))
            level, low, high = level + 1, high, high * 2
            active = active[weight[active] > low]
        cell, time, dart = (np.concatenate(x) for x in zip(*hits, strict=True))
        won = time == best[cell]
        values = np.zeros(n_sets * size, np.uint64)
        values[cell[won]] = dart[won]
        full = todo & np.isfinite(best).reshape(n_sets, size).all(axis=1)
        out[full] = values.reshape(n_sets, size)[full]
        todo &= ~full
        horizon *= 2
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive signature values, different for each band."""
    rows = signatures.reshape(len(signatures), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _BASE, rows.shape[:2])
    for k in range(rows.shape[2]):
        key = scramble(key + rows[:, :, k])
    return key.astype(np.int64)


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about CHUNK_BYTES; a longer text is a run of its own."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHUNK_BYTES:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text)
    yield slice(begin, len(texts))


def signed(docs: DataFrame, bands: int, rows: int, words: int) -> DataFrame:
    """(doc_id, content, keys): a digest of the text and one key per band, for every text with words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _chunks(texts):
                owner, element, count = counted(*shingles(texts[part], words))
                keys = band_keys(dart_signatures(owner, element, count.astype(float), part.stop - part.start, bands * rows), bands)
                some = np.bincount(owner, minlength=len(keys)) > 0
                found = batch.iloc[part].loc[some, ["doc_id", "content"]]
                yield found.assign(keys=list(keys[some]))

    texts = docs.where(F.col("text") != "").select("doc_id", "text", F.md5("text").alias("content"))
    return texts.mapInPandas(sign, "doc_id long, content string, keys array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, set): the hashes of each text's shingles, every repetition being an element of its own."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [occurrences(shingles([text], words)[1]).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "set": found})

    return docs.select("doc_id", "text").mapInPandas(sets, "node long, set array<long>")


def alike(both, m, n, similarity: float):
    """Whether sets of ``m`` and ``n`` elements, ``both`` of them common, are that similar; for columns and arrays."""
    return both * (1 + similarity) >= similarity * (m + n) - 1e-6


def band_groups(classes: DataFrame) -> DataFrame:
    """(key, node, n, first, last) for ``classes`` (node, keys): every text of a band's group of n > 1 texts.

    ``first`` and ``last`` are the group's ends in a hash order of all texts. There are
    ORDERS such orders, chosen by the band's key: near copies of one text thus have the
    same few ends in all their bands.
    """
    members = classes.select("node", F.explode("keys").alias("key"))
    at = F.struct(F.xxhash64("node", F.pmod("key", F.lit(ORDERS))), "node")
    groups = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(at)["node"].alias("first"), F.max(at)["node"].alias("last")).where("n > 1")
    return members.join(groups, "key")


def candidate_pairs(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``met`` (see ``band_groups``), linear in the number of texts.

    In a group of up to SMALL_GROUP texts, all meet. In a larger one, every member is
    paired with the ends, which joins most near copies; ``links_across`` finds the rest.
    """
    small = met.where(F.col("n") <= SMALL_GROUP).select("key", "node")
    within = small.join(small.select("key", F.col("node").alias("other")), "key").where("node < other").select("node", "other")
    ends = met.where(F.col("n") > SMALL_GROUP).select("node", F.explode(F.array("first", "last")).alias("other")).where("node <> other")
    return within.unionByName(ends).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of common elements of each set numbered in ``left`` with each in ``right``.

    Sets are rows of a 0/1 table with a column per element that several sets hold, and
    are multiplied a run of columns at a time.
    """
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    several = np.flatnonzero(count[code] > 1)
    column = (np.cumsum(count > 1) - 1)[code[several]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[several][order]
    both = np.zeros((len(left), len(right)))
    for low in range(0, int((count > 1).sum()), COLUMNS):
        run = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[run], column[run] - low] = 1
        both += table[left] @ table[right].T
    return both


def spanning_links(pairs: np.ndarray) -> list[tuple[int, int]]:
    """The pairs that join what earlier pairs have not joined: as connected as all, and fewer than the nodes."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.setdefault(x, x) != x:
            above[x] = x = above[above[x]]
        return x

    out = []
    for a, b in pairs.tolist():
        if (x := top(a)) != (y := top(b)):
            above[x] = y
            out.append((a, b))
    return out


def links_across(met: DataFrame, components: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (src, dst) between ``components`` (node, component) that have similar texts in a large group of ``met``.

    Every two texts of a group are compared on their whole ``sets`` unless one component
    holds both already. Groups are cut into blocks of about BLOCK_SHINGLES, and a task
    compares two blocks and returns only links that join components. A component larger
    than a block has blocks of its own, which never meet one another: a large group of
    near copies costs as much as the texts beside it, not the square of its size.
    """
    weights = sets.groupBy("node").agg(F.sum(F.size("set")).alias("size"))
    members = (
        met.where(F.col("n") > SMALL_GROUP).select("key", "node").join(weights, "node").join(components, "node", "left")
        .select("key", "node", "size", F.coalesce("component", "node").alias("component"))
    ).checkpoint()
    parts = members.groupBy("key", "component").agg(F.sum("size").alias("part"))
    groups = parts.groupBy("key").agg(F.sum("part").alias("whole"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    large = F.col("part") > BLOCK_SHINGLES
    own = F.xxhash64("component", F.pmod(F.xxhash64("node"), F.ceil(F.col("part") / BLOCK_SHINGLES)))
    mixed = F.pmod(F.xxhash64("component"), F.ceil(F.col("whole") / BLOCK_SHINGLES))
    placed = members.join(parts, ["key", "component"]).join(groups, "key").select(
        "key", "node", "component", F.when(large, own).otherwise(mixed).alias("block"), F.when(large, F.col("component")).alias("sole")
    )
    blocks = placed.groupBy("key").agg(F.collect_set(F.struct("block", "sole")).alias("blocks"))
    meetings = (
        placed.join(blocks, "key").withColumn("other", F.explode("blocks"))
        .where("sole IS NULL OR other.sole IS NULL OR sole <> other.sole")
        .select("key", "node", "component", "block", F.least("block", "other.block").alias("low"), F.greatest("block", "other.block").alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts, label = rows["set"].tolist(), rows["component"].to_numpy()
        left, right = np.flatnonzero(rows["block"] == rows["low"]), np.flatnonzero(rows["block"] == rows["high"])
        size = np.array([len(x) for x in texts])
        near = alike(overlaps(texts, left, right), size[left][:, None], size[right], similarity)
        a, b = np.nonzero(near & (label[left][:, None] != label[right]))
        pairs = np.unique(np.stack([label[left][a], label[right][b]], axis=1), axis=0)
        return pd.DataFrame(spanning_links(pairs), columns=["src", "dst"], dtype="int64")

    return meetings.join(sets, "node").groupBy("key", "low", "high").applyInPandas(compare, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """One row per document id: (doc_id, component_id, kept).

    Documents are linked when their ``words``-word shingles, weighted by how often each
    occurs, have a Jaccard similarity of ``similarity`` or more; ``component_id`` is the
    smallest id reachable by links, and that document is ``kept``. Exact copies are one class from the start,
    so only different texts are compared. With 24 bands of 6 values a pair at 0.8 shares
    a band with probability 0.9993, and texts that share a band are compared on their whole
    sets unless links join them already.

    NULL texts and texts without words are linked with nothing. Rows that share an id
    count as one document, linked through any of its texts. NULL ids are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL")
    signatures = signed(docs, bands, rows, words).checkpoint()
    contents = signatures.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
    classes = contents.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("keys"))).alias("keys")).checkpoint()
    met = band_groups(classes).checkpoint()
    pairs = candidate_pairs(met).checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.where(F.col("text") != "").join(needed, "doc_id", "left_semi"), words).where(F.size("set") > 0).checkpoint()
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("both"))
    links = compared.where(alike(F.col("both"), F.col("m"), F.col("n"), similarity)).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()
    links = links.unionByName(links_across(met, linked_components(links), sets, similarity)).checkpoint()
    # Stored first: only then can adaptive execution split the copies of one text in the join.
    named = signatures.groupBy("content").agg(F.min("doc_id").alias("node")).checkpoint()
    texts = signatures.select("doc_id", "content").join(named, "content").select("doc_id", "node").checkpoint()
    owners = texts.groupBy("doc_id").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    # An id with several texts links them.
    several = texts.join(owners.where("low <> high"), "doc_id").select(F.col("node").alias("src"), F.col("low").alias("dst"))
    components = linked_components(links.unionByName(several)).withColumnRenamed("node", "low")
    known = owners.join(components, "low", "left").select("doc_id", F.coalesce("component", "low").alias("component"))
    every = docs.select("doc_id").distinct().join(known, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return every.select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, in its own columns.

    Of rows that share an id, one stays. Rows with a NULL id all stay.
    """
    kept = near_duplicates(docs, **how).where("kept").select("doc_id")
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.where("doc_id IS NULL"))
