"""Document fingerprints: the smallest hashes of a text's word shingles, from which texts and groups are compared.

A fingerprint is an ascending array of up to ``size`` distinct 63-bit hashes. With fewer
than ``size`` it holds every shingle, and all estimates are exact. The fingerprint of a
whole is that of its parts merged, whether they are parts of a text or rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.minhash import WORDS, shingles

SIZE = 128
# Characters of texts hashed together; a longer text is hashed in parts of PART shingles.
LONG = 1 << 18
PART = 1 << 16
# Groups that a task holds before it passes them on, and shares into which a group's fingerprints are dealt.
GROUPS = 4096
SHARES = 256


def smallest(parts: Iterable[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes of all parts, ascending."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *parts]))[:size]


def _parts(text: str, words: int) -> Iterator[str]:
    """The text in parts of up to PART shingles each. Parts overlap, so that every shingle is in just one of them."""
    data = text.encode() + b" "
    raw = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(((raw != 32) & ((raw < 9) | (raw > 13))).view(np.int8), prepend=0))
    start, end = edge[::2], edge[1::2]
    n_shingles = min(len(start), max(1, len(start) - words + 1))
    for first in range(0, n_shingles, PART):
        last = min(len(start), min(first + PART, n_shingles) + words - 1) - 1
        yield data[start[first] : end[last]].decode()


def text_fingerprints(texts: Sequence[str], size: int = SIZE, words: int = WORDS) -> list[np.ndarray]:
    """The fingerprint of each text. Short texts are hashed together, long ones part by part."""
    found: list[np.ndarray] = []
    run: list[str] = []

    def hashes(texts: Sequence[str]) -> list[np.ndarray]:
        owner, element = shingles(texts, words)
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        return np.split((element >> np.uint64(1)).astype(np.int64), ends[:-1])

    for text in texts:
        if run and (len(text) > LONG or sum(map(len, run)) > LONG):
            found += [smallest([x], size) for x in hashes(run)]
            run = []
        if len(text) > LONG:
            whole = np.zeros(0, np.int64)
            for part in _parts(text, words):
                whole = smallest([whole, *hashes([part])], size)
            found.append(whole)
        else:
            run.append(text)
    return found + [smallest([x], size) for x in hashes(run)] if run else found


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The fingerprint of a text's runs of ``words`` words.

    A shorter text has one shingle, all its words. NULL counts as empty; texts without words
    have an empty fingerprint. Equal texts have equal fingerprints.
    """

    @F.pandas_udf("array<long>")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series(text_fingerprints(texts.tolist(), size, words), dtype=object)

    return sketch(F.coalesce(text, F.lit("")))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts or groups taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit((size - 1) * 2.0**63) / F.get(a, F.lit(size - 1)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all those of two texts, 0 to 1; two empty texts give 1."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1; an empty text gives 1."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merge_groups(sketches: DataFrame, by: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """(``by``, ``column``): one fingerprint per group of rows. Groups are named as text, NULL being one of them.

    Each task first merges what it holds of a group. These partial results are dealt into
    shares and merged again, so a group with most rows never meets in one task.
    """
    schema = f"`{by}` string, share int, `{column}` array<long>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame({by: list(held), "share": share, column: list(held.values())})
            held.clear()
            return rows

        for batch in batches:
            share = int(batch["share"].iloc[0]) if len(batch) else 0
            for key, rows in batch.groupby(by, dropna=False, sort=False)[column]:
                key = None if pd.isna(key) else key
                held[key] = smallest([held.get(key, np.zeros(0, np.int64)), *rows.dropna()], size)
            if len(held) > GROUPS:
                yield flush()
        if held:
            yield flush()

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1].copy()
        first[column] = [smallest(rows[column], size)]
        return first

    dealt = sketches.select(F.col(by).cast("string").alias(by), F.pmod(F.spark_partition_id(), F.lit(SHARES)).alias("share"), column)
    shares = dealt.mapInPandas(partial, schema).groupBy(by, "share").applyInPandas(together, schema)
    return shares.groupBy(by).applyInPandas(together, schema).select(by, column)
