"""Pack tokenised documents into fixed-length training sequences: first-fit decreasing in random groups."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.tokens import encoder

# Bytes of text per group: enough pieces to fill sequences almost wholly, and a few MB of token ids in one task.
GROUP_BYTES = 8 << 20
# Token ids that a task gathers before it passes their pieces on.
SLICE_IDS = 1 << 19
PIECES = "doc_id long, unnamed boolean, start long, length long, ids array<int>, doc_tokens long"
PIECE_COLUMNS = [column.split()[0] for column in PIECES.split(", ")]


class Bins:
    """Bins of one capacity under a tournament tree of free space.

    Each node holds the most free space below it, so the first bin that has room for a
    piece is found, and its space updated, in log(bins) steps.
    """

    def __init__(self, capacity: int, most: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """(bin, free space before) of the first bin with room."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        before = free[node]
        free[node] -= length
        at, node = node - self.leaves, node // 2
        while node:
            free[node] = max(free[2 * node], free[2 * node + 1])
            node //= 2
        return at, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) per piece; every length is 1..capacity."""
    bins = Bins(capacity, len(lengths))
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        where[i], free = bins.place(int(lengths[i]))
        offset[i] = capacity - free
    return where, offset


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token ids plus ``end_id``, cut every ``capacity`` ids.

    A last piece longer than half a sequence is cut once more, at half: pieces of at most
    half a sequence leave next to no gaps. A NULL id is 0 and ``unnamed``, for pandas would
    turn the ids beside it into floats.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())
    half = capacity // 2

    def as_batch(out: list[tuple]) -> pa.RecordBatch:
        doc, unnamed, start, length, ids, tokens = zip(*out, strict=True)
        lists = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), np.concatenate(ids))
        return pa.record_batch([pa.array(doc, pa.int64()), pa.array(unnamed), pa.array(start), pa.array(length), lists, pa.array(tokens)], PIECE_COLUMNS)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        for batch in batches:
            out, held = [], 0
            for doc, unnamed, text in zip(*batch.columns, strict=True):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype(np.int32)
                cuts = [*range(0, len(ids), capacity), len(ids)]
                if cuts[-1] - cuts[-2] > half and cuts[-1] - cuts[-2] < capacity:
                    cuts.insert(-1, cuts[-2] + half)
                out += [(doc.as_py(), unnamed.as_py(), a, b - a, ids[a:b], len(ids)) for a, b in zip(cuts, cuts[1:], strict=False)]
                held += len(ids)
                if held >= SLICE_IDS:
                    yield as_batch(out)
                    out, held = [], 0
            if out:
                yield as_batch(out)

    named = F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.isnull("doc_id").alias("unnamed")
    return docs.select(*named, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECES)


def checksum(ids: np.ndarray) -> int:
    """CRC32 of token ids as little-endian unsigned 32-bit integers."""
    return crc32(ids.astype("<u4").tobytes())


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, seed: int = 0) -> DataFrame:
    """One row per piece of a document with its token ids and its place in a sequence of ``capacity`` tokens.

    Columns: doc_id, start, length, ids, doc_tokens, ids_crc32, offset, sequence_id. The ids of a
    sequence's pieces, by offset, are the sequence. A NULL text is empty: its piece holds
    the end id alone. Documents are dealt to groups by a hash of their id, pieces without
    one by a hash of their tokens, and each group is packed on its own.
    """
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows["ids_crc32"] = rows["ids"].map(checksum)
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        where, rows["offset"] = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["grp"] * 2**32 + where
        return rows.drop(columns="grp")

    pieces = tokenised_pieces(docs, tokenizer, capacity, end_id)
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", F.lit(seed), F.when(F.col("unnamed"), F.col("ids"))), F.lit(groups)))
    placed = dealt.groupBy("grp").applyInPandas(packed, f"{PIECES}, ids_crc32 long, offset long, sequence_id long")
    return placed.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))).drop("unnamed")
