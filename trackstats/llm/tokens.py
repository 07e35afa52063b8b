"""Token ids of texts inside Spark tasks.

The tokenizer's file is read once where the query starts and broadcast (a few MB,
whatever the data's size), so executors need no file of their own. Each Python worker
builds its encoder once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: this is the way back."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_pair_ranks(spec: dict) -> dict[bytes, int] | None:
    """Bytes -> id if the tokenizer is plain byte-level BPE whose ids follow the order of merges, else None."""
    model = spec["model"]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    splits = spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or spec.get("normalizer") or any(splits.get(k) != v for k, v in plain.items()):
        return None
    if model.get("end_of_word_suffix") or model.get("ignore_merges") or model.get("dropout"):
        return None
    vocab, chars = model["vocab"], byte_of_char()
    for i, pair in enumerate(model["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        if vocab.get(a + b) != 256 + i:
            return None
    return {bytes(chars[c] for c in token): i for token, i in vocab.items()}


@lru_cache(maxsize=2)
def encoder(spec: bytes) -> Callable[[str], np.ndarray]:
    """text -> ids (uint32), as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    Byte-level BPE runs through tiktoken with the same vocabulary, at several times the
    speed; every other tokenizer runs as it is.
    """
    tokenizer, parsed = Tokenizer.from_str(spec.decode()), json.loads(spec)
    plain = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    added = parsed.get("added_tokens") or []
    ranks = byte_pair_ranks(parsed)
    if ranks is None or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return plain
    fast = tiktoken.Encoding(
        "byte_bpe", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added}
    )

    def encode(text: str) -> np.ndarray:
        # Runs of a hundred thousand characters without a break are left to the tokenizer's own merge queue.
        if len(text) > 100_000 and max(map(len, text.split(" "))) > 50_000 or " " * 50_000 in text:
            return plain(text)
        return fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    return encode
