"""Token counts without tokenising most words: a table of words that are one whole token."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackstats.llm.tokens import byte_of_char

# Words whose merged count is remembered per Python worker; beyond this the memory starts anew.
REMEMBERED = 200_000
# Anything but Latin, Greek, Cyrillic, kana, Han and Hangul letters that exist in one piece, and common punctuation.
# Elsewhere libraries differ in what is a letter, and combining marks can change a neighbour's lower case.
UNSETTLED = regex.compile(
    r"[^\x00-\u012F\u0131-\u024F\u0391-\u03C9\u0400-\u0481\u048A-\u052F\u1E00-\u1EFF\u2010-\u2027\u2030-\u205E\u20A0-\u20BF"
    r"\u3000-\u3029\u3041-\u3096\u30A0-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3]"
)


def word_merger(parsed: dict) -> Tokenizer:
    """The tokenizer for single words as its own normaliser and pattern leave them, so neither is applied again."""
    splits = (parsed.get("pre_tokenizer") or {}).get("pretokenizers")
    return Tokenizer.from_str(json.dumps(parsed | {"normalizer": None, "pre_tokenizer": splits[-1]} if splits else parsed))


def whole_tokens(spec: bytes) -> list[str]:
    """Vocabulary strings that the tokenizer encodes, alone, as exactly one token.

    Found by encoding each of them once; the list is bounded by the vocabulary.
    """
    parsed, chars = json.loads(spec), byte_of_char()
    suffix = parsed["model"].get("end_of_word_suffix") or ""
    candidates = []
    for token in parsed["model"]["vocab"]:
        word = token[: len(token) - len(suffix)]
        if token.endswith(suffix) and all(c in chars for c in word):
            text = bytes(chars[c] for c in word).decode(errors="replace")
            if text and "�" not in text:
                candidates.append(text)
    encoded = word_merger(parsed).encode_batch_fast(candidates, add_special_tokens=False)
    return [text for text, e in zip(candidates, encoded, strict=True) if len(e.ids) == 1]


def split_pattern(parsed: dict) -> str | None:
    """The pattern of pre-tokens, if the tokenizer normalises as this module does (NFC, lower case), else None."""
    normalizer = parsed.get("normalizer") or {}
    steps = [step["type"] for step in normalizer.get("normalizers", [])]
    splits = (parsed.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    first, second = splits
    removed = first["behavior"] == "Removed" and first["invert"] and not second["use_regex"] and not second["add_prefix_space"]
    return first["pattern"].get("Regex") if removed else None


class Counter:
    """Counts tokens of whole texts, exactly as the tokenizer does."""

    def __init__(self, spec: bytes, whole: list[str]):
        parsed = json.loads(spec)
        self.tokenizer, self.merger = Tokenizer.from_str(spec.decode()), word_merger(parsed)
        self.special = [t["content"] for t in parsed.get("added_tokens") or []]
        pattern = split_pattern(parsed)
        self.split = regex.compile(pattern).findall if pattern else None
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def unknown(self, words: list[str]) -> list[str]:
        return list({word for word in words if word not in self.known})

    def merge(self, words: list[str]) -> None:
        """Count the words that no table holds yet, and remember them."""
        unknown = self.unknown(words)
        if len(self.known) + len(unknown) > len(self.whole) + REMEMBERED:
            self.known = dict(self.whole)
            unknown = self.unknown(words)
        if unknown:
            merged = self.merger.encode_batch_fast(unknown, add_special_tokens=False)
            self.known.update((word, len(e.ids)) for word, e in zip(unknown, merged, strict=True))

    def count(self, text: str) -> int:
        if self.split is None or any(s in text for s in self.special) or not text.isascii() and UNSETTLED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not text.isascii():
            # Only str.lower() gives a final capital sigma its own form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = self.split(text.lower())
        self.merge(words)
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def counter(spec: bytes, whole: tuple[str, ...]) -> Counter:
    """One counter per Python worker."""
    return Counter(spec, list(whole))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per document.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Words found in the table of
    whole tokens count one each; only the others are merged. NULL texts count as empty.
    Texts holding a special token's string, or characters outside the common scripts, go
    through the tokenizer whole.
    """
    spec = Path(tokenizer).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((spec, tuple(whole_tokens(spec))))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(*shared.value).count
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [count(t) for t in batch["text"]]})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInPandas(counts, "doc_id long, n_bytes long, n_tokens long")
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
