"""Secrets in texts: fixed patterns, and values that stand where credentials stand and are costly to guess."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise, zip_longest
from math import log10
from string import ascii_lowercase
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# A run of the class is matched whole, so asking for the length here drops just the runs that are too short.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

# A name that announces a credential and a sign of assignment; the value follows, up to the next such name.
ANNOUNCED = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|client)[_-]?key)"""
    r"""["']?[\x20\t]*+(?:=>|:=|[:=])[\x20\t]*+["'`]?""",
    re.ASCII,
)
VALUE = re.compile(r"""[^\s"'`<>,;]+""")
# log10 of the guesses that a value must withstand to count as a secret.
HARD = 10.0

# Words most often found in chosen passwords, the most common first.
WORDS = (
    "password love admin welcome login master hello monkey dragon letmein qwerty football baseball sunshine "
    "princess shadow superman michael jordan hunter secret summer winter spring autumn flower freedom whatever "
    "computer internet test user guest root default change example sample demo temp your here none null true "
    "false string value token key pass the and my new company service server database account"
).split()
# Words of the corpus that are easy to guess, at most, and how often such a word occurs at least.
CORPUS_WORDS, COMMON = 20_000, 5
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")


class Span(NamedTuple):
    """A find, in code points; ``end`` is exclusive."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


@lru_cache(maxsize=1)
def steps() -> dict[str, tuple[int, int]]:
    """Two characters on keys side by side or one above the other, or next to each other in the alphabet: the direction."""
    keys = {(i - (y == 0), y): key for y, row in enumerate(KEYBOARD) for i, key in enumerate(row)}
    found = {a + keys[x + dx, y + dy]: (dx, dy) for (x, y), a in keys.items() for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)) if (x + dx, y + dy) in keys}
    pairs = list(pairwise(ascii_lowercase))
    return {a + b: (2, 0) for a, b in pairs} | {b + a: (-2, 0) for a, b in pairs} | found


def _alphabet(char: str) -> float:
    """log10 of the characters a guesser tries in this place."""
    return log10(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 1000)


def _segments(value: str, ranks: dict[str, int]) -> Iterable[tuple[int, int, float]]:
    """(start, end, log10 guesses) of every word, date, repeat and keyboard walk."""
    low, n, longest = value.lower(), len(value), max(map(len, ranks), default=0)
    for i in range(n):
        for j in range(i + 3, min(n, i + longest) + 1):
            if low[i:j] in ranks:
                capitals = 0 if value[i:j] == low[i:j] else log10(2 if value[i:j] in (low[i:j].upper(), low[i:j].capitalize()) else 2 ** (j - i))
                yield i, j, log10(ranks[low[i:j]] + 1) + capitals
        if date := DATE.match(value, i):
            yield i, date.end(), log10(365 * 120) if date.end() - i > 4 else log10(120)
    for period in range(1, 9):
        run = 0
        for i in range(period, n + 1):
            if i < n and value[i] == value[i - period]:
                run += 1
                continue
            if run >= max(2, period):  # the unit, then how often it comes
                start = i - run - period
                yield start, i, sum(map(_alphabet, value[start : start + period])) + log10(run / period + 1)
            run = 0
    start, turns, last = 0, 0, None
    for i in range(1, n + 1):
        step = steps().get(low[i - 1 : i + 1]) if i < n else None
        if step:
            turns += last not in (None, step)
        elif i - start >= 3:  # where it starts, its length, its turns
            yield start, i, log10(47 * (i - start)) + turns * log10(4)
        if not step:
            start, turns = i, 0
        last = step


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses needed for ``value`` by the cheapest way to cut it into segments.

    Dynamic programming from left to right: the least cost up to each place comes from
    a segment that ends there (a word of ``ranks``, a date, a repeated unit, a keyboard
    walk) or from one more character found by brute force. Each further segment doubles
    the guesses, for the guesser does not know where it begins.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _segments(value, ranks):
        ending.setdefault(end, []).append((start, cost))
    least = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        least[end] = least[end - 1] + _alphabet(value[end - 1])
        for start, cost in ending.get(end, ()):
            least[end] = min(least[end], least[start] + cost + log10(2))
    return least[-1]


def find_secrets(text: str, ranks: dict[str, int], hard: float = HARD) -> list[Span]:
    """All finds of one text by place: fixed patterns, then hard values that no pattern covers."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    fixed = sorted(spans)
    heads = list(ANNOUNCED.finditer(text))
    at, reach = 0, 0
    for head, following in zip_longest(heads, heads[1:]):
        value = VALUE.match(text, head.end(), following.start() if following else len(text))
        if not value:
            continue
        # The farthest end of all fixed spans that begin before the value does.
        while at < len(fixed) and fixed[at].start <= value.start():
            at, reach = at + 1, max(reach, fixed[at].end)
        if value.end() > reach and guess_cost(value[0], ranks) >= hard:
            spans.append(Span(value.start(), 3, value.end()))
    return sorted(spans)


def common_words(docs: DataFrame, most: int = CORPUS_WORDS) -> list[str]:
    """The commonest words of three letters or more in all texts, the most frequent first.

    Counted by a sketch of bounded size, so no word is shuffled.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})"))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {5 * most})").alias("top")).select(F.inline("top").alias("word", "n"))
    return [r["word"] for r in top.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "word").collect()]


def _ranks(words: Iterable[str]) -> dict[str, int]:
    """How early a guesser tries each word."""
    return {word: i + 1 for i, word in enumerate(dict.fromkeys(word.lower() for word in words))}


FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def secret_spans(text: Column, words: Iterable[str] = WORDS, hard: float = HARD) -> Column:
    """A struct per text: finds per fixed pattern, a digest of those, and all spans.

    A span is written ``kind:start:end``, in code points; spans are ordered by start, then
    by kind as in ``KINDS``, and joined by commas. NULL texts count as empty: no finds.
    ``words`` are common words, the most common first, that make a value easy to guess.
    """
    ranks = _ranks(words)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text, ranks, hard)
            base = [s for s in spans if s.kind < 3]
            counts = [sum(s.kind == k for s in base) for k in range(3)]
            rows.append((*counts, sha256(",".join(map(str, base)).encode()).hexdigest(), ",".join(map(str, spans))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan(F.coalesce(text, F.lit("")))


def redact(text: Column, mask: str = "[secret]", words: Iterable[str] = WORDS, hard: float = HARD) -> Column:
    """The text with every secret replaced by ``mask``; of an assignment, the name stays. NULL stays NULL."""
    ranks = _ranks(words)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            out, at = [], 0
            for span in find_secrets(text, ranks, hard):
                start = ASSIGN.match(text, span.start).start(2) if span.kind == 0 else span.start
                if span.end > at:
                    if start >= at:
                        out += [text[at:start], mask]
                    at = span.end
            return "".join(out) + text[at:]

        return texts.map(one, na_action=None)

    return clean(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the finds in each whole text (see ``secret_spans``). Common words of ``docs`` count as easy to guess."""
    words = [*WORDS, *common_words(docs)]
    return docs.select("doc_id", secret_spans(F.col("text"), words).alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of every text masked. Common words of ``docs`` count as easy to guess."""
    return docs.withColumn("text", redact(F.col("text"), words=[*WORDS, *common_words(docs)]))
