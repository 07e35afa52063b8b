"""Rule-based quality filter: a threshold table compiled into Spark expressions.

Every measure is a built-in Spark expression over the whole text, and every rule is a
range that one measure must lie in. The table of rules becomes one projection, so
judging a corpus is a single scan with no shuffle and no user-defined function.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish, as running text writes them.
STOP_WORDS = (
    "the of and to in a is that it for on was be as with at by this are from "
    "der die und das von zu mit den im ist nicht ein eine des sich auf für dem als auch "
    "de la le et les des en un une du que pour dans est qui sur pas par au "
    "el y los las del se por con para no su al lo como"
).split()


class Rule(NamedTuple):
    """Texts whose ``measure`` lies outside ``low``..``high`` (inclusive, None: open) fail."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_ratio", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_length", low=2, high=15),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def _ratio(part: str, whole: str) -> Column:
    """part / whole, 0 when there is no whole."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's row as struct ``doc``, with the measures that rules can name.

    A word is a run of characters other than ASCII white space. NULL text counts as
    empty: no words, no lines, every ratio 0. Columns of the input stay inside ``doc``,
    so their names cannot clash with the measures.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or
    more in the text. Windows are compared by 64-bit hash: sorting (hash, position) puts
    equal windows side by side, so the cost is n log n even for a text that repeats one
    word throughout.
    """
    body = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    words = body.select(
        "doc",
        F.array_remove(F.split("t", WHITE_SPACE + "+"), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    hashed = words.select("*", F.transform("w", lambda word: F.xxhash64(word)).alias("g"))
    windows = F.transform("g", lambda x, i: F.struct(F.xxhash64(x, F.get("g", i + 1), F.get("g", i + 2)).alias("h"), i.alias("at")))
    # The last two words start no whole window.
    ordered = hashed.select("*", F.sort_array(F.slice(windows, 1, F.greatest(F.size("g") - 2, F.lit(0)))).alias("s")).drop("g")
    same = lambda x, i: F.get("s", i)["h"].eqNullSafe(x["h"])
    repeated = F.filter("s", lambda x, i: same(x, i + 1) | same(x, i - 1))
    found = ordered.select("*", F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("r")).drop("s")
    # A repeated window adds the words up to the next repeated window, three at most.
    added = F.transform("r", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("r", i + 1) - at, F.lit(3))))
    counted = found.select(
        "doc",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
        F.size(F.filter("w", lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    return counted.select(
        "*",
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_symbols", "n_words").alias("symbol_ratio"),
        _ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        _ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a measured row fails, in table order."""
    checks = []
    for rule in rules:
        value = F.col(rule.measure)
        if rule.low is not None:
            checks.append(F.when(value < rule.low, F.lit(rule.name)))
        if rule.high is not None:
            checks.append(F.when(value > rule.high, F.lit(rule.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures per document (see ``measure``), its ``failed`` rules, and whether it is ``kept``."""
    judged = measure(docs, text).select("*", failed_rules(rules).alias("failed"))
    return judged.select("*", (F.size("failed") == 0).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    The row number, which only exists once the measures do, keeps the optimiser from moving
    the filter below them, where every measure would be computed anew for each rule.
    """
    judged = judge(docs, text, rules).select("doc", "kept", F.monotonically_increasing_id().alias("row"))
    return judged.where("kept AND row >= 0").select("doc.*")
