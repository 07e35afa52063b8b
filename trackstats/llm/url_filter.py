"""URL filter: listed hosts and paths, looked up through a blocked Bloom filter and an exact join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of 256 bits. Listed keys share 16 bits each up to 4 million keys; a longer list
# gets no larger filter, only more false hits, which the exact join removes.
MAX_BLOCKS = 1 << 18
KEYS_PER_BLOCK = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit in each of a block's four 64-bit words."""
    h = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of column ``key``: (block, w0..w3), one row per block that is not empty."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)])


def match_rules(hosts_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each (host, path): (host, path, rule, verdict), fitting rows only.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the path starts with the rule's. A canonical key is a host or parent
    domain with a leading part of the path, in the lengths that occur among the rules; the
    keys of every address are probed in the Bloom filter, and those it passes are
    joined with the list itself. Of rules listed twice, ``block`` wins.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict").groupBy("key", "host", "path").agg(F.max("verdict").alias("verdict"))
    # Lengths of paths and numbers of labels: as many numbers as the longest listed path has characters, at most.
    size = listed.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.length("path")).alias("lengths"), F.collect_set(F.size(F.split("host", r"\."))).alias("labels")).first()
    blocks = max(1, min(MAX_BLOCKS, size["n"] // KEYS_PER_BLOCK))
    labels = F.split("host", r"\.")
    counts = F.filter(F.array(*[F.lit(n) for n in sorted(size["labels"])]).cast("array<int>"), lambda n: n <= F.size(labels))
    domains = F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    ends = F.filter(F.array(*[F.lit(n) for n in sorted(size["lengths"])]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(ends, lambda n: F.struct(d.alias("d"), F.substring(F.col("path"), F.lit(1), n).alias("p")))))
    probes = hosts_paths.select("host", "path", F.explode(keys).alias("k")).select("host", "path", "k.*", F.concat("k.d", "k.p").alias("key"))
    bits = _bits(F.col("key"))
    # At most MAX_BLOCKS rows of 40 bytes are broadcast.
    bloom = F.broadcast(bloom_blocks(listed, blocks))
    hit = [F.col(f"w{i}").bitwiseAND(b) == b for i, b in enumerate(bits)]
    passed = probes.withColumn("block", _block(F.col("key"), blocks)).join(bloom, "block").where(hit[0] & hit[1] & hit[2] & hit[3])
    exact = listed.select("key", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    found = passed.join(exact, "key").where("d = rule_host AND p = rule_path")
    return found.groupBy("host", "path").agg(F.max(F.struct(F.length("key").alias("n"), F.col("key").alias("rule"), "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame | Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge every row's ``url``: (page, host, path, rule, verdict), with the row as struct ``page``.

    ``rules`` is a table or a short list of (host, path, verdict). An address that no rule
    fits gets ``default``: it is not on the list. NULL urls and urls without ``://`` have
    an empty host and path. Each distinct address is looked up once, however many rows hold it.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    url = F.col("url")
    parted = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = match_rules(parted.select("host", "path").distinct(), rules)
    return parted.join(found, ["host", "path"], "left").select("page", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
