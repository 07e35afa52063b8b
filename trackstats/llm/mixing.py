"""Mix sources to target weights: a reproducible random draw cut at exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.session import fresh_dir, shared_dir

# Documents per key range; a range is ordered inside one task.
RANGE_ROWS = 8192


def word_count(text: str = "text") -> F.Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take ``weights`` in turn and share ``share``
    times the total size. No target exceeds ``max_epochs`` times its source; what a
    capped source leaves goes to the others by weight. In order of cap per weight, the
    level at which everything is shared out is the largest "what is left / weight left",
    so one sorted pass replaces resharing in rounds. The table has one row per source,
    which is what one task orders here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sources.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.select("*", (left / weight_left).alias("level"))
    level = F.max("level").over(Window.partitionBy(F.lit(0)))
    return levels.select("source", "source_size", "n_docs", F.least("cap", level * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many words of each document a mix takes: (doc_id, source, size, source_size, target, taken).

    Columns of ``docs`` named in ``keep`` follow. Each source's documents are ordered by a
    hash of their id, those without one by a hash of their text. The mix takes whole
    epochs of the source while they fit its target, then the first documents of that
    order up to the exact budget, the last of them in part. Hash keys are uniform, so
    equal ranges of keys hold about ``RANGE_ROWS`` documents each, also for a source
    that holds most rows: sums per range give each range's start, and the order inside a
    range gives the rest. Texts are read once; only ids and sizes are shuffled.

    NULL or empty texts have size 0 and nothing is taken from them. Rows that share an
    id are mixed as separate documents. Reruns give the same result.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        F.xxhash64("doc_id", F.lit(seed), F.when(F.isnull("doc_id"), F.col("text"))).bitwiseAND(F.lit(2**62 - 1)).alias("key"),
        *keep,
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = share_targets(sources, weights, share, max_epochs).withColumnRenamed("source", "of")
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    ranged = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("range", F.floor(F.col("key") / float(2**62) * ranges))
        .drop("of", "n_docs")
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("source", "range").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(F.lit(0))
    rest = budget - whole * F.col("source_size") - F.col("start") - F.col("before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *keep)


def draw(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: one row per copy that the mix takes.

    The copy in which a source's budget ends holds the words up to that budget only.
    Every row is taken by itself, also when its id is NULL or not its own: rows are
    numbered and stored first, so that the numbers hold while the mix is worked out.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    takes = (
        mix(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), keep=["row"], **how)
        .where("taken > 0")
        .select(F.col("row").alias("of"), F.expr("taken div size").alias("copies"), F.expr("taken % size").cast("int").alias("words"))
    )
    copies = F.sequence(F.lit(1), F.col("copies") + (F.col("words") > 0).cast("int"))
    rows = numbered.join(takes, F.col("row") == F.col("of"))
    rows = rows.select("doc", "copies", "words", F.explode(copies).alias("copy"))
    space = r"[\x20\x09-\x0D]+"
    text = F.col("doc.text")
    lead = F.length(F.regexp_extract(text, f"^{space}", 0))
    body = F.substring(text, lead + 1, F.length(text))
    after = F.get(F.split(body, space, F.col("words") + 1), F.col("words"))
    cut = F.substring(text, F.lit(1), F.length(text) - F.length(F.coalesce(after, F.lit(""))))
    text = F.when(F.col("copy") > F.col("copies"), cut).otherwise(text)
    return rows.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
