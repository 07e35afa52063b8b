"""The operators applied to whole tables: each function takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.llm import quality_model, toxicity
from trackstats.llm.embedding_join import near_duplicate_vectors
from trackstats.llm.lexical_search import search
from trackstats.llm.minhash import near_duplicates
from trackstats.llm.mixing import mix
from trackstats.llm.packing import pack
from trackstats.llm.quality_rules import BASE_RULES, judge
from trackstats.llm.secrets import scan_secrets
from trackstats.llm.token_counts import count_tokens
from trackstats.llm.url_filter import filter_urls
from trackstats.session import shared_dir

# Hosts and paths with their verdicts; a longer entry overrides a shorter one.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of links at a cosine of 0.98 within its label, and its component."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.98)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece of every document with its place in sequences of 1024 tokens, and a checksum for its token ids."""
    pieces = pack(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which listed rule."""
    judged = filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, as counts and spans."""
    return scan_secrets(_table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the quality rules."""
    judged = judge(_table(spark, tables_dir, "documents"))
    base = F.arrays_overlap("failed", F.array(*[F.lit(rule.name) for rule in BASE_RULES]))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *measures, base.alias("base_failed"), "kept", "failed")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; a third of the labels is held out from training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(_fold(3) != 1)))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the labels is held out from training."""
    shared_dir(spark)
    measured = quality_model.statistics(_table(spark, tables_dir, "documents")).checkpoint()
    known = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    scores = quality_model.score_quality(measured, quality_model.train(measured.join(known, "doc_id")))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight 3, 1, 2 takes."""
    return mix(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 2048 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), limit=2048)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
