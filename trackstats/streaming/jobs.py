"""Streaming jobs over export lines landing as Parquet files.

Stateful aggregations keep their state in the query's checkpoint location, so a stopped
query restarts where it left off. Results leave through ``foreachBatch`` into a
changelog folder per micro-batch (``batch_id=<n>``), written in overwrite mode: when a
batch is replayed after a failure it rewrites its own folder with the same rows, so the
sink is exactly-once without a transactional table format. Readers fold the changelog
into the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstats.operators.topk import top_k
from trackstats.plans.cleaning import EXPORT_ORDER, clean_records, keyed_clean_records
from trackstats.plans.jobs import refresh_dashboard
from trackstats.schema import CLEAN_COLUMNS, EXPORT_LINES_SCHEMA
from trackstats.session import numbered_children
from trackstats.sources.exports import typed_records
from trackstats.sources.snapshots import SnapshotStore

LINE_IDENTITY = ["file_name", "received_at", "line_no"]


def export_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines read as a stream of Parquet files landing under ``path``."""
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _changelog_writer(root: str, fold=None, compact_every: int | None = None):
    """Write each micro-batch to its own changelog folder; with ``fold`` (schema, keys,
    reducers) and ``compact_every``, fold the changelog into a snapshot every that many
    batches, so the stream keeps its own read cost bounded."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if fold and compact_every and (batch_id + 1) % compact_every == 0:
            schema, keys, latest = fold
            compact_changelog(batch.sparkSession, root, schema, keys, latest)

    return write


def _run(df: DataFrame, checkpoint: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, root: str, schema) -> DataFrame:
    """The changelog as it stands: the latest snapshot (if any) and every later batch.

    Rows carry ``batch_id``; snapshot rows carry the last batch they fold in.
    """
    snapshots = numbered_children(spark, f"{root}/_snapshots", "upto")
    upto = snapshots[-1] if snapshots else -1
    batches = numbered_children(spark, root, "batch_id", above=upto)
    paths = [f"{root}/batch_id={b}" for b in batches]
    parts = []
    if paths:
        parts.append(spark.read.schema(schema).option("basePath", root).parquet(*paths))
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(f"{root}/_snapshots/upto={upto}"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_changelog(spark: SparkSession, root: str, schema, keys: list[str], latest: dict[str, str]) -> int | None:
    """Fold the changelog up to its last complete batch into a snapshot.

    Each key keeps one row, with every column of ``latest`` reduced by its function
    (max for running counts and maxima, sum for the counts of single batches). Later reads
    start from the snapshot, so their cost no longer grows with the age of the stream. A
    batch that is replayed after it was folded changes nothing. Returns the last folded batch.
    """
    snapshots = numbered_children(spark, f"{root}/_snapshots", "upto")
    folded_upto = snapshots[-1] if snapshots else None
    batches = numbered_children(spark, root, "batch_id", above=-1 if folded_upto is None else folded_upto)
    if not batches:
        return folded_upto
    upto = batches[-1]
    log = read_changelog(spark, root, schema).where(F.col("batch_id") <= upto)
    folded = log.groupBy(*keys).agg(*[getattr(F, fn)(c).alias(c) for c, fn in latest.items()])
    folded = folded.withColumn("batch_id", F.lit(upto))
    folded.select(*[f.name for f in spark.createDataFrame([], schema).schema]).write.mode("overwrite").parquet(
        f"{root}/_snapshots/upto={upto}"
    )
    return upto


# --- running counts per artist credit -------------------------------------------------

ARTIST_COUNTS_SCHEMA = "artist_name string, records bigint, batch_id int"


def stream_artist_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         compact_every: int | None = 100) -> StreamingQuery:
    """Keep the number of data lines per exact artist credit (NULL one group) current.

    The count per credit is streaming state; each micro-batch emits the credits it
    changed (update mode) into the changelog under ``out``.
    """
    lines = export_lines_stream(spark, source, max_files_per_trigger)
    counts = typed_records(lines).groupBy("artist_name").agg(F.count(F.lit(1)).alias("records"))
    fold = (ARTIST_COUNTS_SCHEMA, ["artist_name"], {"records": "max"})
    return _run(counts, checkpoint, _changelog_writer(out, fold, compact_every), "update", available_now)


def artist_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current count per credit: its latest (largest) emitted count."""
    log = read_changelog(spark, out, ARTIST_COUNTS_SCHEMA)
    return log.groupBy("artist_name").agg(F.max("records").alias("records"))


# --- live top tracks ---------------------------------------------------------------------

TOP_TRACKS_SCHEMA = "track_name string, artist_name string, max_streams bigint, batch_id int"


def stream_top_tracks(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      compact_every: int | None = 100) -> StreamingQuery:
    """Keep the largest streams figure seen per exact (track_name, artist_name)."""
    lines = export_lines_stream(spark, source, max_files_per_trigger)
    recs = clean_records(lines).where(F.col("streams").isNotNull())
    best = recs.groupBy("track_name", "artist_name").agg(F.max("streams").alias("max_streams"))
    fold = (TOP_TRACKS_SCHEMA, ["track_name", "artist_name"], {"max_streams": "max"})
    return _run(best, checkpoint, _changelog_writer(out, fold, compact_every), "update", available_now)


def top_tracks(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The k tracks with the largest streams figure seen so far."""
    log = read_changelog(spark, out, TOP_TRACKS_SCHEMA)
    current = log.groupBy("track_name", "artist_name").agg(F.max("max_streams").alias("max_streams"))
    return top_k(current, "max_streams", k, tiebreak=["track_name", "artist_name"])


# --- hourly counts by export time, however late a file lands -----------------------------

HOURLY_SCHEMA = "window_start timestamp_ntz, file_name string, received_at timestamp_ntz, lines bigint, batch_id int"


def stream_hourly_export_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Count data lines per hour of export time and delivery.

    Each micro-batch counts its own lines and writes these partial counts to its own
    folder; readers add them up. The stream holds no state and needs no watermark, so a
    line counts in its hour in whatever order files land. Counting per (hour, delivery)
    keeps the number of deliveries exact.
    """
    lines = export_lines_stream(spark, source, max_files_per_trigger).select("exported_at", "file_name", "received_at", "line_no")
    fold = (HOURLY_SCHEMA, ["window_start", "file_name", "received_at"], {"lines": "sum"})
    write = _changelog_writer(out, fold, compact_every)

    def count(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("exported_at", "1 hour")["start"].alias("window_start")
        write(batch.groupBy(hour, "file_name", "received_at").agg(F.count_if(F.col("line_no") > 0).alias("lines")), batch_id)

    return _run(lines, checkpoint, count, "append", available_now)


def hourly_export_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per hour with data lines: window bounds, data lines and deliveries."""
    log = read_changelog(spark, out, HOURLY_SCHEMA).where(F.col("window_start").isNotNull())
    per_delivery = log.groupBy("window_start", "file_name", "received_at").agg(F.sum("lines").alias("lines"))
    hourly = per_delivery.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("data_lines"), F.count(F.lit(1)).alias("deliveries")
    )
    return hourly.where(F.col("data_lines") > 0).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "data_lines", "deliveries"
    )


# --- dashboard reports, kept current -----------------------------------------------------


def stream_dashboard_refresh(spark: SparkSession, source: str, store: SnapshotStore, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             buckets: int = 64) -> StreamingQuery:
    """Keep one current row per track and the seven dashboard reports up to date in ``store``.

    Each micro-batch is one change to the store. A batch that is replayed after a stop merges
    the same records again, which changes nothing.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_dashboard(batch.sparkSession, batch, store, buckets)

    return _run(export_lines_stream(spark, source, max_files_per_trigger), checkpoint, refresh, "append", available_now)


# --- ingest: clean and append every record exactly once ----------------------------------


def _ingest_writer(spark: SparkSession, root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_committed_batch(spark, root, below=batch_id)
        offset = 0
        if previous is not None:
            offset = spark.read.parquet(f"{root}/ledger/batch_id={previous}").first()["end"]
        keyed = keyed_clean_records(batch, EXPORT_ORDER, start=int(offset), keep=LINE_IDENTITY)
        keyed.select(*CLEAN_COLUMNS, *LINE_IDENTITY).write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")
        rows = spark.read.parquet(f"{root}/records/batch_id={batch_id}").count()
        spark.createDataFrame(
            [(batch_id, rows, int(offset), int(offset) + rows)], "batch_id int, rows bigint, start bigint, end bigint"
        ).write.mode("overwrite").parquet(f"{root}/ledger/batch_id={batch_id}")

    return write


def _latest_committed_batch(spark: SparkSession, root: str, below: int) -> int | None:
    """The largest committed batch id below ``below``: one listing, and completion checks
    only from the newest batch down (normally one), however long the stream has run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/ledger")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = sorted(
        (int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path) if st.getPath().getName().startswith("batch_id=")),
        reverse=True,
    )
    for b in ids:
        if b < below and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/ledger/batch_id={b}/_SUCCESS")):
            return b
    return None


def stream_ingest_exports(spark: SparkSession, source: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean every landing data line and append it with a dense key, exactly once.

    Each micro-batch is keyed after all rows of earlier committed batches (the ledger
    entry of the latest one carries the running end offset) and written to its own
    folder, then recorded in the ledger; a replayed batch rewrites both with the same
    rows, so stops and restarts neither lose nor repeat a line.
    """
    lines = export_lines_stream(spark, source, max_files_per_trigger).where(F.col("line_no") > 0)
    return _run(lines, checkpoint, _ingest_writer(spark, root), "append", available_now)


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every committed ingest batch."""
    batches = numbered_children(spark, f"{root}/ledger", "batch_id")
    if not batches:
        raise ValueError(f"nothing ingested under {root}")
    return spark.read.parquet(*[f"{root}/records/batch_id={b}" for b in batches]).select(*CLEAN_COLUMNS, *LINE_IDENTITY)
