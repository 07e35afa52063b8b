"""Batch jobs: export lines to entity tables, entity tables to reports, incremental loads.

Every job writes through a table store and replaces whole tables, so a rerun after a
stop leaves each table exactly as a clean run would. Entity tables are always written
before any report, so reports are never published from a half-written set of tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.operators.joins import join_sized
from trackstats.operators.keys import add_unique_key
from trackstats.plans.cleaning import EXPORT_ORDER, clean_records, clean_tracks, clean_typed, keyed_clean_records, normalize
from trackstats.plans.landing import passed_lines, quarantine_bad_lines
from trackstats.plans.reports import dashboard_reports, long_report, record_reports, rejoin_entity_tables
from trackstats.schema import CLEAN_COLUMNS, ENTITY_NAMES, KEY, REPORT_NAMES
from trackstats.session import fresh_dir, remove_own
from trackstats.sources.exports import read_csv_records
from trackstats.sources.snapshots import SnapshotStore
from trackstats.sources.store import ParquetStore, TableStore

Progress = Callable[[str], None] | None

# Independent table writes submitted at once; Spark runs their jobs side by side, so
# small tables do not leave the cluster idle between jobs.
WRITE_THREADS = 4


def _write_all(store: TableStore, tables: dict[str, DataFrame], on_table_written: Progress) -> None:
    """Write every table (each replaced whole); return once all are written.

    A failed write raises after the others finish, so the caller never goes on to a
    later stage with an incomplete set of tables.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {name: pool.submit(store.write, df, name) for name, df in tables.items()}
        errors = []
        for name, future in futures.items():
            try:
                future.result()
            except Exception as exc:
                errors.append(exc)
                continue
            if on_table_written:
                on_table_written(name)
    if errors:
        raise errors[0]

# Landing columns carried next to a loaded record, identifying its line.
LINE_IDENTITY = ["file_name", "received_at", "line_no"]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def run_etl(
    spark: SparkSession,
    lines: DataFrame,
    store: TableStore,
    key_order: Sequence[str] | None = None,
    on_table_written: Progress = None,
) -> dict[str, DataFrame]:
    """Export lines to the four entity tables in ``store``, replacing their content.

    Clean, keyed records are written once to a staging Parquet table in the shared
    folder, which fixes every key; each entity table is then a column-pruned read of
    that staging table, so the four tables agree on song_id row for row. Returns the
    four tables read back from the store.
    """
    staging = ParquetStore(fresh_dir(spark, "etl-staging"))
    try:
        staging.write(clean_tracks(lines, key_order=key_order), "clean")
        _write_all(store, normalize(staging.read(spark, "clean")), on_table_written)
    finally:
        remove_own(spark, staging.root)
    return {name: store.read(spark, name) for name in ENTITY_NAMES}


def write_entity_table(spark: SparkSession, lines: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Only the entity table ``name``, cut from the clean records and written to ``store``, replacing its content.

    Keys follow from where a line stands in the input, so tables written one by one from
    the same input agree on song_id.
    """
    store.write(normalize(clean_tracks(lines))[name], name)
    return store.read(spark, name)


def run_etl_csv(
    spark: SparkSession, csv_path: str | list[str], store: TableStore, on_table_written: Progress = None, **csv_options: str
) -> dict[str, DataFrame]:
    """CSV export files to the four entity tables, replacing their content.

    The same job as ``run_etl`` for exports kept as CSV files rather than as landing
    lines: records are typed, cleaned, keyed and staged once, then cut into tables.
    """
    staging = ParquetStore(fresh_dir(spark, "etl-staging"))
    clean = add_unique_key(clean_typed(read_csv_records(spark, csv_path, **csv_options)), name=KEY)
    try:
        staging.write(clean.select(*CLEAN_COLUMNS), "clean")
        _write_all(store, normalize(staging.read(spark, "clean")), on_table_written)
    finally:
        remove_own(spark, staging.root)
    return {name: store.read(spark, name) for name in ENTITY_NAMES}


QUARANTINE = "quarantined_lines"
VALID_RECORDS = "valid_records"


def run_quarantine(spark: SparkSession, lines: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Route failing data lines to a quarantine table and clean the rest.

    Writes ``quarantined_lines`` (line identity, text, reason, first unreadable field)
    and ``valid_records`` (clean, keyed records of the lines that pass, with their
    line identity), each replaced whole, and returns both read back. Validation is a
    pure function of the line, so each output validates the lines itself; the two
    writes run side by side and no copy of the landing lines is staged.
    """
    failing = quarantine_bad_lines(lines)
    valid = add_unique_key(clean_records(passed_lines(lines), keep=LINE_IDENTITY), name=KEY)
    _write_all(store, {QUARANTINE: failing, VALID_RECORDS: valid.select(*CLEAN_COLUMNS, *LINE_IDENTITY)}, None)
    return {QUARANTINE: store.read(spark, QUARANTINE), VALID_RECORDS: store.read(spark, VALID_RECORDS)}


def read_entity_tables(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The four stored entity tables, read whole."""
    return {name: store.read(spark, name) for name in ENTITY_NAMES}


def rejoined(tables: dict[str, DataFrame]) -> DataFrame:
    """The entity tables joined back on song_id, in clean-record column order."""
    return rejoin_entity_tables(**tables).select(*CLEAN_COLUMNS)


def publish_reports(
    spark: SparkSession,
    store: TableStore,
    report_store: TableStore | None = None,
    on_table_written: Progress = None,
) -> DataFrame:
    """Read the four entity tables, write the seven reports (each replaced whole), and
    return them read back in one long table (report, track_name, artist_name, atribut,
    value)."""
    out = report_store or store
    reports = dashboard_reports(**read_entity_tables(spark, store))
    _write_all(out, {name: reports[name] for name in REPORT_NAMES}, on_table_written)
    return read_reports(spark, out)


def read_reports(spark: SparkSession, store: TableStore) -> DataFrame:
    """The seven stored reports in the shared long shape."""
    parts = [long_report(name, store.read(spark, name)) for name in REPORT_NAMES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    store: TableStore,
    key_order: Sequence[str] | None = None,
    on_table_written: Progress = None,
) -> DataFrame:
    """Export lines to entity tables, then entity tables to the seven reports.

    Reports are published only after all four entity tables are written; if the first
    stage fails, the exception stops the refresh before any report is touched. A rerun
    after a stop at any point rewrites all eleven tables, leaving no stale rows.
    """
    run_etl(spark, lines, store, key_order=key_order, on_table_written=on_table_written)
    return publish_reports(spark, store, on_table_written=on_table_written)


def refresh_from_csv(spark: SparkSession, csv_path: str | list[str], store: TableStore, on_table_written: Progress = None, **csv_options: str) -> DataFrame:
    """CSV export files to the four entity tables, and those to the seven reports, all in ``store``.

    ``csv_path`` names files or folders; every file starts with a header line, whose names
    don't matter. The rows are those of ``full_refresh`` over the same lines, however they
    are spread over files. No report is touched unless all entity tables are written.
    """
    run_etl_csv(spark, csv_path, store, on_table_written, **csv_options)
    return publish_reports(spark, store, on_table_written=on_table_written)


def refresh_as_one_set(spark: SparkSession, lines: DataFrame, store: SnapshotStore, on_table_written: Progress = None) -> DataFrame:
    """``full_refresh`` whose eleven tables go live together.

    Readers find the whole old set until the last table is written, and the whole new one
    from then on. A refresh that stops leaves the old set; it is simply run again.
    """
    change = store.begin(spark)
    full_refresh(spark, lines, change, on_table_written=on_table_written)
    change.commit(spark)
    return read_reports(spark, store)


# --- incremental loading with a ledger -------------------------------------------------

LEDGER = "loaded_deliveries"
RECORDS = "loaded_records"


def _committed_runs(spark: SparkSession, root: str) -> list[int]:
    runs = []
    for name in _child_names(spark, f"{root}/{LEDGER}"):
        if name.startswith("run=") and _exists(spark, f"{root}/{LEDGER}/{name}/_SUCCESS"):
            runs.append(int(name[4:]))
    return sorted(runs)


def _read_runs(spark: SparkSession, root: str, table: str, runs: list[int]) -> DataFrame | None:
    if not runs:
        return None
    return spark.read.option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/run={r}" for r in runs])


def load_new_export_files(spark: SparkSession, lines: DataFrame, root: str, upto=None, since=None) -> int | None:
    """Append the export deliveries not loaded before, and record them in a ledger.

    A delivery is a distinct (file_name, received_at). The run takes the offered lines
    (those received up to ``upto`` when given), drops deliveries already in the ledger,
    cleans the data lines of the rest, keys them densely after every earlier run, and
    writes them to ``records/run=<n>``; then it writes the ledger entries to
    ``ledger/run=<n>``. A run counts as committed only once its ledger folder is
    complete, so a run that stopped part-way is invisible and its rerun (same n)
    replaces whatever it left. Returns the run number, or None when nothing was new.

    ``since`` bounds the scan from below (deliveries received after it): on a landing
    table partitioned by arrival time, a daily run then reads only recent partitions
    instead of every delivery ever landed. The ledger still decides what is new, so a
    generous ``since`` (say, a few days before the last run) never loads twice.
    """
    runs = _committed_runs(spark, root)
    next_run = (runs[-1] + 1) if runs else 0
    offered = lines if upto is None else lines.where(F.col("received_at") <= F.lit(upto))
    if since is not None:
        offered = offered.where(F.col("received_at") > F.lit(since))
    offered_deliveries = offered.select("file_name", "received_at").distinct()
    ledger = _read_runs(spark, root, LEDGER, runs)
    if ledger is not None:
        known = ledger.select("file_name", "received_at")
        new = offered_deliveries.join(known, ["file_name", "received_at"], "left_anti")
        loaded_rows = ledger.agg(F.sum("data_lines")).first()[0] or 0
    else:
        new = offered_deliveries
        loaded_rows = 0
    new = new.persist()
    n_new = new.count()
    if n_new == 0:
        new.unpersist()
        return None
    new_lines = join_sized(offered, new, ["file_name", "received_at"], how="left_semi", small_rows=n_new)
    keyed = keyed_clean_records(new_lines, EXPORT_ORDER, start=int(loaded_rows), keep=LINE_IDENTITY)
    keyed.select(*CLEAN_COLUMNS, *LINE_IDENTITY).write.mode("overwrite").parquet(f"{root}/{RECORDS}/run={next_run}")
    written = spark.read.parquet(f"{root}/{RECORDS}/run={next_run}")
    entries = (
        new.join(written.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("data_lines")),
                 ["file_name", "received_at"], "left")
        .select("file_name", "received_at", F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))
    )
    entries.write.mode("overwrite").parquet(f"{root}/{LEDGER}/run={next_run}")
    new.unpersist()
    return next_run


def loaded_records(spark: SparkSession, root: str) -> DataFrame | None:
    """All records of committed loads (runs with a complete ledger entry)."""
    runs = _committed_runs(spark, root)
    df = _read_runs(spark, root, RECORDS, runs)
    return None if df is None else df.select(*CLEAN_COLUMNS, *LINE_IDENTITY)


def loaded_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The ledger of loaded deliveries with the run that loaded each."""
    runs = _committed_runs(spark, root)
    return _read_runs(spark, root, LEDGER, runs)


# --- current state per track -----------------------------------------------------------

# Order deciding which record of a track is current: latest export, then latest
# delivery, then greatest file name, then largest line number.
LATEST_ORDER = ["exported_at", "received_at", "file_name", "line_no"]
TRACK = ["track_name", "artist_name"]
LATEST_COLUMNS = [c for c in CLEAN_COLUMNS if c != KEY] + ["exported_at"]


def latest_per_track(records: DataFrame) -> DataFrame:
    """One row per exact (track_name, artist_name), NULL equal to NULL: the record that
    is greatest in ``LATEST_ORDER``. The maximum of a struct led by the ordering columns
    is associative and commutative, so merging batches in any order or grouping gives
    the same rows, a late file never replaces a newer export, and partial aggregation
    combines a hot track on the map side."""
    payload = [c for c in records.columns if c not in LATEST_ORDER and c not in TRACK]
    best = F.max(F.struct(*LATEST_ORDER, *payload)).alias("_best")
    agg = records.groupBy(*TRACK).agg(best)
    return agg.select(*TRACK, *[F.col(f"_best.{c}").alias(c) for c in LATEST_ORDER + payload])


def _state_versions(spark: SparkSession, root: str) -> list[int]:
    versions = []
    for name in _child_names(spark, root):
        if name.startswith("v=") and _exists(spark, f"{root}/{name}/_SUCCESS"):
            versions.append(int(name[2:]))
    return sorted(versions)


def upsert_latest_track_stats(spark: SparkSession, lines: DataFrame, root: str) -> int:
    """Merge export records into the current-state table kept under ``root``.

    The current version is unioned with the new records and reduced by
    ``latest_per_track``; the result is written as the next version folder, so a stop
    mid-write leaves the previous version current. Returns the new version number.
    """
    versions = _state_versions(spark, root)
    records = clean_records(lines, keep=LATEST_ORDER).select(*TRACK, *LATEST_ORDER, *[c for c in LATEST_COLUMNS if c not in TRACK and c != "exported_at"])
    if versions:
        current = spark.read.parquet(f"{root}/v={versions[-1]}")
        records = current.unionByName(records.select(*current.columns))
    nxt = (versions[-1] + 1) if versions else 0
    latest_per_track(records).write.mode("overwrite").parquet(f"{root}/v={nxt}")
    return nxt


def current_track_stats(spark: SparkSession, root: str) -> DataFrame:
    """The current row per track: the 22 clean columns apart from song_id, and exported_at."""
    versions = _state_versions(spark, root)
    return spark.read.parquet(f"{root}/v={versions[-1]}").select(*LATEST_COLUMNS)


CURRENT_TRACKS = "current_tracks"


def refresh_dashboard(spark: SparkSession, lines: DataFrame, store: SnapshotStore, buckets: int = 64) -> None:
    """Merge export lines into the current row of each track, and publish the seven reports from these rows.

    Rows and reports go live together. Only the buckets of tracks with new lines are
    rewritten. The latest record of a track wins whatever the order of merges, so lines may
    come in any batches, late or more than once.
    """

    def newest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if stored is None else latest_per_track(stored.select(*new.columns).unionByName(new))

    change = store.begin(spark)
    change.merge(latest_per_track(clean_records(lines, keep=LATEST_ORDER)), CURRENT_TRACKS, TRACK, newest, buckets)
    _write_all(change, record_reports(change.read(spark, CURRENT_TRACKS)), None)
    change.commit(spark)
