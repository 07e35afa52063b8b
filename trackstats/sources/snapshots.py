"""A table store whose tables change together: new versions go live through one small manifest.

Every write goes to a folder of its own. A manifest lists the folders that make up each
table; it is written last, and readers follow the newest complete one. A job that stops
part-way thus leaves the tables as they were, and its rerun starts afresh. Keyed tables are
cut into buckets, of which a merge rewrites only those that it touches.

Folders that no manifest names any more are left for retention tooling: a reader that
started earlier may still need them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.session import fresh_dir, numbered_children, remove_own
from trackstats.sources.store import TableStore

BUCKET = "state_bucket"
MANIFEST = "table_name string, path string, bucket int, buckets int"
# Per table, its folders by (bucket, number of buckets).
Files = dict[str, dict[tuple[int, int], str]]


class SnapshotStore(TableStore):
    """Tables under ``root``, as the newest manifest lists them."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def version(self, spark: SparkSession) -> int:
        """Number of the newest manifest; -1 for an empty store."""
        return max(numbered_children(spark, f"{self.root}/manifests", "version"), default=-1)

    def files(self, spark: SparkSession, version: int) -> Files:
        """The folders of every table, as manifest ``version`` lists them."""
        found: Files = {}
        if version >= 0:
            for row in spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/version={version}").collect():
                found.setdefault(row["table_name"], {})[row["bucket"], row["buckets"]] = row["path"]
        return found

    def begin(self, spark: SparkSession) -> Change:
        """A change to the store, seen by no reader until it is committed."""
        at = self.version(spark)
        return Change(self, at, self.files(spark, at))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.begin(spark).read(spark, name)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        change = self.begin(df.sparkSession)
        change.write(df, name, mode)
        change.commit(df.sparkSession)

    def exists(self, spark: SparkSession, name: str) -> bool:
        return name in self.files(spark, self.version(spark))


class Change(TableStore):
    """New content for some tables of a store. Reads show it; other readers see it once it is committed."""

    def __init__(self, store: SnapshotStore, based_on: int, files: Files):
        self.store = store
        self.based_on = based_on
        self.files = files

    def _folder(self, name: str) -> str:
        return f"{self.store.root}/data/{name}-{uuid.uuid4().hex[:12]}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.files:
            raise ValueError(f"no table {name} in {self.store.root}")
        return spark.read.parquet(*self.files[name].values())

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        if mode != "overwrite":
            raise ValueError("tables of a snapshot store are replaced or merged, not appended to")
        folder = self._folder(name)
        df.write.parquet(folder)
        self.files[name] = {(0, 1): folder}

    def exists(self, spark: SparkSession, name: str) -> bool:
        return name in self.files

    def merge(
        self,
        new: DataFrame,
        name: str,
        key: Sequence[str],
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        buckets: int = 64,
        dealt: bool = False,
    ) -> None:
        """Bring ``new`` rows into a table that is cut into buckets by a hash of ``key``.

        ``combine`` gets the stored rows of the buckets that ``new`` falls into (None if there
        are none yet) and the new rows, and returns the rows that replace them. Other buckets
        are neither read nor written. The number of buckets is fixed by the first merge.

        Rows carry their bucket in the column ``BUCKET``. With ``dealt``, ``combine`` returns them
        dealt by that column, and they are written without another shuffle.
        """
        spark = new.sparkSession
        known = self.files.get(name, {})
        buckets = max((n for _, n in known), default=buckets)
        bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

        def write(stored: DataFrame | None, new: DataFrame) -> dict[tuple[int, int], str]:
            rows = combine(None if stored is None else stored.withColumn(BUCKET, bucket), new.withColumn(BUCKET, bucket))
            folder = self._folder(name)
            (rows if dealt else rows.repartition(BUCKET)).write.partitionBy(BUCKET).parquet(folder)
            written = {(b, buckets): f"{folder}/{BUCKET}={b}" for b in numbered_children(spark, folder, BUCKET, complete=False)}
            if written:
                return written
            # An empty table still has columns.
            folder = self._folder(name)
            rows.drop(BUCKET).where(F.lit(False)).write.parquet(folder)
            return {(-1, buckets): folder}

        if not known:
            self.files[name] = write(None, new)
            return
        # Read twice: for the buckets that are touched, and to be merged. Parquet takes a fraction of a checkpoint's room.
        staged = fresh_dir(spark, "merge")
        try:
            new.write.parquet(staged)
            new = spark.read.schema(new.schema).parquet(staged)
            touched = {(r[0], buckets) for r in new.select(bucket).distinct().collect()}
            stored = [path for b, path in known.items() if b in touched]
            if touched:
                kept = {b: path for b, path in known.items() if b not in touched}
                self.files[name] = kept | write(spark.read.parquet(*stored) if stored else None, new)
        finally:
            remove_own(spark, staged)

    def commit(self, spark: SparkSession) -> int:
        """Let all changes go live at once; returns the new version. Fails if another change went live since ``begin``.

        A stopped commit leaves a manifest that is not complete; its number is not used again.
        """
        if self.store.version(spark) != self.based_on:
            raise RuntimeError(f"{self.store.root} has changed since this change began")
        folder = f"{self.store.root}/manifests"
        at = max(numbered_children(spark, folder, "version", complete=False), default=-1) + 1
        rows = [(name, path, *bucket) for name, paths in self.files.items() for bucket, path in paths.items()]
        spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{folder}/version={at}")
        self.based_on = at
        return at
