"""The table store: named tables that jobs read whole and replace whole.

Three back ends share one small interface. ``ParquetStore`` keeps each table as a
Parquet folder under a root (local disk in tests, a shared file system or object store
on a cluster). ``CatalogStore`` registers tables in the session catalog, bucketed on
the join key so that joins between them need no shuffle. ``JdbcStore`` keeps tables in
a relational database through Spark's JDBC source and sink, with partitioned parallel
reads on a numeric key.

Replacing a table is Spark's overwrite: the old content is dropped and the new content
written, one table at a time. Jobs that write several tables order their writes so that
a rerun after a stop repairs every table (see ``trackstats.plans.jobs``).
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class TableStore(ABC):
    """Named tables that can be read whole and replaced whole."""

    @abstractmethod
    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Every row of table ``name``."""

    @abstractmethod
    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        """Write ``df`` as table ``name``; ``overwrite`` replaces earlier content whole."""

    @abstractmethod
    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether table ``name`` has been written."""


class ParquetStore(TableStore):
    """Tables as Parquet folders (or files) ``<root>/<name><suffix>``."""

    def __init__(self, root: str, suffix: str = ""):
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def __repr__(self) -> str:
        return f"ParquetStore({self.root!r})"


class CatalogStore(TableStore):
    """Tables registered in the session catalog, stored as Parquet under ``root``.

    Tables that hold ``bucket_column`` are written bucketed and sorted on it into
    ``buckets`` buckets. Two such tables joined on that column are already partitioned
    alike, so Spark plans the join with no shuffle on either side: the entity tables,
    joined on song_id by most reports, are read co-located. Use the same bucket count
    for every table that is joined with another.
    """

    def __init__(self, root: str, database: str = "default", buckets: int = 64, bucket_column: str | None = "song_id"):
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self.bucket_column = bucket_column

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.table_name(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        writer = df.write.mode(mode).format("parquet").option("path", f"{self.root}/{name}")
        if self.bucket_column and self.bucket_column in df.columns:
            writer = writer.bucketBy(self.buckets, self.bucket_column).sortBy(self.bucket_column)
        writer.saveAsTable(self.table_name(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return bool(spark.catalog.tableExists(name, self.database))

    def __repr__(self) -> str:
        return f"CatalogStore({self.root!r}, {self.database!r}, buckets={self.buckets})"


class JdbcStore(TableStore):
    """Tables in a database reached over JDBC.

    ``properties`` carries the driver class and credentials. Reads of a table with a
    numeric ``partition_column`` are split into ``num_partitions`` parallel range
    queries between the column's smallest and largest value, so a large table is not
    pulled through one connection. ``quote`` quotes column names in the bounds query
    (Spark creates tables with quoted, case-preserving column names). Writes insert in
    batches of ``batch_size`` rows over at most ``write_partitions`` connections, so a
    large table does not open one connection per task against the database. With
    ``truncate`` an overwrite empties the existing table instead of dropping and
    recreating it, so indexes and grants set up in the database survive.
    """

    def __init__(
        self,
        url: str,
        properties: dict[str, str] | None = None,
        partition_column: str | None = None,
        num_partitions: int = 8,
        read_options: dict[str, str] | None = None,
        quote: str = '"',
        write_partitions: int | None = None,
        batch_size: int = 10_000,
        truncate: bool = False,
    ):
        self.url = url
        self.properties = dict(properties or {})
        self.partition_column = partition_column
        self.num_partitions = num_partitions
        self.read_options = dict(read_options or {})
        self.quote = quote
        self.write_partitions = write_partitions
        self.batch_size = batch_size
        self.truncate = truncate

    def _reader(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url)
        for k, v in {**self.properties, **self.read_options}.items():
            reader = reader.option(k, v)
        return reader

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if not self.partition_column or self.num_partitions <= 1:
            return self._reader(spark).option("dbtable", name).load()
        column = f"{self.quote}{self.partition_column}{self.quote}"
        bounds = (
            self._reader(spark)
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}")
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            return self._reader(spark).option("dbtable", name).load()
        return (
            self._reader(spark)
            .option("dbtable", name)
            .option("partitionColumn", self.partition_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(self.num_partitions))
            .load()
        )

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        writer = (
            df.write.format("jdbc")
            .mode(mode)
            .option("url", self.url)
            .option("dbtable", name)
            .option("batchsize", str(self.batch_size))
        )
        if self.write_partitions:
            writer = writer.option("numPartitions", str(self.write_partitions))
        if self.truncate:
            writer = writer.option("truncate", "true")
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            self._reader(spark).option("query", f"SELECT 1 AS one FROM {name} WHERE 1 = 0").load().schema
            return True
        except Exception:
            return False

    def __repr__(self) -> str:
        return f"JdbcStore({self.url!r})"


def open_store(address: str, options: dict[str, str] | None = None) -> TableStore:
    """The store that an address names: a ``jdbc:`` URL is a database, anything else a folder of Parquet tables.

    ``options`` are connection properties of a database, such as driver, user and password.
    """
    if address.startswith("jdbc:"):
        return JdbcStore(address, options)
    if options:
        raise ValueError("store options are for databases only")
    return ParquetStore(address)
