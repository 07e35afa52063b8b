"""Where jobs keep working tables and checkpoints.

Intermediate tables and checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``, so that they survive the loss of any executor. The folder is
read from the session; when it is unset and Spark runs in local mode (tests, a laptop),
a fresh temporary folder is set as the checkpoint directory. On a cluster an unset
folder is an error, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up if needed (local mode only)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        configured = tempfile.mkdtemp(prefix="trackstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/trackstats/{label}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself through ``fresh_dir`` in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered_children(spark: SparkSession, root: str, prefix: str, above: int = -1, complete: bool = True) -> list[int]:
    """Numbers n > ``above`` of the folders ``<root>/<prefix>=<n>``, ascending; with ``complete`` only those whose
    write has ended (_SUCCESS). Folders at or below ``above`` are not checked."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name, _, number = status.getPath().getName().partition("=")
        if name == prefix and int(number) > above:
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(number))
    return sorted(found)


# Target bytes per shuffle partition and per input split; both fit comfortably in the
# execution memory of one task on a common 4-8 GB executor core.
PARTITION_BYTES = 256 * 1024**2
SPLIT_BYTES = 256 * 1024**2


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings sized for reading ``input_bytes`` with ``total_cores`` cores.

    Shuffle partitions are the larger of twice the cores and one per PARTITION_BYTES of
    input, so every task's share of a shuffle fits in memory (adaptive execution then
    merges partitions that come out small and splits skewed ones). Pass the result to
    ``SparkSession.builder.config`` before the session starts.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
        # Checkpoints of finished rounds (graphs, dense keys) are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
