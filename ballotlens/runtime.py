"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder
    of its own (and it is recorded as the session's checkpoint folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
    root = tempfile.mkdtemp(prefix="ballotlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


#: Log lines take about ten bytes each in a landed table and some hundred in memory. Spark's own
#: sizes would give one task more than ten million lines to hold.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def limit_task_input(spark: SparkSession) -> None:
    """Make the session's tasks read no more than ``TASK_BYTES``; smaller settings stay."""
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, size in TASK_BYTES.items():
        if in_bytes(spark.conf.get(name)) > size:
            spark.conf.set(name, f"{size}b")


#: Bytes of a landed table behind one partition of its shuffles, which carry about twice as much.
SHUFFLED_BYTES = 4 << 20
#: More partitions than this cost more than the memory they save.
MAX_SHUFFLE_PARTITIONS = 10_000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def split_shuffles(table: DataFrame) -> None:
    """Let the session's shuffles start with enough partitions for ``table``; a larger number stays.

    Spark joins small partitions of a shuffle but never splits those of an aggregate or a window,
    so with a fixed number a task's memory would grow with the table.
    """
    spark = table.sparkSession
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    wanted = min(MAX_SHUFFLE_PARTITIONS, size // SHUFFLED_BYTES)
    if wanted > int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, wanted)
