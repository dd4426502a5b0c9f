"""Where streaming jobs keep checkpoints and outputs, and how committed
per-batch output folders are found.

Streaming outputs are written one folder per micro-batch
(``<table>/batch_id=<n>``), replaced whole if the batch is re-executed after
a failure, and counted as committed only once the batch's commit marker
exists. That gives exactly-once results with plain Parquet files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ballotlens.runtime import shared_root

_BATCH_PREFIX = "batch_id="
# Layout version of job folders; bumped when a job's stored layout changes,
# so a new release never resumes from state it cannot read.
LAYOUT_VERSION = "v4"


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder: rerunning the job
    on the same input resumes from its checkpoint."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/ballotlens/{LAYOUT_VERSION}/{job}/{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batch folders of ``table`` that hold ``_SUCCESS``."""
    fs, path, jvm = _fs(spark, table)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_BATCH_PREFIX) and name[len(_BATCH_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[len(_BATCH_PREFIX):]))
    return sorted(ids)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{_BATCH_PREFIX}{batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows, replacing that batch's folder. With
    ``partition_by`` later reads that filter on that column skip other folders."""
    if partition_by:
        df.repartition(partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(batch_path(table, batch_id))
    else:
        df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str, ids: list[int]) -> DataFrame:
    """Rows of the given batch folders (an empty frame when there are none)."""
    if not ids:
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema).option("basePath", table).parquet(*[batch_path(table, i) for i in ids])
    return read.drop("batch_id")
