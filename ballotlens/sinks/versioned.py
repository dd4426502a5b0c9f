"""A table kept as numbered, immutable versions under one folder.

Each write goes to a new ``version=<n>`` folder; Spark's commit protocol
writes ``_SUCCESS`` only after all task output is in place, and readers only
consider versions that have it. So a run that is killed part-way leaves
nothing visible, and rerunning a job replaces the table instead of appending
to it. Old versions are kept for audit and time travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), done))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    done = [v for v, ok in _versions(spark, root) if ok]
    return f"{root.rstrip('/')}/{_PREFIX}{done[-1]:08d}" if done else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None when nothing was committed."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def commit_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its folder. Version
    numbers are never reused, including those of failed attempts."""
    spark = df.sparkSession
    taken = [v for v, _ in _versions(spark, root)]
    nxt = (max(taken) + 1) if taken else 1
    path = f"{root.rstrip('/')}/{_PREFIX}{nxt:08d}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def list_prefixed(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix``."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))
