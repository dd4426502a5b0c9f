"""Result writers.

Spark's file commit protocol makes each write job atomic for readers: task
output lands in a temporary folder and is moved into place on job commit, so
a failed or killed job leaves no visible partial files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows as a new Parquet file set (one per run)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the whole dataset at ``path`` and return the number of rows
    written, counted during the write (no second pass over the data).

    With ``partition_by`` the rows of a partition folder come together first, so most small
    folders get one file. Large ones are measured at run time and split over
    several tasks of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    obs = Observation("rows_written")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        counted = counted.hint("rebalance", *partition_by)
    w = counted.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get.get("rows", 0))


def write_csv_batches(df: DataFrame, path: str, batch_col: str = "batch") -> None:
    """Write rows as CSV with a header, one folder per batch label
    (``<path>/batch=<label>/``). Times are written as text and durations as
    signed seconds, never as intervals."""
    (df.hint("rebalance", batch_col).write.mode("overwrite").option("header", "true")
       .partitionBy(batch_col).csv(path))
