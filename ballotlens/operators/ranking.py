"""Ranking without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in order over all partitions, stored so that ``__pid`` (the partition) and
    ``__mid`` (rising by one from row to row within it) stay as they are."""
    shared_root(df.sparkSession)
    placed = F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    return df.orderBy(*order).select("*", *placed).checkpoint()


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` (no ties, no gaps).

    The rows are range-partitioned and sorted (a distributed sort), the
    sorted result is checkpointed so partition ids are stable, and each row's
    rank is its partition's offset (from per-partition counts, a table with
    one row per partition) plus its position within the partition.
    """
    sorted_df = _in_order(df, order)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.select(
        "__pid", "__first",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    ranked = sorted_df.join(F.broadcast(offsets), "__pid")
    rank = (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__mid") - F.col("__first") + 1).cast("long")
    return ranked.withColumn(name, rank).drop("__pid", "__mid", "__first", "__off")


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank", size: str = "size") -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in ``order`` as column ``name``, and give
    the rows of the group as column ``size``. NULLs form a group like other values.

    A window would put a whole group into one task. Here all rows are sorted by group
    and ``order`` over all partitions, so a large group lies in many; each of its runs
    (the rows of one group in one partition) is counted, and a row's rank is its place
    in its run after the rows of the runs before.
    """
    placed = _in_order(df, [*map(F.col, groups), *order]).withColumn("__run", F.struct("__pid", *groups))
    runs = placed.groupBy("__run").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    group = Window.partitionBy(*[f"__run.{column}" for column in groups])
    before = F.sum("__n").over(group.orderBy("__run.__pid").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("__run", "__first", F.coalesce(before, F.lit(0)).alias("__off"), F.sum("__n").over(group).alias("__size"))
    ranked = placed.join(runs, "__run")
    ranked = ranked.withColumn(name, F.col("__off") + F.col("__mid") - F.col("__first") + 1).withColumn(size, F.col("__size"))
    return ranked.drop("__pid", "__mid", "__run", "__first", "__off", "__size")
