"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotlens.runtime import limit_task_input, split_shuffles

LOG_LINES = "log_lines"
LOG_ARCHIVES = "log_archives"
ZONE_ROWS = "zone_rows"
LISTING_PAGES = "listing_pages"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_task_input(spark)
    lines = read_table(spark, data_dir, LOG_LINES)
    split_shuffles(lines)
    return lines


def log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_ARCHIVES)


def zone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_ROWS)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_PAGES)


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern for streaming reads of a table: the table's folder, or
    for a single-file table a pattern matching just that file (a file stream
    source needs a folder or a pattern)."""
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
