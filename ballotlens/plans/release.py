"""The daily run: everything the delivered archives hold, published at once.

A release is one folder with five tables and a manifest of what each holds. The
manifest is written last, and readers take the latest release that has one, so they
never see tables of two runs together, nor those of a run that stopped half-way.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.scalars import dataset_tag
from ballotlens.operators import votes
from ballotlens.plans import archives as A
from ballotlens.plans.common import prepare_session
from ballotlens.plans.registry import distinct_assignments
from ballotlens.runtime import shared_root
from ballotlens.sinks.versioned import commit_version, read_current
from ballotlens.sinks.writers import overwrite_parquet
from ballotlens.sources.archives import expand_archives
from ballotlens.sources.tables import log_archives
from ballotlens.streaming.workspace import job_root


def publish_release(archives: DataFrame, root: str) -> DataFrame:
    """Publish what ``archives`` (archive_id, path, arrived_ts, content) hold as a new release
    below ``root`` and return its manifest: table_name, part, row_count, location.

    Archives are opened once. Those that cannot be read are listed in ``quarantine``
    and hold up nothing.
    """
    spark = archives.sparkSession
    prepare_session(spark)
    shared_root(spark)
    folder = f"{root}/tables/{uuid.uuid4().hex}"
    entries = expand_archives(archives).checkpoint()
    logs = entries.where("record = 'log'").select("archive", F.concat_ws("/", "archive", "member").alias("source"), "wave", "content")

    def published(name: str, rows: DataFrame) -> DataFrame:
        overwrite_parquet(rows, f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    lines = published("log_lines", A.lines_of(logs))
    tables = {
        "log_lines": lines,
        "vote_sessions": published("vote_sessions", A.batched_sessions(lines.withColumn("dataset", dataset_tag("archive")).where("dataset IS NOT NULL"))),
        "fast_votes": published("fast_votes", votes.fast_vote_counts(votes.vote_pairs(lines))),
        "registry": published("registry", distinct_assignments(A.registry_rows_of(entries.where("record = 'csv'")))),
        "quarantine": published("quarantine", entries.where("record = 'error'").select("archive", "member", "reason")),
    }
    parts = {"log_lines": dataset_tag("archive"), "vote_sessions": F.col("dataset"), "registry": F.col("SG_UF")}
    counts = []
    for name, table in tables.items():
        by_part = table.groupBy(parts.get(name, F.lit(None).cast("string")).alias("part")).agg(F.count("*").alias("row_count"))
        # A table without rows has an entry too.
        empty = spark.range(1).select(F.lit(None).cast("string").alias("part"), F.lit(0).cast("long").alias("row_count"))
        by_part = empty if table.isEmpty() else by_part
        counts.append(by_part.select(F.lit(name).alias("table_name"), "part", "row_count", F.lit(f"{folder}/{name}").alias("location")))
    commit_version(reduce(DataFrame.unionByName, counts).coalesce(1), f"{root}/manifest")
    return current_manifest(spark, root)


def current_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest of the latest whole release; None before the first."""
    return read_current(spark, f"{root}/manifest")


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest whole release, by name."""
    places = current_manifest(spark, root).select("table_name", "location").distinct().collect()  # five rows
    return {place.table_name: spark.read.parquet(place.location) for place in places}


def election_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish everything the delivered archives hold; return how many rows each part of
    each table has."""
    manifest = publish_release(log_archives(spark, data_dir), job_root(spark, "election_release", data_dir))
    return manifest.select("table_name", "part", "row_count")
