"""Recurring ingest of delivered archives as a Structured Streaming job.

Archives are read as a file stream; each micro-batch loads only archive paths
never loaded before (a ledger of loaded paths is kept beside the output),
expands them, appends their parsed log lines and records unreadable ones.
Re-deliveries and reruns add nothing. Progress lives in the checkpoint, so a
stopped job resumes where it was.

Per batch, outputs go to ``<root>/<table>/batch_id=<n>`` and the ledger
folder is written last, as the batch's commit marker: a batch killed
part-way is invisible to readers and is redone in full on restart.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.plans.archives import archive_sessions, lines_of
from ballotlens.functions.scalars import dataset_tag
from ballotlens.sinks.versioned import commit_version, current_version_path, list_prefixed, read_current
from ballotlens.sources.archives import expand_archives
from ballotlens.streaming.workspace import committed_batches, read_batches, write_batch

LEDGER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("arrived_ts", T.TimestampType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("arrived_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("device_id", T.IntegerType()),
    T.StructField("app", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("check_code", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("first_arrived_ts", T.TimestampType()),
])
SESSION_KEY = ["source", "end_line_no"]
SESSION_COLUMNS = ["source", "end_line_no", "dataset", "wave", "start_line_no", "device_id",
                   "start_ts", "end_ts", "duration_sec", "elapsed_sec_part"]


#: Archives of a batch that one task opens.
TASK_ARCHIVE_BYTES = 4 << 20


def archive_schema(spark: SparkSession, source_glob: str) -> T.StructType:
    return spark.read.parquet(source_glob).schema


def _new_archives(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Archives of this batch whose path was never loaded by an earlier
    committed batch; each path once, at its earliest arrival."""
    ledger = f"{root}/ledger"
    done = [i for i in committed_batches(spark, ledger) if i != batch_id]
    seen = read_batches(spark, ledger, LEDGER_SCHEMA, done).select("archive")
    first = batch.groupBy("path").agg(F.min(F.struct("arrived_ts", "archive_id")).alias("f"))
    first = first.join(seen, first["path"] == seen["archive"], "left_anti")
    return batch.join(first.select(F.col("f.archive_id").alias("archive_id")), "archive_id", "left_semi")


def _expansion_tasks(new: DataFrame) -> int:
    """How many tasks open a batch's archives. Entries are kept with the partitions they are made in,
    so a small batch would otherwise have mostly empty tasks in every step that reads them."""
    size = new.agg(F.sum(F.length("content"))).first()[0] or 0
    return max(new.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_ARCHIVE_BYTES))


def run_archive_stream(
    spark: SparkSession,
    source_glob: str,
    root: str,
    on_new: Callable[[DataFrame, DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Drive an archive stream to completion (``availableNow``).

    ``on_new(entries, arrivals, batch_id)`` receives the expanded entries of
    the archives new in the batch and their (archive, arrived_ts); it must
    write only batch-id-keyed or versioned outputs so a replay is harmless.
    With ``stop_after_batches`` the query is stopped once that many batches
    have completed (a bounded run; a later run resumes from the checkpoint).
    """
    schema = archive_schema(spark, source_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_archives(spark, batch, root, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrivals = new.select(F.col("path").alias("archive"), "arrived_ts")
            entries = expand_archives(new, once_per_path=False, tasks=_expansion_tasks(new)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                on_new(entries, arrivals, batch_id)
                write_batch(arrivals, f"{root}/ledger", batch_id)
            finally:
                entries.unpersist()
        finally:
            new.unpersist()

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_glob).writeStream
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .foreachBatch(handle)
             .start())
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        if sum(1 for p in progress if p.get("numInputRows", 0) > 0) >= stop_after_batches:
            query.stop()
            break
        time.sleep(0.2)
    query.awaitTermination()


def _lines_and_quarantine(root: str):
    def on_new(entries: DataFrame, arrivals: DataFrame, batch_id: int) -> None:
        logs = entries.where(F.col("record") == "log").select(
            "archive", F.concat_ws("/", "archive", "member").alias("source"), "wave", "content")
        lines = lines_of(logs).drop("wave").join(arrivals, "archive")
        write_batch(lines.select(*LINE_SCHEMA.fieldNames()), f"{root}/lines", batch_id)
        errors = entries.where(F.col("record") == "error").select("archive", "member", "reason").join(
            arrivals.withColumnRenamed("arrived_ts", "first_arrived_ts"), "archive")
        write_batch(errors.select(*QUARANTINE_SCHEMA.fieldNames()), f"{root}/quarantine", batch_id)

    return on_new


def ingest_archives(spark: SparkSession, source_glob: str, root: str, max_files_per_trigger: int | None = None,
                    stop_after_batches: int | None = None) -> None:
    """Load newly arrived archives' log lines and quarantine entries."""
    run_archive_stream(spark, source_glob, root, _lines_and_quarantine(root),
                       max_files_per_trigger=max_files_per_trigger, stop_after_batches=stop_after_batches)


def _committed(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    ids = committed_batches(spark, f"{root}/ledger")
    return read_batches(spark, f"{root}/{table}", schema, ids)


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines of all committed ingest batches."""
    return _committed(spark, root, "lines", LINE_SCHEMA)


def ingested_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable archives of all committed ingest batches."""
    return _committed(spark, root, "quarantine", QUARANTINE_SCHEMA)


def upsert_sessions(spark: SparkSession, source_glob: str, root: str, max_files_per_trigger: int | None = None,
                    stop_after_batches: int | None = None) -> None:
    """Maintain the vote-session table as archives arrive: sessions of new
    tagged archives replace rows with the same key and insert the others.

    The table is kept per dataset (``<root>/sessions/dataset=<tag>``), each a
    versioned table; a batch commits new versions only of the datasets it
    touched, so a delivery for one state never rewrites the others. Merges
    are idempotent, so a replayed batch changes nothing.
    """
    table = f"{root}/sessions"

    def on_new(entries: DataFrame, arrivals: DataFrame, batch_id: int) -> None:
        logs = entries.where((F.col("record") == "log") & dataset_tag("archive").isNotNull()).select(
            "archive", F.concat_ws("/", "archive", "member").alias("source"), "wave", "content")
        lines = lines_of(logs).withColumn("dataset", dataset_tag("archive"))
        new = archive_sessions(lines).select(*SESSION_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One row per dataset tag (state and round) of this batch.
            touched = [r["dataset"] for r in new.select("dataset").distinct().collect()]
            for tag in touched:
                part = f"{table}/dataset={tag}"
                fresh = new.where(F.col("dataset") == tag)
                current = read_current(spark, part)
                merged = fresh if current is None else current.join(
                    fresh.select(*SESSION_KEY), SESSION_KEY, "left_anti").unionByName(fresh)
                commit_version(merged, part)
        finally:
            new.unpersist()
        errors = entries.where(F.col("record") == "error").select("archive", "member", "reason").join(
            arrivals.withColumnRenamed("arrived_ts", "first_arrived_ts"), "archive")
        write_batch(errors.select(*QUARANTINE_SCHEMA.fieldNames()), f"{root}/quarantine", batch_id)

    run_archive_stream(spark, source_glob, root, on_new, max_files_per_trigger=max_files_per_trigger,
                       stop_after_batches=stop_after_batches)


def current_sessions(spark: SparkSession, root: str) -> DataFrame | None:
    """The current session table: the newest committed version of every
    dataset; None before the first commit."""
    parts = [p for p in (current_version_path(spark, f"{root}/sessions/{name}")
                         for name in list_prefixed(spark, f"{root}/sessions", "dataset=")) if p]
    if not parts:
        return None
    return spark.read.parquet(*parts).select(*SESSION_COLUMNS)
