"""Loading ZIP deliveries as they land in a folder.

Each run takes the files that landed since the last one. Every file is accounted for:
loaded, unreadable, or repeated because a file of the same name landed before. Log lines,
registry rows, damaged members and the account are written to a folder for each
batch of files, the account last. Readers see only batches with an account, so the tables
and the account always agree, also after a stop between two writes. The account is the
only progress there is: what it lacks is loaded next.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.scalars import parse_device_id, parse_timestamp
from ballotlens.operators.ranking import global_rank
from ballotlens.plans.archives import registry_rows_of
from ballotlens.plans.common import prepare_session
from ballotlens.plans.registry import ALL_REGISTRY_COLUMNS
from ballotlens.sources.registry import REGISTRY_SCHEMA
from ballotlens.sources.storage import landed_files
from ballotlens.sources.zip_folder import BLOCK_BYTES, expand_zip_files, lines_of_blocks
from ballotlens.streaming.workspace import committed_batches, read_batches, write_batch

#: Files of one batch; tables with a row for each of them go to every task.
FILES_PER_BATCH = 1000

ACCOUNT = "path string, name string, landed_ts timestamp, status string, log_files long, log_lines long, registry_rows long, bad_members long"
LINES = "archive string, source string, wave string, line_no long, event_ts timestamp, level string, device_id int, app string, message string, check_code string"
QUARANTINE = "archive string, member string, reason string"
REGISTRY = "archive string, member string, row_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REGISTRY_SCHEMA)


def load_zip_folder(spark: SparkSession, folder: str, root: str, keep_white_space: bool = True,
                    files_per_batch: int = FILES_PER_BATCH, block_bytes: int = BLOCK_BYTES) -> None:
    """Load the ZIP files that landed below ``folder`` since the last run into tables below ``root``.

    Each delivery has a folder of its own (``folder/<delivery>/<name>``). A file whose name
    landed before, in order of time and delivery, is repeated and not opened. Without
    ``keep_white_space``, lines of spaces and tabs are left out like empty ones.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = account_of_files(spark, root).select("name").distinct()
        files = batch.withColumn("place", F.row_number().over(Window.partitionBy("name").orderBy("landed_ts", "path")))
        files = files.join(known.withColumn("known", F.lit(True)), "name", "left")
        files = files.select("path", "name", "landed_ts", (F.col("known").isNotNull() | (F.col("place") > 1)).alias("repeated"))
        files = files.persist(StorageLevel.MEMORY_AND_DISK)
        new = F.broadcast(files.where("NOT repeated").select("path", F.col("name").alias("archive")))
        records = expand_zip_files(files.where("NOT repeated"), block_bytes).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            errors = records.where("record = 'error'").select("path", "member", "reason").distinct()
            unreadable = F.broadcast(errors.where("member IS NULL").select("path").distinct())
            sound = records.join(unreadable, "path", "left_anti").join(new, "path")

            logs = sound.where("record = 'log'").select("archive", F.concat_ws("/", "archive", "member").alias("source"), "wave", "first_line", "content")
            lines = lines_of_blocks(logs, ["archive", "source", "wave"])
            lines = lines if keep_white_space else lines.where("written")
            write_batch(lines.select(
                "archive", "source", "wave", "line_no", parse_timestamp("ts_text").alias("event_ts"), "level",
                parse_device_id("device_code").alias("device_id"), "app", "message", "check_code"), f"{root}/lines", batch_id)
            registry = registry_rows_of(sound.where("record = 'csv'").select("archive", "member", "content"))
            write_batch(registry.select("archive", "member", "row_no", *ALL_REGISTRY_COLUMNS), f"{root}/registry", batch_id)
            # Members of an archive that is left out as a whole are not listed one by one.
            damaged = errors.join(unreadable, "path", "left_anti").unionByName(errors.where("member IS NULL"))
            write_batch(damaged.join(new, "path").select("archive", "member", "reason"), f"{root}/quarantine", batch_id)

            def counted(table: str, schema: str, *counts: Column) -> DataFrame:
                return read_batches(spark, f"{root}/{table}", schema, [batch_id]).groupBy("archive").agg(*counts)

            of_source = read_batches(spark, f"{root}/lines", LINES, [batch_id]).groupBy("archive", "source").agg(F.count("*").alias("n"))
            of_logs = of_source.groupBy("archive").agg(F.count("*").alias("log_files"), F.sum("n").alias("log_lines"))
            of_registry = counted("registry", REGISTRY, F.count("*").alias("registry_rows"))
            of_damaged = counted("quarantine", QUARANTINE, F.count("member").alias("bad_members"), F.max(F.col("member").isNull()).alias("unreadable"))
            # A repeated file has the name of a loaded one, whose counts are not its own.
            account = files.withColumn("archive", F.when(~F.col("repeated"), F.col("name")))
            for counts in (of_logs, of_registry, of_damaged):
                account = account.join(counts, "archive", "left")
            status = F.when(F.col("repeated"), "repeated").when(F.col("unreadable"), "unreadable").otherwise("loaded")
            counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("log_files", "log_lines", "registry_rows", "bad_members")]
            write_batch(account.select("path", "name", "landed_ts", status.alias("status"), *counts).coalesce(1), f"{root}/account", batch_id)
        finally:
            records.unpersist()
            files.unpersist()

    prepare_session(spark)
    landed = landed_files(spark, folder, ".zip").withColumn("name", F.regexp_extract("name", r"^[^/]+/(.+)$", 1))
    new = landed.join(account_of_files(spark, root).select("path"), "path", "left_anti")
    new = global_rank(new, [F.col("landed_ts"), F.col("path")], name="number")
    first = max(committed_batches(spark, f"{root}/account"), default=-1) + 1
    for i in range(-(-new.count() // files_per_batch)):
        handle(new.where(F.ceil(F.col("number") / files_per_batch) == i + 1), first + i)


def _loaded(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    return read_batches(spark, f"{root}/{table}", schema, committed_batches(spark, f"{root}/account"))


def account_of_files(spark: SparkSession, root: str) -> DataFrame:
    """One row for each landed file: path, name, landed_ts, status and what it added."""
    return _loaded(spark, root, "account", ACCOUNT)


def loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """The log lines of all loaded files."""
    return _loaded(spark, root, "lines", LINES)


def loaded_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry rows of all loaded files."""
    return _loaded(spark, root, "registry", REGISTRY)


def damaged_archives(spark: SparkSession, root: str) -> DataFrame:
    """Files and members that could not be opened, with the reason."""
    return _loaded(spark, root, "quarantine", QUARANTINE)
