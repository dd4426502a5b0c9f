"""Whole files as landed: one row for each with file_id, path and content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.scalars import parse_device_id
from ballotlens.operators.sequences import MAX_BROADCAST_ROWS
from ballotlens.runtime import shared_root
from ballotlens.sources.event_log import LOG_CHARSET, RAW_FIELDS, fields_from_line, split_log_text
from ballotlens.sources.registry import REGISTRY_SCHEMA

#: A ';' and the field after it. A ';' between double quotes belongs to the field.
CSV_FIELD = r';("[^"]*"(?=;|\z)|[^;]*)'
NOT_BLANK = r"[^ \t]"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder``; a file's path is its file_id too."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_id"), "path", "content")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, six raw fields) for the lines of the ``.dat`` files below ``folder``,
    like :func:`log_file_lines` but for files of any size.

    Spark splits large files and reads the parts in many tasks. Lines are first counted
    for each part; a line's number is its place in its part after the lines of the parts before.
    """
    # The metadata column holds the path as a URL.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.dat").text(folder)
    lines = text.select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), "value")
    shared_root(spark)
    parts = lines.groupBy("path", "part").agg(F.count("*").alias("n"), F.min("at").alias("first")).checkpoint()
    before = F.sum("n").over(Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # Equal only if both readings split the files alike and dealt the parts to the same tasks.
    task = F.shiftright("first", 33).alias("task")
    parts = parts.select("path", "part", task, "first", F.coalesce(before, F.lit(0)).alias("before"))
    if parts.count() <= MAX_BROADCAST_ROWS:
        parts = F.broadcast(parts)
    placed = lines.withColumn("task", F.shiftright("at", 33)).join(parts, ["path", "part", "task"], "left")
    changed = F.raise_error(F.lit("the files were split in another way when read again; set spark.sql.files.minPartitionNum"))
    number = F.when(F.col("first").isNull(), changed.cast("long")).otherwise(F.col("before") + F.col("at") - F.col("first") + 1)
    line = F.regexp_replace(F.decode(F.col("value").cast("binary"), LOG_CHARSET), r"\r\z", "")
    placed = placed.select("path", number.alias("line_no"), line.alias("line")).where(F.col("line").rlike(NOT_BLANK))
    return placed.select("path", "line_no", *fields_from_line(F.col("line")))


def log_file_lines(files: DataFrame) -> DataFrame:
    """(file_id, line_no, path, six raw fields) for the lines of the ``.dat`` files.
    Lines of spaces and tabs only are left out but keep their number."""
    text = F.decode(F.col("content"), LOG_CHARSET)
    logs = files.where(F.col("path").endswith(".dat"))
    lines = logs.select("file_id", "path", F.explode(split_log_text(text)).alias("l")).where(F.col("l.line").rlike(NOT_BLANK))
    return lines.select("file_id", F.col("l.line_no").alias("line_no"), "path", *fields_from_line(F.col("l.line"))).select(
        "file_id", "line_no", "path", *RAW_FIELDS)


def _csv_fields(line: F.Column) -> F.Column:
    """Fields of a ';'-separated line, those wholly in double quotes without them."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda field: F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1"))


def registry_file_rows(files: DataFrame) -> DataFrame:
    """(file_id, line_no, path, ten registry columns) for the rows of the registry
    files. Columns are found by the names in a file's first line, whatever their
    order or case; those it lacks, empty fields and bad numbers are NULL."""
    lines = split_log_text(F.decode(F.col("content"), LOG_CHARSET), keep_blank=True)
    tables = files.where(F.col("path").endswith("csv")).select("file_id", "path", lines.alias("lines"))
    header = F.transform(_csv_fields(F.try_element_at("lines", F.lit(1))["line"]), lambda name: F.upper(name))
    rows = tables.select("file_id", "path", header.alias("header"), F.explode("lines").alias("l"))
    rows = rows.where((F.col("l.line_no") > 1) & F.col("l.line").rlike(NOT_BLANK))
    rows = rows.select("file_id", F.col("l.line_no").alias("line_no"), "path", "header", _csv_fields(F.col("l.line")).alias("fields"))
    columns = []
    for column in REGISTRY_SCHEMA:
        place = F.array_position("header", F.lit(column.name)).cast("int")
        value = F.when(place > 0, F.try_element_at("fields", F.when(place > 0, place).otherwise(1)))
        value = F.when(value != "", value)
        is_number = column.dataType.simpleString() == "int"
        columns.append((parse_device_id(value) if is_number else value).alias(column.name))
    return rows.select("file_id", "line_no", "path", *columns)
