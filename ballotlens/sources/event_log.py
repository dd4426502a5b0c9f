"""Event-log readers and the typing step shared by every log job.

A log line has six tab-separated fields: time, level, machine code,
application, message and check code. Lines keep their file (``source``) and
1-based physical line number (``line_no``) because the session rules depend on
file order, which a plain CSV scan does not expose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.functions.scalars import parse_device_id, parse_timestamp

RAW_FIELDS = ("ts_text", "level", "device_code", "app", "message", "check_code")

RAW_LOG_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_FIELDS])

LOG_CHARSET = "ISO-8859-1"


def parse_event_log(raw: DataFrame) -> DataFrame:
    """Type raw six-field lines: parse the day-first time and the machine
    code; copy the other fields unchanged. One output row per input row."""
    return raw.select(
        "source",
        "line_no",
        parse_timestamp("ts_text").alias("event_ts"),
        "level",
        parse_device_id("device_code").alias("device_id"),
        "app",
        "message",
        "check_code",
    )


def split_log_text(text: Column, keep_blank: bool = False) -> Column:
    """Array of ``struct(line_no, line)`` for a decoded log text: split at LF,
    one trailing CR removed, line numbers counting physical lines from 1."""
    lines = F.split(text, "\n", -1)
    # A final LF ends the last line; it does not start a new one.
    lines = F.when(text.endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    numbered = F.transform(
        lines,
        lambda ln, i: F.struct(
            (i + 1).cast("bigint").alias("line_no"),
            F.regexp_replace(ln, r"\r\z", "").alias("line"),
        ),
    )
    if keep_blank:
        return numbered
    return F.filter(numbered, lambda s: s["line"] != "")


def fields_from_line(line: Column) -> list[Column]:
    """The six raw fields of a tab-separated line: quotes are literal, a
    missing or empty field is NULL and fields past the sixth are ignored."""
    parts = F.split(line, "\t", -1)
    out = []
    for i, name in enumerate(RAW_FIELDS, start=1):
        v = F.try_element_at(parts, F.lit(i))
        out.append(F.when(v != "", v).alias(name))
    return out


def explode_log_text(df: DataFrame, content_col: str, keep: list[str]) -> DataFrame:
    """One raw row per non-blank line of a Latin-1 log held as bytes in
    ``content_col``; ``keep`` columns are carried along."""
    # Line ends are cut once per text; blank lines, also the one after a final LF, are dropped.
    text = F.replace(F.decode(F.col(content_col), LOG_CHARSET), F.lit("\r\n"), F.lit("\n"))
    text = F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    exploded = df.select(*keep, F.posexplode(F.split(text, "\n", -1)).alias("__pos", "__line")).where(F.col("__line") != "")
    return exploded.select(*keep, (F.col("__pos") + 1).cast("bigint").alias("line_no"), *fields_from_line(F.col("__line")))


def read_log_files(spark: SparkSession, path_glob: str, recursive: bool = False) -> DataFrame:
    """Read ``.dat`` log files keeping file identity and line order.

    Files are read whole as bytes (``binaryFile``), decoded as Latin-1 and
    split into numbered lines on the executors; blank lines are dropped after
    numbering. Returns the raw six fields plus ``source`` and ``line_no``.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path_glob).select(F.col("path").alias("source"), "content")
    return explode_log_text(files, "content", ["source"])


def read_log_csv(spark: SparkSession, path_glob: str) -> DataFrame:
    """Fast positional scan of headerless tab-separated Latin-1 logs as the
    six raw string fields, for jobs that do not need line order. Quotes are
    literal, short rows get NULLs."""
    return (
        spark.read.schema(RAW_LOG_SCHEMA)
        .option("sep", "\t")
        .option("encoding", LOG_CHARSET)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path_glob)
        .withColumn("source", F.input_file_name())
    )
