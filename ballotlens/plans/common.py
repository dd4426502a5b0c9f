"""Helpers shared by the jobs: session settings and typed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators.batches import number_batches
from ballotlens.operators.votes import unique_lines
from ballotlens.runtime import shared_root
from ballotlens.sinks.writers import write_csv_batches
from ballotlens.sources.event_log import parse_event_log
from ballotlens.sources.tables import log_lines


def prepare_session(spark: SparkSession) -> SparkSession:
    """All times in this library are UTC; make the session show them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def kept_result(result: DataFrame) -> DataFrame:
    """A result that is both written and returned, stored so it is computed once."""
    shared_root(result.sparkSession)
    return result.checkpoint()


def write_session_files(sessions: DataFrame, path: str, batch_size: int = 101) -> None:
    """Write sessions as CSV with a header, one file set per batch of ``batch_size`` logs."""
    logs = sessions.select("source").distinct().withColumn("dataset", F.lit("sessions")).withColumn("wave", F.lit("A"))
    labels = number_batches(logs, batch_size=batch_size).select("source", "batch")
    write_csv_batches(sessions.join(labels, "source"), path)


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log lines with time and machine code parsed."""
    prepare_session(spark)
    return parse_event_log(log_lines(spark, data_dir))


def unique_typed_log(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed log lines, one per (source, line_no). With ``columns`` only
    those (plus source and line_no) are kept before copies are removed, so
    the shuffle carries parsed, narrow rows."""
    typed = typed_log(spark, data_dir)
    if columns:
        typed = typed.select("source", "line_no", *columns)
    return unique_lines(typed)


# Share of lines (or archives) read to size the per-machine time chunks.
SIZING_FRACTION = 0.05


def typed_log_sample(spark: SparkSession, data_dir: str, fraction: float = SIZING_FRACTION) -> DataFrame:
    """A seeded sample of the typed log lines; sampling happens before
    parsing, so it costs little more than reading the columns."""
    return parse_event_log(log_lines(spark, data_dir).sample(fraction=fraction, seed=11))
