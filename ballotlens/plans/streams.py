"""Recurring and streaming jobs over the landed tables, run to completion
(``availableNow``) from a checkpoint in the session's shared checkpoint
folder, so each call resumes where the previous one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.plans.common import prepare_session
from ballotlens.sinks.versioned import commit_version, read_current
from ballotlens.sources.tables import table_glob
from ballotlens.streaming import archive_ingest, file_state, machine_state
from ballotlens.streaming.workspace import job_root


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives that arrived since the last run; return all lines
    loaded so far (each archive path once)."""
    prepare_session(spark)
    root = job_root(spark, "ingest_archives", data_dir)
    archive_ingest.ingest_archives(spark, table_glob(data_dir, "log_archives"), root)
    return archive_ingest.ingested_lines(spark, root)


def streaming_archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable archives recorded by the ingest, once each, with the first
    arrival time of their path."""
    prepare_session(spark)
    root = job_root(spark, "ingest_archives", data_dir)
    archive_ingest.ingest_archives(spark, table_glob(data_dir, "log_archives"), root)
    return archive_ingest.ingested_quarantine(spark, root)


def sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote-session table maintained by key as archives arrive."""
    prepare_session(spark)
    root = job_root(spark, "sessions_upsert", data_dir)
    archive_ingest.upsert_sessions(spark, table_glob(data_dir, "log_archives"), root)
    current = archive_ingest.current_sessions(spark, root)
    if current is None:
        return spark.createDataFrame([], ", ".join([
            "source string", "end_line_no bigint", "dataset string", "wave string", "start_line_no bigint",
            "device_id int", "start_ts timestamp", "end_ts timestamp", "duration_sec bigint",
            "elapsed_sec_part int"]))
    return current


def streaming_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    root = job_root(spark, "vote_counts", data_dir)
    return file_state.stream_vote_counts(spark, table_glob(data_dir, "log_lines"), root)


def streaming_vote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote sessions per file, kept current as log lines arrive."""
    prepare_session(spark)
    root = job_root(spark, "vote_session_stream", data_dir)
    return file_state.stream_vote_sessions(spark, table_glob(data_dir, "log_lines"), root)


def streaming_fast_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    root = job_root(spark, "fast_vote_stream", data_dir)
    return machine_state.stream_fast_vote_report(spark, table_glob(data_dir, "log_lines"), root)


def streaming_windowed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    root = job_root(spark, "windowed_votes", data_dir)
    return file_state.stream_windowed_votes(spark, table_glob(data_dir, "log_lines"), root)


def fast_vote_report_rerun(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The daily fast-vote job made safe to rerun: each run commits the whole
    report as a new version, so the published report holds each row once
    however often the job runs, and an interrupted run publishes nothing."""
    from ballotlens.plans.logs import fast_vote_report

    prepare_session(spark)
    path = report_path or job_root(spark, "fast_vote_report", data_dir)
    commit_version(fast_vote_report(spark, data_dir), path)
    return read_current(spark, path).orderBy(F.desc("occurrences"), "device_id", "duration_sec")
