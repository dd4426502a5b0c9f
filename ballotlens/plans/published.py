"""Jobs together with the outputs they leave behind.

Each function runs a job and writes all of its outputs, besides returning the
result. Without ``folder`` they go below the session's shared checkpoint folder, to a
folder that belongs to the job and its data folder, so each run adds to, replaces or merges
with what the one before left there. The log says where.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ballotlens.plans import archives, logs, registry
from ballotlens.streaming.workspace import job_root

log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that holds what ``job`` published from ``data_dir``."""
    folder = f"{job_root(spark, job, data_dir)}/published"
    log.info("%s: outputs in %s", job, folder)
    return folder


def fast_vote_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The fast-vote report; written to ``report``."""
    folder = folder or output_folder(spark, "fast_vote_report", data_dir)
    return logs.fast_vote_report(spark, data_dir, output_path=f"{folder}/report")


def fast_vote_report_from_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The fast-vote report of the deliveries; written to ``report``, and what could
    not be opened to ``quarantine``."""
    folder = folder or output_folder(spark, "fast_vote_report_from_archives", data_dir)
    return archives.fast_vote_report_from_archives(
        spark, data_dir, output_path=f"{folder}/report", quarantine_path=f"{folder}/quarantine")


def vote_sessions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Vote sessions; written as CSV batches to ``sessions``, and the files without a
    vote to ``discarded``."""
    folder = folder or output_folder(spark, "vote_sessions", data_dir)
    return logs.vote_sessions(spark, data_dir, csv_path=f"{folder}/sessions", discarded_path=f"{folder}/discarded")


def vote_sessions_from_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Vote sessions of the deliveries; written as CSV batches to ``sessions``, the files
    without a vote to ``discarded`` and what could not be opened to ``quarantine``."""
    folder = folder or output_folder(spark, "vote_sessions_from_archives", data_dir)
    return archives.vote_sessions_from_archives(
        spark, data_dir, csv_path=f"{folder}/sessions", discarded_path=f"{folder}/discarded",
        quarantine_path=f"{folder}/quarantine")


def zone_registry(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The zone registry; written by state to ``registry``, its row count logged."""
    folder = folder or output_folder(spark, "zone_registry", data_dir)
    return registry.zone_registry(spark, data_dir, output_path=f"{folder}/registry")


def zone_registry_from_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The zone registry of the deliveries; written by state to ``registry``."""
    folder = folder or output_folder(spark, "zone_registry_from_archives", data_dir)
    return archives.zone_registry_from_archives(spark, data_dir, output_path=f"{folder}/registry")


def log_line_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lines that fail validation; written to ``quarantine``, all others typed to ``clean``."""
    folder = folder or output_folder(spark, "log_line_quarantine", data_dir)
    return logs.log_line_quarantine(spark, data_dir, clean_path=f"{folder}/clean", quarantine_path=f"{folder}/quarantine")


def zone_registry_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The current registry rows; merged into the versioned table ``registry``, and
    rows without a full key written to ``rejects``."""
    folder = folder or output_folder(spark, "zone_registry_upsert", data_dir)
    return registry.zone_registry_upsert(spark, data_dir, table_path=f"{folder}/registry", reject_path=f"{folder}/rejects")
