"""Jobs that start from raw files as they were landed: from a folder, whose logs may be
of any size, or from the tables ``log_files`` and ``registry_files`` that hold such files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.markers import HEADERS
from ballotlens.functions.scalars import classify_message
from ballotlens.operators import votes
from ballotlens.operators.sequences import DEFAULT_CHUNK_ROWS, max_line
from ballotlens.plans.common import kept_result, prepare_session, write_session_files
from ballotlens.plans.registry import distinct_assignments, publish_zone_registry
from ballotlens.sinks.writers import append_parquet, overwrite_parquet
from ballotlens.sources.event_log import parse_event_log
from ballotlens.sources.files import log_file_lines, read_log_lines, registry_file_rows
from ballotlens.sources.storage import landed_files, place_of
from ballotlens.sources.tables import read_table


def raw_log_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line of the landed files with its file and line number."""
    return log_file_lines(read_table(spark, data_dir, "log_files"))


def registry_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row of the landed files with its file and line number."""
    return registry_file_rows(read_table(spark, data_dir, "registry_files"))


def fast_votes_of_folder(spark: SparkSession, folder: str, limit_sec: int = 5, min_count: int = 10,
                         cutoff: str = votes.DEFAULT_CUTOFF, output_path: str | None = None) -> DataFrame:
    """Machines with the same very short voting time at least ``min_count`` times, from the
    ``.dat`` files below ``folder``. With ``output_path`` the report is appended there.
    Where times are equal, lines follow each other in order of their files' paths."""
    prepare_session(spark)
    typed = parse_event_log(read_log_lines(spark, folder).withColumnRenamed("path", "source"))
    # Few lines can pair; kept, so that the files are not read again to size the scan.
    kept = kept_result(votes.keep_vote_markers(typed, cutoff=cutoff).select("source", "line_no", "event_ts", "device_id", "app", "message"))
    report = votes.fast_vote_counts(votes.vote_pairs(kept, cutoff=cutoff), limit_sec=limit_sec, min_count=min_count)
    if output_path:
        report = kept_result(report)
        append_parquet(report, output_path)
    return report


def vote_sessions_of_folder(spark: SparkSession, folder: str, csv_path: str | None = None, batch_size: int = 101,
                            discarded_path: str | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per counted vote in the ``.dat`` files below ``folder`` (``source`` is the file's
    path), with the headers in force and the time since the voter's title was awaited.

    With ``csv_path`` the sessions are written as CSV with a header, one file set per batch
    of ``batch_size`` files; with ``discarded_path`` the files without a counted vote are
    reported there.
    """
    prepare_session(spark)
    typed = parse_event_log(read_log_lines(spark, folder).withColumnRenamed("path", "source"))
    # Other lines change no session. The few that do are kept, so the files are not read again.
    telling = kept_result(typed.select(*votes.SEQUENCE_COLUMNS).where(classify_message("message").isNotNull()))
    in_context = votes.file_sequence(telling, chunk_rows=chunk_rows, top_line=max_line(telling))
    sessions = votes.sessions_from_sequence(in_context)
    # White space of all alphabets, such as no-break spaces, goes too.
    sessions = sessions.withColumns({name: F.regexp_replace(name, r"(?U)^\s+|\s+$", "") for name in HEADERS})
    if csv_path or discarded_path:
        sessions = kept_result(sessions)
    if csv_path:
        write_session_files(sessions, csv_path, batch_size=batch_size)
    if discarded_path:
        # Compared by their path below the folder, however it is written.
        voting = sessions.select(F.substring_index("source", f"{place_of(folder)[1].rstrip('/')}/", -1).alias("name")).distinct()
        overwrite_parquet(landed_files(spark, folder, ".dat").join(voting, "name", "left_anti"), discarded_path)
    return sessions


def zone_registry_of_files(files: DataFrame, output_path: str | None = None) -> DataFrame:
    """Distinct zone-to-machine assignments of raw registry files. With ``output_path``
    the dataset there is replaced, partitioned by state, and its row count logged."""
    registry = distinct_assignments(registry_file_rows(files))
    if output_path:
        publish_zone_registry(registry, output_path)
    return registry
