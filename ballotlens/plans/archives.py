"""Jobs over delivered archives: inventories, error reports, the log lines
and registry rows inside them, and the vote jobs run straight from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.markers import END_MARKER, ROUND_ELECTION_DAY
from ballotlens.functions.scalars import dataset_tag, file_stem, parse_device_id, parse_timestamp, utc_timestamp
from ballotlens.operators import votes
from ballotlens.operators.batches import number_batches
from ballotlens.operators.sequences import DEFAULT_CHUNK_ROWS, UNKNOWN_TOP_LINE
from ballotlens.plans.common import kept_result, prepare_session
from ballotlens.plans.registry import ALL_REGISTRY_COLUMNS, distinct_assignments, publish_zone_registry
from ballotlens.runtime import shared_root
from ballotlens.sinks.writers import append_parquet, overwrite_parquet, write_csv_batches
from ballotlens.sources.archives import entries_without_content, expand_archives, list_members
from ballotlens.sources.event_log import LOG_CHARSET, explode_log_text, split_log_text
from ballotlens.sources.tables import log_archives

INTEGER_REGISTRY_COLUMNS = (
    "AA_ELEICAO", "CD_PLEITO", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO", "NR_LOCAL_VOTACAO", "NR_URNA_ESPERADA",
)


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return log_archives(spark, data_dir)


# ---------------------------------------------------------------- inventories


def dataset_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-round-state tag of each delivered archive name, or NULL."""
    paths = _archives(spark, data_dir).select(F.col("path").alias("archive")).distinct()
    return paths.select("archive", dataset_tag("archive").alias("dataset"))


def archive_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery history per archive path. Contents are compared by digest,
    so only 32-byte hashes are shuffled."""
    a = _archives(spark, data_dir)
    per = a.groupBy(F.col("path").alias("archive")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.sha2(F.col("content"), 256)).alias("distinct_contents"),
        F.min("arrived_ts").alias("first_arrived_ts"),
        F.max("arrived_ts").alias("last_arrived_ts"),
    )
    tag = dataset_tag("archive")
    rnd = F.regexp_extract(tag, r"_([0-9]t)_", 1)
    day = F.lit(None).cast("timestamp")
    for r, d in ROUND_ELECTION_DAY.items():
        day = F.when(rnd == r, utc_timestamp(d)).otherwise(day)
    delay = (F.unix_micros(F.col("first_arrived_ts")) - F.unix_micros(day)) / F.lit(3_600_000_000.0)
    return per.select("archive", tag.alias("dataset"), "deliveries", "distinct_contents",
                      "first_arrived_ts", "last_arrived_ts", delay.cast("double").alias("delay_hours"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every outer archive that opens, with size and the job that
    would take them (``log`` for names ending in jez, ``registry`` for csv)."""
    e = list_members(_archives(spark, data_dir))
    kind = (F.when(F.col("member").endswith("jez"), "log")
            .when(F.col("member").endswith("csv"), "registry").otherwise("other"))
    return e.select("archive", "member", "bytes", kind.alias("kind"))


def file_stem_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log members of one archive whose names share a stem."""
    logs = archive_members(spark, data_dir).where(F.col("kind") == "log")
    per = logs.groupBy("archive", file_stem("member").alias("stem")).agg(
        F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_list("member")).alias("names"))
    return per.where(F.col("members") >= 2)


def archive_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every outer or inner archive that cannot be opened, with a reason.
    The readable archives are unaffected. With ``output_path`` the report is
    appended there."""
    e = entries_without_content(_archives(spark, data_dir)).where(F.col("record") == "error")
    report = e.select("archive", "member", "reason")
    if output_path:
        append_parquet(report, output_path)
    return report


# ---------------------------------------------------------------- logs in archives


def log_entries_of(archives: DataFrame) -> DataFrame:
    """Log files inside ``archives`` (path, arrived_ts, archive_id, content), with their bytes."""
    e = expand_archives(archives).where(F.col("record") == "log")
    return e.select("archive", F.concat_ws("/", "archive", "member").alias("source"), "outer_member",
                    "depth", "wave", "bytes", "content")


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files inside the archives, with their bytes."""
    return log_entries_of(_archives(spark, data_dir))


def lines_of(entries: DataFrame) -> DataFrame:
    """Typed log lines of log entries (physical line numbers, blank lines
    dropped after numbering), keeping archive and wave."""
    raw = explode_log_text(entries, "content", ["archive", "source", "wave"])
    return raw.select(
        "archive", "source", "wave", "line_no",
        parse_timestamp("ts_text").alias("event_ts"), "level",
        parse_device_id("device_code").alias("device_id"), "app", "message", "check_code",
    )


def archive_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line inside the delivered archives (each path read once),
    typed, with archive, file identity, wave and physical line number."""
    return lines_of(log_entries(spark, data_dir))


def nested_archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the log files reached through inner and nested archives."""
    e = log_entries(spark, data_dir)
    text = F.decode(F.col("content"), LOG_CHARSET)
    return e.select(
        "source", "archive",
        F.col("outer_member").alias("member"),
        file_stem("outer_member").alias("stem"),
        "wave", "depth",
        F.size(split_log_text(text)).cast("bigint").alias("lines"),
        "bytes",
    )


def fast_vote_report_from_archives(spark: SparkSession, data_dir: str, limit_sec: int = 5, min_count: int = 10,
                                   cutoff: str = votes.DEFAULT_CUTOFF, output_path: str | None = None,
                                   quarantine_path: str | None = None,
                                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The fast-vote report straight from delivered archives. Unreadable
    archives add no lines (and are appended to ``quarantine_path`` when
    given); the report is appended to ``output_path`` when given."""
    # The archives are opened once; only the lines that can pair are kept.
    shared_root(spark)
    kept = votes.keep_vote_markers(archive_log_lines(spark, data_dir), cutoff=cutoff)
    kept = kept.select("source", "line_no", "event_ts", "device_id", "app", "message").checkpoint()
    pairs = votes.vote_pairs(kept, cutoff=cutoff, chunk_rows=chunk_rows)
    report = votes.fast_vote_counts(pairs, limit_sec=limit_sec, min_count=min_count)
    if quarantine_path:
        archive_quarantine(spark, data_dir, output_path=quarantine_path)
    if output_path:
        report = kept_result(report)
        append_parquet(report, output_path)
    return report


def tagged_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive log lines of archives whose name carries a dataset tag."""
    lines = archive_log_lines(spark, data_dir)
    return lines.withColumn("dataset", dataset_tag("archive")).where(F.col("dataset").isNotNull())


def batches_of(lines: DataFrame, batch_size: int = 101) -> DataFrame:
    """Batch labels for the sources (with dataset and wave) that hold at
    least one counted vote."""
    per = lines.groupBy("source", "dataset", "wave").agg(
        F.count_if(F.col("message") == END_MARKER).alias("ends"))
    return number_batches(per.where(F.col("ends") > 0).drop("ends"), batch_size=batch_size)


def session_batches(spark: SparkSession, data_dir: str, batch_size: int = 101) -> DataFrame:
    """Output batch of each tagged archive log with votes: 101 files per
    dataset, wave A first, numbering continuing into wave B."""
    b = batches_of(tagged_log_lines(spark, data_dir), batch_size=batch_size)
    return b.select("source", "dataset", "wave", "batch_no", "batch")


def archive_sessions(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Vote sessions of archive log lines, per log file, with dataset and wave."""
    # The file's dataset and wave travel in its key, so no join brings them back.
    keyed = lines.withColumn("source", F.struct("source", "dataset", "wave"))
    # Line counts of archive logs are unknown without expanding them again.
    s = votes.vote_sessions(keyed, chunk_rows=chunk_rows, top_line=UNKNOWN_TOP_LINE)
    return s.select("source.*", *[c for c in s.columns if c != "source"])


def batched_sessions(lines: DataFrame, batch_size: int = 101, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Vote sessions of archive log lines that have a dataset, labelled with their CSV batch."""
    # Kept, so that numbering the batches does not open the archives again.
    sessions = kept_result(archive_sessions(lines, chunk_rows=chunk_rows))
    labels = number_batches(sessions.select("source", "dataset", "wave").distinct(), batch_size=batch_size).select("source", "batch")
    return sessions.join(labels, "source").select(
        "source", "end_line_no", "dataset", "wave", "batch", "start_line_no", "device_id",
        "round", "device_model", "municipality", "zone", "polling_place", "section",
        "start_ts", "end_ts", "duration_sec", "elapsed_sec_part",
    )


def vote_sessions_from_archives(spark: SparkSession, data_dir: str, batch_size: int = 101,
                                csv_path: str | None = None, discarded_path: str | None = None,
                                quarantine_path: str | None = None,
                                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Vote sessions from tagged archives, labelled with their CSV batch.
    With ``csv_path`` one CSV (with header) per batch is written; sources
    without a vote go to ``discarded_path``; unreadable archives to
    ``quarantine_path``."""
    lines = tagged_log_lines(spark, data_dir)
    out = batched_sessions(lines, batch_size=batch_size, chunk_rows=chunk_rows)
    if csv_path:
        write_csv_batches(out, csv_path)
    if discarded_path:
        sources = lines.select("source", "dataset", "wave").distinct()
        overwrite_parquet(sources.join(out.select("source").distinct(), "source", "left_anti"), discarded_path)
    if quarantine_path:
        archive_quarantine(spark, data_dir, output_path=quarantine_path)
    return out


# ---------------------------------------------------------------- registry in archives


def registry_rows_of(entries: DataFrame) -> DataFrame:
    """Typed rows of registry CSV members: Latin-1, header line first, ';'
    separated, empty fields NULL, columns found by header name."""
    text = F.decode(F.col("content"), LOG_CHARSET)
    lines = split_log_text(text)
    with_header = entries.select(
        "archive", "member",
        F.split(F.element_at(lines, 1)["line"], ";", -1).alias("header"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("rows"),
    )
    exploded = with_header.select("archive", "member", "header",
                                  F.posexplode("rows").alias("pos", "row"))
    fields = F.split(F.col("row.line"), ";", -1)
    cols = []
    for name in ALL_REGISTRY_COLUMNS:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        v = F.when(idx > 0, F.try_element_at(fields, idx))
        v = F.when(v != "", v)
        cols.append((parse_device_id(v) if name in INTEGER_REGISTRY_COLUMNS else v).alias(name))
    return exploded.select("archive", "member", (F.col("pos") + 1).cast("bigint").alias("row_no"), *cols)


def registry_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry CSV row inside the delivered archives, typed, with the
    archive, member and data-row number it came from."""
    e = expand_archives(_archives(spark, data_dir)).where(F.col("record") == "csv")
    return registry_rows_of(e)


def zone_registry_from_archives(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The zone registry built from registry CSV members of the archives.
    With ``output_path`` the dataset is replaced there, partitioned by
    state."""
    registry = distinct_assignments(registry_csv_rows(spark, data_dir))
    if output_path:
        publish_zone_registry(registry, output_path)
    return registry
