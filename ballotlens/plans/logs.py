"""Jobs over the landed log lines: typing, vote pairs and sessions, and the
reports built on them.

Every job reads the whole table. Lines repeated by a re-appended delivery are
counted once wherever the result depends on lines rather than raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.markers import ALERT_LEVEL, END_MARKER, ERROR_LEVEL, HEADERS, ROUND_ELECTION_DAY
from ballotlens.functions.scalars import (
    classify_message, elapsed_seconds, header_value, parse_device_id, parse_timestamp, round_from_source,
    state_from_source, utc_timestamp,
)
from ballotlens.operators import votes
from ballotlens.operators.sequences import (
    DEFAULT_CHUNK_ROWS, Carry, line_chunks, max_line, scan_sequence, time_chunks,
)
from ballotlens.plans.common import (
    SIZING_FRACTION, kept_result, prepare_session, typed_log, typed_log_sample, unique_typed_log, write_session_files,
)
from ballotlens.plans.oracle_sql import (
    CONTEXT_CTE, PAIRS_CTE, PARSED_CTE, SESSIONS_CTE, STATE_OF_SOURCE, with_ctes,
)
from ballotlens.sinks.writers import append_parquet, overwrite_parquet
from ballotlens.sources.event_log import parse_event_log
from ballotlens.sources.tables import log_lines

# ---------------------------------------------------------------- typing


def parse_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log lines, one per landed row (copies stay)."""
    return typed_log(spark, data_dir)


PARSE_EVENT_LOG_SQL = with_ctes(PARSED_CTE) + """
SELECT source, line_no, event_ts, level, device_id, app, message, check_code FROM parsed"""


def log_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (source, line_no) with the raw fields and the number of
    copies landed."""
    raw = log_lines(spark, data_dir)
    cols = ["ts_text", "level", "device_code", "app", "message", "check_code"]
    return raw.groupBy("source", "line_no").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


LOG_LINE_DEDUP_SQL = """
SELECT source, line_no, any_value(ts_text) AS ts_text, any_value(level) AS level,
       any_value(device_code) AS device_code, any_value(app) AS app,
       any_value(message) AS message, any_value(check_code) AS check_code, count(*) AS copies
FROM log_lines GROUP BY source, line_no"""


def log_line_quarantine(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Lines that fail validation, with the first failing check: no parsable
    time, then no parsable machine code, then no message. With output paths,
    clean typed lines and quarantined lines are written to separate tables."""
    prepare_session(spark)
    raw = votes.unique_lines(log_lines(spark, data_dir))
    reason = (
        F.when(parse_timestamp("ts_text").isNull(), "bad_timestamp")
        .when(parse_device_id("device_code").isNull(), "bad_device")
        .when(F.col("message").isNull(), "missing_message")
    )
    flagged = raw.withColumn("reason", reason)
    quarantined = flagged.where(F.col("reason").isNotNull()).select(
        "source", "line_no", "reason", "ts_text", "device_code")
    if clean_path:
        overwrite_parquet(parse_event_log(flagged.where(F.col("reason").isNull())), clean_path)
    if quarantine_path:
        overwrite_parquet(quarantined, quarantine_path)
    return quarantined


LOG_LINE_QUARANTINE_SQL = with_ctes(PARSED_CTE) + """
SELECT source, line_no,
       CASE WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN device_id IS NULL THEN 'bad_device'
            ELSE 'missing_message' END AS reason, ts_text, device_code
FROM uniq WHERE event_ts IS NULL OR device_id IS NULL OR message IS NULL"""


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, and how many have an unparsable time or machine code,
    no message, or neither message nor check code."""
    u = unique_typed_log(spark, data_dir)

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return u.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("event_ts").isNull()).alias("ts_unparsed"),
        n(F.col("device_id").isNull()).alias("device_unparsed"),
        n(F.col("message").isNull()).alias("message_missing"),
        n(F.col("message").isNull() & F.col("check_code").isNull()).alias("short_rows"),
    )


MALFORMED_LINE_REPORT_SQL = with_ctes(PARSED_CTE) + """
SELECT source, count(*) AS lines,
       count(*) FILTER (WHERE event_ts IS NULL) AS ts_unparsed,
       count(*) FILTER (WHERE device_id IS NULL) AS device_unparsed,
       count(*) FILTER (WHERE message IS NULL) AS message_missing,
       count(*) FILTER (WHERE message IS NULL AND check_code IS NULL) AS short_rows
FROM uniq GROUP BY source"""


# ---------------------------------------------------------------- adjacent pairs


def _pairs(spark: SparkSession, data_dir: str, cutoff: str = votes.DEFAULT_CUTOFF,
           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return votes.vote_pairs(typed_log(spark, data_dir), cutoff=cutoff, chunk_rows=chunk_rows,
                            sample=typed_log_sample(spark, data_dir), sample_fraction=SIZING_FRACTION)


def next_event(spark: SparkSession, data_dir: str, cutoff: str = votes.DEFAULT_CUTOFF,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each kept voting line with the next kept line of its machine."""
    kept = votes.keep_vote_markers(typed_log(spark, data_dir), cutoff=cutoff)
    sizing = votes.keep_vote_markers(typed_log_sample(spark, data_dir), cutoff=cutoff)
    nxt = votes.attach_next_marker(votes.unique_lines(kept.select(*votes.MARKER_COLUMNS)), chunk_rows=chunk_rows,
                                   sizing=sizing.select("device_id", "event_ts"), sizing_fraction=SIZING_FRACTION)
    return nxt.select(
        "source", "line_no", "device_id", "event_ts", "message",
        F.col("next.message").alias("next_message"), F.col("next.event_ts").alias("next_ts"),
    )


NEXT_EVENT_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
SELECT source, line_no, device_id, event_ts, message, n_message AS next_message, n_ts AS next_ts FROM nx"""


def vote_pairs(spark: SparkSession, data_dir: str, cutoff: str = votes.DEFAULT_CUTOFF,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Enabled-to-counted pairs per machine, across files."""
    return _pairs(spark, data_dir, cutoff=cutoff, chunk_rows=chunk_rows)


VOTE_PAIRS_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + "SELECT * FROM pairs"


def fast_vote_report(spark: SparkSession, data_dir: str, limit_sec: int = 5, min_count: int = 10,
                     cutoff: str = votes.DEFAULT_CUTOFF, output_path: str | None = None,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Machines that recorded the same voting time of at most ``limit_sec``
    seconds at least ``min_count`` times. With ``output_path`` the report is
    also appended there as a new Parquet file set."""
    pairs = _pairs(spark, data_dir, cutoff=cutoff, chunk_rows=chunk_rows)
    report = votes.fast_vote_counts(pairs, limit_sec=limit_sec, min_count=min_count)
    if output_path:
        report = kept_result(report)
        append_parquet(report, output_path)
    return report


FAST_VOTE_REPORT_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
SELECT device_id, duration_sec, count(*) AS occurrences FROM pairs
WHERE duration_sec BETWEEN 0 AND 5 GROUP BY device_id, duration_sec HAVING count(*) >= 10"""


def fast_vote_report_by_round(spark: SparkSession, data_dir: str, limit_sec: int = 5, min_count: int = 10,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The fast-vote report per election round, each with its own cutoff
    (that round's election day); lines of files without a tag are left out."""
    cut = F.lit(None).cast("timestamp")
    for rnd, day in ROUND_ELECTION_DAY.items():
        cut = F.when(F.col("round") == rnd, utc_timestamp(day)).otherwise(cut)

    def kept_by_round(typed: DataFrame) -> DataFrame:
        typed = typed.withColumn("round", round_from_source("source"))
        typed = typed.where(F.col("round").isNotNull() & (F.col("event_ts") >= cut))
        return votes.keep_vote_markers(typed, cutoff="1970-01-01 00:00:00").select("round", *votes.MARKER_COLUMNS)

    kept = kept_by_round(typed_log(spark, data_dir))
    sizing = kept_by_round(typed_log_sample(spark, data_dir)).select("round", "device_id", "event_ts")
    nxt = votes.attach_next_marker(votes.unique_lines(kept), keys=("round",), chunk_rows=chunk_rows,
                                   sizing=sizing, sizing_fraction=SIZING_FRACTION)
    pairs = votes.pair_adjacent_events(nxt, keys=("round",))
    return votes.fast_vote_counts(pairs, limit_sec=limit_sec, min_count=min_count, keys=("round",))


FAST_VOTE_REPORT_BY_ROUND_SQL = with_ctes(PARSED_CTE) + f"""
, r AS (
  SELECT *, nullif(regexp_extract(source, '^[0-9]{{4}}_([0-9]t)_[A-Z]{{2}}(/|$)', 1), '') AS round FROM uniq
), kept AS (
  SELECT *, contains(message, 'Eleitor foi habilitado') AS is_start,
            contains(message, '{END_MARKER}') AS is_end
  FROM r
  WHERE round IS NOT NULL AND app = 'VOTA' AND event_ts IS NOT NULL
    AND event_ts >= CASE round WHEN '1t' THEN TIMESTAMP '2024-10-06 00:00:00'
                               WHEN '2t' THEN TIMESTAMP '2024-10-27 00:00:00' END
    AND (contains(message, 'Eleitor foi habilitado') OR contains(message, '{END_MARKER}'))
), nx AS (
  SELECT *, lead(event_ts) OVER w AS n_ts, lead(is_end) OVER w AS n_end FROM kept
  WINDOW w AS (PARTITION BY round, device_id ORDER BY event_ts, source, line_no)
)
SELECT round, device_id, CAST(epoch(n_ts) - epoch(event_ts) AS BIGINT) AS duration_sec, count(*) AS occurrences
FROM nx WHERE is_start AND n_end AND epoch(n_ts) - epoch(event_ts) BETWEEN 0 AND 5
GROUP BY ALL HAVING count(*) >= 10"""


def duration_histogram(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pairs and machines per exact pair duration."""
    pairs = _pairs(spark, data_dir, chunk_rows=chunk_rows)
    return pairs.groupBy("duration_sec").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("device_id").alias("machines")
    )


DURATION_HISTOGRAM_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
SELECT duration_sec, count(*) AS pairs, count(DISTINCT device_id) AS machines FROM pairs GROUP BY duration_sec"""


def top_fast_devices(spark: SparkSession, data_dir: str, k: int = 10, limit_sec: int = 5,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ``k`` machines with the most pairs of at most ``limit_sec``
    seconds (any exact duration), ranked without ties."""
    pairs = _pairs(spark, data_dir, chunk_rows=chunk_rows).where(F.col("device_id").isNotNull())
    per = pairs.groupBy("device_id").agg(
        F.count_if(F.col("duration_sec").between(0, limit_sec)).cast("bigint").alias("fast_pairs"),
        F.count(F.lit(1)).alias("pairs"),
    ).where(F.col("fast_pairs") > 0)
    top = per.orderBy(F.desc("fast_pairs"), "device_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("fast_pairs"), "device_id")))
    return ranked.select(F.col("rank").cast("int"), "device_id", "fast_pairs", "pairs")


TOP_FAST_DEVICES_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
, per AS (
  SELECT device_id, count(*) FILTER (WHERE duration_sec BETWEEN 0 AND 5) AS fast_pairs, count(*) AS pairs
  FROM pairs WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT CAST(row_number() OVER (ORDER BY fast_pairs DESC, device_id) AS INTEGER) AS rank, device_id, fast_pairs, pairs
FROM per WHERE fast_pairs > 0 ORDER BY fast_pairs DESC, device_id LIMIT 10"""


def repeated_duration_streaks(spark: SparkSession, data_dir: str, limit_sec: int = 5, min_length: int = 3,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of consecutive pairs of one machine with the same short duration.

    Gaps-and-islands over each machine's pairs in start order: a pair starts
    a run when its duration differs from the previous pair's; each pair then
    carries the key of the latest run start. Both steps are chunked scans.
    """
    pairs = _pairs(spark, data_dir, chunk_rows=chunk_rows).where(F.col("device_id").isNotNull())
    order = ["start_ts", "start_source", "start_line_no"]
    # Start lines in the seeded sample estimate each machine's pairs, so the
    # pairs are not computed an extra time just to size the chunks.
    sizing = votes.keep_vote_markers(typed_log_sample(spark, data_dir)).where(
        F.col("is_start") & F.col("device_id").isNotNull()).select("device_id", F.col("event_ts").alias("start_ts"))
    chunked, single = time_chunks(pairs, ["device_id"], "start_ts", chunk_rows=chunk_rows, sizing=sizing,
                                  sizing_fraction=SIZING_FRACTION)
    prev = scan_sequence(chunked, ["device_id"], "chunk", order,
                         [Carry("prev_duration", F.struct("duration_sec"), inclusive=False)], single_chunk=single)
    flagged = prev.withColumn(
        "run_head",
        F.when(F.col("prev_duration").isNull()
               | (F.col("prev_duration.duration_sec") != F.col("duration_sec")),
               F.struct("start_ts", "start_source", "start_line_no")),
    ).drop("prev_duration")
    runs = scan_sequence(flagged, ["device_id"], "chunk", order, [Carry("head", F.col("run_head"))],
                         single_chunk=single)
    streaks = runs.groupBy("device_id", "head").agg(
        F.first("duration_sec").alias("duration_sec"),
        F.count(F.lit(1)).alias("length"),
        F.max("start_ts").alias("last_start_ts"),
    )
    return streaks.where((F.col("length") >= min_length) & (F.col("duration_sec") <= limit_sec)).select(
        "device_id",
        F.col("head.start_source").alias("first_start_source"),
        F.col("head.start_line_no").alias("first_start_line_no"),
        "duration_sec", "length",
        F.col("head.start_ts").alias("first_start_ts"),
        "last_start_ts",
    )


REPEATED_DURATION_STREAKS_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
, o AS (
  SELECT *, CASE WHEN lag(duration_sec) OVER w IS DISTINCT FROM duration_sec THEN 1 ELSE 0 END AS head
  FROM pairs WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY start_ts, start_source, start_line_no)
), g AS (
  SELECT *, sum(head) OVER (PARTITION BY device_id ORDER BY start_ts, start_source, start_line_no
                            ROWS UNBOUNDED PRECEDING) AS run FROM o
)
SELECT device_id, arg_min(start_source, (start_ts, start_source, start_line_no)) AS first_start_source,
       arg_min(start_line_no, (start_ts, start_source, start_line_no)) AS first_start_line_no,
       any_value(duration_sec) AS duration_sec, count(*) AS length,
       min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
FROM g GROUP BY device_id, run HAVING count(*) >= 3 AND any_value(duration_sec) <= 5"""


# ---------------------------------------------------------------- per-file sessions


def _top_line(spark: SparkSession, data_dir: str) -> int | None:
    # Largest line number of the landed lines: a one-column read.
    return max_line(log_lines(spark, data_dir))


def header_context(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every line classified, with the latest value of each location header
    seen so far in its file."""
    seq = votes.file_sequence(unique_typed_log(spark, data_dir, ("message",)), starts=False,
                              chunk_rows=chunk_rows, top_line=_top_line(spark, data_dir))
    return seq.select("source", "line_no", "kind", *HEADERS)


HEADER_CONTEXT_SQL = with_ctes(PARSED_CTE, CONTEXT_CTE) + f"""
SELECT source, line_no, kind, {", ".join(HEADERS)} FROM context"""


def sessions(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return votes.vote_sessions(typed_log(spark, data_dir), chunk_rows=chunk_rows)


def vote_sessions(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                  csv_path: str | None = None, batch_size: int = 101,
                  discarded_path: str | None = None) -> DataFrame:
    """One row per counted vote of each file, with the headers in force and
    the time since the voter's title was awaited. With ``csv_path`` the
    sessions are also written as CSV with a header, one file set per batch of
    ``batch_size`` files; files without a vote have no sessions, and with
    ``discarded_path`` they are reported there."""
    result = sessions(spark, data_dir, chunk_rows=chunk_rows)
    if csv_path:
        result = kept_result(result)
    if discarded_path:
        overwrite_parquet(empty_sources(spark, data_dir), discarded_path)
    if csv_path:
        write_session_files(result, csv_path, batch_size=batch_size)
    return result


VOTE_SESSIONS_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + "SELECT * FROM sessions"


def empty_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with no counted vote (exact end text), with their line counts."""
    prepare_session(spark)
    u = votes.unique_lines(log_lines(spark, data_dir).select("source", "line_no", "message"))
    per = u.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("message") == END_MARKER).alias("ends")
    )
    return per.where(F.col("ends") == 0).select("source", "lines")


EMPTY_SOURCES_SQL = with_ctes(PARSED_CTE) + f"""
SELECT source, count(*) AS lines FROM uniq GROUP BY source
HAVING count(*) FILTER (WHERE message = '{END_MARKER}') = 0"""


def ends_without_start(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Counted votes with no awaited-title line before them in their file."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows)
    return s.where(F.col("start_line_no").isNull()).select("source", "end_line_no", "end_ts", "device_id")


ENDS_WITHOUT_START_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
SELECT source, end_line_no, end_ts, device_id FROM sessions WHERE start_line_no IS NULL"""


def clock_regressions(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lines whose time is earlier than the previous timed line of the file."""
    seq = votes.file_sequence(unique_typed_log(spark, data_dir, ("event_ts", "message")), headers=False,
                              starts=False, clock=True, chunk_rows=chunk_rows, top_line=_top_line(spark, data_dir))
    back = seq.where(F.col("event_ts").isNotNull() & (F.col("event_ts") < F.col("prev_ref.event_ts")))
    return back.select(
        "source", "line_no", "event_ts",
        F.col("prev_ref.line_no").alias("prev_line_no"), F.col("prev_ref.event_ts").alias("prev_ts"),
        elapsed_seconds(F.col("event_ts"), F.col("prev_ref.event_ts")).alias("back_sec"),
    )


CLOCK_REGRESSIONS_SQL = with_ctes(PARSED_CTE) + """
, t AS (
  SELECT source, line_no, event_ts, lag(line_no) OVER w AS prev_line_no, lag(event_ts) OVER w AS prev_ts
  FROM uniq WHERE event_ts IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY line_no)
)
SELECT source, line_no, event_ts, prev_line_no, prev_ts, CAST(epoch(prev_ts) - epoch(event_ts) AS BIGINT) AS back_sec
FROM t WHERE event_ts < prev_ts"""


def abandoned_votes(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Start lines with no end line before the next start line or the end of
    the file."""
    # Other lines decide nothing, so they are left out before the first shuffle.
    lines = typed_log(spark, data_dir).select(*votes.SEQUENCE_COLUMNS).where(classify_message("message").isNotNull())
    seq = votes.file_sequence(votes.unique_lines(lines), starts=False, lookahead=True, chunk_rows=chunk_rows,
                              top_line=_top_line(spark, data_dir))
    starts = seq.where(F.col("kind") == "start")
    abandoned = starts.where(
        F.col("next_end").isNull()
        | (F.col("next_start").isNotNull() & (F.col("next_end") > F.col("next_start")))
    )
    return abandoned.select(
        "source", F.col("line_no").alias("start_line_no"), F.col("event_ts").alias("start_ts"),
        F.col("next_start").alias("next_start_line_no"), "zone", "section",
    )


ABANDONED_VOTES_SQL = with_ctes(PARSED_CTE, CONTEXT_CTE) + """
, m AS (
  SELECT *, lead(kind) OVER (PARTITION BY source ORDER BY line_no) AS next_kind FROM context
  WHERE kind IN ('start', 'end')
), s AS (
  SELECT *, lead(line_no) OVER (PARTITION BY source ORDER BY line_no) AS next_start_line_no
  FROM context WHERE kind = 'start'
)
SELECT s.source, s.line_no AS start_line_no, s.event_ts AS start_ts, s.next_start_line_no, s.zone, s.section
FROM s JOIN m ON s.source = m.source AND s.line_no = m.line_no
WHERE m.next_kind IS NULL OR m.next_kind = 'start'"""


def header_changes_during_vote(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sessions during which a location header changed between the start
    line and the end line, one row per changed header.

    A second ordered scan over the first one's output carries the headers in
    force at each start line to the ends after it; that output is already
    partitioned and sorted by file and line, so no further shuffle is needed.
    """
    typed = unique_typed_log(spark, data_dir, votes.SEQUENCE_COLUMNS[2:])
    df, single = line_chunks(typed.withColumn("kind", classify_message("message")), chunk_rows=chunk_rows,
                             top_line=_top_line(spark, data_dir))
    carries = [Carry(h, F.when(F.col("kind") == h, header_value("message"))) for h in HEADERS]
    carries.append(Carry("start_line", F.when(F.col("kind") == "start", F.col("line_no")), inclusive=False))
    first = scan_sequence(df, ["source"], "chunk", ["line_no"], carries, single_chunk=single)
    at_start = F.when(F.col("kind") == "start", F.struct(*[F.col(h).alias(h) for h in HEADERS]))
    second = scan_sequence(first, ["source"], "chunk", ["line_no"], [Carry("s", at_start, inclusive=False)],
                           single_chunk=single)
    ends = second.where((F.col("kind") == "end") & F.col("start_line").isNotNull())
    diffs = F.array(*[
        F.when(~F.col("s")[h].eqNullSafe(F.col(h)),
               F.struct(F.lit(h).alias("header"), F.col("s")[h].alias("at_start"), F.col(h).alias("at_end")))
        for h in HEADERS
    ])
    out = ends.select("source", F.col("line_no").alias("end_line_no"),
                      F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
    return out.select("source", "end_line_no", "d.header", "d.at_start", "d.at_end")


HEADER_CHANGES_DURING_VOTE_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT e.source, e.end_line_no, '{h}' AS header, s.{h} AS at_start, e.{h} AS at_end
FROM sessions e JOIN context s ON s.source = e.source AND s.line_no = e.start_line_no
WHERE s.{h} IS DISTINCT FROM e.{h}""" for h in HEADERS
)


def idle_gaps(spark: SparkSession, data_dir: str, long_gap_sec: int = 1800,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per file: pauses between one vote's end and the next vote's start."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows)
    chunked, single = line_chunks(s, line_col="end_line_no", chunk_rows=chunk_rows,
                                  top_line=_top_line(spark, data_dir))
    nxt = scan_sequence(chunked, ["source"], "chunk", ["end_line_no"],
                        nexts={"next": F.struct("start_line_no", "start_ts")}, single_chunk=single)
    gap = F.when(
        F.col("end_ts").isNotNull() & F.col("next.start_ts").isNotNull()
        & (F.col("next.start_line_no") > F.col("end_line_no")),
        elapsed_seconds(F.col("end_ts"), F.col("next.start_ts")),
    )
    per = nxt.select("source", gap.alias("gap")).groupBy("source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("gap").alias("gaps"),
        F.max("gap").alias("max_gap_sec"),
        F.count_if(F.col("gap") > long_gap_sec).cast("bigint").alias("long_gaps"),
    )
    return per.where(F.col("sessions") >= 2).select("source", "gaps", "max_gap_sec", "long_gaps")


IDLE_GAPS_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
, g AS (
  SELECT source, CASE WHEN end_ts IS NOT NULL AND lead(start_ts) OVER w IS NOT NULL
                       AND lead(start_line_no) OVER w > end_line_no
                      THEN CAST(epoch(lead(start_ts) OVER w) - epoch(end_ts) AS BIGINT) END AS gap
  FROM sessions WINDOW w AS (PARTITION BY source ORDER BY end_line_no)
)
SELECT source, count(gap) AS gaps, max(gap) AS max_gap_sec, count(*) FILTER (WHERE gap > 1800) AS long_gaps
FROM g GROUP BY source HAVING count(*) >= 2"""


def source_activity_span(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per file with votes: number of votes and first/last vote times."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows)
    return s.groupBy("source").agg(
        F.count(F.lit(1)).alias("votes"), F.min("start_ts").alias("first_start_ts"),
        F.min("end_ts").alias("first_end_ts"), F.max("end_ts").alias("last_end_ts"),
    )


SOURCE_ACTIVITY_SPAN_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
SELECT source, count(*) AS votes, min(start_ts) AS first_start_ts, min(end_ts) AS first_end_ts,
       max(end_ts) AS last_end_ts FROM sessions GROUP BY source"""


def device_vote_counts(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Counted votes per machine and UTC day, summed over the machine's files."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).where(
        F.col("device_id").isNotNull() & F.col("end_ts").isNotNull())
    return s.groupBy("device_id", F.to_date(F.col("end_ts")).alias("vote_date")).agg(
        F.count(F.lit(1)).alias("votes"))


DEVICE_VOTE_COUNTS_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
SELECT device_id, CAST(end_ts AS DATE) AS vote_date, count(*) AS votes FROM sessions
WHERE device_id IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL"""


def _discrete_quantile(col: str, q: float) -> F.Column:
    # Smallest value with at least a fraction q of the values at or below it.
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})").cast("bigint")


def device_duration_stats(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per machine: count, extremes, mean, median and 90th percentile of its
    non-negative session durations (percentiles are actual durations)."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).where(
        F.col("device_id").isNotNull() & (F.col("duration_sec") >= 0))
    return s.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("votes"), F.min("duration_sec").alias("min_sec"),
        F.max("duration_sec").alias("max_sec"), F.avg("duration_sec").alias("mean_sec"),
        _discrete_quantile("duration_sec", 0.5).alias("median_sec"),
        _discrete_quantile("duration_sec", 0.9).alias("p90_sec"),
    )


DEVICE_DURATION_STATS_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
, d AS (SELECT device_id, duration_sec FROM sessions WHERE device_id IS NOT NULL AND duration_sec >= 0),
c AS (
  SELECT device_id, duration_sec,
         count(*) OVER (PARTITION BY device_id ORDER BY duration_sec RANGE UNBOUNDED PRECEDING) AS le,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM d
)
SELECT device_id, any_value(n) AS votes, min(duration_sec) AS min_sec, max(duration_sec) AS max_sec,
       (SELECT avg(duration_sec) FROM d WHERE d.device_id = c.device_id) AS mean_sec,
       min(duration_sec) FILTER (WHERE le >= 0.5 * n) AS median_sec,
       min(duration_sec) FILTER (WHERE le >= 0.9 * n) AS p90_sec
FROM c GROUP BY device_id"""


def hourly_vote_throughput(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Votes and active machines per state and hour."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).where(F.col("end_ts").isNotNull())
    return s.groupBy(state_from_source("source").alias("state"),
                     F.date_trunc("hour", F.col("end_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("device_id").alias("machines"))


HOURLY_VOTE_THROUGHPUT_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + f"""
SELECT {STATE_OF_SOURCE} AS state, date_trunc('hour', end_ts) AS hour, count(*) AS votes,
       count(DISTINCT device_id) AS machines FROM sessions WHERE end_ts IS NOT NULL GROUP BY ALL"""


def state_vote_summary(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Votes and machines rolled up by state, municipality and zone, with
    subtotals at every level and a grand total."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).select(
        state_from_source("source").alias("state"), "municipality", "zone", "device_id")
    rolled = s.rollup("state", "municipality", "zone").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("device_id").alias("machines"),
        F.grouping_id().alias("gid"))
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(level.alias("level"), "state", "municipality", "zone", "votes", "machines")


STATE_VOTE_SUMMARY_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + f"""
SELECT CAST(3 - bit_count(CAST(grouping(state, municipality, zone) AS INTEGER)) AS INTEGER) AS level,
       state, municipality, zone, count(*) AS votes, count(DISTINCT device_id) AS machines
FROM (SELECT {STATE_OF_SOURCE} AS state, municipality, zone, device_id FROM sessions)
GROUP BY ROLLUP (state, municipality, zone)"""


def vote_duration_by_model(spark: SparkSession, data_dir: str, limit_sec: int = 5,
                           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Session durations per machine model: count, machines, median and the
    share of fast sessions."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).where(F.col("duration_sec") >= 0)
    return s.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("device_id").alias("machines"),
        _discrete_quantile("duration_sec", 0.5).alias("median_sec"),
        (F.count_if(F.col("duration_sec") <= limit_sec) / F.count(F.lit(1))).cast("double").alias("fast_share"),
    )


VOTE_DURATION_BY_MODEL_SQL = with_ctes(PARSED_CTE, SESSIONS_CTE) + """
, d AS (SELECT device_model, device_id, duration_sec FROM sessions WHERE duration_sec >= 0),
c AS (
  SELECT *, count(*) OVER (PARTITION BY device_model ORDER BY duration_sec RANGE UNBOUNDED PRECEDING) AS le,
            count(*) OVER (PARTITION BY device_model) AS n FROM d
)
SELECT device_model, count(*) AS sessions, count(DISTINCT device_id) AS machines,
       min(duration_sec) FILTER (WHERE le >= 0.5 * n) AS median_sec,
       CAST(count(*) FILTER (WHERE duration_sec <= 5) AS DOUBLE) / count(*) AS fast_share
FROM c GROUP BY device_model"""


def pair_rule_disagreement(spark: SparkSession, data_dir: str, limit_sec: int = 5,
                           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per machine, counts under the two pairing rules side by side."""
    typed = typed_log(spark, data_dir)
    p = _pairs(spark, data_dir, chunk_rows=chunk_rows).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("duration_sec") <= limit_sec).cast("bigint").alias("fast_pairs"))
    s = votes.vote_sessions(typed, chunk_rows=chunk_rows).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("duration_sec").between(0, limit_sec)).cast("bigint").alias("fast_sessions"))
    both = p.join(s, "device_id", "full_outer").where(F.col("device_id").isNotNull())
    return both.select(
        "device_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("pairs", "sessions", "fast_pairs", "fast_sessions")])


PAIR_RULE_DISAGREEMENT_SQL = with_ctes(PARSED_CTE, PAIRS_CTE, SESSIONS_CTE) + """
, p AS (SELECT device_id, count(*) AS pairs, count(*) FILTER (WHERE duration_sec <= 5) AS fast_pairs
        FROM pairs WHERE device_id IS NOT NULL GROUP BY device_id),
s AS (SELECT device_id, count(*) AS sessions, count(*) FILTER (WHERE duration_sec BETWEEN 0 AND 5) AS fast_sessions
      FROM sessions WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT coalesce(p.device_id, s.device_id) AS device_id, coalesce(pairs, 0) AS pairs,
       coalesce(sessions, 0) AS sessions, coalesce(fast_pairs, 0) AS fast_pairs,
       coalesce(fast_sessions, 0) AS fast_sessions
FROM p FULL OUTER JOIN s ON p.device_id = s.device_id"""


# ---------------------------------------------------------------- machine-level aggregates


def devices_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine codes found in two or more files."""
    u = votes.unique_lines(typed_log(spark, data_dir).select("source", "line_no", "device_id"))
    u = u.where(F.col("device_id").isNotNull())
    per = u.groupBy("device_id").agg(F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("sources") >= 2)


DEVICES_ACROSS_SOURCES_SQL = with_ctes(PARSED_CTE) + """
SELECT device_id, count(DISTINCT source) AS sources, count(*) AS lines FROM uniq
WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT source) >= 2"""


def error_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert, error and counted-vote lines per machine."""
    u = votes.unique_lines(typed_log(spark, data_dir).select("source", "line_no", "device_id", "level", "message"))
    return u.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_if(F.col("level") == ALERT_LEVEL).cast("bigint").alias("alerts"),
        F.count_if(F.col("level") == ERROR_LEVEL).cast("bigint").alias("errors"),
        F.count_if(F.col("message") == END_MARKER).cast("bigint").alias("votes"),
    )


ERROR_ALERT_COUNTS_SQL = with_ctes(PARSED_CTE) + f"""
SELECT device_id, count(*) FILTER (WHERE level = 'ALERTA') AS alerts,
       count(*) FILTER (WHERE level = 'ERRO') AS errors,
       count(*) FILTER (WHERE message = '{END_MARKER}') AS votes
FROM uniq WHERE device_id IS NOT NULL GROUP BY device_id"""


def approx_distinct_machines_by_state(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct machines per state from mergeable HLL sketches
    (exact for small states)."""
    t = typed_log(spark, data_dir).select(state_from_source("source").alias("state"), "device_id")
    return t.groupBy("state").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)), F.lit(0))
        .cast("double").alias("machines_est"))


APPROX_DISTINCT_MACHINES_BY_STATE_SQL = with_ctes(PARSED_CTE) + f"""
SELECT {STATE_OF_SOURCE} AS state, CAST(count(DISTINCT device_id) AS DOUBLE) AS machines_est
FROM parsed GROUP BY ALL"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Approximate median and 90th percentile of session durations per
    state, from bounded-memory quantile summaries."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows).where(F.col("duration_sec") >= 0)
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    per = s.groupBy(state_from_source("source").alias("state")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return per.select("state", "sessions", F.col("q")[0].cast("bigint").alias("p50_sec"),
                      F.col("q")[1].cast("bigint").alias("p90_sec"))


def heavy_hitter_machines(spark: SparkSession, data_dir: str, share: float = 0.01,
                          tracked: int = 10_000) -> DataFrame:
    """Machine codes with an outsized share of lines, from a frequent-items
    sketch of bounded size (``tracked`` counters or, for a small ``share``, as
    many as it needs; error about 3.5/tracked of all lines). Reports codes whose estimate reaches three quarters of
    ``share``, so every code at ``share`` or above is listed and none far
    below it."""
    u = votes.unique_lines(log_lines(spark, data_dir).select("source", "line_no", "device_code"))
    u = u.where(F.col("device_code").isNotNull())
    # The sketch's error must stay below a quarter of the share.
    tracked = max(tracked, math.ceil(14 / share))
    # At most 1 / (0.75 * share) codes can reach the report threshold; ask
    # the sketch for twice that many so none is cut off.
    k = math.ceil(2 / (0.75 * share))
    summary = u.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(device_code, {k}, {tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * (0.75 * share)).select(
        F.col("t.item").alias("device_code"), F.col("t.count").cast("bigint").alias("lines_est"))


def session_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """A reproducible Bernoulli sample of sessions: a session is kept when a
    seeded hash of its key falls below ``fraction``, so the sample does not
    depend on partitioning or task order."""
    s = sessions(spark, data_dir, chunk_rows=chunk_rows)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "source", "end_line_no"), F.lit(buckets))
    return s.where(h < F.lit(int(fraction * buckets))).select(
        "source", "end_line_no", "device_id", "start_ts", "end_ts", "duration_sec")


def fast_vote_share_by_hour(spark: SparkSession, data_dir: str, limit_sec: int = 5,
                            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per state and hour of the day (UTC, of the pair's start): adjacent
    pairs, how many lasted at most ``limit_sec`` seconds, their share, and
    the machines involved, to see whether very short votes cluster at
    opening, lunchtime or closing."""
    pairs = _pairs(spark, data_dir, chunk_rows=chunk_rows)
    per = pairs.groupBy(state_from_source("start_source").alias("state"),
                        F.hour("start_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("duration_sec") <= limit_sec).cast("bigint").alias("fast_pairs"),
        F.count_distinct("device_id").alias("machines"),
        F.count_distinct(F.when(F.col("duration_sec") <= limit_sec, F.col("device_id"))).alias("fast_machines"),
    )
    return per.withColumn("fast_share", (F.col("fast_pairs") / F.col("pairs")).cast("double"))


FAST_VOTE_SHARE_BY_HOUR_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + """
SELECT nullif(regexp_extract(split_part(start_source, '/', 1), 't_([A-Za-z]{2})', 1), '') AS state,
       CAST(hour(start_ts) AS INTEGER) AS hour_of_day, count(*) AS pairs,
       count(*) FILTER (WHERE duration_sec <= 5) AS fast_pairs, count(DISTINCT device_id) AS machines,
       count(DISTINCT device_id) FILTER (WHERE duration_sec <= 5) AS fast_machines,
       CAST(count(*) FILTER (WHERE duration_sec <= 5) AS DOUBLE) / count(*) AS fast_share
FROM pairs GROUP BY ALL"""
