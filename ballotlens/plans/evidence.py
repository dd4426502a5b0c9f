"""What stands behind a suspicion: the log lines of reported votes, and logs that
repeat the rhythm of another log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.markers import END_MARKER
from ballotlens.functions.scalars import device_key
from ballotlens.operators import votes
from ballotlens.operators.ranking import rank_within
from ballotlens.operators.sequences import DEFAULT_CHUNK_ROWS, UNKNOWN_TOP_LINE, Carry, scan_sequence, time_chunks
from ballotlens.plans import logs
from ballotlens.plans.archives import archive_log_lines
from ballotlens.plans.common import SIZING_FRACTION, kept_result, prepare_session, typed_log, typed_log_sample
from ballotlens.plans.oracle_sql import PAIRS_CTE, PARSED_CTE, with_ctes

# ---------------------------------------------------------------- lines behind reported votes

# A report of no more rows goes to every task.
MAX_BROADCAST_REPORT = 1_000_000


def fast_vote_evidence(spark: SparkSession, data_dir: str, limit_sec: int = 5, min_count: int = 10,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All lines of a machine from one counted vote to the next, for each vote that the
    fast-vote report counts.

    A counted vote closes the lines since the one before it. So each closing line takes
    the reported pairs that it lies in, and hands them to the lines it closes.
    """
    fast = logs.vote_pairs(spark, data_dir, chunk_rows=chunk_rows).where(F.col("duration_sec").between(0, limit_sec))
    fast = kept_result(fast.withColumn("dev_key", device_key("device_id")))
    report = votes.fast_vote_counts(fast, limit_sec=limit_sec, min_count=min_count, keys=("dev_key",))
    report = kept_result(report.select("dev_key", "duration_sec"))
    machines = report.select("dev_key").distinct()
    # Else all lines of a code that many machines share would meet in one task.
    if report.count() <= MAX_BROADCAST_REPORT:
        report, machines = F.broadcast(report), F.broadcast(machines)
    reported = fast.join(report, ["dev_key", "duration_sec"], "left_semi")

    def of_reported(typed: DataFrame) -> DataFrame:
        timed = typed.where("event_ts IS NOT NULL").withColumn("dev_key", device_key("device_id"))
        return timed.join(machines, "dev_key", "left_semi")

    end = F.struct(F.col("end_ts").alias("event_ts"), F.col("end_source").alias("source"), F.col("end_line_no").alias("line_no"))
    starts = reported.select(
        F.col("start_source").alias("source"), F.col("start_line_no").alias("line_no"),
        F.struct("start_source", "start_line_no", "duration_sec", end.alias("end")).alias("pair"))
    lines = votes.unique_lines(of_reported(typed_log(spark, data_dir))).join(starts, ["source", "line_no"], "left")
    sizing = of_reported(typed_log_sample(spark, data_dir)).select("dev_key", "event_ts")
    lines, single = time_chunks(lines, ["dev_key"], "event_ts", chunk_rows=chunk_rows, sizing=sizing,
                                sizing_fraction=SIZING_FRACTION)
    order = ["event_ts", "source", "line_no"]
    # A line may end one pair and start the next, so up to two pairs hold it.
    seq = scan_sequence(lines, ["dev_key"], "chunk", order, [
        Carry("latest", F.col("pair")), Carry("earlier", F.col("pair"), inclusive=False)], single_chunk=single)
    holding = F.filter(F.array_distinct(F.array("latest", "earlier")), lambda pair: pair["end"] >= F.struct(*order))
    closing = F.when(F.col("message").contains(END_MARKER), holding)
    seq = scan_sequence(seq, ["dev_key"], "chunk", order, [Carry("pairs", closing, backward=True)], single_chunk=single)
    return seq.withColumn("of", F.explode("pairs")).select(
        "source", "line_no", "of.start_source", "of.start_line_no", "of.duration_sec",
        "event_ts", "level", "device_id", "app", "message", "check_code")


FAST_VOTE_EVIDENCE_SQL = with_ctes(PARSED_CTE, PAIRS_CTE) + f"""
, report AS (
  SELECT device_id, duration_sec FROM pairs WHERE duration_sec BETWEEN 0 AND 5 GROUP BY ALL HAVING count(*) >= 10
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, source, line_no) AS n
  FROM uniq WHERE event_ts IS NOT NULL
), closed AS (
  SELECT source, line_no, n, coalesce(max(CASE WHEN contains(message, '{END_MARKER}') THEN n END) OVER (
    PARTITION BY device_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM placed
)
SELECT l.source, l.line_no, p.start_source, p.start_line_no, p.duration_sec, l.event_ts, l.level, l.device_id, l.app,
       l.message, l.check_code
FROM pairs p
JOIN report r ON p.device_id IS NOT DISTINCT FROM r.device_id AND p.duration_sec = r.duration_sec
JOIN closed s ON s.source = p.start_source AND s.line_no = p.start_line_no
JOIN closed e ON e.source = p.end_source AND e.line_no = p.end_line_no
JOIN placed l ON l.device_id IS NOT DISTINCT FROM p.device_id AND l.n > s.before AND l.n <= e.n"""


# ---------------------------------------------------------------- rhythm of votes


def repeated_rhythm(sessions: DataFrame, passage: int = 20, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Logs (``source``) in which ``passage`` votes in a row take exactly as long as in
    another log, which is the first by name with that rhythm.

    ``sessions`` needs source, end_line_no and duration_sec; votes of unknown duration
    break a passage. The votes of a log are numbered and cut into chunks, and each
    chunk also gets the few votes after it, so a long log is read by many tasks.
    """
    width = max(chunk_rows, passage)
    numbered = rank_within(sessions.select("source", "end_line_no", "duration_sec"), ["source"], [F.col("end_line_no")],
                           name="place", size="votes").where(F.col("votes") >= passage)
    own = F.floor((F.col("place") - 1) / width)
    reached = F.floor(F.greatest(F.col("place") - passage, F.lit(0)) / width)
    spread = numbered.select("source", "end_line_no", "duration_sec", "place", own.alias("own"),
                             F.explode(F.array_distinct(F.array(own, reached))).alias("chunk"))
    following = Window.partitionBy("source", "chunk").orderBy("place").rowsBetween(0, passage - 1)
    passages = spread.withColumn("rhythm", F.collect_list("duration_sec").over(following))
    passages = passages.where((F.col("own") == F.col("chunk")) & (F.size("rhythm") == passage))
    held = kept_result(passages.groupBy("rhythm", "source").agg(
        F.count(F.lit(1)).alias("passages"), F.min("end_line_no").alias("first_end_line_no")))
    homes = held.groupBy("rhythm").agg(F.min("source").alias("first_source"), F.count(F.lit(1)).alias("logs"))
    again = held.join(homes.where("logs > 1").drop("logs"), "rhythm").where("source <> first_source")
    return again.groupBy("source", "first_source").agg(
        F.sum("passages").alias("passages"), F.min("first_end_line_no").alias("first_end_line_no"))


def repeated_vote_rhythm(spark: SparkSession, data_dir: str, passage: int = 20,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Delivered logs whose votes follow the rhythm of another log. A copied log keeps its
    rhythm even if all its times, machine codes and check codes were changed."""
    prepare_session(spark)
    # Line counts of archive logs are unknown without opening them twice.
    sessions = votes.vote_sessions(archive_log_lines(spark, data_dir), chunk_rows=chunk_rows, top_line=UNKNOWN_TOP_LINE)
    return repeated_rhythm(sessions, passage=passage, chunk_rows=chunk_rows)
