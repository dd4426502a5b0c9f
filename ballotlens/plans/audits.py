"""Audits of log files: machines that take over, content that repeats, unusual
message orders, where voters wait, and each section's election day.

All scans within a file are chunked by line number, and lines that an audit does
not need are left out before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.functions.markers import ALERT_LEVEL, ENABLED_MARKER, END_MARKER, ERROR_LEVEL
from ballotlens.functions.scalars import (
    classify_message, elapsed_seconds, header_value, parse_device_id, state_from_source,
)
from ballotlens.operators import votes
from ballotlens.operators.sequences import DEFAULT_CHUNK_ROWS, Carry, line_chunks, max_line, scan_sequence
from ballotlens.plans.archives import archive_log_lines
from ballotlens.plans.common import SIZING_FRACTION, prepare_session, typed_log, typed_log_sample
from ballotlens.plans.logs import sessions
from ballotlens.plans.oracle_sql import CONTEXT_CTE, PAIRS_CTE, PARSED_CTE, STATE_OF_SOURCE, with_ctes
from ballotlens.runtime import shared_root
from ballotlens.sources.tables import log_lines, zone_rows

# ---------------------------------------------------------------- machines that take over


def machine_handovers(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lines at which another machine takes over within a file, with the votes
    counted before and the pause between the votes around the change."""
    is_vote = F.coalesce(F.col("message") == END_MARKER, F.lit(False))
    lines = typed_log(spark, data_dir).select("source", "line_no", "event_ts", "device_id", is_vote.alias("vote"))
    lines = votes.unique_lines(lines.where("vote OR device_id IS NOT NULL"))
    lines, single = line_chunks(lines, chunk_rows=chunk_rows, top_line=max_line(log_lines(spark, data_dir)))
    vote = F.when(F.col("vote"), F.struct("event_ts"))
    seq = scan_sequence(lines, ["source"], "chunk", ["line_no"], [
        Carry("from_device", F.col("device_id"), inclusive=False),
        Carry("last_vote", vote, inclusive=False),
        Carry("next_vote", vote, backward=True),
    ], single_chunk=single)
    before = Window.partitionBy("source", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    seq = seq.withColumn("votes_before", F.coalesce(F.sum(F.col("vote").cast("bigint")).over(before), F.lit(0)))
    changes = seq.where(F.col("device_id") != F.col("from_device"))
    if not single:
        earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        totals = lines.groupBy("source", "chunk").agg(F.count_if("vote").alias("votes"))
        totals = totals.select("source", "chunk", F.coalesce(F.sum("votes").over(earlier), F.lit(0)).alias("carried"))
        changes = changes.join(totals, ["source", "chunk"]).withColumn("votes_before", F.col("votes_before") + F.col("carried"))
    return changes.select(
        "source", "line_no", "event_ts", "from_device", F.col("device_id").alias("to_device"), "votes_before",
        elapsed_seconds("last_vote.event_ts", "next_vote.event_ts").alias("pause_sec"),
    )


MACHINE_HANDOVERS_SQL = with_ctes(PARSED_CTE) + f"""
, v AS (SELECT *, coalesce(message = '{END_MARKER}', false) AS vote FROM uniq), s AS (
  SELECT source, line_no, event_ts, device_id,
         last_value(device_id IGNORE NULLS) OVER b AS from_device,
         count(*) FILTER (WHERE vote) OVER b AS votes_before,
         last_value(CASE WHEN vote THEN {{'t': event_ts}} END IGNORE NULLS) OVER b AS last_vote,
         first_value(CASE WHEN vote THEN {{'t': event_ts}} END IGNORE NULLS) OVER a AS next_vote
  FROM v
  WINDOW b AS (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY source ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT source, line_no, event_ts, from_device, device_id AS to_device, votes_before,
       CAST(epoch(next_vote.t) - epoch(last_vote.t) AS BIGINT) AS pause_sec
FROM s WHERE device_id <> from_device"""


# ---------------------------------------------------------------- stages of a vote


def vote_stage_times(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Median and 90th percentile, per state and zone, of the seconds voters spend
    on identification (until they are enabled) and on voting."""
    kind = classify_message("message")
    enabled = F.coalesce(F.col("message").contains(ENABLED_MARKER), F.lit(False))
    lines = typed_log(spark, data_dir).where(kind.isin("start", "end", "zone") | enabled).select(
        "source", "line_no", "event_ts", kind.alias("kind"), enabled.alias("enabled"),
        F.when(kind == "zone", header_value("message")).alias("header"))
    lines, single = line_chunks(votes.unique_lines(lines), chunk_rows=chunk_rows,
                                top_line=max_line(log_lines(spark, data_dir)))
    seq = scan_sequence(lines, ["source"], "chunk", ["line_no"], [
        Carry("zone", F.col("header")),
        Carry("mark", F.when(F.col("kind").isin("start", "end"), F.struct("kind", "line_no", "event_ts")), inclusive=False),
        Carry("enabling", F.when(F.col("enabled"), F.struct("line_no", "event_ts")), inclusive=False),
    ], single_chunk=single)
    attempts = seq.where("kind = 'end' AND mark.kind = 'start' AND enabling.line_no > mark.line_no").select(
        state_from_source("source").alias("state"), "zone",
        elapsed_seconds("mark.event_ts", "enabling.event_ts").alias("identify"),
        elapsed_seconds("enabling.event_ts", "event_ts").alias("voting"),
    ).where("identify >= 0 AND voting >= 0")

    def quantile(share: float, stage: str, name: str):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {stage})").cast("bigint").alias(name)

    return attempts.groupBy("state", "zone").agg(
        F.count(F.lit(1)).alias("votes"),
        quantile(0.5, "identify", "identify_median_sec"), quantile(0.9, "identify", "identify_p90_sec"),
        quantile(0.5, "voting", "voting_median_sec"), quantile(0.9, "voting", "voting_p90_sec"),
    )


VOTE_STAGE_TIMES_SQL = with_ctes(PARSED_CTE, CONTEXT_CTE) + f"""
, m AS (
  SELECT c.*, contains(u.message, '{ENABLED_MARKER}') AS enabled FROM context c JOIN uniq u USING (source, line_no)
), a AS (
  SELECT *,
    last_value(CASE WHEN kind IN ('start', 'end') THEN {{'k': kind, 'n': line_no, 't': event_ts}} END IGNORE NULLS) OVER w AS mark,
    last_value(CASE WHEN enabled THEN {{'n': line_no, 't': event_ts}} END IGNORE NULLS) OVER w AS enabling
  FROM m WINDOW w AS (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT {STATE_OF_SOURCE} AS state, zone, CAST(epoch(enabling.t) - epoch(mark.t) AS BIGINT) AS i,
         CAST(epoch(event_ts) - epoch(enabling.t) AS BIGINT) AS v
  FROM a WHERE kind = 'end' AND mark.k = 'start' AND enabling.n > mark.n
)
SELECT state, zone, count(*) AS votes, quantile_disc(i, 0.5), quantile_disc(i, 0.9), quantile_disc(v, 0.5), quantile_disc(v, 0.9)
FROM d WHERE i >= 0 AND v >= 0 GROUP BY state, zone"""


# ---------------------------------------------------------------- unusual message orders


def unusual_log_sequences(spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How surprising each file's order of messages is, given how often one type of
    message follows another in all files, with its rarest step."""
    prepare_session(spark)
    shared_root(spark)
    lines = log_lines(spark, data_dir).where("message IS NOT NULL")
    lines = votes.unique_lines(lines.select("source", "line_no", F.substring_index("message", ":", 1).alias("from")))
    lines, single = line_chunks(lines, chunk_rows=chunk_rows, top_line=max_line(log_lines(spark, data_dir)))
    seq = scan_sequence(lines, ["source"], "chunk", ["line_no"], nexts={"next": F.struct("from")}, single_chunk=single)
    # From here on one row stands for all equal steps of a file; read twice, so kept.
    steps = seq.where("next IS NOT NULL").groupBy("source", "from", F.col("next.from").alias("to")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    of_pair = steps.groupBy("from", "to").agg(F.sum("n").alias("pair"))
    of_type = of_pair.groupBy("from").agg(F.sum("pair").alias("all"))
    chances = of_pair.join(of_type, "from").select("from", "to", (F.col("pair") / F.col("all")).alias("chance"))
    rarest = F.min(F.struct("chance", "from", "to"))
    per = steps.join(chances, ["from", "to"]).groupBy("source").agg(
        F.sum("n").alias("steps"), F.sum(F.col("n") * -F.log("chance")).alias("total"), rarest.alias("rarest"))
    return per.select(
        "source", "steps", (F.col("total") / F.col("steps")).alias("surprise"), F.col("rarest.from").alias("rarest_from"),
        F.col("rarest.to").alias("rarest_to"), F.col("rarest.chance").alias("rarest_chance"))


UNUSUAL_LOG_SEQUENCES_SQL = with_ctes(PARSED_CTE) + """
, s AS (
  SELECT source, split_part(message, ':', 1) AS a,
         lead(split_part(message, ':', 1)) OVER (PARTITION BY source ORDER BY line_no) AS b
  FROM uniq WHERE message IS NOT NULL
), c AS (
  SELECT source, a, b, count(*) OVER (PARTITION BY a, b) / count(*) OVER (PARTITION BY a) AS chance FROM s WHERE b IS NOT NULL
)
SELECT source, count(*) AS steps, avg(-ln(chance)) AS surprise, arg_min(a, (chance, a, b)) AS rarest_from,
       arg_min(b, (chance, a, b)) AS rarest_to, min(chance) AS rarest_chance
FROM c GROUP BY source"""


# ---------------------------------------------------------------- content that repeats


def repeated_content(lines: DataFrame) -> DataFrame:
    """Files (``source``) that hold lines of another file, which is the first by name
    to hold them: the distinct lines they share and the counted votes among these.
    Lines without a check code are not compared."""
    shared_root(lines.sparkSession)
    # Equal lines have equal digests; their text isn't needed any more.
    content = F.to_json(F.struct(F.unix_micros("event_ts").alias("at"), "level", "device_id", "app", "message", "check_code"))
    vote = F.coalesce(F.col("message") == END_MARKER, F.lit(False)).alias("vote")
    held = lines.where("check_code IS NOT NULL").select("source", F.unhex(F.sha2(content, 256)).alias("content"), vote)
    held = held.distinct().checkpoint()
    homes = held.groupBy("content").agg(F.min("source").alias("first_source"), F.count(F.lit(1)).alias("n"))
    again = held.join(homes.where("n > 1").drop("n"), "content").where("source <> first_source")
    return again.groupBy("source", "first_source").agg(F.count(F.lit(1)).alias("lines"), F.count_if("vote").alias("votes"))


def repeated_log_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files in the deliveries that repeat lines of another file under another
    name, so that reports count their votes twice."""
    return repeated_content(archive_log_lines(spark, data_dir))


# ---------------------------------------------------------------- sections


def section_audit(spark: SparkSession, data_dir: str, limit_sec: int = 5,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every section's election day: machines expected by the registry and machines
    used, votes with the first and last time, votes of at most ``limit_sec`` seconds,
    and alerts. Sections known to only one of log and registry are included."""
    typed = typed_log(spark, data_dir)
    alert = F.coalesce(F.col("level").isin(ALERT_LEVEL, ERROR_LEVEL), F.lit(False))
    lines = typed.where(alert | classify_message("message").isNotNull()).select(*votes.SEQUENCE_COLUMNS, alert.alias("alert"))
    seq = votes.file_sequence(votes.unique_lines(lines), starts=False, chunk_rows=chunk_rows,
                              top_line=max_line(log_lines(spark, data_dir)))
    seq = seq.withColumn("vote", F.coalesce(F.col("kind") == "end", F.lit(False))).where("vote OR alert")
    pairs = votes.vote_pairs(typed, cutoff="0001-01-01 00:00:00", chunk_rows=chunk_rows,
                             sample=typed_log_sample(spark, data_dir), sample_fraction=SIZING_FRACTION)
    fast = pairs.where(F.col("duration_sec") <= limit_sec).select(
        F.col("end_source").alias("source"), F.col("end_line_no").alias("line_no"), F.lit(True).alias("fast"))
    of_vote = {name: F.when(F.col("vote"), F.col(name)) for name in ("device_id", "event_ts")}
    logged = seq.join(fast, ["source", "line_no"], "left").select(
        *[parse_device_id(name).alias(name) for name in ("municipality", "zone", "section")],
        F.lit(None).cast("int").alias("expected"), of_vote["device_id"].alias("machine"), of_vote["event_ts"].alias("vote_ts"),
        "vote", (F.col("vote") & F.coalesce("fast", F.lit(False))).alias("fast"), "alert")
    no = F.lit(False)
    registered = zone_rows(spark, data_dir).select(
        F.col("CD_MUNICIPIO").alias("municipality"), F.col("NR_ZONA").alias("zone"), F.col("NR_SECAO").alias("section"),
        F.col("NR_URNA_ESPERADA").alias("expected"), F.lit(None).cast("int").alias("machine"),
        F.lit(None).cast("timestamp").alias("vote_ts"), no.alias("vote"), no.alias("fast"), no.alias("alert"))
    key = ["municipality", "zone", "section"]
    per = logged.unionByName(registered).dropna(subset=key).groupBy(*key).agg(
        F.array_sort(F.collect_set("expected")).alias("expected"), F.array_sort(F.collect_set("machine")).alias("machines"),
        F.count_if("vote").alias("votes"), F.min("vote_ts").alias("first_vote_ts"), F.max("vote_ts").alias("last_vote_ts"),
        F.count_if("fast").alias("fast_votes"), F.count_if("alert").alias("alerts"), F.count_if(~F.col("alert") | F.col("vote")).alias("named"))
    # A section that only alert lines name is in neither the sessions nor the registry.
    return per.where("named > 0").drop("named")


def _integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


SECTION_AUDIT_SQL = with_ctes(PARSED_CTE, CONTEXT_CTE, PAIRS_CTE.replace("2024-10-27", "0001-01-01")) + f"""
, l AS (
  SELECT {_integer("municipality")} AS municipality, {_integer("zone")} AS zone, {_integer("section")} AS section,
         c.device_id, c.event_ts, coalesce(c.kind = 'end', false) AS vote,
         coalesce(u.level IN ('{ALERT_LEVEL}', '{ERROR_LEVEL}'), false) AS alert,
         (c.source, c.line_no) IN (SELECT (end_source, end_line_no) FROM pairs WHERE duration_sec <= 5) AS fast
  FROM context c JOIN uniq u USING (source, line_no)
), r AS (
  SELECT CD_MUNICIPIO AS municipality, NR_ZONA AS zone, NR_SECAO AS section,
         coalesce(list_sort(list(DISTINCT NR_URNA_ESPERADA) FILTER (WHERE NR_URNA_ESPERADA IS NOT NULL)), []) AS expected
  FROM zone_rows GROUP BY ALL
), s AS (
  SELECT municipality, zone, section,
         coalesce(list_sort(list(DISTINCT device_id) FILTER (WHERE vote AND device_id IS NOT NULL)), []) AS machines,
         count(*) FILTER (WHERE vote) AS votes, min(event_ts) FILTER (WHERE vote) AS first_vote_ts,
         max(event_ts) FILTER (WHERE vote) AS last_vote_ts, count(*) FILTER (WHERE vote AND fast) AS fast_votes,
         count(*) FILTER (WHERE alert) AS alerts
  FROM l GROUP BY ALL
)
SELECT municipality, zone, section, coalesce(expected, []), coalesce(machines, []), coalesce(votes, 0), first_vote_ts,
       last_vote_ts, coalesce(fast_votes, 0), coalesce(alerts, 0)
FROM r FULL JOIN s USING (municipality, zone, section)
WHERE municipality IS NOT NULL AND zone IS NOT NULL AND section IS NOT NULL AND (expected IS NOT NULL OR votes > 0)"""


def message_wording_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines and logs of each election hold each wording, beside the election before.

    A wording is a message up to its first colon, with numbers read as ``#``. Wordings that
    an election lacks have a row for it too, so one that disappears stands out: the vote
    reports look for exact texts, and a new release of the machines may change them.
    """
    lines = log_lines(spark, data_dir).where("message IS NOT NULL").select("source", "line_no", "message").distinct()
    election = F.regexp_extract("source", r"^([0-9]{4}_[0-9]t)_[A-Z]{2}", 1)
    wording = F.regexp_replace(F.substring_index("message", ":", 1), "[0-9]+", "#")
    shared_root(spark)
    of_source = lines.select(wording.alias("wording"), election.alias("election"), "source").where("election <> ''")
    of_source = of_source.groupBy("wording", "election", "source").agg(F.count("*").alias("lines")).checkpoint()
    # One row for each election.
    elections = of_source.groupBy("election").agg(F.count_distinct("source").alias("logs")).orderBy("election").collect()
    found = of_source.groupBy("wording", "election").agg(F.sum("lines").alias("lines"), F.count("*").alias("logs"))
    by_wording = found.groupBy("wording").agg(F.map_from_entries(F.collect_list(F.struct("election", F.struct("lines", "logs")))).alias("held"))

    def share(place: int) -> Column:
        held = F.try_element_at("held", F.lit(elections[place].election))["logs"]
        return F.coalesce(held, F.lit(0)) / F.lit(elections[place].logs).cast("double")

    rows = [F.struct(
        F.lit(e.election).alias("election"), F.coalesce(F.try_element_at("held", F.lit(e.election))["lines"], F.lit(0)).alias("lines"),
        share(i).alias("log_share"), (share(i - 1) if i else F.lit(None).cast("double")).alias("previous_share"),
    ) for i, e in enumerate(elections)]
    none = F.array().cast("array<struct<election:string,lines:bigint,log_share:double,previous_share:double>>")
    return by_wording.select("wording", F.inline(F.array(*rows) if rows else none))


MESSAGE_WORDING_CHANGES_SQL = r"""
WITH l AS (
  SELECT DISTINCT source, line_no, regexp_extract(source, '^([0-9]{4}_[0-9]t)_[A-Z]{2}', 1) AS election,
         regexp_replace(split_part(message, ':', 1), '[0-9]+', '#', 'g') AS wording
  FROM log_lines WHERE message IS NOT NULL),
tagged AS (SELECT * FROM l WHERE election <> ''),
totals AS (SELECT election, count(DISTINCT source) AS logs FROM tagged GROUP BY election),
found AS (SELECT wording, election, count(*) AS lines, count(DISTINCT source) AS logs FROM tagged GROUP BY ALL),
every AS (SELECT DISTINCT wording, t.election, t.logs AS total FROM tagged, totals t)
SELECT wording, election, coalesce(lines, 0) AS lines, coalesce(f.logs, 0) / total AS log_share,
       lag(coalesce(f.logs, 0) / total) OVER (PARTITION BY wording ORDER BY election) AS previous_share
FROM every LEFT JOIN found f USING (wording, election)"""


def concurrent_machine_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that serve voters in several logs at the same second, which one machine cannot
    do: when most logs overlap, how many, and for how many seconds there is more than one.

    A machine's starts and ends are first added up by second, so also a code that many
    machines share has no more rows than there are seconds.
    """
    s = sessions(spark, data_dir).where("device_id IS NOT NULL AND start_ts <= end_ts")
    s = s.select("device_id", "source", F.unix_seconds("start_ts").alias("first"), F.unix_seconds("end_ts").alias("last"))
    shared_root(spark)
    # Sessions that overlap within one log count once: only what reaches past those before.
    earlier = Window.partitionBy("device_id", "source").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("first", F.greatest("first", F.coalesce(F.max("last").over(earlier) + 1, F.col("first")))).checkpoint()
    turns = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("more")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("more")))
    turns = s.where("first <= last").select("device_id", F.inline(turns)).groupBy("device_id", "at").agg(F.sum("more").alias("more"))
    in_time = Window.partitionBy("device_id").orderBy("at")
    busy = turns.select("device_id", "at", F.sum("more").over(in_time).alias("logs"), (F.lead("at").over(in_time) - F.col("at")).alias("seconds"))
    peak = F.max(F.struct("logs", (-F.col("at")).alias("back"))).alias("peak")
    busy = busy.where("logs >= 2").groupBy("device_id").agg(peak, F.sum("seconds").alias("shared_sec"))
    sources = s.groupBy("device_id").agg(F.count_distinct("source").alias("sources"))
    return busy.join(sources, "device_id").select(
        "device_id", "sources", F.col("peak.logs").alias("peak_sources"), F.timestamp_seconds(-F.col("peak.back")).alias("peak_ts"), "shared_sec")
