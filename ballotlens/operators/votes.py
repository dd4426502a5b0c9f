"""The two vote-timing rules and the per-file log context.

*Adjacent pairs* (per machine, in time order, across files): among the voting
lines after a cutoff that carry a start or end marker, a start whose very next
such line is an end forms a pair. *Sessions* (per file, in line order, no
filter): every end line takes the latest earlier start line of its file, and
the location headers in force at the end line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.markers import ENABLED_MARKER, END_MARKER, HEADER_PREFIXES, HEADERS
from ballotlens.functions.scalars import (
    classify_message,
    device_key,
    elapsed_seconds,
    header_value,
    utc_timestamp,
)
from ballotlens.operators.sequences import (
    DEFAULT_CHUNK_ROWS,
    Carry,
    line_chunks,
    max_line,
    scan_sequence,
    time_chunks,
)

DEFAULT_CUTOFF = "2024-10-27 00:00:00"
VOTING_APP = "VOTA"

# Columns the pairing and session scans need from typed lines.
MARKER_COLUMNS = ("source", "line_no", "event_ts", "device_id", "message", "is_start", "is_end")
SEQUENCE_COLUMNS = ("source", "line_no", "event_ts", "device_id", "message")


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source, line_no)``.

    Rows with the same source and line number are whole copies of one line
    (a re-appended delivery), so removing duplicate rows leaves one row per
    line. That is a hash aggregate keyed by the row, which collapses copies
    map-side before shuffling; deduplicating by key instead would need a
    sort-based aggregate to carry the text columns along.
    """
    return lines.distinct()


def keep_vote_markers(
    typed: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    app: str = VOTING_APP,
    start_marker: str = ENABLED_MARKER,
    end_marker: str = END_MARKER,
) -> DataFrame:
    """Voting lines at or after ``cutoff`` whose message contains the start
    or end marker (case-sensitive substrings), flagged ``is_start``/``is_end``.
    Filtering comes first, so unrelated lines never break a pair."""
    # Cheap tests first: the time test repeats the parse, so it runs only on
    # marker lines. A NULL time fails the comparison.
    kept = typed.where(
        (F.col("app") == app)
        & (F.col("message").contains(start_marker) | F.col("message").contains(end_marker))
        & (F.col("event_ts") >= utc_timestamp(cutoff))
    )
    return kept.withColumn("is_start", F.col("message").contains(start_marker)).withColumn(
        "is_end", F.col("message").contains(end_marker)
    )


def attach_next_marker(kept: DataFrame, keys: tuple[str, ...] = (), chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       sizing: DataFrame | None = None, sizing_fraction: float = 1.0) -> DataFrame:
    """Give each kept line the next kept line of its machine (NULL machine
    codes form one group) in order of time, then source, then line number.

    Adds ``next`` = struct(event_ts, source, line_no, message, is_end), NULL
    on a machine's last line. Busy machines are split into time chunks so no
    task holds a whole machine; chunk sizes are estimated from ``sizing``
    (by default ``kept`` itself), which may be a cheaper superset such as the
    kept lines before copies are removed.
    """
    k = kept.withColumn("dev_key", device_key("device_id"))
    group = [*keys, "dev_key"]
    sizer = None if sizing is None else sizing.withColumn("dev_key", device_key("device_id"))
    k, single = time_chunks(k, group, "event_ts", chunk_rows=chunk_rows, sizing=sizer,
                            sizing_fraction=sizing_fraction)
    nxt = F.struct("event_ts", "source", "line_no", "message", "is_end")
    return scan_sequence(k, group, "chunk", ["event_ts", "source", "line_no"], nexts={"next": nxt},
                         single_chunk=single)


def pair_adjacent_events(with_next: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a start line and the end line right after it (the output of
    :func:`attach_next_marker`). Durations are whole seconds, never negative
    since rows are in time order."""
    pairs = with_next.where(F.col("is_start") & F.col("next.is_end"))
    return pairs.select(
        *keys,
        "device_id",
        F.col("source").alias("start_source"),
        F.col("line_no").alias("start_line_no"),
        F.col("next.source").alias("end_source"),
        F.col("next.line_no").alias("end_line_no"),
        F.col("event_ts").alias("start_ts"),
        F.col("next.event_ts").alias("end_ts"),
        elapsed_seconds(F.col("event_ts"), F.col("next.event_ts")).alias("duration_sec"),
    )


def vote_pairs(typed: DataFrame, cutoff: str = DEFAULT_CUTOFF, chunk_rows: int = DEFAULT_CHUNK_ROWS,
               sample: DataFrame | None = None, sample_fraction: float = 1.0) -> DataFrame:
    """Adjacent enabled-to-counted pairs over typed log lines (copies counted
    once). Lines are filtered and narrowed before copies are removed, so only
    kept marker lines are shuffled. ``sample`` (typed lines drawn with
    ``sample_fraction``) sizes the per-machine time chunks cheaply; without
    it all kept lines are counted."""
    kept = keep_vote_markers(typed, cutoff=cutoff).select(*MARKER_COLUMNS)
    if sample is None:
        sizing, sample_fraction = kept.select("device_id", "event_ts"), 1.0
    else:
        sizing = keep_vote_markers(sample, cutoff=cutoff).select("device_id", "event_ts")
    nxt = attach_next_marker(unique_lines(kept), chunk_rows=chunk_rows, sizing=sizing,
                             sizing_fraction=sample_fraction)
    return pair_adjacent_events(nxt)


def fast_vote_counts(pairs: DataFrame, limit_sec: int = 5, min_count: int = 10,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Per machine and exact duration of at most ``limit_sec`` seconds, the
    number of pairs; groups with fewer than ``min_count`` pairs are dropped.
    Ordered by count descending, then machine and duration."""
    fast = pairs.where(F.col("duration_sec").between(0, limit_sec))
    counts = fast.groupBy(*keys, "device_id", "duration_sec").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= min_count).orderBy(
        *keys, F.desc("occurrences"), "device_id", "duration_sec"
    )


def file_sequence(
    typed_unique: DataFrame,
    headers: bool = True,
    starts: bool = True,
    clock: bool = False,
    lookahead: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    top_line: int | None = None,
) -> DataFrame:
    """Scan each log file in line order and give every line its context.

    Adds ``kind`` (header name, ``start``, ``end`` or NULL) and, on request:
    the six header values in force (``headers``); ``start_ref`` =
    struct(line_no, event_ts) of the latest earlier start line (``starts``);
    ``prev_ref`` = the latest earlier line with a time (``clock``);
    ``next_start``/``next_end`` = line numbers of the next start and end
    lines after it (``lookahead``). State never crosses files.
    ``top_line`` is the largest line number, if already known.
    """
    df, single = line_chunks(typed_unique.withColumn("kind", classify_message("message")), chunk_rows=chunk_rows,
                             top_line=top_line)
    carries: list[Carry] = []
    if headers:
        for name, _ in HEADER_PREFIXES:
            carries.append(Carry(name, F.when(F.col("kind") == name, header_value("message"))))
    if starts:
        carries.append(Carry("start_ref", F.when(F.col("kind") == "start", F.struct("line_no", "event_ts")),
                             inclusive=False))
    if clock:
        carries.append(Carry("prev_ref", F.when(F.col("event_ts").isNotNull(), F.struct("line_no", "event_ts")),
                             inclusive=False))
    if lookahead:
        carries.append(Carry("next_start", F.when(F.col("kind") == "start", F.col("line_no")),
                             inclusive=False, backward=True))
        carries.append(Carry("next_end", F.when(F.col("kind") == "end", F.col("line_no")),
                             inclusive=False, backward=True))
    return scan_sequence(df, ["source"], "chunk", ["line_no"], carries, single_chunk=single).drop("chunk")


def sessions_from_sequence(seq: DataFrame) -> DataFrame:
    """One session per end line of a :func:`file_sequence` scan."""
    ends = seq.where(F.col("kind") == "end")
    duration = elapsed_seconds(F.col("start_ref.event_ts"), F.col("event_ts"))
    return ends.select(
        "source",
        F.col("line_no").alias("end_line_no"),
        F.col("start_ref.line_no").alias("start_line_no"),
        "device_id",
        *HEADERS,
        F.col("start_ref.event_ts").alias("start_ts"),
        F.col("event_ts").alias("end_ts"),
        duration.alias("duration_sec"),
        F.pmod(duration, F.lit(86400)).cast("int").alias("elapsed_sec_part"),
    )


def vote_sessions(typed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, top_line: int | None = None) -> DataFrame:
    """Per-file vote sessions over typed log lines (copies counted once).
    ``top_line`` as in :func:`file_sequence`; by default it is read from
    ``typed``'s line numbers."""
    # Other lines change no session, so they are left out before the first shuffle.
    narrow = unique_lines(typed.select(*SEQUENCE_COLUMNS).where(classify_message("message").isNotNull()))
    if top_line is None:
        top_line = max_line(typed)
    seq = file_sequence(narrow, chunk_rows=chunk_rows, top_line=top_line)
    return sessions_from_sequence(seq)
