"""Vote sessions and vote counts kept current while log lines arrive.

Lines come in any order and may come again, and a late start or header line changes
votes that are already known. What is remembered is kept in streaming state for each
stretch of a log file, so a batch looks only at the stretches its own lines fall in,
never at the history. Each batch writes what changed; a table is read by taking the
latest change of each row, or by adding the changes up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ballotlens.functions.markers import END_MARKER, HEADERS
from ballotlens.functions.scalars import classify_message, elapsed_seconds, header_value, state_from_source
from ballotlens.sources.event_log import parse_event_log
from ballotlens.streaming.workspace import committed_batches, read_batches, write_batch

# Ship this module's code with each task, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines of a file that share one state.
STRETCH_LINES = 10_000

LINE_COLUMNS = ["line_no", "kind", "value", "at", "device_id"]
LINES = pa.schema([("line_no", pa.int64()), ("kind", pa.string()), ("value", pa.string()), ("at", pa.int64()), ("device_id", pa.int64())])
#: A session, or the last values of a stretch where end_line_no is NULL. Times are seconds.
CHANGES = "source string, stretch long, end_line_no long, start_line_no long, start_at long, end_at long, device_id long, " + ", ".join(f"{name} string" for name in HEADERS)
#: New votes of a file for each value of what they are counted by, and the latest time among them.
VOTES = "source string, counted_by long, votes long, latest long"


def read_lines(spark: SparkSession, source_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log lines as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(source_glob).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob)


def _nullable(lines: pa.Table) -> pd.DataFrame:
    """Whole numbers stay whole where some are missing."""
    kinds = {pa.int64(): pd.Int64Dtype(), pa.string(): pd.StringDtype()}
    return lines.to_pandas(types_mapper=kinds.get)


def sessions_of(lines: pd.DataFrame) -> pd.DataFrame:
    """The sessions that the lines of a stretch give by themselves, and its last values."""
    lines = lines.sort_values("line_no")
    is_start = lines["kind"] == "start"
    found = pd.DataFrame({
        "end_line_no": lines["line_no"], "start_line_no": lines["line_no"].where(is_start).ffill(),
        "start_at": pd.NA, "end_at": lines["at"], "device_id": lines["device_id"],
        **{name: lines["value"].where(lines["kind"] == name).ffill() for name in HEADERS},
    })
    # The time of the latest start, which may be missing itself.
    times = lines.loc[is_start].set_index("line_no")["at"]
    found["start_at"] = found["start_line_no"].map(times).astype("Int64")
    # After the sessions, the last line once more: what it has in force is what the stretch hands on.
    found = found.iloc[[*np.flatnonzero(lines["kind"] == "end"), -1]].reset_index(drop=True)
    found.loc[len(found) - 1, ["end_line_no", "end_at", "device_id"]] = pd.NA
    return found.astype({name: "Int64" for name in ("end_line_no", "start_line_no", "start_at", "end_at", "device_id")})


def _changed_sessions(key: tuple[str, int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = _nullable(pa.ipc.open_stream(state.get[0]).read_all() if state.exists else LINES.empty_table())
    arrived = [_nullable(pa.Table.from_pandas(frame[LINE_COLUMNS], LINES, preserve_index=False)) for frame in frames]
    lines = pd.concat([known, *arrived]).drop_duplicates("line_no")
    if len(lines) == len(known):
        return
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, LINES) as out:
        out.write_table(pa.Table.from_pandas(lines, LINES, preserve_index=False))
    state.update((sink.getvalue().to_pybytes(),))
    found = sessions_of(lines)
    if len(known):
        found = found.merge(sessions_of(known), how="left", indicator=True)
        found = found[found.pop("_merge") == "left_only"]
    found.insert(0, "source", key[0])
    found.insert(1, "stretch", key[1])
    yield found


def stream_vote_sessions(spark: SparkSession, source_glob: str, root: str, max_files_per_trigger: int | None = None,
                         stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """Take in the lines that arrived since the last run and return all vote sessions, those of
    :func:`ballotlens.operators.votes.vote_sessions` over all lines so far.

    ``stretch_lines`` must stay the same from run to run.
    """
    lines = parse_event_log(read_lines(spark, source_glob, max_files_per_trigger)).withColumn("kind", classify_message("message"))
    stretch = F.floor((F.col("line_no") - 1) / stretch_lines).cast("long").alias("stretch")
    lines = lines.where("kind IS NOT NULL").select(
        "source", stretch, "line_no", "kind", F.when(~F.col("kind").isin("start", "end"), header_value("message")).alias("value"),
        F.unix_seconds("event_ts").alias("at"), F.col("device_id").cast("long").alias("device_id"))
    changes = lines.groupBy("source", "stretch").applyInPandasWithState(
        _changed_sessions, CHANGES, "lines binary", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), f"{root}/changes", batch_id)

    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    return current_sessions(spark, root)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The vote sessions of all lines taken in so far."""
    changes = read_batches(spark, f"{root}/changes", CHANGES + ", batch long", committed_batches(spark, f"{root}/changes"))
    key = ["source", "stretch", "end_line_no"]
    values = [name for name in changes.columns if name not in (*key, "batch")]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*key, "v.*")

    # What a stretch lacks comes from those before it in the file: one row for each stretch.
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("start_line_no").isNotNull(), F.struct("start_line_no", "start_at"))
    ends = latest.where("end_line_no IS NULL").select(
        "source", "stretch", F.last(start, ignorenulls=True).over(before).alias("start_before"),
        *[F.last(name, ignorenulls=True).over(before).alias(f"{name}_before") for name in HEADERS])
    sessions = latest.where("end_line_no IS NOT NULL").join(ends.where("stretch > 0"), ["source", "stretch"], "left")
    start = F.coalesce(start, "start_before")
    start_ts, end_ts = F.timestamp_seconds(start["start_at"]), F.timestamp_seconds("end_at")
    duration = elapsed_seconds(start_ts, end_ts)
    return sessions.select(
        "source", "end_line_no", start["start_line_no"].alias("start_line_no"), F.col("device_id").cast("int").alias("device_id"),
        *[F.coalesce(name, f"{name}_before").alias(name) for name in HEADERS], start_ts.alias("start_ts"), end_ts.alias("end_ts"),
        duration.alias("duration_sec"), F.pmod(duration, F.lit(86400)).cast("int").alias("elapsed_sec_part"))


def _new_votes(key: tuple[str, int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Votes on lines not seen before; the state has one bit for each line."""
    seen = int.from_bytes(state.get[0], "little") if state.exists else 0
    found: dict[int, tuple[int, int]] = {}
    for frame in frames:
        for place, of, at in zip(frame["place"].tolist(), frame["counted_by"].tolist(), frame["at"].tolist()):
            if not seen >> place & 1:
                seen |= 1 << place
                votes, latest = found.get(of, (0, at))
                found[of] = votes + 1, max(latest, at)
    if found:
        state.update((seen.to_bytes(seen.bit_length() // 8 + 1, "little"),))
        rows = [(key[0], of, *counted) for of, counted in found.items()]
        yield pd.DataFrame(rows, columns=["source", "counted_by", "votes", "latest"])


def _stream_new_votes(lines: DataFrame, counted_by: Column, root: str, by: list[Column]) -> DataFrame:
    """Count each vote once by ``counted_by``, a whole number, and ``by``, columns made from
    ``source``; return all counts so far. A batch adds the votes that are new in it. The state
    grows with the length of the files, by one bit for each line, not with a row for each vote."""
    ends = lines.where(F.col("message") == END_MARKER).withColumn("counted_by", counted_by.cast("long")).where("counted_by IS NOT NULL")
    ends = ends.select(
        "source", F.floor(F.col("line_no") / STRETCH_LINES).cast("long").alias("stretch"), F.pmod("line_no", F.lit(STRETCH_LINES)).alias("place"),
        "counted_by", F.coalesce(F.unix_seconds("event_ts"), F.lit(0)).alias("at"))
    new = ends.groupBy("source", "stretch").applyInPandasWithState(_new_votes, VOTES, "seen binary", "update", GroupStateTimeout.NoTimeout)

    def summed(counts: DataFrame, by: list) -> DataFrame:
        return counts.groupBy(*by, "counted_by").agg(F.sum("votes").alias("votes"), F.max("latest").alias("latest"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(summed(batch, by), f"{root}/new_votes", batch_id)

    (new.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    schema = summed(lines.sparkSession.createDataFrame([], VOTES), by).schema
    counted = read_batches(lines.sparkSession, f"{root}/new_votes", schema, committed_batches(lines.sparkSession, f"{root}/new_votes"))
    return summed(counted, [name for name in schema.names if name not in ("counted_by", "votes", "latest")])


def stream_vote_counts(spark: SparkSession, source_glob: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the lines that arrived since the last run and return the counted votes of each
    machine so far. A line that arrives again counts once."""
    lines = parse_event_log(read_lines(spark, source_glob, max_files_per_trigger))
    counts = _stream_new_votes(lines, F.col("device_id"), root, by=[])
    return counts.select(F.col("counted_by").cast("int").alias("device_id"), "votes")


def stream_windowed_votes(spark: SparkSession, source_glob: str, root: str, window_minutes: int = 10,
                          lateness_minutes: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counted votes per state in event-time windows: state, window_start,
    window_end, votes, closed.

    A window is ``closed`` once the latest vote of its own state is ``lateness_minutes``
    past its end, so a state that is delivered late is not held against
    another's clock. No line is dropped: a vote that arrives later still
    corrects its window, and copies of a line count once however late they arrive.
    """
    lines = parse_event_log(read_lines(spark, source_glob, max_files_per_trigger))
    seconds = 60 * window_minutes
    start = F.floor(F.unix_seconds("event_ts") / seconds) * seconds
    counts = _stream_new_votes(lines, start, root, by=[state_from_source("source").alias("state")])
    clock = F.max("latest").over(Window.partitionBy("state")) - 60 * lateness_minutes
    end = F.col("counted_by") + seconds
    return counts.select(
        "state", F.timestamp_seconds("counted_by").alias("window_start"), F.timestamp_seconds(end).alias("window_end"), "votes", (end <= clock).alias("closed"))
