"""The fast-vote report kept current while log lines arrive.

Votes are paired per machine in order of time, across files, so a late line can break
a pair or make one. Time is cut into cells, and streaming state holds the voting lines
of a cell for a group of machines at once. Each machine's part of a cell tells the rest
by a small summary: its first and last line and how many pairs it holds of each duration.
A late line changes the summary of its own machine and cell only, however long the history
is; pairs across cells are made from the summaries when the report is read.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ballotlens.functions.scalars import NULL_DEVICE_KEY, device_key
from ballotlens.operators import votes
from ballotlens.sources.event_log import parse_event_log
from ballotlens.streaming.file_state import read_lines
from ballotlens.streaming.workspace import committed_batches, read_batches, write_batch

# Ship this module's code with each task, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Short cells keep the state of a code that many machines share small.
CELL_SECONDS = 60
#: Machines share the state of a cell in so many groups. A machine has only a line or two in
#: most cells, too few for a state of its own.
MACHINE_GROUPS = 16

LINES = pa.schema([("machine", pa.int64()), ("at", pa.int64()), ("source", pa.string()), ("line_no", pa.int64()),
                   ("is_start", pa.bool_()), ("is_end", pa.bool_())])
CELLS = ("machine long, cell long, first_at long, first_is_end boolean, last_at long, last_is_start boolean, "
         "durations array<long>, pairs array<long>")


def summary_of(lines: list[tuple[int, int, str, int, bool, bool]]) -> tuple:
    """First time and whether an end, last time and whether a start, durations and pairs of each."""
    lines = sorted(lines)
    pairs = Counter(b[1] - a[1] for a, b in zip(lines, lines[1:]) if a[4] and b[5])
    return lines[0][1], lines[0][5], lines[-1][1], lines[-1][4], list(pairs), list(pairs.values())


def _changed_cells(key: tuple[int, int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else LINES.empty_table()
    lines: dict[int, dict] = defaultdict(dict)
    for row in zip(*(column.to_pylist() for column in known.columns)):
        lines[row[0]][row[2:4]] = row
    sizes = {machine: len(held) for machine, held in lines.items()}
    for frame in frames:
        for row in zip(*(frame[name].tolist() for name in LINES.names)):
            lines[row[0]][row[2:4]] = row
    changed = [(machine, key[1], *summary_of(list(held.values()))) for machine, held in lines.items() if len(held) > sizes.get(machine, 0)]
    if not changed:
        return
    columns = zip(*(row for held in lines.values() for row in held.values()))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, LINES) as out:
        out.write_table(pa.table([pa.array(column, field.type) for column, field in zip(columns, LINES)], schema=LINES))
    state.update((sink.getvalue().to_pybytes(),))
    yield pd.DataFrame(changed, columns=[column.split()[0] for column in CELLS.split(", ")])


def stream_fast_vote_report(spark: SparkSession, source_glob: str, root: str, limit_sec: int = 5, min_count: int = 10,
                            cutoff: str = votes.DEFAULT_CUTOFF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the lines that arrived since the last run and return the fast-vote report of
    all lines so far. ``cutoff`` must stay the same from run to run."""
    kept = votes.keep_vote_markers(parse_event_log(read_lines(spark, source_glob, max_files_per_trigger)), cutoff=cutoff)
    at = F.unix_seconds("event_ts")
    machine = device_key("device_id")
    kept = kept.select(
        F.pmod(F.xxhash64(machine), F.lit(MACHINE_GROUPS)).alias("machines"), F.floor(at / CELL_SECONDS).cast("long").alias("cell"),
        machine.alias("machine"), at.alias("at"), "source", "line_no", "is_start", "is_end")
    changes = kept.groupBy("machines", "cell").applyInPandasWithState(_changed_cells, CELLS, "lines binary", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), f"{root}/cells", batch_id)

    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    return current_report(spark, root, limit_sec, min_count)


def current_report(spark: SparkSession, root: str, limit_sec: int = 5, min_count: int = 10) -> DataFrame:
    """The fast-vote report of all lines taken in so far."""
    cells = read_batches(spark, f"{root}/cells", CELLS + ", batch long", committed_batches(spark, f"{root}/cells"))
    values = [name for name in cells.columns if name not in ("machine", "cell", "batch")]
    cells = cells.groupBy("machine", "cell").agg(F.max_by(F.struct(*values), "batch").alias("v")).select("machine", "cell", "v.*")
    # One row for each cell, also of a busy machine.
    following = F.lead(F.struct("first_at", "first_is_end")).over(Window.partitionBy("machine").orderBy("cell"))
    cells = cells.withColumn("following", following)
    pair = F.struct((F.col("following.first_at") - F.col("last_at")).alias("duration_sec"), F.lit(1).cast("long").alias("n"))
    across = F.when(F.col("last_is_start") & F.col("following.first_is_end"), F.array(pair))
    within = F.transform(F.arrays_zip("durations", "pairs"), lambda p: F.struct(p["durations"].alias("duration_sec"), p["pairs"].alias("n")))
    none = F.array().cast("array<struct<duration_sec:long,n:long>>")
    pairs = cells.select("machine", F.inline(F.concat(within, F.coalesce(across, none)))).where(F.col("duration_sec").between(0, limit_sec))
    report = pairs.groupBy("machine", "duration_sec").agg(F.sum("n").alias("occurrences")).where(F.col("occurrences") >= min_count)
    device = F.when(F.col("machine") != NULL_DEVICE_KEY, F.col("machine")).cast("int").alias("device_id")
    return report.select(device, "duration_sec", "occurrences").orderBy(F.desc("occurrences"), "device_id", "duration_sec")
