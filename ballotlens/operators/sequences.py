"""Ordered scans over log sequences that stay parallel when one sequence is huge.

Two rules in this domain depend on order: within a log file by line number,
and within a machine by time. A plain ``Window.partitionBy(key)`` would send a
whole key to one task, and one file or one machine code (the contingency
machine) can hold a large share of all lines. So every scan here splits each
key into *chunks* of consecutive rows:

1. A small aggregate summarises each chunk (its last value of each carried
   column, or its first row).
2. A window over the summaries (a few rows per key) gives each chunk the value
   carried in from the chunks before (or after) it.
3. That carry table is joined to the rows on ``(key, chunk)``, and one window
   partitioned by ``(key, chunk)`` finishes the scan. The join and the window
   share one hash partitioning, so the rows are shuffled once.

Chunks must follow the scan order: every row of chunk ``c`` comes before every
row of chunk ``c + 1`` of the same key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root

# Rows per chunk of a log file (by line number), and the row count above which
# a machine's time-ordered sequence is split into time chunks.
DEFAULT_CHUNK_ROWS = 1_000_000
# Rows are counted in cells of so many seconds to choose the time chunks.
CELL_SECONDS = 600
# Split keys and crowded cells go to every task only if they are fewer than this.
MAX_BROADCAST_ROWS = 100_000
# ``top_line`` value meaning "not known": always use the chunk carry path.
UNKNOWN_TOP_LINE = -1


@dataclass(frozen=True)
class Carry:
    """A value carried along a sequence.

    ``value`` is NULL on rows that carry nothing. The result column ``name``
    holds, for each row, the value of the nearest carrying row before it
    (``backward=False``) or after it (``backward=True``); ``inclusive`` lets
    the row itself count.
    """

    name: str
    value: Column
    inclusive: bool = True
    backward: bool = False


def _tmp(name: str) -> str:
    return f"__seq_{name}"


def max_line(df: DataFrame, line_col: str = "line_no") -> int | None:
    """Largest line number of a frame; pass the cheapest frame that holds
    the lines (a one-column read of the landed table)."""
    return df.select(line_col).agg(F.max(line_col)).first()[0]


def line_chunks(df: DataFrame, line_col: str = "line_no", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                chunk_col: str = "chunk", top_line: int | None = None) -> tuple[DataFrame, bool]:
    """Chunk a file's lines by line number: lines 1..n go to chunk 0, the
    next n to chunk 1, and so on. Line numbers are dense, so no per-file
    statistics are needed; the largest line number (``top_line``, computed
    from ``df`` when not given) tells whether any file spans more than one
    chunk. ``UNKNOWN_TOP_LINE`` skips that check (when computing it would
    cost a pass over expensive input) and always carries between chunks.
    Returns (chunked frame, single_chunk)."""
    if top_line == UNKNOWN_TOP_LINE:
        return df.withColumn(chunk_col, F.floor((F.col(line_col) - 1) / F.lit(chunk_rows)).cast("long")), False
    top = top_line if top_line is not None else max_line(df, line_col)
    single = top is None or top <= chunk_rows
    if single:
        return df.withColumn(chunk_col, F.lit(0).cast("long")), True
    return df.withColumn(chunk_col, F.floor((F.col(line_col) - 1) / F.lit(chunk_rows)).cast("long")), False


def time_chunks(df: DataFrame, keys: list[str], ts_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                chunk_col: str = "chunk", sizing: DataFrame | None = None,
                sizing_fraction: float = 1.0) -> tuple[DataFrame, bool]:
    """Chunk each key's rows by time, splitting only keys with many rows.

    A key with more than ``chunk_rows`` rows gets a chunk for each time cell of
    ``CELL_SECONDS``, and a cell with more than ``chunk_rows`` rows is split again
    into narrower chunks, so a few lines with a wrong clock change no other chunk.
    Every other key is one chunk. Rows with a NULL time come first. Counts come
    from ``sizing`` when given: any frame with the same keys and time column
    whose counts, divided by ``sizing_fraction``, approximate ``df``'s (such as a
    seeded sample). The chunking only spreads work; results never depend on it.
    Returns (chunked frame, single_chunk).
    """
    epoch = F.unix_seconds(F.col(ts_col))
    cell = F.floor(epoch / CELL_SECONDS).alias("__cell")
    counts = (df if sizing is None else sizing).groupBy(*keys, cell).agg(
        (F.count(F.lit(1)) / F.lit(float(sizing_fraction))).alias("__n"),
        (F.max(epoch) - F.min(epoch) + 1).alias("__span"))
    # Read several times below, so kept.
    shared_root(df.sparkSession)
    counts = counts.checkpoint()
    busy = counts.groupBy(*keys).agg(F.sum("__n").alias("__n")).where(F.col("__n") > chunk_rows)
    if busy.isEmpty():
        return df.withColumn(chunk_col, F.lit(0).cast("long")), True
    width = F.greatest(F.lit(1), F.floor(F.col("__span") * chunk_rows / F.col("__n"))).cast("long")
    crowded = counts.where(F.col("__n") > chunk_rows).select(*keys, "__cell", width.alias("__width"))
    busy = busy.select(*keys, F.lit(True).alias("__busy"))
    # Each row of either table stands for more than chunk_rows rows.
    if counts.agg(F.sum("__n")).first()[0] <= chunk_rows * MAX_BROADCAST_ROWS:
        busy, crowded = F.broadcast(busy), F.broadcast(crowded)
    placed = df.withColumn("__cell", cell).join(busy, keys, "left").join(crowded, [*keys, "__cell"], "left")
    start = F.col("__cell") * CELL_SECONDS
    step = F.coalesce("__width", F.lit(CELL_SECONDS))
    chunk = F.coalesce(start + F.floor((epoch - start) / step) * step, F.lit(-(1 << 62)))
    chunk = F.when(F.col("__busy"), chunk).otherwise(0).cast("long")
    return placed.select(*df.columns, chunk.alias(chunk_col)), False


def scan_sequence(
    df: DataFrame,
    keys: list[str],
    chunk: str,
    order: list[str],
    carries: list[Carry] = (),
    nexts: dict[str, Column] | None = None,
    single_chunk: bool = False,
) -> DataFrame:
    """Carry values along each key's sequence in ``order``, chunk by chunk.

    ``carries`` are sparse values looked up before/after each row (see
    :class:`Carry`); ``nexts`` maps output names to columns whose value on the
    following row is wanted (``lead``), across chunk boundaries; they must be
    non-NULL (use a struct). ``order`` must be unique within a key, so copies
    of a row are removed before the scan. With ``single_chunk`` (every key is
    one chunk) nothing is carried between chunks and the summary step is
    skipped.
    """
    nexts = dict(nexts or {})
    staged = df
    for c in carries:
        staged = staged.withColumn(_tmp(c.name), c.value)
    for name, col in nexts.items():
        staged = staged.withColumn(_tmp(name), col)

    order_struct_fields = [F.col(o) for o in order]

    # 1. Chunk summaries: last carrying value (forward), first carrying value
    #    (backward) and first row (for next-row lookups).
    aggs = []
    for c in carries:
        s = F.when(F.col(_tmp(c.name)).isNotNull(), F.struct(*order_struct_fields, F.col(_tmp(c.name)).alias("v")))
        aggs.append((F.min(s) if c.backward else F.max(s)).alias(c.name))
    for name in nexts:
        aggs.append(F.min(F.struct(*order_struct_fields, F.col(_tmp(name)).alias("v"))).alias(name))

    result = staged
    if single_chunk:
        aggs = []
    if aggs:
        summary = staged.groupBy(*keys, chunk).agg(*aggs)
        asc = Window.partitionBy(*keys).orderBy(F.col(chunk).asc())
        desc = Window.partitionBy(*keys).orderBy(F.col(chunk).desc())
        before = asc.rowsBetween(Window.unboundedPreceding, -1)
        after = desc.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = []
        for c in carries:
            frame = after if c.backward else before
            carry_cols.append(F.last(c.name, ignorenulls=True).over(frame)["v"].alias(_tmp("in_" + c.name)))
        for name in nexts:
            carry_cols.append(F.lead(name).over(asc)["v"].alias(_tmp("in_" + name)))
        carried = summary.select(*keys, chunk, *carry_cols)
        in_names = [_tmp("in_" + c.name) for c in carries] + [_tmp("in_" + n) for n in nexts]
        carried = carried.where(reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in in_names]))
        result = staged.join(carried, on=[*keys, chunk], how="left")

    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    w_rev = Window.partitionBy(*keys, chunk).orderBy(*[F.col(o).desc() for o in order])
    outs = []
    for c in carries:
        base = w_rev if c.backward else w
        frame = base.rowsBetween(Window.unboundedPreceding, 0 if c.inclusive else -1)
        local = F.last(_tmp(c.name), ignorenulls=True).over(frame)
        if aggs:
            local = F.coalesce(local, F.col(_tmp("in_" + c.name)))
        outs.append(local.alias(c.name))
    for name in nexts:
        local = F.lead(_tmp(name)).over(w)
        if aggs:
            local = F.coalesce(local, F.col(_tmp("in_" + name)))
        outs.append(local.alias(name))

    return result.select(*df.columns, *outs)
