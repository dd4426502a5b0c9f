"""Shards of a corpus that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and numbered within their source. A row's number
divided by the size of its source tells where it stands in a sequence in which every
source is spread evenly, so cutting that sequence into equal runs gives each shard
its share of every source, and reading a shard from its start meets them in turn.

Everything runs as DataFrame functions. Both numberings are distributed sorts, so a
source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.ranking import global_rank, rank_within

#: Parts of a row's step at which the sequence of a source may begin.
PHASES = 1 << 20


def interleaved_shards(rows: DataFrame, shards: int = 16, source: str = "source", seed: int = 1) -> DataFrame:
    """``rows`` with their shard (from 0) and their slot in it (from 0, without gaps).

    Numbers of rows differ by one at most between shards. So do those of a source, but for
    rounding at the cuts and for the scatter of sources with fewer rows than shards. Nulls
    in ``source`` are a source of their own. Rows that repeat are placed like others. Columns
    that are already named shard or slot are replaced.

    Whole rows are sorted twice; leave out columns that the shards do not need.
    """
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    hashed = [F.col(f"`{name}`") for name in kept if "map<" not in rows.schema[name].dataType.simpleString()]
    # Equal in both hashes only if equal in all columns, so a task that runs again numbers rows alike.
    shuffled = rows.select(
        F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), F.col(f"`{source}`").alias("of"),
        F.xxhash64(F.lit(seed), *hashed).alias("draw"), F.xxhash64(F.lit(seed + 1), *hashed).alias("tie"),
    )
    ranked = rank_within(shuffled, ["of"], [F.col("draw"), F.col("tie")], name="number", size="rows_of_source")
    # Each source begins at a place of its own; else all sources of one row would meet in the middle.
    phase = (F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(PHASES)) + 0.5) / PHASES
    spread = ranked.select("row", "draw", "tie", ((F.col("number") - 1 + phase) / F.col("rows_of_source")).alias("fraction"))
    placed = global_rank(spread, [F.col("fraction"), F.col("draw"), F.col("tie")], name="place")
    total = F.lit(placed.count())

    def whole(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    shard = whole((F.col("place") - 1) * shards, total)
    first = whole(shard * total + shards - 1, F.lit(shards))
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("place") - 1 - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own below ``path``, its files and rows in order of slot."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """Size, checksum and place of every document, in shards of equal row counts. A null
    text counts as an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    narrow = docs.select("doc_id", "source", size, F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
