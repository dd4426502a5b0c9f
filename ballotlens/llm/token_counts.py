"""Token counts of a corpus from an exact histogram of encoded lengths.

Documents are encoded once and counted by length. The histogram has one row for
each length that occurs, however many documents there are, and its suffix sums
answer totals, quantiles and truncated totals for every context limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.llm.tokens import encoding, token_ids, tokenizer_folder
from ballotlens.llm.words import text_or_empty

#: Lengths that are summed together before the sums are put in order.
RANGE = 4096


def encoded_lengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(length): the number of tokens of every document; 0 for a null or empty text."""
    folder = tokenizer_folder(folder)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(folder)
        for batch in batches:
            lengths = [len(token_ids(text.as_py(), known)) for text in batch["text"]]
            values, counts = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["length", "documents"])

    return docs.select(text_or_empty()).mapInArrow(of_batches, "length long, documents long")


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, with what holds from that length on.

    - length, documents, tokens: documents of exactly this length, their tokens;
    - documents_from, tokens_from: the same for this length and all greater ones;
    - tokens_truncated: tokens of the corpus if every document is cut to ``length``;
    - share_up_to: share of documents with at most this length, so the quantile
      q is the least length whose share is q or more.

    An empty table has no rows. Repeated documents count as often as they occur.
    """
    counted = encoded_lengths(docs, folder).groupBy("length").agg(F.sum("documents").alias("documents"))
    counted = counted.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("range", F.floor(F.col("length") / RANGE))
    counted = counted.checkpoint()
    onward = Window.partitionBy("range").orderBy(F.desc("length"))
    # One row for each range: the sums of all greater ranges.
    beyond = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    totals = ranges.agg(F.sum("d").alias("all_documents"), F.sum("t").alias("all_tokens"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("d").over(beyond), F.lit(0)).alias("documents_beyond"),
        F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("tokens_beyond"),
    )
    found = counted.join(ranges, "range").crossJoin(F.broadcast(totals)).select(
        "length", "documents", "tokens", "all_documents", "all_tokens",
        (F.sum("documents").over(onward) + F.col("documents_beyond")).alias("documents_from"),
        (F.sum("tokens").over(onward) + F.col("tokens_beyond")).alias("tokens_from"),
    )
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    share = 1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")
    return found.select(
        "length", "documents", "tokens", "documents_from", "tokens_from", cut.alias("tokens_truncated"), share.alias("share_up_to")
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: the tokens left if every document is cut to ``limit`` tokens, whatever the limit."""
    return histogram.agg(F.coalesce(F.sum(F.least("length", F.lit(limit)) * F.col("documents")), F.lit(0)).alias("tokens"))


def length_quantile(histogram: DataFrame, q: float) -> DataFrame:
    """One row: the least length that at least the share ``q`` of documents do not exceed (null without documents)."""
    return histogram.where(F.col("share_up_to") >= q).agg(F.min("length").alias("length"))
