"""SimHash near-duplicates by deletion-variant signatures.

A document's fingerprint has bit i set when more than half of its hashed word
shingles have it set. Two documents are linked when their fingerprints differ in
at most ``max_distance`` bits.

The 64 bits are cut into so few segments that two linked fingerprints have one
segment that differs in at most one bit. Each fingerprint is indexed under every
segment with one bit left out, so linked fingerprints share a key and an
equality join finds them. A pair may share several keys; the join keeps it under
the first one only, and checks the whole fingerprint there. Equal fingerprints
are merged before the join, so a group of exact copies is one row of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.components import connected_components
from ballotlens.llm.words import text_or_empty, utf8

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: lower-cased A-Z, words between ASCII white space.

    Shingles count as often as they occur. A text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-shingle_words].tolist()] if len(words) > shingle_words else [0]
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    hash_of = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [hash_of(joined[start:stop], HASH_SEED) for start, stop in zip(starts[part], stops[part])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document's whole text, as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in utf8(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    return texts.mapInArrow(of_batches, "doc_id long, bits long")


def segment_masks(max_distance: int) -> list[int]:
    """Masks of the fewest segments of which one always differs in at most one bit."""
    count = max_distance // 2 + 1
    edges = [round(BITS * i / count) for i in range(count + 1)]
    return [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _first_shared_bit(difference: Column, masks: list[int]) -> Column:
    """The left-out bit, as a mask, under which a pair with this difference is kept:
    the differing bit of the first segment that has one at most, or, if that
    segment is equal, its lowest bit."""
    found = F.lit(None).cast("long")
    for mask in reversed(masks):
        part = difference.bitwiseAND(F.lit(_signed(mask)))
        found = F.when(part == 0, F.lit(_signed(mask & -mask))).when(F.bit_count(part) == 1, part).otherwise(found)
    return found


def near_pairs(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b) with a < b: the pairs of ``bits`` that differ in 1 to ``max_distance`` bits, each once."""
    masks = segment_masks(max_distance)
    variants = [(_signed(1 << bit), _signed(mask & ~(1 << bit))) for mask in masks for bit in range(BITS) if mask >> bit & 1]
    keys = F.array(*[
        F.struct(F.lit(out).alias("left_out"), F.col("bits").bitwiseAND(F.lit(kept)).alias("key")) for out, kept in variants
    ])
    index = distinct.select("bits", F.explode(keys).alias("v")).select("bits", "v.left_out", "v.key")
    left, right = index.alias("l"), index.alias("r")
    difference = F.col("l.bits").bitwiseXOR(F.col("r.bits"))
    shares_key = (F.col("l.left_out") == F.col("r.left_out")) & (F.col("l.key") == F.col("r.key"))
    near = (F.col("l.bits") < F.col("r.bits")) & (F.bit_count(difference) <= max_distance)
    first = F.col("l.left_out") == _first_shared_bit(difference, masks)
    return left.join(right, shares_key & near & first).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, bits, component_id.

    ``component_id`` is the least doc_id that can be reached over links, the
    document's own included. A null text counts as empty; texts without words
    all have fingerprint zero and so are linked with each other. Documents with
    a null doc_id keep their row, and their component is that of their text
    (null if no document with an id belongs to it).
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_pairs(classes.select("bits"), max_distance))
    grouped = classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    grouped = grouped.select("bits", "first_id", F.coalesce("component", "bits").alias("group"))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_bits = grouped.join(least, "group").select("bits", "component_id")
    return marked.join(of_bits, "bits").select("doc_id", "bits", "component_id")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups with the fingerprint written as 16 hexadecimal digits."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
