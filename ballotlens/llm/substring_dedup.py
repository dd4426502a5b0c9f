"""Removal of repeated passages by counted Rabin-Karp window hashes.

Every run of ``window_words`` consecutive words of every document gets a rolling
(Rabin-Karp) hash. Spark gathers the hashes by value and counts them; each
occurrence after the first, in order of doc_id and position, marks its words,
and marked windows that overlap or touch merge into maximal intervals that are
removed.

The hashes are many, so they travel packed. A task hashes a block of documents
and keeps the first occurrence of each hash in the block; later ones in the
block are marked at once. The first ones go, as byte columns, to the partition
that owns the hash. A passage that a third of all documents share is therefore
one entry for each block and not one for each document. 56 bits of each hash
travel, and the owning partition depends on the other 8: among a billion windows
a wrong match is to be expected about once in ten such corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.words import text_or_empty, utf8

BASE = 0x9E3779B97F4A7C15 | 1
KEPT_HASH_BYTES = 7
#: Windows hashed before a task sends them on; bounds its memory.
BLOCK_WINDOWS = 1_000_000

PACKED = "owner int, marked boolean, doc_ids binary, counts binary, places binary, hashes binary"


def window_hashes(words: list[bytes], window_words: int) -> np.ndarray:
    """64-bit rolling hash of every window of ``window_words`` words."""
    if len(words) < window_words:
        return np.empty(0, dtype=np.uint64)
    sums = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    # Sums over 1, 2, 4, ... words; those of the window's binary digits are put together.
    total, covered, width = None, 0, 1
    left = window_words
    while left:
        if left & 1:
            part = sums[covered:]
            scale = np.uint64(pow(BASE, covered, 1 << 64))
            total = part * scale if total is None else total[: len(part)] + part[: len(total)] * scale
            covered += width
        left >>= 1
        if left:
            sums = sums[:-width] + sums[width:] * np.uint64(pow(BASE, width, 1 << 64))
            width *= 2
    found = total[: len(words) - window_words + 1]
    # Spread the sum over all bits, so that any of them can name an owner.
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _planes(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of each value, byte by byte, so that equal high bytes compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.tobytes()


def _unplanes(data: bytes, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(data) // width, np.dtype(kind).itemsize), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(kind)


def _packed(owner: int, marked: bool, doc: np.ndarray, place: np.ndarray, kept: np.ndarray | None, ids: np.ndarray) -> tuple:
    """One row of PACKED for windows in order of document and place."""
    firsts = np.flatnonzero(np.diff(doc, prepend=-1))
    counts = np.diff(firsts, append=len(doc)).astype(np.uint32)
    steps = np.diff(place.astype(np.int64), prepend=0)
    steps[firsts] = place[firsts]
    hashes = b"" if kept is None else _planes(kept, KEPT_HASH_BYTES)
    return (
        owner, marked, _planes(np.diff(ids[doc[firsts]], prepend=0), 8), _planes(counts, 4),
        _planes(steps.astype(np.uint32), 4), hashes,
    )


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, place) of each window of a packed row."""
    ids = np.cumsum(_unplanes(row["doc_ids"], 8, np.int64))
    counts = _unplanes(row["counts"], 4, np.uint32).astype(np.int64)
    steps = _unplanes(row["places"], 4, np.uint32).astype(np.int64)
    run = np.cumsum(steps)
    before = np.concatenate(([0], run))[np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)]
    return np.repeat(ids, counts), run - np.repeat(before, counts)


def _later_ones(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """True for each window whose hash also stands at an earlier document or place."""
    by = np.lexsort((place, doc, hashes))
    in_order, doc, place = hashes[by], doc[by], place[by]
    new = np.ones(len(by), dtype=bool)
    new[1:] = in_order[1:] != in_order[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(by), dtype=bool)
    later[by] = (doc != doc[first]) | (place != place[first])
    return later


def _block_rows(ids: list[int], hashes: list[np.ndarray], owners: int) -> Iterator[tuple]:
    order = sorted(range(len(ids)), key=ids.__getitem__)
    all_ids = np.array([ids[i] for i in order], dtype=np.int64)
    sizes = [len(hashes[i]) for i in order]
    value = np.concatenate([hashes[i] for i in order])
    doc = np.repeat(np.arange(len(order)), sizes)
    place = np.concatenate([np.arange(n, dtype=np.uint32) for n in sizes])
    later = _later_ones(value, all_ids[doc], place)
    if later.any():
        # Marked already; any owner passes them on.
        yield _packed(int(all_ids[0] % owners), True, doc[later], place[later], None, all_ids)
        value, doc, place = value[~later], doc[~later], place[~later]
    # The low byte is not sent, but the remainder that names the owner depends on it.
    owner = (value % np.uint64(owners)).astype(np.int64)
    kept = value >> np.uint64(64 - 8 * KEPT_HASH_BYTES)
    by = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by], np.arange(owners + 1))
    for o in range(owners):
        mine = by[cuts[o] : cuts[o + 1]]
        if len(mine):
            yield _packed(o, False, doc[mine], place[mine], kept[mine], all_ids)


def _by_document(doc: np.ndarray, place: np.ndarray, owners: int) -> Iterator[tuple]:
    """Rows of PACKED for marked windows, each for the partition that owns the document."""
    ids, index = np.unique(doc, return_inverse=True)
    owner = ((ids.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(33)).astype(np.int64) % owners
    by = np.lexsort((place, index, owner[index]))
    index, place = index[by], place[by]
    cuts = np.searchsorted(owner[index], np.arange(owners + 1))
    for o, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            yield _packed(o, True, index[start:end], place[start:end], None, ids)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PACKED.split(", ")]
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def repeated_windows(docs: DataFrame, window_words: int = 20, owners: int | None = None) -> DataFrame:
    """(doc_id, places): for each document that has any, the starts of its windows that
    also start earlier, packed as unsigned 32-bit integers.

    ``docs`` needs doc_id and text without nulls. ``owners`` is the number of
    partitions that hold the hashes; it defaults to the session's number of
    shuffle partitions.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                found = window_hashes(text.split(), window_words)
                if len(found):
                    ids.append(doc_id)
                    hashes.append(found)
                    held += len(found)
                if held >= BLOCK_WINDOWS:
                    yield _batch(list(_block_rows(ids, hashes, owners)))
                    ids, hashes, held = [], [], 0
        if held:
            yield _batch(list(_block_rows(ids, hashes, owners)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found, marked = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                doc, place = _unpacked(row)
                (marked if row["marked"] else found).append((doc, place.astype(np.uint32)))
                if not row["marked"]:
                    hashes.append(_unplanes(row["hashes"], KEPT_HASH_BYTES, np.uint64))
        if hashes:
            doc, place = map(np.concatenate, zip(*found))
            found.clear()
            later = _later_ones(np.concatenate(hashes), doc, place)
            marked.append((doc[later], place[later]))
        if marked and (rows := list(_by_document(*map(np.concatenate, zip(*marked)), owners))):
            yield _batch(rows)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(row) for batch in batches for row in batch.to_pylist()]
        if parts:
            doc, place = map(np.concatenate, zip(*parts))
            by = np.lexsort((place, doc))
            doc, place = doc[by], place[by].astype("<u4")
            firsts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            places = pa.array([part.tobytes() for part in np.split(place, firsts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(doc[firsts]), places], names=["doc_id", "places"])

    packed = docs.select("doc_id", "text").mapInArrow(hash_blocks, PACKED)
    marked = packed.repartitionById(owners, F.col("owner")).mapInArrow(count, PACKED)
    return marked.repartitionById(owners, F.col("owner")).mapInArrow(gather, "doc_id long, places binary")


def removal_intervals(places: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) word positions of the maximal intervals that sorted window starts cover."""
    if not len(places):
        return places, places
    gaps = np.flatnonzero(np.diff(places) > window_words)
    return places[np.concatenate(([0], gaps + 1))], places[np.append(gaps, len(places) - 1)] + window_words


def without_repeats(docs: DataFrame, window_words: int = 20, owners: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, intervals, kept_text.

    Words stand between ASCII white space and are taken unchanged. ``intervals``
    holds (start, end) word positions of what was removed, ``kept_text`` the
    other words joined by single spaces. A null text counts as empty. Documents
    with a null doc_id take no part: they keep their words, and others are not
    compared with them. Documents that share a doc_id count as one: what is
    repeated in one of them is removed at the same places of the others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    marks = repeated_windows(texts.where("doc_id IS NOT NULL"), window_words, owners)
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, removed, kept_texts = [], [], [], []
            for text, packed in zip(utf8(batch["text"]), batch["places"].to_pylist()):
                words = text.split()
                places = np.unique(np.frombuffer(packed or b"", dtype="<u4").astype(np.int64))
                starts, ends = removal_intervals(places, window_words)
                spans = list(zip(starts.tolist(), np.minimum(ends, len(words)).tolist()))
                kept, at = [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                removed.append([{"start": start, "end": end} for start, end in spans])
                kept_texts.append(b" ".join(kept))
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, kinds)]
            kept_column = pa.array(kept_texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, kept_column], names=["doc_id", "n_words", "n_removed", "intervals", "kept_text"])

    schema = "doc_id long, n_words long, n_removed long, intervals array<struct<start:long,end:long>>, kept_text string"
    return texts.join(marks, "doc_id", "left").mapInArrow(remove, schema)


def removal_report(docs: DataFrame) -> DataFrame:
    """Removed words of each document, and the SHA-256 of the text that is kept."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
