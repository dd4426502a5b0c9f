"""Packing documents into fixed training windows by multiway differencing.

Every document is encoded, ended with a separator, and cut: full windows first,
then pieces of at most ``piece_tokens``. The pieces are dealt to windows by the
Karmarkar-Karp method for many ways: each piece starts as a partition of its
own, and the two partial partitions with the largest imbalance are merged so
that the fullest windows of one meet the emptiest of the other. This gives
near-equal windows; if the fullest exceeds the capacity, their number rises.

Ids never leave the task that encodes them, and no shuffle is needed: a task
packs its documents in batches of ``batch_pieces``.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.tokens import encoding, token_ids, tokenizer_folder
from ballotlens.llm.words import text_or_empty

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Sequences that one partition can number.
SEQUENCES = 1 << 33


def difference(sizes: list[int], ways: int) -> tuple[np.ndarray, int]:
    """Deal ``sizes`` to ``ways`` windows: (window of each size, tokens of the fullest)."""
    loads: list[np.ndarray] = []
    heap = []
    for i, size in enumerate(sizes):
        load = np.zeros(ways, dtype=np.int64)
        load[0] = size
        loads.append(load)
        heap.append((-size if ways > 1 else 0, i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = loads[a] + loads[b][::-1]
        order = np.argsort(-joined, kind="stable")
        loads.append(joined[order])
        loads[a] = loads[b] = None
        merges.append((a, b, order))
        heapq.heappush(heap, (int(loads[-1][-1] - loads[-1][0]), len(loads) - 1))
    fullest = int(loads[-1][0])
    # Unwind: the windows of a merged partition tell those of its two parts.
    windows: dict[int, np.ndarray] = {len(loads) - 1: np.arange(ways)}
    for merged in range(len(loads) - 1, len(sizes) - 1, -1):
        a, b, order = merges[merged - len(sizes)]
        joined = np.empty(ways, dtype=np.int64)
        joined[order] = windows.pop(merged)
        windows[a], windows[b] = joined, joined[::-1]
    return np.array([windows[i][0] for i in range(len(sizes))]), fullest


def balanced_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each size, with no window above ``capacity``."""
    ways = -(-sum(sizes) // capacity)
    while True:
        windows, fullest = difference(sizes, ways)
        if fullest <= capacity:
            return windows
        ways += max(1, ways // 200)


def pack(
    docs: DataFrame, capacity: int = 2048, piece_tokens: int = 512, separator_id: int = 1,
    batch_pieces: int = 2048, folder: str | None = None,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    - doc_id; start, length: the piece's ids within the document;
    - ids_crc32: CRC-32 of its ids as little-endian unsigned 32-bit integers;
    - doc_tokens: ids of the document, the separator included;
    - sequence_id, offset: the sequence and the piece's place there; the pieces of
      a sequence follow each other without gaps from offset 0.

    A null or empty text is one piece that holds the separator. Rows that repeat
    or have a null doc_id are packed like others.
    """
    folder = tokenizer_folder(folder)
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(folder)
        next_id = TaskContext.get().partitionId() * SEQUENCES
        full: list[tuple] = []
        waiting: list[tuple] = []

        def placed() -> pa.RecordBatch:
            nonlocal next_id, full, waiting
            rows = [(*piece, next_id + i, 0) for i, piece in enumerate(full)]
            next_id += len(full)
            if waiting:
                windows = balanced_windows([piece[2] for piece in waiting], capacity)
                used: dict[int, tuple[int, int]] = {}
                for piece, window in zip(waiting, windows.tolist()):
                    number, offset = used.get(window) or (len(used), 0)
                    rows.append((*piece, next_id + number, offset))
                    used[window] = number, offset + piece[2]
                next_id += len(used)
            full, waiting = [], []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(text.as_py(), known), np.uint32(separator_id)).astype("<u4")
                whole = len(ids) // capacity * capacity
                starts = [*range(0, whole, capacity), *range(whole, len(ids), piece_tokens)]
                for start, end in zip(starts, [*starts[1:], len(ids)]):
                    piece = (doc_id, start, end - start, zlib.crc32(ids[start:end]), len(ids))
                    (full if end - start == capacity else waiting).append(piece)
                if len(waiting) >= batch_pieces or len(full) >= batch_pieces:
                    yield placed()
        if full or waiting:
            yield placed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(of_batches, SCHEMA)
