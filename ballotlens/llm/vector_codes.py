"""Short codes for vectors, from codebooks that come out the same on every machine.

Vectors are cut into parts, and a part is stored as the number of the nearest entry
in the codebook of its place. Sums of floating-point numbers depend on their order,
so the same data could give other codebooks on another cluster. Here components are
whole numbers, and distances and means are exact.

Distances come from matrix products. BLAS multiplies fast in float64 only, which is
exact below 2^53, so integers are broken into limbs that are small enough, limbs are
multiplied, and the products are put together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root

#: Vectors whose distances are worked out together.
AT_ONCE = 1000
#: Shares into which the vectors of a label are split to give them their label's total.
LABEL_SHARES = 16


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as the sum of limb ``i`` times 2^(bits * i), all limbs within 2^bits."""
    found = []
    while values.size and max(values.max(), -values.min()) > 1 << bits:
        found.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integers, exact if the result fits into 64 bits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), dtype=np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            total += (left @ right).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (place, vector, component) and (place, entry, component): the nearest entry of each
    part, the first of several, and its squared distance."""
    distance = (books**2).sum(axis=2)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    nearest = distance.argmin(axis=2)
    return nearest, np.take_along_axis(distance, nearest[:, :, None], axis=2)[:, :, 0] + (parts**2).sum(axis=2)


def whole_parts(vectors: pa.Array, places: int, width: int, scale: int) -> np.ndarray:
    """Vectors as integers, (place, vector, component), with zeros after the end of short ones."""
    sizes = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), places * width))
    found[np.arange(places * width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    found = np.floor(found * scale)
    if found.size and width * (2 * np.abs(found).max()) ** 2 * places >= 2**63:
        raise OverflowError("components are too large for 64-bit distances; use a smaller scale")
    return found.astype(np.int64).reshape(len(vectors), places, width).transpose(1, 0, 2)


def _usable() -> Column:
    return F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _in_tasks(of_parts: Callable[[pa.RecordBatch, np.ndarray], None], places: int, width: int, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            part = batch.slice(start, AT_ONCE)
            yield of_parts(part, whole_parts(part["embedding"], places, width, scale))


def fit_codebooks(vectors: DataFrame, places: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks as integers, (place, entry, component), fitted on all ``vectors``.

    ``vectors`` has vec_id and embedding. Codebooks start with the parts of the ``entries``
    vectors with the least vec_id. Each round assigns every part to its nearest entry
    and moves each entry to the rounded-down mean of its parts; unused entries stay.
    Only sums for each entry leave the tasks.
    """
    vectors = vectors.select("vec_id", "embedding").where(_usable())
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // places))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    books = whole_parts(first.combine_chunks() if len(first) else pa.array([], pa.list_(pa.float64())), places, width, scale)

    def summed(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)

            def add(_: pa.RecordBatch, parts: np.ndarray) -> None:
                place = np.arange(places)[:, None]
                nearest, _ = nearest_entries(parts, books)
                np.add.at(sums, (place, nearest), parts)
                np.add.at(counts, (place, nearest), 1)

            for _ in _in_tasks(add, places, width, scale, batches):
                pass
            totals = np.concatenate([sums.ravel(), counts.ravel()])
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["cell", "total"])

        return run

    for _ in range(rounds if len(first) else 0):
        found = vectors.select("embedding").mapInArrow(summed(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        totals = np.zeros(books.size + books.shape[0] * books.shape[1], dtype=np.int64)
        for cell, total in found.collect():  # one row for each number in the codebooks
            totals[cell] = total
        sums, counts = totals[: books.size].reshape(books.shape), totals[books.size :].reshape(*books.shape[:2], 1)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """(vec_id, label, code, error) for every vector: a byte for each place, and the squared
    distance between the vector and what its code stands for.

    Vectors that are null or hold null or non-finite components are left out, other columns
    too. Short vectors count as if zeros followed. Rows that repeat or have a null vec_id or
    label are coded like others.
    """
    places, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte for each place, so codebooks have 256 entries at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def coded(batch: pa.RecordBatch, parts: np.ndarray) -> pa.RecordBatch:
            nearest, distance = nearest_entries(parts, books)
            codes = [row.tobytes() for row in nearest.T.astype(np.uint8)]
            columns = [batch["vec_id"], batch["label"], pa.array(codes, pa.binary()), pa.array(distance.sum(axis=0))]
            return pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

        yield from _in_tasks(coded, places, width, scale, batches)

    usable = vectors.where(_usable()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    return usable.mapInArrow(run, "vec_id long, label long, code binary, error long")


def code_report(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a
    digest of the codebooks."""
    shared_root(vectors.sparkSession)
    books = fit_codebooks(vectors)
    coded = encode(vectors, books).checkpoint()
    # A label may hold most vectors, so its total goes to several tasks.
    totals = coded.groupBy(F.struct("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    coded = coded.withColumn("of", F.struct("label")).withColumn("share", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_SHARES)).cast("int"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return coded.join(totals, ["of", "share"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
