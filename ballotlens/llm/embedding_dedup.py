"""Near-duplicate embeddings found through spherical caps.

Filters are directions on the sphere, and a vector belongs to each filter whose
cap it lies in. The directions are structured: space is cut into blocks, each
block has a small random code, and a direction is any product of one code word
for each block. All filters that a vector exceeds are therefore list-decoded
block by block, without trying every direction. The blocks are random subspaces
at right angles, not runs of coordinates, so every vector has about equal weight
in each, also where a few coordinates carry most of it. Vectors of the same label
that share a filter are compared exactly, in double precision.

Equal vectors are merged first. Filters with many vectors are cut into tiles, so
a task compares a bounded number of vectors, and a tile returns counts and one
representative for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.components import connected_components
from ballotlens.runtime import shared_root

#: Partial products of code words that are scored together.
SCORED_AT_ONCE = 1 << 21


def code_words(vectors: int, blocks: int) -> int:
    """Code words of a block, so that there is a filter for every 50 vectors, and 1,024 at least."""
    return round(max(1024, vectors / 50) ** (1 / blocks))


def share_of_filter(filters: int) -> float:
    """The share of all vectors that a filter holds. A vector lies in 25 of 1,024 filters
    and, as smaller caps share fewer neighbours, in slowly more of a larger number."""
    return 25 * (filters / 1024) ** 0.2 / filters


def caps(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles from 0 to 180 degrees, and the share of all directions within each of them of a given one."""
    angles = np.pi * np.linspace(0, 1, 1 << 16) ** 2  # closer together where caps are small
    middles = (angles[1:] + angles[:-1]) / 2
    logs = (dimension - 2) * np.log(np.sin(middles)) + np.log(np.diff(angles))
    shares = np.cumsum(np.exp(logs - logs.max()))
    return angles[1:], shares / shares[-1]


def plan_filters(vectors: int, dimension: int, blocks: int, least_cosine: float) -> tuple[int, int, float]:
    """(codes, words, cap): how many product codes, their code words for each block, and the
    cosine from which a vector belongs to a filter.

    In few dimensions, vectors differ much in how their weight falls on the blocks, so many
    small codes with blocks of different weight take the place of one. There, many vectors
    may lie as close as linked ones; caps are never smaller than that.
    """
    angles, shares = caps(dimension)
    filters = code_words(vectors, blocks) ** blocks
    share, linked = share_of_filter(filters), float(np.interp(np.arccos(least_cosine), angles, shares))
    if linked > share:
        share, filters = linked, min(filters, 50 / linked)
    codes = 1 if dimension >= 32 else 64
    words = max(2, round((filters / codes) ** (1 / blocks)))
    return codes, words, float(np.cos(np.interp(share, shares, angles)))


def product_codes(dimension: int, blocks: int, words: int, codes: int = 1) -> list[list[np.ndarray]]:
    """Random code words for each block, a random subspace; the same for every task. A single
    code gives its blocks equal weight, several take theirs from random directions."""
    random = np.random.default_rng([dimension, blocks, words])
    found = []
    for _ in range(codes):
        axes = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
        parts = np.array_split(axes, min(blocks, dimension))
        code = [random.standard_normal((words, len(part))) for part in parts]
        weight = np.ones(len(parts)) if codes == 1 else np.array([np.linalg.norm(random.standard_normal(len(part))) for part in parts])
        weight /= np.linalg.norm(weight)
        found.append([w * word / np.linalg.norm(word, axis=1, keepdims=True) @ part for w, word, part in zip(weight, code, parts)])
    return found


def exceeded_filters(unit: np.ndarray, code: list[np.ndarray], cap: float) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters with an inner product of ``cap``
    or more, and that of its nearest filter in any case."""
    scores = [unit @ part.T for part in code]
    best = [score.max(axis=1) for score in scores]
    least = np.minimum(cap, sum(best) - 1e-12)
    row, number, total = np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64), np.zeros(len(unit))
    for i, score in enumerate(scores):
        rest = sum(best[i + 1 :], np.zeros(len(unit)))
        reach = total[:, None] + score[row]
        kept, word = np.nonzero(reach + rest[row, None] >= least[row, None])
        row, number, total = row[kept], number[kept] * score.shape[1] + word, reach[kept, word]
    order = np.lexsort((number, row))
    return np.split(number[order], np.searchsorted(row[order], np.arange(1, len(unit))))


def filters_of(unit: np.ndarray, codes: list[list[np.ndarray]], cap: float) -> list[np.ndarray]:
    """The numbers of the filters of each unit vector in all codes, rising."""
    size = int(np.prod([len(block) for block in codes[0]]))
    found = [[number + i * size for number in exceeded_filters(unit, code, cap)] for i, code in enumerate(codes)]
    return [np.concatenate(of) for of in zip(*found)]


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one dimension as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _decoder(vectors: int, blocks: int, exact: bool, least_cosine: float):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[list[list[np.ndarray]], float]] = {}
        for batch in batches:
            sizes = np.array(batch["dimension"])
            for dimension in np.unique(sizes).tolist():
                if dimension not in known:
                    plan = (1, 1, -2.0) if exact else plan_filters(vectors, dimension, blocks, least_cosine)
                    known[dimension] = product_codes(dimension, blocks, plan[1], plan[0]), plan[2]
                codes, cap = known[dimension]
                at_once = max(1, SCORED_AT_ONCE // len(codes[0][0]) ** 2)
                alike = batch.filter(pa.array(sizes == dimension))
                for at in range(0, len(alike), at_once):
                    part = alike.slice(at, at_once)
                    found = filters_of(_unit(part["embedding"]), codes, cap)
                    column = pa.array([filters.tolist() for filters in found], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "filters"])

    return decode


def _linker(least_cosine: float):
    def link(tile: pa.Table) -> pa.Table:
        """Counts and representatives of the links in one tile of a filter."""
        tile = tile.combine_chunks().sort_by("vec_id")
        ids, copies, block = (np.array(tile[name]) for name in ("vec_id", "copies", "block"))
        unit = _unit(tile["embedding"].chunk(0))
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if tile["low"][0].as_py() != tile["high"][0].as_py():
            linked &= block[:, None] != block[None, :]  # pairs of one block have a tile of their own
        root = np.arange(len(ids))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least
        # A pair that shares several filters counts under the lowest only.
        lists = tile["filters"].chunk(0)
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        number = lists.flatten().to_numpy()
        lower = number < tile["filter"][0].as_py()
        if lower.any():
            names, column = np.unique(number[lower], return_inverse=True)
            holds = np.zeros((len(ids), len(names)), dtype=np.float32)
            holds[owner[lower], column] = 1
            linked &= holds @ holds.T == 0
        counts = linked.astype(np.int64) @ copies
        told = (counts > 0) | (root != np.arange(len(ids)))
        return pa.table({"vec_id": ids[told], "links": counts[told], "root": ids[root][told]})

    return link


def near_duplicate_vectors(
    embeddings: DataFrame, least_cosine: float = 0.98, blocks: int = 2, exact: bool = False, tile_vectors: int = 1000,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and not null and their cosine is
    ``least_cosine`` or more. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the least vec_id that can be reached, the vector's own
    included, and ``kept`` marks that vector. Vectors that are null, empty, zero or
    hold null or non-finite components, and rows with a null vec_id or label, are
    linked with nothing. A row that repeats counts as another vector.

    The number of filters grows with that of the vectors and their caps shrink, so the
    vectors that one is compared with grow far more slowly than the table. A few links may
    be missed. With ``exact`` one filter holds all vectors of a label: every pair is
    compared, and none is missed.
    """
    shared_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = classes.withColumn("dimension", F.size("embedding"))
    schema = classes.withColumn("filters", F.array().cast("array<long>")).schema
    decoded = classes.mapInArrow(_decoder(embeddings.count(), blocks, exact, least_cosine), schema).checkpoint()

    members = decoded.withColumn("filter", F.explode("filters"))
    key = ["label", "dimension", "filter"]
    tiles = members.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    tiles = tiles.select(*key, F.ceil(F.col("n") / tile_vectors).alias("tiles"))
    members = members.join(tiles, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), "tiles"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = members.groupBy(*key, "low", "high").applyInArrow(_linker(least_cosine), "vec_id long, links long, root long")
    found = found.groupBy("vec_id", "root").agg(F.sum("links").alias("links")).checkpoint()

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    classes = decoded.select("label", "embedding", "vec_id", "copies").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    classes = classes.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    same = (F.col("r.label") == F.col("c.label")) & (F.col("r.embedding") == F.col("c.embedding")) & F.col("r.usable")
    joined = rows.withColumn("usable", usable).alias("r").join(classes.alias("c"), same, "left")
    component = F.coalesce("component_id", "r.vec_id")
    return joined.select(
        "r.vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("r.vec_id") == component, F.lit(True)).alias("kept"),
    )
