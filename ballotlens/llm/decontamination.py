"""Benchmark items leaked into training texts, found by BM25 with block-max WAND.

The test items are the index and every passage of every document is a query. An
item's score is divided by the score it gives itself, so it says how much of the
item's weight the passage covers, and one threshold serves all items. Items that
reach it are verified: their word shingles and the words of their answer must
occur in the passage.

Retrieval is exact for its threshold. Items stand in small blocks, and each word has
the largest impact that it has in each block. A passage cannot lift an item further
than these bounds of its words add up to, so blocks that stay below the threshold for a
whole stretch of text are left out, mostly all of them, and none of their postings is
read. Every passage of the stretch is then a WAND query over the postings of the other
blocks, with the same bounds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.words import text_or_empty

K1, B = 1.2, 0.75
WORD = re.compile(r"\w+")
#: The last sentence of an item, taken as its answer.
ANSWER = re.compile(r"[.?!:\n]\s*([^.?!:\n]*\w[^.?!:\n]*)\W*\Z")
SCHEMA = "doc_id long, item_id long, score double, overlap double, answer_overlap double"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    """All runs of ``size`` words; a shorter text is one shingle."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Item:
    item_id: int
    words: list[str]
    answer: set[str]
    shingles: set[tuple[str, ...]]
    impacts: dict[str, float] = field(default_factory=dict)


#: Items in a block.
BLOCK = 4
#: Passages that share one choice of blocks. More words let more blocks through.
STRETCH = 4


class Postings:
    """Items of a word in order, with their impacts and the largest impact in each block."""

    def __init__(self) -> None:
        self.items: list[int] = []
        self.impacts: list[float] = []
        self.block_max: dict[int, float] = {}
        self.most = 0.0

    def add(self, item: int, impact: float) -> None:
        self.items.append(item)
        self.impacts.append(impact)
        self.block_max[item // BLOCK] = max(self.block_max.get(item // BLOCK, 0.0), impact)
        self.most = max(self.most, impact)


@dataclass
class Statistics:
    """What BM25 needs to know of the whole benchmark, and how long its passages must be."""

    items: int
    words: int
    longest: int
    holders: dict[str, int]


def statistics_of(items: list[list[str]]) -> Statistics:
    """Statistics of a benchmark from the words of all its items."""
    sizes = [len(words) for words in items]
    return Statistics(len(items), sum(sizes), max(sizes, default=0), Counter(word for words in items for word in set(words)))


class ItemIndex:
    """Inverted index of test items with normalised BM25 impacts. ``whole`` describes the
    benchmark that the items are a part of; by default they are all of it."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, shingle_words: int, whole: Statistics | None = None):
        self.least, self.shingle_words = threshold - 1e-9, shingle_words
        self.items = []
        for item_id, text in items:
            if words := words_of(text):
                answer = ANSWER.search(text)
                answer_words = set(words_of(answer[1])) if answer else set()
                self.items.append(Item(item_id, words, answer_words, shingles(words, shingle_words)))
        whole = whole or statistics_of([item.words for item in self.items])
        self.longest = whole.longest
        mean = whole.words / max(1, whole.items)
        bounds: dict[str, dict[int, float]] = defaultdict(dict)
        for number, item in enumerate(self.items):
            scale = K1 * (1 - B + B * len(item.words) / mean)
            for word, n in Counter(item.words).items():
                rarity = math.log(1 + (whole.items - whole.holders[word] + 0.5) / (whole.holders[word] + 0.5))
                item.impacts[word] = rarity * n * (K1 + 1) / (n + scale)
            own = sum(item.impacts.values())
            for word, impact in item.impacts.items():
                item.impacts[word] = impact / own
                bounds[word][number // BLOCK] = max(bounds[word].get(number // BLOCK, 0.0), impact / own)
        self.bounds = {word: (np.array(list(held)), np.array(list(held.values()))) for word, held in bounds.items()}

    def live_blocks(self, words: set[str]) -> list[int]:
        """Blocks in which these words together may lift an item to the threshold."""
        known = [self.bounds[word] for word in self.bounds.keys() & words]
        if not known:
            return []
        totals = np.bincount(np.concatenate([i for i, _ in known]), np.concatenate([x for _, x in known]))
        return np.flatnonzero(totals >= self.least).tolist()

    def postings(self, blocks: list[int]) -> dict[str, Postings]:
        """Postings of the items in some blocks."""
        lists: dict[str, Postings] = defaultdict(Postings)
        for block in blocks:
            for number in range(block * BLOCK, min((block + 1) * BLOCK, len(self.items))):
                for word, impact in self.items[number].impacts.items():
                    lists[word].add(number, impact)
        return lists

    def retrieve(self, lists: list[Postings]) -> list[tuple[int, float]]:
        """(item number, score) of every item whose summed impacts reach the threshold."""
        least = self.least
        cursors = sorted([postings.items[0], i, 0] for i, postings in enumerate(lists))
        found = []
        while cursors:
            # The pivot is the first item that the lists up to it can lift to the threshold.
            bound, pivot = 0.0, None
            for at, (item, i, _) in enumerate(cursors):
                bound += lists[i].most
                if bound >= least:
                    pivot, last = item, at
                    break
            if pivot is None:
                break
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            moving, rest = cursors[: last + 1], cursors[last + 1 :]
            block, score = pivot // BLOCK, 0.0
            # Up to here no item can score more than the bounds of the pivot's block.
            beyond = min((block + 1) * BLOCK, rest[0][0]) if rest else (block + 1) * BLOCK
            if sum(lists[i].block_max.get(block, 0.0) for _, i, _ in moving) >= least:
                beyond = pivot + 1
                for cursor in moving:
                    postings = lists[cursor[1]]
                    cursor[2] = bisect_left(postings.items, pivot, cursor[2])
                    if cursor[2] < len(postings.items) and postings.items[cursor[2]] == pivot:
                        score += postings.impacts[cursor[2]]
            if score >= least:
                found.append((pivot, score))
            moved = [(i, bisect_left(lists[i].items, beyond, place)) for _, i, place in moving]
            cursors = sorted([[lists[i].items[place], i, place] for i, place in moved if place < len(lists[i].items)] + rest)
        return found

    def leaks(self, text: str, least_overlap: float) -> list[tuple[int, float, float, float]]:
        """(item_id, score, overlap, answer_overlap) of each item found in a text, best passage first."""
        words = words_of(text)
        best: dict[int, tuple[float, float, float]] = {}
        step = max(1, self.longest)
        # Passages of twice the longest item, half overlapping: every item lies wholly in one.
        for first in range(0, len(words), STRETCH * step):
            stretch = words[first : first + (STRETCH + 1) * step]
            lists = self.postings(self.live_blocks(set(stretch)))
            for start in range(0, min(len(stretch), STRETCH * step) if lists else 0, step):
                inside = stretch[start : start + 2 * step]
                present = set(inside)
                for number, score in self.retrieve([lists[word] for word in lists.keys() & present]):
                    item = self.items[number]
                    size = min(self.shingle_words, len(item.words))
                    overlap = len(item.shingles & shingles(inside, size)) / len(item.shingles)
                    answer_overlap = len(item.answer & present) / len(item.answer) if item.answer else 1.0
                    if min(overlap, answer_overlap) >= least_overlap:
                        best[item.item_id] = max(best.get(item.item_id, (0.0, 0.0, 0.0)), (overlap, answer_overlap, score))
        return [(item_id, score, overlap, answer) for item_id, (overlap, answer, score) in best.items()]


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, least_overlap: float = 0.8,
    shingle_words: int = 5, shard_chars: int = 8_000_000,
) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, score, overlap, answer_overlap.

    ``score`` is the share of the item's BM25 weight in its best passage,
    ``overlap`` the share of its word shingles there, ``answer_overlap`` the share
    of its answer's words. An index holds at most about ``shard_chars`` characters
    of items and is sent to the tasks; a larger benchmark is searched in several
    shards, each in a pass of its own, with the word statistics of the whole. Null or empty texts, on either side, match
    nothing; documents that repeat or have a null doc_id are searched like others.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("length(text) > 0")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + chars // shard_chars
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    items = items.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    # Only a benchmark of several shards needs its statistics from Spark.
    words = items.mapInArrow(_item_words, "shard long, size long, words array<string>") if shards > 1 else None
    found = None
    for shard in range(shards):
        mine = [(row.item_id, row.text) for row in items.where(F.col("shard") == shard).collect()]
        index = ItemIndex(mine, threshold, shingle_words, _statistics(words, shard) if shards > 1 else None)
        hits = texts.mapInArrow(_searcher(index, least_overlap), SCHEMA)
        found = hits if found is None else found.unionByName(hits)
    return found


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each item, and each of its words once."""
    for batch in batches:
        found = [(shard, words_of(text)) for shard, text in zip(batch["shard"].to_pylist(), batch["text"].to_pylist())]
        columns = zip(*[(shard, len(words), list(set(words))) for shard, words in found if words])
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(columns) or [[]] * 3, kinds)], names=["shard", "size", "words"])


def _statistics(words: DataFrame, shard: int) -> Statistics:
    """Statistics of the whole benchmark, with the words of one shard only: no more than its index holds."""
    items, total, longest = words.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    each = words.select("shard", F.explode("words").alias("word"))
    held = each.groupBy("word").agg(F.count("*").alias("n"), F.max(F.col("shard") == shard).alias("mine")).where("mine")
    return Statistics(items, total or 0, longest or 0, {row.word: row.n for row in held.collect()})


def _searcher(index: ItemIndex, least_overlap: float):
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *leak)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for leak in index.leaks(text, least_overlap)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return search
