"""Texts rearranged so that a model learns to fill in their middle.

Each text is cut at two random places into prefix, middle and suffix. The parts are
put together again with a mark before each, the middle last, so that a model that
writes from left to right has seen both sides when it comes to the middle.

The work is a pipeline of Arrow functions for each batch: texts become lists of code
points, the lists are flattened beside the number of the text that each code point
is from, their places are told from those numbers, each role's code points are
filtered out and gathered in lists again, and the lists are joined. A text that is too
long for one step goes through the pipeline piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.words import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
#: Prefix, suffix, middle; suffix, prefix, middle; or the text as it is.
FORMS = ("psm", "spm", "plain")
#: Code points that go through the pipeline together.
AT_ONCE = 1 << 20


def code_points(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its code points. They share the bytes of ``texts``."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    # A UTF-8 byte of the form 10xxxxxx goes on with the code point before it.
    leads = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] & 0xC0 != 0x80
    places = np.append(np.flatnonzero(leads) + offsets[0], offsets[-1]).astype(np.int32)
    points = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, offsets).astype(np.int32)), points)


def joined(parts: pa.StringArray, parents: np.ndarray, texts: int) -> pa.StringArray:
    """One text for each number below ``texts``: the parts with that parent, in order.
    ``parents`` rise."""
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(parents, np.arange(texts + 1)).astype(np.int32)), parts)
    return pc.binary_join(lists, "")


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.StringArray]]:
    """Texts in groups of about AT_ONCE code points, long ones in pieces: the number of the
    text, where the piece starts in it, and the piece."""
    found, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), AT_ONCE):
            found.append((number, start, text[start : start + AT_ONCE]))
            size += len(found[-1][2])
            if size >= AT_ONCE:
                yield _columns(found)
                found, size = [], 0
    if found:
        yield _columns(found)


def _columns(found: list[tuple[int, int, str]]) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    numbers, starts, pieces = zip(*found)
    return np.array(numbers), np.array(starts), pa.array(pieces, pa.string())


def parts_of(texts: list[str], low: np.ndarray, high: np.ndarray) -> list[pa.StringArray]:
    """The code points before ``low``, those from there to before ``high``, and the rest of each text."""
    parts: list[list[pa.StringArray]] = [[], [], []]
    numbers = []
    for number, start, pieces in _pieces(texts):
        lists = code_points(pieces)
        points, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        ordinals = np.arange(len(points)) - (lists.offsets.to_numpy()[:-1] - start)[parents]
        role = (ordinals >= low[number][parents]).astype(np.int8) + (ordinals >= high[number][parents])
        for i, found in enumerate(parts):
            chosen = role == i
            found.append(joined(pc.filter(points, pa.array(chosen)), parents[chosen], len(pieces)))
        numbers.append(number)
    if not numbers:
        return [pa.array([""] * len(texts), pa.string())] * 3
    return [joined(pa.concat_arrays(found), np.concatenate(numbers), len(texts)) for found in parts]


def _rearranged(plain_percent: int, suffix_first_percent: int):
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"]
            first, second, third, fourth = (np.array(batch[f"draw{i}"]) for i in range(1, 5))
            n = pc.utf8_length(text).to_numpy().astype(np.int64)
            marked = pc.match_substring_regex(text, ANY_MARK).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (third % 100 >= 100 - plain_percent)
            form = np.where(plain, 2, np.where(fourth % 100 < suffix_first_percent, 1, 0))
            low, high = (choice(first % (n + 1), second % (n + 1)) for choice in (np.minimum, np.maximum))
            cut = [None if whole else one for one, whole in zip(text.to_pylist(), plain)]
            prefix, middle, suffix = parts_of([one or "" for one in cut], low, high)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            columns = [
                batch["doc_id"], pa.array(n), pc.take(pa.array(FORMS), pa.array(form)),
                pa.array(low, mask=plain), pa.array(high - low, mask=plain), pc.choose(pa.array(form), psm, spm, text),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts the text's code points and ``output`` is the rearranged text. Places
    and form follow from ``seed`` and doc_id alone: ``plain_percent`` of the texts stay as
    they are, and of the others ``suffix_first_percent`` start with the suffix. Texts that are
    empty or hold one of the marks stay as they are too; their form is ``plain`` and
    prefix_chars and middle_chars are null.

    A null text is read as an empty one. Rows that repeat are changed alike, and so are
    rows with a null doc_id; other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *draws)
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return texts.mapInArrow(_rearranged(plain_percent, suffix_first_percent), schema)


def original_text() -> Column:
    """The text that ``output`` was made from, told from ``output`` and ``form`` alone.

    The text holds no mark and no two marks overlap, so the marks in it are those put there.
    """
    parts = F.split("output", ANY_MARK, -1)
    prefix, suffix = (F.when(F.col("form") == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat(prefix, parts[3], suffix))


def rearrangement_report(docs: DataFrame) -> DataFrame:
    """Lengths, form and digests of every rearranged text and of the text rebuilt from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )
