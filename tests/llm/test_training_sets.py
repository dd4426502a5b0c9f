"""Rearranged texts, vector codes and shards against brute force on small rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotlens.llm import fill_middle, sharding, vector_codes

SCHEMA = "doc_id long, text string, source string, shard string, extra map<string,int>"


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(9)
    texts = ["".join(r.choices("ab é€😀\n<>PSM", k=r.randrange(60))) for _ in range(400)]
    texts += [None, "", "x", "<S", "a<M>b", "😀é" * 50_000, "same", "same"]
    rows = [(i, t, "hot" if i % 3 else f"s{i % 20}", "x", {"a": 1}) for i, t in enumerate(texts)]
    rows += [rows[-1], rows[-1], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def rearranged(doc_id, text):
    """(form, prefix, middle, output) by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [7, 1 << 20])
def test_parts_of_texts_in_pieces_of_any_size(monkeypatch, at_once):
    monkeypatch.setattr(fill_middle, "AT_ONCE", at_once)
    r = random.Random(3)
    texts = ["".join(r.choices("aé€😀", k=r.randrange(40))) for _ in range(50)] + ["", ""]
    low = np.array([r.randrange(len(t) + 1) for t in texts])
    high = np.array([r.randrange(a, len(t) + 1) for a, t in zip(low, texts)])
    got = [part.to_pylist() for part in fill_middle.parts_of(texts, low, high)]
    assert got == [[t[:a] for t, a in zip(texts, low)], [t[a:b] for t, a, b in zip(texts, low, high)], [t[b:] for t, b in zip(texts, high)]]


def test_code_points_of_a_slice():
    texts = pa.array(["né", "", "a😀b", "€"]).slice(1, 2)
    assert fill_middle.code_points(texts).to_pylist() == [[], ["a", "😀", "b"]]


def test_rearranged_texts_and_their_originals(docs):
    found = fill_middle.fill_in_middle(docs).withColumn("original", fill_middle.original_text()).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.original) for r in found)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = [(-1 if i is None else i, len(t or ""), *rearranged(i, t), t or "") for i, t in rows]
    assert got == sorted(expected)
    assert {r.form for r in found} == {"psm", "spm", "plain"}


def test_rearranged_texts_report_digests(docs):
    expected = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    report = fill_middle.rearrangement_report(docs).collect()
    assert {r.restored_sha256 for r in report} == expected
    assert fill_middle.rearrangement_report(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [300, 2**26, 2**29])
def test_products_are_exact(size):
    r = np.random.default_rng(2)
    a, b = r.integers(-size, size, (3, 20, 4)), r.integers(-size, size, (3, 4, 5))
    assert (vector_codes.exact_products(a, b) == a @ b).all()


def coded(rows, places, entries, rounds):
    """{vec_id: (code, error)} and codebooks, one part at a time with Python's integers."""
    kept = sorted((i, [int(np.floor(256 * x)) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // places
    parts = [[tuple(v[p * width : (p + 1) * width]) for _, v in kept] for p in range(places)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    books = []
    for column in parts:
        book = column[:entries]
        for _ in range(rounds):
            chosen = [nearest(part, book) for part in column]
            for e in range(len(book)):
                mine = [part for part, c in zip(column, chosen) if c == e]
                if mine:
                    book = [*book[:e], tuple(sum(x) // len(mine) for x in zip(*mine)), *book[e + 1 :]]
        books.append(book)
    found = {}
    for n, (i, _) in enumerate(kept):
        codes = [nearest(parts[p][n], books[p]) for p in range(places)]
        found[i] = bytes(codes), sum(far(parts[p][n], books[p][c]) for p, c in enumerate(codes))
    return found, books


VECTORS = "vec_id long, embedding array<float>, label int, code string"


def test_codes_against_brute_force(spark):
    r = np.random.default_rng(8)
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(r.normal(0, [0.1, 3, 0.5, 900] * 2, (150, 8)))]
    rows += [(i + 150, v) for i, (_, v) in enumerate(rows[:20])] + [(170, [0.0] * 8)]
    odd = [(900, None), (901, [None] + [0.0] * 7), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    frame = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in [*rows, *odd]], VECTORS).repartition(4)
    expected, books = coded(rows, places=4, entries=10, rounds=2)
    fitted = vector_codes.fit_codebooks(frame, places=4, entries=10)
    assert [[tuple(e) for e in book] for book in fitted.tolist()] == books
    got = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode(frame, fitted).collect()}
    assert got == expected


def test_code_report_adds_up_errors_of_labels(spark):
    r = np.random.default_rng(1)
    rows = [(None if i == 5 else i, np.float32(v).tolist(), i % 3 or None, "x") for i, v in enumerate(r.normal(0, 1, (200, 32)))]
    frame = spark.createDataFrame([*rows, rows[7], (500, [0.5], 1, "x"), (501, [], 1, "x")], VECTORS)
    got = vector_codes.code_report(frame).collect()
    assert len(got) == 203 and all(len(r.code) == 32 for r in got) and len({r.codebooks_sha256 for r in got}) == 1
    label = {i: None if i is None else i % 3 or None for i, *_ in rows} | {500: 1, 501: 1, None: 2}
    totals = {}
    for row in got:
        totals[label[row.vec_id]] = totals.get(label[row.vec_id], 0) + row.error
    assert {(label[r.vec_id], r.label_error) for r in got} == set(totals.items())
    assert vector_codes.code_report(frame.where("false")).count() == 0


def test_components_too_large_for_exact_distances_are_refused():
    with pytest.raises(OverflowError):
        vector_codes.whole_parts(pa.array([[1e30]]), 1, 1, 256)


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else None if i % 5 == 0 else "some") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    placed = sharding.interleaved_shards(frame, shards=7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    for shard in range(7):
        mine = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine))) and len(mine) in (428, 429)
        for source in ("hot", None, "some"):
            share = sum(s == source for _, s in rows) / 7
            assert abs(sum(r.source == source for r in mine) - share) <= 2
        # Rows of a source do not stand in their order in the table, nor next to each other.
        hot = [r.doc_id for r in sorted(mine, key=lambda r: r.slot) if r.source == "hot"]
        assert hot != sorted(hot)
    assert {r.doc_id: r.shard for r in placed} == {r.doc_id: r.shard for r in sharding.interleaved_shards(frame.repartition(9), shards=7).collect()}


def test_sources_of_one_row_are_spread_over_all_shards(spark):
    frame = spark.createDataFrame([(i, "hot" if i % 2 else f"rare{i}") for i in range(3000)], "doc_id long, source string")
    rare = [r.shard for r in sharding.interleaved_shards(frame, shards=5).collect() if r.source != "hot"]
    assert all(240 < rare.count(shard) < 360 for shard in range(5))


def test_shards_of_odd_rows_and_their_files(spark, docs, tmp_path):
    placed = sharding.interleaved_shards(docs, shards=4)
    assert placed.columns == ["doc_id", "text", "source", "extra", "shard", "slot"]
    sharding.write_shards(placed, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, written.select("doc_id", "slot", "shard").collect())) == sorted(map(str, placed.select("doc_id", "slot", "shard").collect()))
    report = sharding.shard_report(docs).collect()
    texts = sorted((len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((r["size"], r.text_crc32) for r in report) == texts
    assert sorted((r.shard, r.slot) for r in report) == sorted(
        (shard, slot) for shard in range(16) for slot in range(-(-(shard + 1) * len(texts) // 16) - -(-shard * len(texts) // 16)))
    assert sharding.shard_report(docs.where("false")).count() == 0
