"""Operator guarantees: only busy keys are split, global
ranks equal a sort, and components converge on long chains."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ballotlens.operators import sequences
from ballotlens.operators.batches import number_batches
from ballotlens.operators.graph import bipartite_components
from ballotlens.operators.ranking import global_rank, rank_within


def test_only_busy_keys_are_split(spark, monkeypatch):
    base = dt.datetime(2024, 10, 27, 8)
    sizes = {0: 5000, **{k: 100 for k in range(1, 20)}}
    rows = [(k, base + dt.timedelta(seconds=i)) for k, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "k long, ts timestamp")

    # The tables of split keys are joined alike, whether or not they are small enough to broadcast.
    for most in (sequences.MAX_BROADCAST_ROWS, 0):
        monkeypatch.setattr(sequences, "MAX_BROADCAST_ROWS", most)
        chunked, single = sequences.time_chunks(df, ["k"], "ts", chunk_rows=100)
        assert not single and chunked.count() == len(rows)
        chunks = chunked.groupBy("k", "chunk").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
        found = sorted((r.k, r.chunk, r.n, r.first, r.last) for r in chunks.collect())
        assert [n for k, _, n, _, _ in found if k] == [100] * 19
        assert max(n for _, _, n, _, _ in found) == 100
        # Chunks follow each other in time.
        assert all(a[4] < b[3] for a, b in zip(found, found[1:]) if a[0] == b[0])


def test_global_rank_equals_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([0.5, 1.0, 2.0, 3.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(7)
    ranked = {r.id: r["rank"] for r in global_rank(df, [F.desc("score"), F.col("id")]).collect()}
    expected = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert ranked == expected


def test_components_on_a_long_chain(spark):
    # Files f000..f299 linked in a chain by machine codes, plus an isolated file.
    n = 300
    edges = [(f"f{i:03d}", i) for i in range(n)] + [(f"f{i + 1:03d}", i) for i in range(n - 1)]
    left = spark.createDataFrame([(f"f{i:03d}",) for i in range(n)] + [("zzz",)], "source string")
    e = spark.createDataFrame(edges, "source string, device_id long")
    labels, devices = bipartite_components(left, e, "source", "device_id", max_rounds=32)
    got = {r.source: r.component for r in labels.collect()}
    assert set(got.values()) == {"f000", "zzz"} and got["zzz"] == "zzz"
    assert devices.where(F.col("component") != "f000").count() == 0


def test_rank_within_groups_equals_a_window(spark):
    values = random.Random(4).sample(range(10_000), 900)
    rows = [("hot" if i % 3 else None if i % 2 else f"g{i}", v) for i, v in enumerate(values)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_within(spark.createDataFrame(rows, "g string, v int").repartition(7), ["g"], [F.desc("v")]).checkpoint()
        tasks = spark.createDataFrame(rows, "g string, v int").orderBy("g", F.desc("v")).where("g = 'hot'").select(F.spark_partition_id())
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for g, v in sorted(rows, key=lambda row: -row[1]):
        groups.setdefault(g, []).append(v)
    assert {tuple(r) for r in ranked.collect()} == {(g, v, i, len(vs)) for g, vs in groups.items() for i, v in enumerate(vs, 1)}


def test_no_task_ranks_all_files_of_a_dataset(spark):
    files = [(f"f{i:05d}", "2024_1t_SP", "B" if i % 4 == 0 else "A") for i in range(2000)] + [("x", "2024_1t_AC", "B")]
    labels = {r.source: r.batch for r in number_batches(spark.createDataFrame(files, "source string, dataset string, wave string"), 7).collect()}
    first, second = ([s for s, d, w in files if w == wave and d.endswith("SP")] for wave in "AB")
    expected = {s: f"2024_1t_SP_A{i // 7 + 1:04d}" for i, s in enumerate(first)}
    expected |= {s: f"2024_1t_SP_B{-(-len(first) // 7) + i // 7 + 1:04d}" for i, s in enumerate(second)}
    assert labels == {**expected, "x": "2024_1t_AC_B0001"}
