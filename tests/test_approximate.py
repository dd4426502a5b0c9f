"""Sketch-based and sampled jobs within their stated error bounds, checked
against exact computations on the same data."""

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ballotlens.plans import logs
from ballotlens.plans.common import unique_typed_log
from ballotlens.functions.scalars import state_from_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    from tests.conftest import DATA_ROOT
    d = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(d):
        pytest.skip("no data")
    exact = duckdb.sql(f"""
        SELECT device_code, count(*) FROM (SELECT DISTINCT ON (source, line_no) * FROM '{d}/log_lines.parquet')
        WHERE device_code IS NOT NULL GROUP BY 1""").fetchall()
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.device_code: r.lines_est for r in logs.heavy_hitter_machines(spark, d).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert counts[code] >= 0.005 * n
        assert abs(est - counts[code]) <= 0.001 * n


def test_distinct_machines(spark, sf001):
    exact = unique_typed_log(spark, sf001).groupBy(state_from_source("source").alias("state")).agg(
        F.count_distinct("device_id").alias("n"))
    exact = {r.state: r.n for r in exact.collect()}
    got = {r.state: r.machines_est for r in logs.approx_distinct_machines_by_state(spark, sf001).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


def test_duration_quantiles_by_rank(spark, sf001):
    sessions = logs.sessions(spark, sf001).where(F.col("duration_sec") >= 0).select(
        state_from_source("source").alias("state"), "duration_sec")
    per = {}
    for r in sessions.collect():
        per.setdefault(r.state, []).append(r.duration_sec)
    for r in logs.approx_duration_quantiles(spark, sf001).collect():
        values = sorted(per[r.state])
        assert r.sessions == len(values)
        for q, got in ((0.5, r.p50_sec), (0.9, r.p90_sec)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k / len(values) - q) for k in ranks) <= 0.01 + 1 / len(values)


def test_session_sample(spark, sf001):
    full = logs.sessions(spark, sf001)
    n = full.count()
    a = logs.session_sample(spark, sf001, seed=3)
    b = logs.session_sample(spark, sf001, seed=3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    keys = Counter((r[0], r[1]) for r in rows_a)
    assert all(v == 1 for v in keys.values())
    joined = a.join(full.select("source", "end_line_no", "duration_sec").withColumnRenamed("duration_sec", "d"),
                    ["source", "end_line_no"])
    assert joined.where(~F.col("duration_sec").eqNullSafe(F.col("d"))).count() == 0
    assert joined.count() == len(rows_a)


def test_session_sample_ignores_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in logs.session_sample(spark, sf001, seed=9).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in logs.session_sample(spark, sf001, seed=9).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b and a
