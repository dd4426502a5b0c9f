"""A machine code holding most of the lines is split into bounded chunks,
and splitting never changes the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ballotlens.operators import votes
from ballotlens.operators.sequences import time_chunks
from ballotlens.sources.event_log import parse_event_log
from tests.helpers import LOG_COLUMNS

START = "Eleitor foi habilitado"
END = "O voto do eleitor foi computado"


def skewed_rows(n_hot: int = 6000):
    # Made-up day: one contingency machine votes all day across 30 files,
    # three ordinary machines vote a little.
    base = dt.datetime(2024, 10, 27, 8, 0, 0)
    rows = []
    for i in range(n_hot):
        t = base + dt.timedelta(seconds=5 * i + (i % 2) * 3)
        src = f"2024_2t_SP/{i % 30:04d}.logjez/logd.dat"
        rows.append((src, i + 1, t.strftime("%d/%m/%Y %H:%M:%S"), "INFO", "1999999", "VOTA",
                     START if i % 2 == 0 else END, "00"))
    for dev in ("2001", "2002", "2003"):
        for i in range(40):
            t = base + dt.timedelta(seconds=30 * i + (i % 2) * 4)
            rows.append((f"2024_2t_RJ/{dev}.logjez/logd.dat", i + 1, t.strftime("%d/%m/%Y %H:%M:%S"), "INFO",
                         dev, "VOTA", START if i % 2 == 0 else END, "00"))
    return rows


def test_hot_machine_is_split(spark):
    typed = parse_event_log(spark.createDataFrame(skewed_rows(), ", ".join(
        f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LOG_COLUMNS)))
    kept = votes.keep_vote_markers(typed).withColumn("dev_key", F.col("device_id").cast("long"))
    chunked, single = time_chunks(kept, ["dev_key"], "event_ts", chunk_rows=500)
    assert not single
    sizes = chunked.groupBy("dev_key", "chunk").count()
    hot = sizes.where(F.col("dev_key") == 1999999)
    assert hot.count() >= 10
    assert hot.agg(F.max("count")).first()[0] <= 1000
    assert sizes.where(F.col("dev_key") != 1999999).agg(F.max("chunk")).first()[0] == 0
    split = sorted(tuple(r) for r in votes.vote_pairs(typed, chunk_rows=500).collect())
    whole = sorted(tuple(r) for r in votes.vote_pairs(typed, chunk_rows=10_000_000).collect())
    assert split == whole and len(whole) == 3000 + 3 * 20


def test_one_wrong_clock_leaves_the_chunks_small(spark):
    rows = skewed_rows()
    source, line, _, *rest = rows[0]
    rows.append((source, 999_999, "01/01/2099 00:00:00", *rest))
    typed = parse_event_log(spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LOG_COLUMNS)))
    kept = votes.keep_vote_markers(typed)
    # Chunks of 50 rows also split the cells, which hold 120 rows here.
    for chunk_rows in (500, 50):
        chunked, _ = time_chunks(kept, ["device_id"], "event_ts", chunk_rows=chunk_rows)
        assert chunked.groupBy("device_id", "chunk").count().agg({"count": "max"}).first()[0] <= 2 * chunk_rows
        split = sorted(tuple(r) for r in votes.vote_pairs(typed, chunk_rows=chunk_rows).collect())
        assert split == sorted(tuple(r) for r in votes.vote_pairs(typed).collect())
