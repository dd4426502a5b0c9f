"""Streaming jobs over log lines arriving as several files, in shuffled
order and with lines delivered twice, against the batch jobs."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ballotlens.plans import logs
from ballotlens.plans.common import unique_typed_log
from ballotlens.streaming import file_state, machine_state
from ballotlens.streaming.workspace import committed_batches
from tests.helpers import LOG_COLUMNS, LOG_SCHEMA, rows_of, write_log


@pytest.fixture(scope="module")
def landing(tmp_path_factory, sf001):
    table = pq.read_table(os.path.join(sf001, "log_lines.parquet"))
    n = table.num_rows
    order = list(range(n))
    random.Random(5).shuffle(order)
    # Made-up arrival pattern: six deliveries in shuffled order, plus a
    # re-delivery of some lines already sent.
    folder = tmp_path_factory.mktemp("landing")
    chunks = [order[i::6] for i in range(6)] + [order[: n // 10]]
    for i, idx in enumerate(chunks):
        pq.write_table(table.take(sorted(idx)), os.path.join(folder, f"part-{i:02d}.parquet"))
    return str(folder)


def test_vote_counts_stream(spark, sf001, landing, tmp_path):
    got = file_state.stream_vote_counts(spark, landing, str(tmp_path / "vc"), max_files_per_trigger=2)
    typed = unique_typed_log(spark, sf001)
    expected = typed.where((F.col("message") == "O voto do eleitor foi computado") & F.col("device_id").isNotNull()) \
        .groupBy("device_id").count()
    assert rows_of(got) == rows_of(expected)
    # A rerun with nothing new changes nothing.
    again = file_state.stream_vote_counts(spark, landing, str(tmp_path / "vc"), max_files_per_trigger=2)
    assert rows_of(again) == rows_of(expected)


def counts_by_batch(spark, root):
    return [spark.read.parquet(f"{root}/changes/batch_id={i}").count() for i in committed_batches(spark, f"{root}/changes")]


@pytest.mark.parametrize("stretch_lines", [70, 10_000])
def test_vote_sessions_stream(spark, sf001, landing, tmp_path, stretch_lines):
    root = str(tmp_path / "vs")
    expected = logs.sessions(spark, sf001)
    got = file_state.stream_vote_sessions(spark, landing, root, max_files_per_trigger=2, stretch_lines=stretch_lines)
    assert got.columns == expected.columns and rows_of(got) == rows_of(expected)
    before = counts_by_batch(spark, root)
    again = file_state.stream_vote_sessions(spark, landing, root, stretch_lines=stretch_lines)
    assert rows_of(again) == rows_of(expected)
    # The last batch holds only lines that came before: nothing is written for them.
    assert len(before) == 4 and before[-1] < before[0] and counts_by_batch(spark, root) == before


def test_batches_write_what_changed_only(spark, tmp_path):
    """A made-up log of one machine: each delivery brings one more vote."""
    rows = [("f", 3 * i + j, "27/10/2024 08:00:00", "INFO", "7", "VOTA", m, None) for i in range(20)
            for j, m in enumerate(("Zona Eleitoral: 1", "Aguardando digitação do título", "O voto do eleitor foi computado"), 1)]
    (tmp_path / "in").mkdir()
    for i in range(20):
        pq.write_table(pa.Table.from_pylist([dict(zip(LOG_COLUMNS, row)) for row in rows[3 * i : 3 * i + 3]], LOG_SCHEMA), tmp_path / "in" / f"{i:02d}.parquet")
    root = str(tmp_path / "out")
    got = file_state.stream_vote_sessions(spark, str(tmp_path / "in"), root, max_files_per_trigger=1)
    # The new vote, and what the stretch hands on.
    assert got.count() == 20 and max(counts_by_batch(spark, root)) == 2


def test_fast_vote_report_stream(spark, sf001, landing, tmp_path, monkeypatch):
    expected = rows_of(logs.fast_vote_report(spark, sf001, limit_sec=60, min_count=2))
    for cell in (7, 600):
        monkeypatch.setattr(machine_state, "CELL_SECONDS", cell)
        root = str(tmp_path / f"fv{cell}")
        machine_state.stream_fast_vote_report(spark, landing, root, max_files_per_trigger=3)
        assert rows_of(machine_state.current_report(spark, root, limit_sec=60, min_count=2)) == expected and expected


def test_late_lines_change_their_own_cells_only(spark, tmp_path):
    """Made-up votes of one shared machine code: every delivery holds as many as the one before."""
    (tmp_path / "in").mkdir()
    for i in range(12):
        rows = [("f%d" % i, 2 * j + k, f"27/10/2024 {8 + i % 3:02d}:{i:02d}:{20 * j + 3 * k:02d}", "INFO", "1999999", "VOTA", text, None)
                for j in range(3) for k, text in enumerate(("Eleitor foi habilitado", "O voto do eleitor foi computado"))]
        pq.write_table(pa.Table.from_pylist([dict(zip(LOG_COLUMNS, row)) for row in rows], LOG_SCHEMA), tmp_path / "in" / f"{i:02d}.parquet")
    root = str(tmp_path / "out")
    got = machine_state.stream_fast_vote_report(spark, str(tmp_path / "in"), root, max_files_per_trigger=1)
    assert rows_of(got) == [(1999999, 3, 36)]
    written = [spark.read.parquet(f"{root}/cells/batch_id={i}").count() for i in committed_batches(spark, f"{root}/cells")]
    assert written == [1] * 12


def test_windowed_votes_stream(spark, sf001, landing, tmp_path):
    one_by_one = file_state.stream_windowed_votes(spark, landing, str(tmp_path / "wv"), max_files_per_trigger=1)
    at_once = file_state.stream_windowed_votes(spark, landing, str(tmp_path / "wv7"), max_files_per_trigger=7)
    rows = one_by_one.collect()
    assert rows_of(one_by_one) == rows_of(at_once)
    typed = unique_typed_log(spark, sf001)
    counted = typed.where("message = 'O voto do eleitor foi computado' AND event_ts IS NOT NULL").count()
    assert sum(r.votes for r in rows) == counted
    assert {r.closed for r in rows} == {True, False}
    assert all((r.window_end - r.window_start).total_seconds() == 600 for r in rows)


def test_machines_share_the_state_of_a_cell(spark, tmp_path):
    """Made-up minute in which 300 machines count a vote each: no state for every one of them."""
    rows = [("f%d" % i, k, f"27/10/2024 08:00:{10 + 3 * k:02d}", "INFO", str(2000 + i), "VOTA", text, None)
            for i in range(300) for k, text in enumerate(("Eleitor foi habilitado", "O voto do eleitor foi computado"))]
    write_log(str(tmp_path / "in"), rows)
    root = str(tmp_path / "out")
    machine_state.stream_fast_vote_report(spark, str(tmp_path / "in"), root)
    got = machine_state.current_report(spark, root, min_count=1)
    assert rows_of(got) == [(2000 + i, 3, 1) for i in range(300)]
    states = spark.read.format("statestore").load(f"{root}/checkpoint")
    assert 0 < states.count() <= machine_state.MACHINE_GROUPS
