"""Archive ingest and session upserts as streams over deliveries landing as
separate files, against the batch jobs over the same archives."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ballotlens.plans import archives as A
from ballotlens.streaming import archive_ingest
from tests.helpers import rows_of, write_table
from tests.test_archives import ARCHIVE_SCHEMA, ARCHIVES, CE


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # One file per delivery, landing in arrival order.
    for i, row in enumerate(sorted(ARCHIVES, key=lambda r: r[2])):
        cols = {f.name: [row[j]] for j, f in enumerate(ARCHIVE_SCHEMA)}
        path = folder / f"delivery-{i:02d}.parquet"
        pq.write_table(pa.table(cols, schema=ARCHIVE_SCHEMA), str(path))
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return str(folder)


@pytest.fixture()
def batch_dir(tmp_path):
    return write_table(str(tmp_path / "batch"), "log_archives", ARCHIVES, ARCHIVE_SCHEMA)


def test_ingest_matches_batch_and_reruns_add_nothing(spark, landing, batch_dir, tmp_path):
    root = str(tmp_path / "ingest")
    archive_ingest.ingest_archives(spark, landing, root, max_files_per_trigger=1)
    lines = archive_ingest.ingested_lines(spark, root)
    expected = A.archive_log_lines(spark, batch_dir).drop("wave")
    assert rows_of(lines.drop("arrived_ts")) == rows_of(expected)
    first = {r.archive: r.arrived_ts for r in lines.select("archive", "arrived_ts").distinct().collect()}
    assert first[CE] == min(r[2] for r in ARCHIVES if r[1] == CE).replace(tzinfo=None)
    archive_ingest.ingest_archives(spark, landing, root, max_files_per_trigger=1)
    assert archive_ingest.ingested_lines(spark, root).count() == lines.count()
    quarantine = sorted((r.archive, r.member, r.reason) for r in archive_ingest.ingested_quarantine(spark, root)
                        .collect())
    assert quarantine == sorted((r.archive, r.member, r.reason) for r in A.archive_quarantine(spark, batch_dir)
                                .collect())


def test_small_batches_are_opened_by_few_tasks(spark, landing, tmp_path, monkeypatch):
    tasks = []
    expand = archive_ingest.expand_archives
    monkeypatch.setattr(archive_ingest, "expand_archives", lambda *a, **k: tasks.append(k["tasks"]) or expand(*a, **k))
    archive_ingest.ingest_archives(spark, landing, str(tmp_path / "few"))
    size = sum(len(row[3]) for row in ARCHIVES)
    monkeypatch.setattr(archive_ingest, "TASK_ARCHIVE_BYTES", size // (3 * spark.sparkContext.defaultParallelism))
    archive_ingest.ingest_archives(spark, landing, str(tmp_path / "many"))
    assert tasks[0] == spark.sparkContext.defaultParallelism < tasks[1]
    assert rows_of(archive_ingest.ingested_lines(spark, str(tmp_path / "few"))) == rows_of(
        archive_ingest.ingested_lines(spark, str(tmp_path / "many")))


def test_restart_after_stop(spark, landing, batch_dir, tmp_path):
    root = str(tmp_path / "ingest")
    archive_ingest.ingest_archives(spark, landing, root, max_files_per_trigger=1, stop_after_batches=2)
    archive_ingest.ingest_archives(spark, landing, root, max_files_per_trigger=2)
    lines = archive_ingest.ingested_lines(spark, root)
    assert lines.count() == lines.select("source", "line_no").distinct().count()
    assert rows_of(lines.drop("arrived_ts")) == rows_of(A.archive_log_lines(spark, batch_dir).drop("wave"))


def test_session_upserts(spark, landing, batch_dir, tmp_path):
    root = str(tmp_path / "sessions")
    archive_ingest.upsert_sessions(spark, landing, root, max_files_per_trigger=1)
    got = archive_ingest.current_sessions(spark, root)
    expected = A.vote_sessions_from_archives(spark, batch_dir).select(*got.columns)
    assert rows_of(got) == rows_of(expected)
