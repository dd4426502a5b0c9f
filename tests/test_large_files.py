"""Logs read in parts and ZIP deliveries read from a folder, against whole readings of the same bytes."""

from __future__ import annotations

import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import archives as A
from ballotlens.sources import zip_folder
from ballotlens.sources.files import log_file_lines, read_folder, read_log_lines
from ballotlens.sources.storage import landed_files
from ballotlens.streaming import zip_load
from tests.helpers import rows_of, write_table
from tests.test_archives import ARCHIVE_SCHEMA, ARCHIVES, VOTE, log_text, zip_bytes


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    """Made-up logs with blank lines, odd line ends and a name with a space."""
    folder = tmp_path_factory.mktemp("logs")
    r = random.Random(6)
    ends = ["\n", "\r\n", "\n\n", "\n \t\r\n", "\r\r\n"]
    text = "".join(f"27/10/2024 08:00:00\tINFO\t{i}\tVOTA\tção {'x' * r.randrange(30)}\tAA{r.choice(ends)}" for i in range(500))
    for name, content in {"a b/logd.dat": text, "a b/logd_2.dat": text[:-1] + "\nlast", "c/logd.dat": "", "c/one.dat": "\n" * 40, "c/x.txt": "no log"}.items():
        path = folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode("latin-1"))
    return str(folder)


@pytest.mark.parametrize("part_bytes", [37, 1000, 10_000_000])
def test_a_log_cut_anywhere_gives_the_lines_of_the_whole(spark, logs, part_bytes):
    whole = rows_of(log_file_lines(read_folder(spark, logs)).drop("file_id").select("path", "line_no", "ts_text", "level", "device_code", "app", "message", "check_code"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        lines = read_log_lines(spark, logs)
        got = rows_of(lines)
        tasks = lines.where(F.col("path").endswith("a b/logd.dat")).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == whole and len(got) > 1000
    assert (tasks > 1) == (part_bytes < 10_000)


def test_blocks_hold_whole_lines():
    text = b"one\n\ntwo\nthree is longer than a block\nend"
    for size in range(1, 50):
        blocks = list(zip_folder.line_blocks(io.BytesIO(text), size))
        assert b"".join(block for _, block in blocks) == text
        assert all(block.endswith(b"\n") for _, block in blocks[:-1])
        before = [b"".join(block for _, block in blocks[:i]) for i in range(len(blocks))]
        assert [first for first, _ in blocks] == [1 + part.count(b"\n") for part in before]


def land(folder, archives):
    """Each delivery in a folder of its own, its file as old as its arrival."""
    for number, name, arrived, content in archives:
        path = folder / "zips" / f"{number:04d}" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (arrived.timestamp(), arrived.timestamp()))
    return str(folder / "zips")


def state_of(spark, root):
    tables = [zip_load.account_of_files, zip_load.loaded_lines, zip_load.loaded_registry, zip_load.damaged_archives]
    return [rows_of(table(spark, root)) for table in tables]


@pytest.fixture(scope="module")
def batch_dir(tmp_path_factory):
    return write_table(str(tmp_path_factory.mktemp("table")), "log_archives", ARCHIVES, ARCHIVE_SCHEMA)


@pytest.mark.parametrize("block_bytes", [50, zip_folder.BLOCK_BYTES])
def test_a_folder_of_deliveries_gives_the_tables_of_the_archives(spark, batch_dir, tmp_path, block_bytes):
    root = str(tmp_path / "load")
    folder = land(tmp_path, ARCHIVES)
    (tmp_path / "zips" / "0099").mkdir()
    (tmp_path / "zips" / "0099" / "empty.zip").touch()
    zip_load.load_zip_folder(spark, folder, root, block_bytes=block_bytes)
    account, lines, registry, damaged = state_of(spark, root)
    assert lines == rows_of(A.archive_log_lines(spark, batch_dir).select("archive", "source", "wave", "line_no", "event_ts", "level", "device_id", "app", "message", "check_code"))
    assert registry == rows_of(A.registry_csv_rows(spark, batch_dir)) and registry
    damaged.remove(("empty.zip", None, "unreadable_archive"))
    assert damaged == rows_of(A.archive_quarantine(spark, batch_dir)) and damaged
    status = {row[0].split("/zips/")[1][:4]: row[3] for row in account}
    assert status["0001"] == "loaded" and status["0005"] == "unreadable" and status["0006"] == "repeated" and len(status) == len(ARCHIVES) + 1
    assert sum(row[5] for row in account) == len(lines) and sum(row[6] for row in account) == len(registry)


def test_stops_and_further_runs_change_nothing(spark, tmp_path, monkeypatch):
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    in_order = sorted(ARCHIVES, key=lambda row: (row[2], row[0]))
    folder = land(tmp_path, in_order[:3])
    write = zip_load.write_batch

    def stops(df, table, batch_id, **more):
        if table.endswith("registry"):
            raise InterruptedError("stopped between two tables")
        write(df, table, batch_id, **more)

    monkeypatch.setattr(zip_load, "write_batch", stops)
    with pytest.raises(Exception, match="stopped between two tables"):
        zip_load.load_zip_folder(spark, folder, parts)
    assert state_of(spark, parts) == [[]] * 4
    monkeypatch.setattr(zip_load, "write_batch", write)
    zip_load.load_zip_folder(spark, folder, parts, files_per_batch=2)
    land(tmp_path, in_order[3:])
    zip_load.load_zip_folder(spark, folder, parts, files_per_batch=1)
    found = state_of(spark, parts)
    zip_load.load_zip_folder(spark, folder, parts)
    zip_load.load_zip_folder(spark, folder, whole)
    assert state_of(spark, parts) == found == state_of(spark, whole)


def test_many_tasks_read_one_archive_and_damage_anywhere_drops_it(spark, tmp_path):
    members = {f"s{i:03d}.logjez": zip_bytes({"logd.dat": log_text(VOTE * 20)}) for i in range(40)}
    members["s000.bu"] = bytes(random.Random(1).randbytes(5000))
    stored = io.BytesIO()
    with zipfile.ZipFile(stored, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    broken = bytearray(stored.getvalue())
    broken[broken.index(members["s000.bu"]) + 100] ^= 255
    for name, content in {"sound": stored.getvalue(), "broken": bytes(broken)}.items():
        (tmp_path / "zips" / "d1").mkdir(parents=True, exist_ok=True)
        (tmp_path / "zips" / "d1" / f"{name}.zip").write_bytes(content)
    records = zip_folder.expand_zip_files(landed_files(spark, str(tmp_path / "zips")))
    tasks = records.where("record = 'log' AND path LIKE '%sound%'").groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 3 and tasks.agg(F.sum("count")).first()[0] == 40
    root = str(tmp_path / "load")
    zip_load.load_zip_folder(spark, str(tmp_path / "zips"), root)
    account = {r.name: (r.status, r.log_files, r.log_lines, r.bad_members) for r in zip_load.account_of_files(spark, root).collect()}
    assert account == {"sound.zip": ("loaded", 40, 40 * 60, 0), "broken.zip": ("unreadable", 0, 0, 0)}
