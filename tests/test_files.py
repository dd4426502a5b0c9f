"""Raw files from the table and from a folder, against a plain reading of the same bytes."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ballotlens.functions.markers import HEADERS
from ballotlens.operators import votes
from ballotlens.plans import files as jobs
from ballotlens.sources.event_log import parse_event_log
from ballotlens.sources.files import log_file_lines, read_folder, registry_file_rows
from ballotlens.sources.registry import REGISTRY_SCHEMA
from tests.helpers import rows_of

# Made-up files with blank lines, odd line ends, short rows and reordered columns.
LOG = b"27/10/2024 08:00:00\tINFO\t2001\tVOTA\tola \"x\"\tAA\textra\r\n \t\r\n\na\r\r\n\tlast\xe9\x85"
ZONES = 'sg_uf;NR_ZONA;"NM_MUNICIPIO";XX;AA_ELEICAO\r\nAC;007;"A;B";1;2024\r\n  \r\n;-;c"d;;+5\nAL\n'.encode("latin-1")
FILES = [(1, "logs/a/logd.dat", LOG), (2, "logs/a/notes.txt", b"x\ty"), (3, "reg/z.csv", ZONES), (4, "reg/empty.csv", b""), (5, "logs/b/logd.dat", b"")]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_id long, path string, content binary")


def test_log_lines(files):
    assert rows_of(log_file_lines(files).drop("path")) == rows_of(files.sparkSession.createDataFrame([
        (1, 1, "27/10/2024 08:00:00", "INFO", "2001", "VOTA", 'ola "x"', "AA"),
        (1, 4, "a\r", None, None, None, None, None),
        (1, 5, None, "last\xe9\x85", None, None, None, None),
    ], "f long, n long, a string, b string, c string, d string, e string, g string"))


def test_registry_rows(files):
    rows = registry_file_rows(files).orderBy("line_no").collect()
    assert [(r.line_no, r.SG_UF, r.NR_ZONA, r.NM_MUNICIPIO, r.AA_ELEICAO, r.NR_SECAO) for r in rows] == [
        (2, "AC", 7, "A;B", 2024, None), (4, None, None, 'c"d', 5, None), (5, "AL", None, None, None, None)]


def test_landed_registry_files(spark, sf001):
    """The whole table, read once more with the csv module."""
    expected = set()
    for row in pq.read_table(os.path.join(sf001, "registry_files.parquet")).to_pylist():
        lines = row["content"].decode("latin-1").replace("\r\n", "\n").split("\n")
        if not row["path"].endswith("csv"):
            continue
        header = [name.upper() for name in next(csv.reader(lines[:1], delimiter=";"), [])]
        for number, line in enumerate(lines[1:], 2):
            if line.strip(" \t"):
                values = dict(zip(header, next(csv.reader([line], delimiter=";"))))
                expected.add((row["file_id"], number, values.get("SG_UF") or None, values.get("NM_MUNICIPIO") or None))
    got = jobs.registry_csv_files(spark, sf001)
    assert {(r.file_id, r.line_no, r.SG_UF, r.NM_MUNICIPIO) for r in got.collect()} == expected and expected
    assert got.columns[3:] == REGISTRY_SCHEMA.fieldNames()


@pytest.fixture(scope="module")
def landed(sf001, tmp_path_factory):
    """The files of both tables in folders, in the order of their ids."""
    folder = tmp_path_factory.mktemp("landed")
    for name in ("log_files", "registry_files"):
        for row in pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist():
            path = folder / name / f"{row['file_id']:08d}" / row["path"]
            path.parent.mkdir(parents=True)
            path.write_bytes(row["content"])
    return str(folder)


def test_a_folder_gives_the_reports_of_the_table(spark, sf001, landed, tmp_path):
    typed = parse_event_log(jobs.raw_log_file_lines(spark, sf001).withColumnRenamed("file_id", "source"))
    expected = rows_of(votes.fast_vote_counts(votes.vote_pairs(typed)))
    report = jobs.fast_votes_of_folder(spark, f"{landed}/log_files", output_path=str(tmp_path / "report"))
    assert rows_of(report) == expected == rows_of(spark.read.parquet(str(tmp_path / "report"))) and expected
    registry = jobs.zone_registry_of_files(read_folder(spark, f"{landed}/registry_files"), output_path=str(tmp_path / "zones"))
    written = spark.read.parquet(str(tmp_path / "zones")).select(registry.columns)
    rows = jobs.registry_csv_files(spark, sf001).select(registry.columns).collect()
    assert {tuple(r) for r in registry.collect()} == {tuple(r) for r in rows} == {tuple(r) for r in written.collect()}
    assert registry.count() == len(set(rows)) == written.count()


def plain_sessions(path, content):
    """Sessions of one log, line by line."""
    fields = {"Turno da UE:": 0, "Identificação do Modelo de Urna:": 1, "Município:": 2, "Zona Eleitoral:": 3, "Local de Votação:": 4, "Seção Eleitoral:": 5}
    headers, start, found = [None] * 6, None, []
    for number, line in enumerate(content.decode("latin-1").split("\n"), 1):
        parts = line.removesuffix("\r").split("\t")
        message = parts[4] if len(parts) > 4 else ""
        for prefix, place in fields.items():
            if message.startswith(prefix):
                headers = [*headers[:place], message.split(":")[1].strip(), *headers[place + 1 :]]
        if message == "Aguardando digitação do título":
            start = number
        elif message == "O voto do eleitor foi computado":
            found.append((path, number, start, *headers))
    return found


def test_sessions_of_a_folder_against_plain_reading(spark, sf001, landed, tmp_path):
    sessions = jobs.vote_sessions_of_folder(
        spark, f"{landed}/log_files", csv_path=str(tmp_path / "csv"), batch_size=4, discarded_path=str(tmp_path / "none"), chunk_rows=300)
    name = F.substring_index("source", "/log_files/", -1)
    got = sessions.select(name, "end_line_no", "start_line_no", *HEADERS).collect()
    logs = [(f"{r['file_id']:08d}/{r['path']}", r["content"]) for r in pq.read_table(os.path.join(sf001, "log_files.parquet")).to_pylist() if r["path"].endswith(".dat")]
    expected = [row for log in logs for row in plain_sessions(*log)]
    assert {tuple(r) for r in got} == set(expected) and len(got) == len(expected) > 100
    voting = {row[0] for row in expected}
    discarded = spark.read.parquet(str(tmp_path / "none")).select("name").collect()
    assert {r[0] for r in discarded} == {path for path, _ in logs} - voting
    written = spark.read.option("header", "true").csv(str(tmp_path / "csv"))
    assert written.count() == len(expected)
    assert written.select("batch").distinct().count() == -(-len(voting) // 4)
