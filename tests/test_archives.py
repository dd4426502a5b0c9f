"""Archive jobs on archives built by the test, against a direct Python
reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotlens.operators.batches import number_batches
from ballotlens.plans import archives as A
from ballotlens.sources.archives import read_zip_folder
from tests.helpers import rows_of, write_table

SEVEN_ZIP = bytes([0x37, 0x7A, 0xBC, 0xAF, 0x27, 0x1C]) + b"\x00\x04rest"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def log_text(lines: list[str], crlf: bool = False) -> bytes:
    end = "\r\n" if crlf else "\n"
    return (end.join(lines) + end).encode("latin-1")


VOTE = ["27/10/2024 08:00:00\tINFO\t2001\tVOTA\tAguardando digitação do título\tAA",
        "27/10/2024 08:00:01\tINFO\t2001\tVOTA\tEleitor foi habilitado\tAB",
        "27/10/2024 08:00:04\tINFO\t2001\tVOTA\tO voto do eleitor foi computado\tAC"]
# Made-up damaged lines: blank line, stray quote, short row, impossible date,
# non-numeric machine code, extra field.
DIRTY = ["", "27/10/2024 08:00:05\t\"INFO\t2001\tVOTA\tnoise\tAD", "27/10/2024 08:00:06\tINFO",
         "31/02/2024 08:00:00\tINFO\t2001\tVOTA\tnoise\tAE", "27/10/2024 08:00:07\tINFO\t20X1\tVOTA\tnoise\tAF\textra"]

S001 = log_text(VOTE + DIRTY, crlf=True)
ALT = log_text(VOTE)
S002 = log_text(["27/10/2024 09:00:00\tINFO\t2002\tVOTA\tZona Eleitoral: 0042\tBA"] + VOTE)
OLD = log_text(VOTE)
EMPTY_VOTES = log_text(["27/10/2024 07:00:00\tINFO\t2003\tINIC\tIniciando aplicação\tCA"])
TRUNCATED = zip_bytes({"logd.dat": log_text(VOTE)})[:40]

TAGGED = zip_bytes({
    "s001.logjez": zip_bytes({"logd.dat": S001}),
    "s001.bu": b"not an archive",
    "s001.altjez": zip_bytes({"logd.dat": ALT}),
    "s002.logjez": zip_bytes({"logd.dat": S002, "old.jez": zip_bytes({"logd.dat": OLD})}),
    "s003.logjez": zip_bytes({"logd.dat": EMPTY_VOTES}),
    "s004.logjez": TRUNCATED,
    "s005.logjez": SEVEN_ZIP,
})
UNTAGGED = zip_bytes({"u001.logjez": zip_bytes({"logd.dat": log_text(VOTE)})})
REGISTRY = zip_bytes({
    "zonas_AC.csv": ("AA_ELEICAO;CD_PLEITO;SG_UF;CD_MUNICIPIO;NM_MUNICIPIO;NR_ZONA;NR_SECAO;NR_LOCAL_VOTACAO;"
                     "NR_URNA_ESPERADA;DT_GERACAO\r\n"
                     "2024;1101;AC;1001;SÃO JOSÉ;0007;12;300;2001;20/09/2024 14:06:00\r\n"
                     "2024;1101;AC;1001;SÃO JOSÉ;0007;12;300;2001;20/09/2024 14:06:00\r\n"
                     "2024;1102;;1002;Nova X ;8;13;;x9;20/10/2024 11:19:00\r\n").encode("latin-1"),
    "notes.pdf": b"%PDF-1.4 made up",
})
REORDERED = zip_bytes({
    "zonas_AL.csv": ("NR_URNA_ESPERADA;SG_UF;AA_ELEICAO;CD_PLEITO;CD_MUNICIPIO;NM_MUNICIPIO;NR_ZONA\n"
                     "2005;AL;2024;1101;2001;MACEIÓ;3\n").encode("latin-1"),
})

T0 = dt.datetime(2024, 10, 28, 9, 0, tzinfo=dt.timezone.utc)
ARCHIVES = [
    (1, "landing/bu_imgbu_logjez_rdv_vscmr_2024_2t_CE.zip", T0, TAGGED),
    (2, "landing/untagged.zip", T0 + dt.timedelta(hours=1), UNTAGGED),
    (3, "landing/registro_zonas_1t_AC_d1.zip", T0 - dt.timedelta(days=30), REGISTRY),
    (4, "landing/registro_zonas_1t_AL_d2.zip", T0 - dt.timedelta(days=29), REORDERED),
    (5, "landing/broken_2024_1t_SP.zip", T0, b"PK\x03\x04garbage"),
    (6, "landing/bu_imgbu_logjez_rdv_vscmr_2024_2t_CE.zip", T0 + dt.timedelta(days=2), TAGGED),
]
ARCHIVE_SCHEMA = pa.schema([("archive_id", pa.int64()), ("path", pa.string()),
                            ("arrived_ts", pa.timestamp("us", tz="UTC")), ("content", pa.binary())])
CE = "landing/bu_imgbu_logjez_rdv_vscmr_2024_2t_CE.zip"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_table(str(tmp_path_factory.mktemp("archives")), "log_archives", ARCHIVES, ARCHIVE_SCHEMA)


def test_members_listed_once_per_path(spark, data_dir):
    got = sorted((r.archive, r.member, r.bytes, r.kind) for r in A.archive_members(spark, data_dir).collect())
    ce = [g for g in got if g[0] == CE]
    assert [(m, k) for _, m, _, k in ce] == [
        ("s001.altjez", "log"), ("s001.bu", "other"), ("s001.logjez", "log"), ("s002.logjez", "log"),
        ("s003.logjez", "log"), ("s004.logjez", "log"), ("s005.logjez", "log")]
    assert not [g for g in got if g[0] == "landing/broken_2024_1t_SP.zip"]
    assert ("landing/registro_zonas_1t_AC_d1.zip", "zonas_AC.csv") in [(a, m) for a, m, _, k in got]


def test_quarantine_reasons(spark, data_dir):
    got = sorted((r.archive, r.member, r.reason) for r in A.archive_quarantine(spark, data_dir).collect())
    assert got == sorted([
        (CE, "s004.logjez", "unreadable_archive"),
        (CE, "s005.logjez", "unsupported_format"),
        ("landing/broken_2024_1t_SP.zip", None, "unreadable_archive"),
    ])


def _expected_lines():
    out = []
    for member, wave, data in [("s001.logjez/logd.dat", "A", S001), ("s001.altjez/logd.dat", "A", ALT),
                               ("s002.logjez/logd.dat", "A", S002), ("s002.logjez/old.jez/logd.dat", "B", OLD),
                               ("s003.logjez/logd.dat", "A", EMPTY_VOTES)]:
        text = data.decode("latin-1")
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        for i, ln in enumerate(parts, start=1):
            ln = ln[:-1] if ln.endswith("\r") else ln
            if ln == "":
                continue
            fields = (ln.split("\t") + [None] * 6)[:6]
            fields = [f if f != "" else None for f in fields]
            out.append((f"{CE}/{member}", wave, i, fields[4], fields[1]))
    return sorted(out, key=str)


def test_log_lines_from_archives(spark, data_dir):
    df = A.archive_log_lines(spark, data_dir)
    tagged = [r for r in df.collect() if r.archive == CE]
    got = sorted(((r.source, r.wave, r.line_no, r.message, r.level) for r in tagged), key=str)
    assert got == _expected_lines()
    odd = {r.line_no: r for r in tagged if r.source.endswith("s001.logjez/logd.dat")}
    assert 4 not in odd
    assert odd[5].level == '"INFO' and odd[6].app is None and odd[6].check_code is None
    assert odd[7].event_ts is None and odd[8].device_id is None and odd[8].check_code == "AF"


def test_nested_inventory_and_stems(spark, data_dir):
    inv = {r.source: r for r in A.nested_archive_logs(spark, data_dir).collect()}
    old = inv[f"{CE}/s002.logjez/old.jez/logd.dat"]
    assert (old.member, old.stem, old.wave, old.depth, old.lines) == ("s002.logjez", "s002", "B", 3, 3)
    assert inv[f"{CE}/s001.logjez/logd.dat"].bytes == len(S001)
    coll = [(r.stem, r.members, list(r.names)) for r in A.file_stem_collisions(spark, data_dir).collect()]
    assert coll == [("s001", 2, ["s001.altjez", "s001.logjez"])]


def test_tags_and_arrivals(spark, data_dir):
    tags = {r.archive: r.dataset for r in A.dataset_tags(spark, data_dir).collect()}
    assert tags[CE] == "2024_2t_CE" and tags["landing/untagged.zip"] is None
    arr = {r.archive: r for r in A.archive_arrivals(spark, data_dir).collect()}
    ce = arr[CE]
    assert (ce.deliveries, ce.distinct_contents) == (2, 1)
    assert ce.delay_hours == pytest.approx(33.0)


def test_sessions_and_batches_from_archives(spark, data_dir, tmp_path):
    out = tmp_path / "csv"
    s = A.vote_sessions_from_archives(spark, data_dir, csv_path=str(out), discarded_path=str(tmp_path / "disc"))
    rows = s.collect()
    assert {r.source.split(CE + "/")[1] for r in rows} == {
        "s001.logjez/logd.dat", "s001.altjez/logd.dat", "s002.logjez/logd.dat", "s002.logjez/old.jez/logd.dat"}
    assert all(r.dataset == "2024_2t_CE" for r in rows)
    assert {r.batch for r in rows} == {"2024_2t_CE_A0001", "2024_2t_CE_B0002"}
    assert sorted(r.zone for r in rows if r.source.endswith("s002.logjez/logd.dat")) == ["0042"]
    written = spark.read.option("header", "true").csv(str(out))
    assert written.count() == len(rows)
    assert {r.batch for r in written.select("batch").distinct().collect()} == {"2024_2t_CE_A0001", "2024_2t_CE_B0002"}
    discarded = [r.source for r in spark.read.parquet(str(tmp_path / "disc")).collect()]
    assert discarded == [f"{CE}/s003.logjez/logd.dat"]


def test_batch_numbering(spark):
    files = [(f"a/{i:04d}", "D", "A") for i in range(203)] + [(f"b/{i:04d}", "D", "B") for i in range(102)]
    files += [(f"c/{i:04d}", "E", "B") for i in range(101)]
    df = number_batches(spark.createDataFrame(files, "source string, dataset string, wave string"))
    per = {}
    for r in df.collect():
        per.setdefault((r.dataset, r.wave), set()).add(r.batch)
    assert sorted(per[("D", "A")]) == ["D_A0001", "D_A0002", "D_A0003"]
    assert sorted(per[("D", "B")]) == ["D_B0004", "D_B0005"]
    assert sorted(per[("E", "B")]) == ["E_B0001"]
    first = df.where(F.col("source") == "a/0100").first()
    assert first.batch_no == 1 and df.where(F.col("source") == "a/0101").first().batch_no == 2


def test_registry_from_archives(spark, data_dir, tmp_path):
    rows = A.registry_csv_rows(spark, data_dir).collect()
    ac = sorted((r.row_no, r.SG_UF, r.NM_MUNICIPIO, r.NR_ZONA, r.NR_URNA_ESPERADA) for r in rows
                if r.member == "zonas_AC.csv")
    assert ac == [(1, "AC", "SÃO JOSÉ", 7, 2001), (2, "AC", "SÃO JOSÉ", 7, 2001), (3, None, "Nova X ", 8, None)]
    al = [r for r in rows if r.member == "zonas_AL.csv"][0]
    assert (al.NR_URNA_ESPERADA, al.SG_UF, al.CD_MUNICIPIO, al.NR_SECAO) == (2005, "AL", 2001, None)
    out = str(tmp_path / "registry")
    reg = A.zone_registry_from_archives(spark, data_dir, output_path=out)
    assert reg.count() == 3
    back = spark.read.parquet(out)
    assert back.count() == 3 and back.where(F.col("SG_UF").isNull()).count() == 1


def test_members_in_folders_and_damaged_members(spark, tmp_path):
    # Made up: a log in a folder, and an archive whose only member is damaged.
    foldered = zip_bytes({"dir/s1.logjez": zip_bytes({"logd.dat": ALT, "old.jez": zip_bytes({"x/logd.dat": ALT})})})
    stored = io.BytesIO()
    with zipfile.ZipFile(stored, "w", zipfile.ZIP_STORED) as z:
        z.writestr("s2.logjez", b"some content")
    damaged = stored.getvalue().replace(b"some content", b"sOme content")
    write_table(str(tmp_path), "log_archives", [(1, "a.zip", T0, foldered), (2, "b.zip", T0, damaged)], ARCHIVE_SCHEMA)
    logs = {(r.member, r.stem, r.wave) for r in A.nested_archive_logs(spark, str(tmp_path)).collect()}
    assert logs == {("dir/s1.logjez", "s1", "A"), ("dir/s1.logjez", "s1", "B")}
    members = {(r.archive, r.member, r.kind) for r in A.archive_members(spark, str(tmp_path)).collect()}
    assert members == {("a.zip", "dir/s1.logjez", "log"), ("b.zip", "s2.logjez", "log")}


def test_a_folder_of_zip_files_gives_the_lines_of_the_table(spark, data_dir, tmp_path):
    for _, path, _, content in ARCHIVES:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    archives = read_zip_folder(spark, str(tmp_path))
    assert rows_of(A.lines_of(A.log_entries_of(archives))) == rows_of(A.archive_log_lines(spark, data_dir))
