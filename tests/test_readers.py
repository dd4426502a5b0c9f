"""Round trips for the file readers: raw log files and registry CSV files
written by the test, read back and compared with what was written."""

from __future__ import annotations

import datetime as dt

from ballotlens.sources.event_log import parse_event_log, read_log_csv, read_log_files
from ballotlens.sources.registry import read_registry_csv

# Made-up log lines: CRLF ends, a blank line, a stray quote, a short row, an
# impossible date and a non-numeric machine code.
LINES = [
    "27/10/2024 08:00:00\tINFO\t2001\tVOTA\tAguardando digitação do título\tAA",
    "",
    "27/10/2024 08:00:05\t\"INFO\t2001\tVOTA\tEleitor foi habilitado\tAB",
    "27/10/2024 08:00:06\tINFO",
    "31/02/2024 08:00:00\tINFO\t2001\tVOTA\tnoise\tAC",
    "27/10/2024 08:00:09\tALERTA\t20X1\tVOTA\tO voto do eleitor foi computado\tAD",
]


def write_log_file(folder, name, crlf):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(("\r\n" if crlf else "\n").join(LINES).encode("latin-1") + b"\n")
    return path


def test_ordered_reader(spark, tmp_path):
    write_log_file(tmp_path, "s1/logd.dat", crlf=True)
    write_log_file(tmp_path, "s2/logd.dat", crlf=False)
    typed = parse_event_log(read_log_files(spark, str(tmp_path / "*" / "*.dat")))
    rows = sorted((r.source.rsplit("/", 2)[-2], r.line_no, r.event_ts, r.level, r.device_id, r.message)
                  for r in typed.collect())
    per_file = [
        (1, dt.datetime(2024, 10, 27, 8, 0), "INFO", 2001, "Aguardando digitação do título"),
        (3, dt.datetime(2024, 10, 27, 8, 0, 5), '"INFO', 2001, "Eleitor foi habilitado"),
        (4, dt.datetime(2024, 10, 27, 8, 0, 6), "INFO", None, None),
        (5, None, "INFO", 2001, "noise"),
        (6, dt.datetime(2024, 10, 27, 8, 0, 9), "ALERTA", None, "O voto do eleitor foi computado"),
    ]
    assert rows == sorted([(f,) + r for f in ("s1", "s2") for r in per_file])


def test_positional_reader(spark, tmp_path):
    write_log_file(tmp_path, "s1/logd.dat", crlf=False)
    raw = read_log_csv(spark, str(tmp_path / "*" / "*.dat"))
    got = sorted((r.ts_text or "", r.level or "", r.message or "") for r in raw.collect())
    assert ("27/10/2024 08:00:05", '"INFO', "Eleitor foi habilitado") in got
    assert ("27/10/2024 08:00:06", "INFO", "") in got
    assert len(got) == 5


def test_registry_reader(spark, tmp_path):
    (tmp_path / "reg").mkdir()
    (tmp_path / "reg" / "zonas_AC.csv").write_bytes((
        "AA_ELEICAO;CD_PLEITO;SG_UF;CD_MUNICIPIO;NM_MUNICIPIO;NR_ZONA;NR_SECAO;NR_LOCAL_VOTACAO;"
        "NR_URNA_ESPERADA;DT_GERACAO\r\n"
        "2024;1101;AC;1001;SÃO JOSÉ;0007;12;300;2001;20/09/2024 14:06:00\r\n"
        "2024;1102;;1002;Nova X ;8;13;;;20/10/2024 11:19:00\r\n").encode("latin-1"))
    rows = sorted(tuple(r) for r in read_registry_csv(spark, str(tmp_path / "reg")).collect())
    assert rows == [
        (2024, 1101, "AC", 1001, "SÃO JOSÉ", 7, 12, 300, 2001, "20/09/2024 14:06:00"),
        (2024, 1102, None, 1002, "Nova X ", 8, 13, None, None, "20/10/2024 11:19:00"),
    ]
