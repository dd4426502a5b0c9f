"""The two pairing rules on a hand-worked log, and against a sequential
model on generated logs (chunk sizes down to one row)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ballotlens.operators import votes
from ballotlens.sources.event_log import parse_event_log
from tests.helpers import LOG_COLUMNS

START = "Eleitor foi habilitado"
WAIT = "Aguardando digitação do título"
END = "O voto do eleitor foi computado"

# Made-up log of one machine on election day; each line tests one rule.
HAND_LOG = [
    (1, "26/10/2024 23:59:58", "VOTA", START),
    (2, "27/10/2024 00:00:01", "VOTA", END),
    (3, "27/10/2024 07:00:00", "OTHER", "Zona Eleitoral: 0007"),
    (4, "27/10/2024 08:00:00", "VOTA", WAIT),
    (5, "27/10/2024 08:00:10", "VOTA", START),
    (6, "27/10/2024 08:00:12", "VOTA", START + " (x)"),
    (7, "27/10/2024 08:00:13", "VOTA", "noise"),
    (8, "27/10/2024 08:00:17", "VOTA", END),
    (9, "27/10/2024 08:00:18", "VOTA", "Zona Eleitoral: 0008:9"),
    (10, "27/10/2024 08:00:20", "VOTA", END),
    (11, "27/10/2024 08:01:00", "VOTA", WAIT),
    (12, "27/10/2024 08:01:05", "VOTA", START),
    (13, "27/10/2024 08:01:05", "VOTA", END),
    (14, "27/10/2024 09:00:00", "VOTA", WAIT),
    (15, "27/10/2024 08:59:55", "OTHER", END),
    (16, "27/10/2024 09:10:00", "VOTA", START),
]


def typed_frame(spark, rows):
    return parse_event_log(spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in LOG_COLUMNS)))


def hand_rows():
    return [("dev1/logd.dat", n, ts, "INFO", "1", app, msg, "00A1B2C3") for n, ts, app, msg in HAND_LOG]


def test_adjacent_pairs_hand_log(spark):
    for chunk_rows in (1, 2, 1_000_000):
        pairs = votes.vote_pairs(typed_frame(spark, hand_rows()), chunk_rows=chunk_rows)
        got = sorted((r.start_line_no, r.end_line_no, r.duration_sec) for r in pairs.collect())
        assert got == [(6, 8, 5), (12, 13, 0)]


def test_sessions_hand_log(spark):
    for chunk_rows in (1, 3, 1_000_000):
        s = votes.vote_sessions(typed_frame(spark, hand_rows()), chunk_rows=chunk_rows)
        got = sorted((r.end_line_no, r.start_line_no, r.zone, r.elapsed_sec_part, r.duration_sec)
                     for r in s.collect())
        assert got == [(2, None, None, None, None), (8, 4, "0007", 17, 17), (10, 4, "0008", 20, 20),
                       (13, 11, "0008", 5, 5), (15, 14, "0008", 86395, -5)]


def test_copies_count_once(spark):
    rows = hand_rows() + hand_rows()[3:9]
    pairs = votes.vote_pairs(typed_frame(spark, rows), chunk_rows=2)
    assert pairs.count() == 2
    assert votes.vote_sessions(typed_frame(spark, rows), chunk_rows=2).count() == 5


# ---------------------------------------------------------------- sequential model

_TS = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$")
CUTOFF = dt.datetime(2024, 10, 27)


def _ts(text):
    if text is None or not _TS.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def _dev(code):
    if code is None or not re.fullmatch(r"[+-]?[0-9]+", code):
        return None
    v = int(code)
    return v if -2**31 <= v < 2**31 else None


def model_pairs(rows):
    uniq = {(r[0], r[1]): r for r in rows}
    kept = [r for r in uniq.values()
            if r[5] == "VOTA" and r[6] is not None and (START in r[6] or END in r[6])
            and _ts(r[2]) is not None and _ts(r[2]) >= CUTOFF]
    by_dev = {}
    for r in kept:
        by_dev.setdefault(_dev(r[4]), []).append(r)
    out = []
    for lst in by_dev.values():
        lst.sort(key=lambda r: (_ts(r[2]), r[0], r[1]))
        for a, b in zip(lst, lst[1:]):
            if START in a[6] and END in b[6]:
                out.append((a[0], a[1], b[0], b[1], int((_ts(b[2]) - _ts(a[2])).total_seconds())))
    return sorted(out)


def model_sessions(rows):
    uniq = {(r[0], r[1]): r for r in rows}
    by_src = {}
    for r in uniq.values():
        by_src.setdefault(r[0], []).append(r)
    out = []
    for src, lst in by_src.items():
        lst.sort(key=lambda r: r[1])
        start = None
        zone = None
        for r in lst:
            msg = r[6]
            if msg is not None and msg.startswith("Zona Eleitoral:"):
                zone = msg.split(":")[1].strip()
            elif msg == WAIT:
                start = r
            elif msg == END:
                dur = None
                if start is not None and _ts(start[2]) is not None and _ts(r[2]) is not None:
                    dur = int((_ts(r[2]) - _ts(start[2])).total_seconds())
                out.append((src, r[1], start[1] if start else None, zone, dur))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


line = st.tuples(
    st.sampled_from(["27/10/2024 08:00:00", "27/10/2024 08:00:03", "27/10/2024 08:00:05",
                     "27/10/2024 08:00:09", "26/10/2024 23:59:59", "31/02/2024 08:00:00", None]),
    st.sampled_from(["1", "2", "x", None]),
    st.sampled_from(["VOTA", "VOTA", "OTHER"]),
    st.sampled_from([START, END, WAIT, START + " (x)", "Zona Eleitoral: 0001", "Zona Eleitoral: 0002", "noise",
                     None]),
)
logs = st.lists(st.tuples(st.sampled_from(["a/logd.dat", "b/logd.dat"]), line), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs, st.sampled_from([1, 2, 5, 1_000_000]))
def test_rules_match_sequential_model(spark, log, chunk_rows):
    counters = {}
    rows = []
    for source, (ts, dev, app, msg) in log:
        counters[source] = counters.get(source, 0) + 1
        rows.append((source, counters[source], ts, "INFO", dev, app, msg, "00000000"))
    rows += rows[: len(rows) // 3]  # re-appended copies
    typed = typed_frame(spark, rows)
    pairs = votes.vote_pairs(typed, chunk_rows=chunk_rows)
    got = sorted((r.start_source, r.start_line_no, r.end_source, r.end_line_no, r.duration_sec)
                 for r in pairs.collect())
    assert got == model_pairs(rows)
    sessions = votes.vote_sessions(typed, chunk_rows=chunk_rows)
    got = sorted(((r.source, r.end_line_no, r.start_line_no, r.zone, r.duration_sec) for r in sessions.collect()),
                 key=lambda t: tuple((x is None, str(x)) for x in t))
    assert got == model_sessions(rows)
