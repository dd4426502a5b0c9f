"""Lines behind reported votes, and repeated rhythms, against plain models on rows made up for the test."""

from __future__ import annotations

import random

import pytest

from ballotlens.functions.markers import ENABLED_MARKER, END_MARKER
from ballotlens.plans import evidence, logs
from tests.helpers import rows_of, write_log


def expected_evidence(rows: list, limit: int, least: int) -> set:
    """(source, line, start_source, start_line, duration) by walking each machine's lines."""
    machines: dict = {}
    for source, line_no, ts, _, code, app, message, _ in set(rows):
        if ts != "unknown":
            machines.setdefault(int(code) if code.isdigit() else None, []).append((ts, source, line_no, app, message or ""))
    found = set()
    for lines in machines.values():
        lines.sort()
        marked = [i for i, row in enumerate(lines) if row[3] == "VOTA" and (ENABLED_MARKER in row[4] or END_MARKER in row[4])]
        pairs = []
        for i, j in zip(marked, marked[1:]):
            seconds = int(lines[j][0][-2:]) - int(lines[i][0][-2:])
            if ENABLED_MARKER in lines[i][4] and END_MARKER in lines[j][4] and seconds <= limit:
                pairs.append((i, j, seconds))
        for i, j, seconds in pairs:
            if sum(other[2] == seconds for other in pairs) >= least:
                first = i
                while first > 0 and END_MARKER not in lines[first - 1][4]:
                    first -= 1
                found |= {(*lines[n][1:3], *lines[i][1:3], seconds) for n in range(first, j + 1)}
    return found


@pytest.mark.parametrize("chunk_rows", [1, 7, 1_000_000])
def test_evidence_against_a_walk_over_each_machine(spark, tmp_path, chunk_rows):
    r = random.Random(5)
    both = f"{ENABLED_MARKER}; {END_MARKER}"
    rows = [
        (f"f{r.randrange(3)}", i, r.choice([f"27/10/2024 08:00:{r.randrange(60):02d}"] * 9 + ["unknown"]), "INFO",
         r.choice(["1", "2", "x"]), r.choice(["VOTA"] * 5 + ["LOGD"]), r.choice([ENABLED_MARKER, END_MARKER, both, "noise", None]), str(i))
        for i in range(300)
    ]
    folder = write_log(str(tmp_path), rows + rows[:40])
    found = evidence.fast_vote_evidence(spark, folder, limit_sec=2, min_count=3, chunk_rows=chunk_rows).collect()
    got = [(e.source, e.line_no, e.start_source, e.start_line_no, e.duration_sec) for e in found]
    assert len(got) == len(set(got)) > 100
    assert set(got) == expected_evidence(rows, limit=2, least=3)
    # Every vote that the report counts has its evidence.
    report = logs.fast_vote_report(spark, folder, limit_sec=2, min_count=3).collect()
    counted = {(e.device_id, e.duration_sec, e.start_source, e.start_line_no) for e in found}
    assert sum(row.occurrences for row in report) == len(counted)


def test_lines_of_a_shared_code_are_not_gathered_to_find_reported_machines(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = evidence.fast_vote_evidence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("chunk_rows", [1, 5, 1_000_000])
def test_rhythms_against_brute_force(spark, chunk_rows):
    r = random.Random(3)
    votes = {f"f{i}": [r.choice([1, 2, 2, 2, None] if i else [1, 2]) for _ in range(r.choice([2, 3, 30]))] for i in range(8)}
    rows = [(source, 10 * n, seconds) for source, all_seconds in votes.items() for n, seconds in enumerate(all_seconds)]
    r.shuffle(rows)
    passages = [(source, 10 * n, tuple(s[n:n + 4])) for source, s in votes.items() for n in range(len(s) - 3) if None not in s[n:n + 4]]
    home: dict = {}
    for source, _, rhythm in sorted(passages):
        home.setdefault(rhythm, source)
    expected: dict = {}
    for source, line_no, rhythm in passages:
        if home[rhythm] != source:
            expected.setdefault((source, home[rhythm]), []).append(line_no)
    sessions = spark.createDataFrame(rows, "source string, end_line_no long, duration_sec long")
    got = rows_of(evidence.repeated_rhythm(sessions, passage=4, chunk_rows=chunk_rows))
    assert got == sorted((*key, len(lines), min(lines)) for key, lines in expected.items()) and len(got) > 3
    assert evidence.repeated_rhythm(sessions.limit(0)).count() == 0
