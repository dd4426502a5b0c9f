"""Audits whose input no landed table shows in full, on rows made up for the test."""

from __future__ import annotations

import random

from ballotlens.functions.markers import END_MARKER, START_MARKER
from ballotlens.plans.audits import concurrent_machine_use, message_wording_changes, repeated_content
from ballotlens.plans.logs import sessions
from tests.helpers import rows_of, write_log

SCHEMA = "source string, line_no long, event_ts timestamp, level string, device_id int, app string, message string, check_code string"


def test_repeated_content_against_brute_force(spark):
    r = random.Random(4)
    rows = [
        (f"f{r.randrange(6)}", i, None, r.choice(["INFO", None]), r.choice([1, None]), "VOTA",
         r.choice([END_MARKER, "a", "A", "a ", None]), r.choice(["C1", "C2", "C3", "C4", None]))
        for i in range(120)
    ]
    held: dict[tuple, set] = {}
    for source, _, *content in rows:
        if content[-1] is not None:
            held.setdefault(tuple(content), set()).add(source)
    expected: dict[tuple, list] = {}
    for content, sources in held.items():
        for source in sources - {min(sources)}:
            counts = expected.setdefault((source, min(sources)), [0, 0])
            counts[0] += 1
            counts[1] += content[4] == END_MARKER
    assert len(expected) > 5
    assert rows_of(repeated_content(spark.createDataFrame(rows, SCHEMA))) == sorted((*k, *v) for k, v in expected.items())


def test_machines_in_several_logs_at_once_second_by_second(spark, tmp_path):
    r = random.Random(7)
    rows = []
    for source in range(9):
        for i in range(0, 40, 2):
            start = r.randrange(3000)
            # Some clocks go back, and some votes overlap others of their own log.
            for j, at, text in ((1, start, START_MARKER), (2, start + r.randrange(-20, 90), END_MARKER)):
                at = max(at, 0)
                rows.append((f"f{source}", i + j, f"27/10/2024 08:{at // 60:02d}:{at % 60:02d}", "INFO", str(source % 4), "VOTA", text, None))
    folder = write_log(str(tmp_path), rows)
    busy, held = {}, {}
    for s in sessions(spark, folder).collect():
        if s.start_ts <= s.end_ts:
            held.setdefault(s.device_id, set()).add(s.source)
            for second in range(int(s.start_ts.timestamp()), int(s.end_ts.timestamp()) + 1):
                busy.setdefault(s.device_id, {}).setdefault(second, set()).add(s.source)
    expected = set()
    for device, seconds in busy.items():
        shared = {second: len(sources) for second, sources in seconds.items() if len(sources) > 1}
        if shared:
            peak = max(shared.values())
            expected.add((device, len(held[device]), peak, min(s for s, n in shared.items() if n == peak), len(shared)))
    got = {(g.device_id, g.sources, g.peak_sources, int(g.peak_ts.timestamp()), g.shared_sec) for g in concurrent_machine_use(spark, folder).collect()}
    assert got == expected and len(got) == 4


def test_a_wording_that_disappears_has_a_row(spark, tmp_path):
    messages = {"2022_1t_SP/a": ["Vote 12: x", "Vote 3"], "2022_1t_SP/b": ["Hello"], "2024_1t_AC/a": ["Hello", "Hello"], "other": ["Vote 1"]}
    rows = [(source, i, None, None, None, None, text, None) for source, texts in messages.items() for i, text in enumerate(texts)]
    found = message_wording_changes(spark, write_log(str(tmp_path), [*rows, rows[0]]))
    assert rows_of(found) == [
        ("Hello", "2022_1t", 1, 0.5, None), ("Hello", "2024_1t", 2, 1.0, 0.5), ("Vote #", "2022_1t", 2, 0.5, None), ("Vote #", "2024_1t", 0, 0.0, 0.5)]
