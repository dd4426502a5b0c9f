"""Each query with reference SQL returns exactly the rows of that SQL."""

import inspect

import pytest

from ballotlens.plans import audits, evidence, logs, registry
from tests.helpers import duck_rows, rows_of

CASES = [
    (logs, "parse_event_log_job", "PARSE_EVENT_LOG_SQL"),
    (logs, "log_line_dedup", "LOG_LINE_DEDUP_SQL"),
    (logs, "log_line_quarantine", "LOG_LINE_QUARANTINE_SQL"),
    (logs, "malformed_line_report", "MALFORMED_LINE_REPORT_SQL"),
    (logs, "next_event", "NEXT_EVENT_SQL"),
    (logs, "vote_pairs", "VOTE_PAIRS_SQL"),
    (logs, "fast_vote_report", "FAST_VOTE_REPORT_SQL"),
    (logs, "fast_vote_report_by_round", "FAST_VOTE_REPORT_BY_ROUND_SQL"),
    (logs, "duration_histogram", "DURATION_HISTOGRAM_SQL"),
    (logs, "top_fast_devices", "TOP_FAST_DEVICES_SQL"),
    (logs, "repeated_duration_streaks", "REPEATED_DURATION_STREAKS_SQL"),
    (logs, "header_context", "HEADER_CONTEXT_SQL"),
    (logs, "vote_sessions", "VOTE_SESSIONS_SQL"),
    (logs, "empty_sources", "EMPTY_SOURCES_SQL"),
    (logs, "ends_without_start", "ENDS_WITHOUT_START_SQL"),
    (logs, "clock_regressions", "CLOCK_REGRESSIONS_SQL"),
    (logs, "abandoned_votes", "ABANDONED_VOTES_SQL"),
    (logs, "header_changes_during_vote", "HEADER_CHANGES_DURING_VOTE_SQL"),
    (logs, "idle_gaps", "IDLE_GAPS_SQL"),
    (logs, "source_activity_span", "SOURCE_ACTIVITY_SPAN_SQL"),
    (logs, "device_vote_counts", "DEVICE_VOTE_COUNTS_SQL"),
    (logs, "device_duration_stats", "DEVICE_DURATION_STATS_SQL"),
    (logs, "hourly_vote_throughput", "HOURLY_VOTE_THROUGHPUT_SQL"),
    (logs, "state_vote_summary", "STATE_VOTE_SUMMARY_SQL"),
    (logs, "vote_duration_by_model", "VOTE_DURATION_BY_MODEL_SQL"),
    (logs, "pair_rule_disagreement", "PAIR_RULE_DISAGREEMENT_SQL"),
    (logs, "devices_across_sources", "DEVICES_ACROSS_SOURCES_SQL"),
    (logs, "error_alert_counts", "ERROR_ALERT_COUNTS_SQL"),
    (logs, "approx_distinct_machines_by_state", "APPROX_DISTINCT_MACHINES_BY_STATE_SQL"),
    (logs, "fast_vote_share_by_hour", "FAST_VOTE_SHARE_BY_HOUR_SQL"),
    (registry, "zone_registry", "ZONE_REGISTRY_SQL"),
    (registry, "registry_conflicts", "REGISTRY_CONFLICTS_SQL"),
    (registry, "municipality_name_variants", "MUNICIPALITY_NAME_VARIANTS_SQL"),
    (registry, "registry_coverage_by_state", "REGISTRY_COVERAGE_BY_STATE_SQL"),
    (registry, "silent_expected_machines", "SILENT_EXPECTED_MACHINES_SQL"),
    (registry, "unexpected_devices", "UNEXPECTED_DEVICES_SQL"),
    (registry, "fast_votes_by_zone", "FAST_VOTES_BY_ZONE_SQL"),
    (registry, "zone_registry_upsert", "ZONE_REGISTRY_UPSERT_SQL"),
    (audits, "machine_handovers", "MACHINE_HANDOVERS_SQL"),
    (audits, "vote_stage_times", "VOTE_STAGE_TIMES_SQL"),
    (audits, "unusual_log_sequences", "UNUSUAL_LOG_SEQUENCES_SQL"),
    (audits, "section_audit", "SECTION_AUDIT_SQL"),
    (audits, "message_wording_changes", "MESSAGE_WORDING_CHANGES_SQL"),
    (evidence, "fast_vote_evidence", "FAST_VOTE_EVIDENCE_SQL"),
]

# Jobs whose ordered scans are exercised again with tiny chunks, so that
# values must be carried across chunk boundaries.
CHUNKED = {"vote_pairs", "next_event", "header_context", "vote_sessions", "clock_regressions",
           "abandoned_votes", "idle_gaps", "repeated_duration_streaks", "fast_vote_report_by_round",
           "machine_handovers", "vote_stage_times", "unusual_log_sequences", "section_audit", "fast_vote_evidence"}


def _ids(case):
    return case[1]


@pytest.mark.parametrize("case", CASES, ids=_ids)
def test_matches_reference_sql(spark, sf001, case):
    module, fn_name, sql_name = case
    got = rows_of(getattr(module, fn_name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(module, sql_name))


@pytest.mark.parametrize("case", [c for c in CASES if c[1] in CHUNKED], ids=_ids)
def test_odd_rows_with_tiny_chunks(spark, odd_dir, case):
    module, fn_name, sql_name = case
    fn = getattr(module, fn_name)
    assert "chunk_rows" in inspect.signature(fn).parameters
    got = rows_of(fn(spark, odd_dir, chunk_rows=3))
    assert got == duck_rows(odd_dir, getattr(module, sql_name))


@pytest.mark.parametrize("case", [c for c in CASES if c[1] not in CHUNKED], ids=_ids)
def test_odd_rows(spark, odd_dir, case):
    module, fn_name, sql_name = case
    assert rows_of(getattr(module, fn_name)(spark, odd_dir)) == duck_rows(odd_dir, getattr(module, sql_name))
