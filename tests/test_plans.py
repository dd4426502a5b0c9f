"""Physical plans: filters and column pruning reach the scan, log jobs stay
in the JVM, and the ordered scans shuffle the lines a bounded number of
times."""

import os
import re

import pyarrow as pa
import pyarrow.parquet as pq

from ballotlens import runtime
from ballotlens.plans import logs
from ballotlens.sources.tables import log_lines
from tests.helpers import LOG_SCHEMA


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fast_vote_report_plan(spark, sf001):
    text = plan_text(logs.fast_vote_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(app), EqualTo(app,VOTA)" in text
    assert "ReadSchema: struct<source:string,line_no:bigint,ts_text:string,device_code:string,app:string," \
           "message:string>" in text
    assert "Python" not in text and "ArrowEval" not in text
    # copies removed once, one window shuffle, one aggregate shuffle
    assert text.count("Exchange hashpartitioning") <= 3


def test_session_scan_is_one_window_pass(spark, sf001):
    text = plan_text(logs.vote_sessions(spark, sf001))
    assert "Python" not in text
    assert text.count("Window [") <= 2
    assert "ReadSchema: struct<source:string,line_no:bigint,ts_text:string,device_code:string,message:string>" in text


def test_log_jobs_have_no_python_or_single_partition_steps(spark, sf001):
    for job in (logs.vote_pairs, logs.next_event, logs.header_context, logs.vote_sessions, logs.abandoned_votes,
                logs.clock_regressions, logs.idle_gaps, logs.state_vote_summary, logs.device_duration_stats,
                logs.repeated_duration_streaks, logs.fast_vote_report_by_round, logs.duration_histogram):
        text = plan_text(job(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__
        assert "SinglePartition" not in text, job.__name__


def test_header_changes_reuse_the_scan_partitioning(spark, sf001):
    text = plan_text(logs.header_changes_during_vote(spark, sf001))
    # copies removed, then one shuffle by file for both ordered scans
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in text


def test_a_task_reads_a_bounded_part_of_the_log(spark, tmp_path):
    # Made-up check codes that hardly compress: about 20 MB in row groups of 1 MB.
    codes = [os.urandom(500).hex() for _ in range(40_000)]
    none = pa.nulls(len(codes), pa.string())
    table = pa.table([none, pa.array(range(len(codes))), *[none] * 5, codes], schema=LOG_SCHEMA)
    pq.write_table(table, tmp_path / "log_lines.parquet", row_group_size=2000, compression="zstd", use_dictionary=False)
    wide = {"spark.sql.files.maxPartitionBytes": "1g", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in wide}
    try:
        for name, value in wide.items():
            spark.conf.set(name, value)
        assert log_lines(spark, str(tmp_path)).rdd.getNumPartitions() >= 3
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
        assert log_lines(spark, str(tmp_path)).rdd.getNumPartitions() >= 10
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_shuffles_have_more_partitions_for_larger_logs(spark, sf001, monkeypatch):
    def started():
        text = plan_text(log_lines(spark, sf001).distinct())
        return int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", text)[1])

    before = spark.conf.get(runtime.INITIAL_PARTITIONS, None)
    size = os.path.getsize(os.path.join(sf001, "log_lines.parquet"))
    try:
        spark.conf.unset(runtime.INITIAL_PARTITIONS)
        assert started() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.setattr(runtime, "SHUFFLED_BYTES", size // 50)
        assert started() >= 50
        monkeypatch.setattr(runtime, "SHUFFLED_BYTES", size // 20)
        assert started() >= 50
    finally:
        spark.conf.unset(runtime.INITIAL_PARTITIONS) if before is None else spark.conf.set(runtime.INITIAL_PARTITIONS, before)
