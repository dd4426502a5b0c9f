"""Nothing is cut from the input: exact parsing, every machine, small shares."""

from pyspark.sql import functions as F

from ballotlens.functions.scalars import parse_device_id, parse_timestamp
from ballotlens.operators.votes import vote_sessions
from ballotlens.plans import logs
from ballotlens.plans.common import typed_log
from ballotlens.sources.event_log import split_log_text

from tests.helpers import write_log


def test_trailing_line_ends_do_not_parse(spark):
    rows = spark.createDataFrame([("27/10/2024 08:00:00\n", "2001\r"), ("27/10/2024 08:00:00", "2001")], "t string, d string")
    got = rows.select(parse_timestamp("t").isNull(), parse_device_id("d").isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_one_trailing_carriage_return_is_removed(spark):
    got = spark.createDataFrame([("a\r\r\nb\r\n",)], "t string").select(split_log_text(F.col("t")).alias("l")).first().l
    assert [r.line for r in got] == ["a\r", "b"]


def test_small_shares_are_listed_in_full(spark, tmp_path):
    # Invented log: 9,000 machines with one line each.
    rows = [("s", i, None, "INFO", str(i), "VOTA", "m", "0") for i in range(9000)]
    got = logs.heavy_hitter_machines(spark, write_log(str(tmp_path), rows), share=0.0001, tracked=1000)
    assert got.count() == 9000


def test_session_filter_stands_before_the_first_shuffle(spark, sf001, capsys):
    vote_sessions(typed_log(spark, sf001), top_line=10).explain()
    plan = capsys.readouterr().out
    below = plan.rsplit("Exchange", 1)[-1]
    assert "Filter" in below and "Aguardando" in below
