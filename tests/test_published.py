"""Jobs leave every output they promise, and return what the plain job returns."""

from __future__ import annotations

import pytest

from ballotlens.plans import archives, logs, published, registry
from tests.helpers import rows_of

OUTPUTS = {
    "fast_vote_report": (logs, {"report"}),
    "fast_vote_report_from_archives": (archives, {"report", "quarantine"}),
    "vote_sessions": (logs, {"sessions", "discarded"}),
    "vote_sessions_from_archives": (archives, {"sessions", "discarded", "quarantine"}),
    "zone_registry": (registry, {"registry"}),
    "zone_registry_from_archives": (archives, {"registry"}),
    "zone_registry_upsert": (registry, {"registry", "rejects"}),
    "log_line_quarantine": (logs, {"clean", "quarantine"}),
}


@pytest.mark.parametrize("job", OUTPUTS)
def test_outputs_are_written(spark, sf001, tmp_path, job):
    module, expected = OUTPUTS[job]
    result = rows_of(getattr(published, job)(spark, sf001, str(tmp_path)))
    assert result == rows_of(getattr(module, job)(spark, sf001))
    assert {path.name for path in tmp_path.iterdir()} == expected
    if "report" in expected:
        assert rows_of(spark.read.parquet(str(tmp_path / "report"))) == result
    if "sessions" in expected:
        written = spark.read.option("header", "true").csv(str(tmp_path / "sessions"))
        assert written.count() == len(result)
