"""Merging registry deliveries by section key is order-independent."""

import os

from pyspark.sql import functions as F

from ballotlens.plans.registry import merge_registry
from ballotlens.sources.tables import zone_rows
from ballotlens.sinks.versioned import commit_version, read_current
from tests.helpers import rows_of


def test_delivery_order_does_not_matter(spark, sf001, tmp_path):
    rows = zone_rows(spark, sf001)
    first = rows.where(F.col("CD_PLEITO") == 1101)
    second = rows.where(~(F.col("CD_PLEITO") == 1101) | F.col("CD_PLEITO").isNull())
    results = []
    for order in ((first, second), (second, first)):
        root = str(tmp_path / f"t{len(results)}")
        for delivery in order:
            merged, rejects = merge_registry(read_current(spark, root), delivery)
            commit_version(merged, root)
        results.append(rows_of(read_current(spark, root)))
    assert results[0] == results[1]
    all_at_once, _ = merge_registry(None, rows)
    assert results[0] == rows_of(all_at_once)
    assert os.path.isdir(str(tmp_path / "t0"))
