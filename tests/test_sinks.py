"""Writers: row counts, partitioned replacement and versioned tables."""

import os

from pyspark.sql import functions as F

from ballotlens.sinks.versioned import commit_version, current_version_path, read_current
from ballotlens.sinks.writers import overwrite_parquet


def test_overwrite_counts_and_partitions(spark, tmp_path):
    df = spark.createDataFrame([("AC", 1), ("AC", 2), (None, 3), ("AL", 4)], "SG_UF string, v int")
    path = str(tmp_path / "reg")
    assert overwrite_parquet(df, path, partition_by=["SG_UF"]) == 4
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == ["SG_UF=AC", "SG_UF=AL", "SG_UF=__HIVE_DEFAULT_PARTITION__", "_SUCCESS"]
    assert overwrite_parquet(df.where(F.col("v") > 2), path, partition_by=["SG_UF"]) == 2
    assert spark.read.parquet(path).count() == 2


def test_versions_ignore_uncommitted(spark, tmp_path):
    root = str(tmp_path / "report")
    assert read_current(spark, root) is None
    commit_version(spark.createDataFrame([(1,)], "x int"), root)
    commit_version(spark.createDataFrame([(2,), (3,)], "x int"), root)
    # A version folder without a commit marker, as a killed write leaves it.
    os.makedirs(os.path.join(root, "version=00000003"))
    spark.createDataFrame([(99,)], "x int").write.parquet(os.path.join(root, "version=00000003", "part"))
    assert current_version_path(spark, root).endswith("version=00000002")
    assert sorted(r.x for r in read_current(spark, root).collect()) == [2, 3]
    commit_version(spark.createDataFrame([(4,)], "x int"), root)
    assert current_version_path(spark, root).endswith("version=00000004")


def test_session_job_outputs(spark, sf001, tmp_path):
    from ballotlens.plans import logs, registry

    out = str(tmp_path / "csv")
    s = logs.vote_sessions(spark, sf001, csv_path=out, batch_size=7, discarded_path=str(tmp_path / "empty"))
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == s.count()
    files = s.select("source").distinct().count()
    assert back.select("batch").distinct().count() == -(-files // 7)
    assert spark.read.parquet(str(tmp_path / "empty")).count() == logs.empty_sources(spark, sf001).count()
    reg = registry.zone_registry(spark, sf001)
    assert registry.publish_zone_registry(reg, str(tmp_path / "zones")) == reg.count()


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("CASE WHEN id % 10 = 0 THEN concat('S', id % 7) ELSE 'HOT' END AS uf", "uuid() AS code")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        assert overwrite_parquet(rows, str(tmp_path / "out"), partition_by=["uf"]) == 60_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "out").glob("uf=*")}
    # A small one may share its hash bucket with the large one.
    assert files.pop("uf=HOT") > 3 and sorted(files.values())[:5] == [1] * 5 and len(files) == 7
