"""Jobs over fetched portal listing pages and how they relate to the
archives that have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.scalars import dataset_tag, last_segment
from ballotlens.plans.common import prepare_session
from ballotlens.sources.listings import RESOURCE_LIST_CLASS, extract_list_items
from ballotlens.sources.tables import listing_pages, log_archives


def listing_resource_items(spark: SparkSession, data_dir: str, class_token: str = RESOURCE_LIST_CLASS) -> DataFrame:
    """Items of the first resource list of each page, in page order."""
    prepare_session(spark)
    return extract_list_items(listing_pages(spark, data_dir), class_token)


def listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, file) for every listed item whose link ends in ``.zip``."""
    items = listing_resource_items(spark, data_dir)
    zips = items.where(F.col("href").isNotNull() & F.col("href").endswith(".zip"))
    return zips.select("page_id", last_segment("href").alias("file"))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file names of the landed archives."""
    return log_archives(spark, data_dir).select(last_segment("path").alias("file")).distinct()


def listing_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset tag: archives listed on the portal and how many landed."""
    listed = listed_files(spark, data_dir).select("file").distinct()
    landed = landed_files(spark, data_dir).withColumn("landed", F.lit(True))
    both = listed.join(landed, "file", "left")
    return both.groupBy(dataset_tag("file").alias("dataset")).agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("landed").isNotNull()).cast("bigint").alias("landed"))


def listing_missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files listed but not landed, and landed but no longer listed."""
    listed = listed_files(spark, data_dir).groupBy("file").agg(F.count_distinct("page_id").alias("pages"))
    landed = landed_files(spark, data_dir).withColumn("landed", F.lit(True))
    both = listed.join(landed, "file", "full_outer")
    status = (F.when(F.col("landed").isNull(), "listed_not_landed")
              .when(F.col("pages").isNull(), "landed_not_listed"))
    return both.select("file", status.alias("status"), F.coalesce("pages", F.lit(0)).alias("pages")).where(
        F.col("status").isNotNull())
