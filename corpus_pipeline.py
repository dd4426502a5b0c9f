"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept. Stages are written as Parquet and read again, so a stage that has
finished is never computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm import decontamination, packing, secrets, simhash, toxicity
from ballotlens.llm.jobs import CATEGORIES
from ballotlens.runtime import shared_root
from ballotlens.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """(document, doc_id, text, row): the whole row beside a key that also tells documents
    apart that share a doc_id or have none."""
    return docs.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", "text", F.struct("*").alias("row"))


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a chain fitted on the labelled ones does not find toxic. Null and
    empty texts stay."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit_chain(docs, labels, CATEGORIES)
    return chain.annotate(docs).where("p_toxic < 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least doc_id of each near-duplicate group, once. One without
    a doc_id is kept only if its group has no other."""
    marked = keyed(docs)
    groups = simhash.near_duplicates(marked.select(F.col("document").alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    groups = groups.select(F.col("doc_id").alias("document"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document")).alias("first")
    kept = marked.select("document", "doc_id").join(groups, "document").groupBy("component_id").agg(first)
    return marked.select("document", "row").join(kept.select("first.document"), "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no test item is found. Null and empty texts hold none."""
    marked = keyed(docs)
    leaks = decontamination.leaked_items(marked.select(F.col("document").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return marked.select("document", "row").join(leaks.select(F.col("doc_id").alias("document")).distinct(), "document", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked. Null and empty texts stay as they are."""
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences. A null or
    empty text is one piece that holds the separator only."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is kept
    in a new folder under the session's shared checkpoint folder."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
