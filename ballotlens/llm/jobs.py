"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm import (
    decontamination, embedding_dedup, fill_middle, packing, personal_data, secrets, sharding, simhash, substring_dedup,
    token_counts, toxicity, vector_codes,
)
from ballotlens.sources.tables import read_table

#: Categories in the order of the chain; quality is known best, so it comes first.
CATEGORIES = ["low_quality", "toxic"]


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, weak parts included where they belong to a credential."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def document_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of encoded lengths with suffix sums for every context limit."""
    return token_counts.length_histogram(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_report(read_table(spark, data_dir, "documents"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage seen earlier in the corpus."""
    return substring_dedup.removal_report(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id, the probability of each category, and ``toxic``: whether that one is ``least`` or more."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = toxicity.fit_chain(docs, labels, CATEGORIES).score(docs)
    return scores.withColumn("toxic", F.col("p_toxic") >= least)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a chain fitted on the labelled ones."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in training documents."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle."""
    return fill_middle.rearrangement_report(read_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, with its error."""
    return vector_codes.code_report(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in shards that hold the same mixture of sources."""
    return sharding.shard_report(read_table(spark, data_dir, "documents"))
