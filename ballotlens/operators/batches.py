"""Numbering output files into fixed-size batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.ranking import rank_within


def number_batches(files: DataFrame, batch_size: int = 101) -> DataFrame:
    """Label each file with a batch of ``batch_size`` files per dataset.

    ``files`` has one row per ``source`` with ``dataset`` and ``wave``. Within
    a dataset, wave ``A`` files sorted by source are numbered first; wave
    ``B`` files continue after the last wave-A batch. The label is
    ``<dataset>_<wave><batch_no:04d>``.

    File names are ranked by many tasks, also if all belong to one dataset.
    """
    ranked = rank_within(files, ["dataset", "wave"], [F.col("source")], name="__n", size="__files")
    in_wave = F.ceil(F.col("__n") / F.lit(batch_size))
    # One row per dataset: the batches of its first wave.
    first = ranked.where((F.col("wave") == "A") & (F.col("__n") == 1)).select(
        F.struct("dataset").alias("__dataset"), F.ceil(F.col("__files") / F.lit(batch_size)).alias("__first_wave"))
    later = F.when(F.col("wave") == "A", 0).otherwise(F.coalesce("__first_wave", F.lit(0)))
    joined = ranked.withColumn("__dataset", F.struct("dataset")).join(first, "__dataset", "left")
    out = joined.withColumn("batch_no", (later + in_wave).cast("int"))
    label = F.format_string("%s_%s%04d", F.col("dataset"), F.col("wave"), F.col("batch_no"))
    return out.withColumn("batch", label).drop("__n", "__files", "__dataset", "__first_wave")
