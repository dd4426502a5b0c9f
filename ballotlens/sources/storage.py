"""Files on shared storage, listed and read in part by Python tasks."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's code with each task, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED_AT_ONCE = 10_000


def place_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, as Spark writes it, and the path there. Local and
    mounted folders, HDFS (with its native library), S3 and Google Cloud Storage work."""
    if path.startswith("/") or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> BinaryIO:
    """Open a file to read any part of it; only what is read is fetched."""
    system, place = place_of(path)
    return system.open_input_file(place)


def landed_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """(path, name, length, landed_ts) of the files anywhere below ``folder`` whose name ends in
    ``suffix``, of any size: only the folder is read. ``name`` is the path below the folder.

    Spark's own readers pass over empty files; here they are listed too.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, root = place_of(folder.rstrip("/"))
            found = system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [f for f in found if f.type == fs.FileType.File and f.base_name.endswith(suffix) and f.base_name[0] not in "._"]
            for start in range(0, len(files), LISTED_AT_ONCE):
                rows = [(f.path[len(root) + 1 :], f.size, f.mtime) for f in files[start : start + LISTED_AT_ONCE]]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.timestamp("us", "UTC")))]
                yield pa.RecordBatch.from_arrays(columns, names=["name", "length", "landed_ts"])

    names = spark.range(1).coalesce(1).mapInArrow(listed, "name string, length long, landed_ts timestamp")
    return names.select(F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "name", "length", "landed_ts")
