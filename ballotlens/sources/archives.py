"""Delivered archives: expansion of outer ZIPs, inner ``jez`` ZIPs and the
nested second-wave archives inside them.

Spark has no ZIP codec, so opening archives is the one step done in Python:
two ``mapInPandas`` stages, one over outer archives and one over their inner
archives. Everything after them (splitting text into lines, parsing fields,
typing) runs as built-in Spark expressions.

Layout: an outer archive holds members; a member whose name ends in ``jez``
(case-sensitive, no dot needed) is itself a ZIP (depth 1). Its members ending
in ``.dat`` are logs of wave ``A`` (depth 2); its members ending in ``jez``
are opened once more and their ``.dat`` members are logs of wave ``B``
(depth 3). Nothing deeper is opened. An archive that does not open, or has a
member that cannot be read, contributes nothing and is reported with a reason
instead.
"""

from __future__ import annotations

import io
import math
import struct
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leading bytes of a 7z archive; such content cannot be opened here.
SEVEN_ZIP_SIGNATURE = bytes([0x37, 0x7A, 0xBC, 0xAF, 0x27, 0x1C])
REASON_UNSUPPORTED = "unsupported_format"
REASON_UNREADABLE = "unreadable_archive"

LOG_SUFFIX = "jez"
REGISTRY_SUFFIX = "csv"
LOG_FILE_SUFFIX = ".dat"

# Output rows are yielded in batches of at most this many content bytes.
_BATCH_BYTES = 32 * 1024 * 1024
_READ_CHUNK = 1024 * 1024

ENTRY_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType(), False),
    # 'member' (outer listing), 'log', 'csv' or 'error'
    T.StructField("record", T.StringType(), False),
    # path below the archive, joined with '/'; NULL for an outer-archive error
    T.StructField("member", T.StringType(), True),
    T.StructField("depth", T.IntegerType(), True),
    T.StructField("wave", T.StringType(), True),
    T.StructField("bytes", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("reason", T.StringType(), True),
    # the ``jez`` member of the outer archive that a log comes from
    T.StructField("outer_member", T.StringType(), True),
])
MEMBER_SCHEMA = "archive string, member string, bytes long"


def _reason(content: bytes | None) -> str:
    if content is not None and content[:6] == SEVEN_ZIP_SIGNATURE:
        return REASON_UNSUPPORTED
    return REASON_UNREADABLE


def _open_checked(content: bytes | None) -> zipfile.ZipFile | None:
    """Open a ZIP and read every member once (CRC checked) without keeping
    the data, so memory stays bounded for large archives; None when it does
    not open or a member is unreadable."""
    if content is None:
        return None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        for info in zf.infolist():
            if info.is_dir():
                continue
            with zf.open(info) as fh:
                while fh.read(_READ_CHUNK):
                    pass
        return zf
    except Exception:
        return None


def _files(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [i for i in zf.infolist() if not i.is_dir()]


def _read_members(content: bytes | None) -> list[tuple[zipfile.ZipInfo, bytes]] | None:
    """Every file member of a small (inner) ZIP with its bytes, each read
    once; None when it does not open or a member is unreadable."""
    if content is None:
        return None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        return [(info, zf.read(info)) for info in _files(zf)]
    except Exception:
        return None


def _outer_rows(archive: str, content: bytes | None, want_content: bool) -> Iterator[dict]:
    """First stage: verify the outer archive (streaming, so memory stays
    bounded) and list its members; registry CSV members keep their bytes and
    each ``jez`` member is passed on with its bytes for the second stage."""
    outer = _open_checked(content)
    if outer is None:
        yield {"archive": archive, "record": "error", "member": None, "reason": _reason(content)}
        return
    for info in _files(outer):
        name = info.filename
        yield {"archive": archive, "record": "member", "member": name, "depth": 1, "bytes": info.file_size}
        if name.endswith(REGISTRY_SUFFIX):
            yield {"archive": archive, "record": "csv", "member": name, "depth": 1, "bytes": info.file_size,
                   "content": outer.read(info) if want_content else None}
        if name.endswith(LOG_SUFFIX):
            yield {"archive": archive, "record": "jez", "member": name, "depth": 1, "bytes": info.file_size,
                   "content": outer.read(info)}


def _inner_rows(archive: str, name: str, raw: bytes | None, want_content: bool) -> Iterator[dict]:
    """Second stage: expand one ``jez`` member (wave A logs) and the ``jez``
    members inside it (wave B logs), reading each inner member once."""
    inner = _read_members(raw)
    if inner is None:
        yield {"archive": archive, "record": "error", "member": name, "reason": _reason(raw)}
        return
    for sub, data in inner:
        sub_path = f"{name}/{sub.filename}"
        if sub.filename.endswith(LOG_SUFFIX):
            nested = _read_members(data)
            if nested is None:
                yield {"archive": archive, "record": "error", "member": sub_path, "reason": _reason(data)}
                continue
            for leaf, leaf_data in nested:
                if leaf.filename.endswith(LOG_FILE_SUFFIX):
                    yield {"archive": archive, "record": "log", "member": f"{sub_path}/{leaf.filename}",
                           "depth": 3, "wave": "B", "bytes": leaf.file_size, "outer_member": name,
                           "content": leaf_data if want_content else None}
        elif sub.filename.endswith(LOG_FILE_SUFFIX):
            yield {"archive": archive, "record": "log", "member": sub_path, "depth": 2, "wave": "A",
                   "outer_member": name, "bytes": sub.file_size, "content": data if want_content else None}


def _frame(rows: list[dict], cols: list[str]) -> pd.DataFrame:
    # Object columns with explicit None, so absent values never turn into NaN.
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in cols})


def _batched(rows: Iterator[dict]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in ENTRY_SCHEMA.fields]
    out: list[dict] = []
    size = 0
    for row in rows:
        out.append(row)
        size += len(row.get("content") or b"")
        if size >= _BATCH_BYTES:
            yield _frame(out, cols)
            out, size = [], 0
    if out:
        yield _frame(out, cols)


def _plain(value):
    # Arrow hands NULL integers to pandas as NaN.
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return value


def _outer_stage(want_content: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for archive, content in zip(batch["archive"], batch["content"]):
                    yield from _outer_rows(archive, content, want_content)
        yield from _batched(rows())

    return run


def _inner_stage(want_content: bool):
    cols = [f.name for f in ENTRY_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for rec in batch[cols].itertuples(index=False):
                    row = {c: _plain(v) for c, v in zip(cols, rec)}
                    for c in ("depth", "bytes"):
                        if row[c] is not None:
                            row[c] = int(row[c])
                    if row["record"] == "jez":
                        yield from _inner_rows(row["archive"], row["member"], row["content"], want_content)
                    else:
                        yield row
        yield from _batched(rows())

    return run


def first_deliveries(archives: DataFrame) -> DataFrame:
    """One row per archive path: its earliest delivery (re-deliveries carry
    the same bytes). Only ids and times are aggregated; the contents are
    filtered with a semi-join on the chosen id."""
    first = archives.groupBy("path").agg(F.min(F.struct("arrived_ts", "archive_id")).alias("f")).select(
        F.col("f.archive_id").alias("archive_id"))
    return archives.join(first, "archive_id", "left_semi")


def expand_archives(archives: DataFrame, with_content: bool = True, once_per_path: bool = True,
                    tasks: int | None = None) -> DataFrame:
    """Expand delivered archives (``path``, ``content``, ...) into entry rows
    (see ``ENTRY_SCHEMA``): outer members, logs, registry CSV members and
    errors. Two stages: archives are spread over tasks by id and each outer
    archive is verified and split into its members; the ``jez`` members are
    then spread over tasks again and expanded, so the inner work of one large
    delivery runs in parallel. Each stage has ``tasks`` tasks, by default as
    many as the session's shuffles."""
    number = [tasks] if tasks else []
    src = first_deliveries(archives) if once_per_path else archives
    src = src.repartition(*number, "archive_id").select(F.col("path").alias("archive"), "content")
    outer = src.mapInPandas(_outer_stage(with_content), ENTRY_SCHEMA)
    # Spread the inner archives of large deliveries over tasks.
    return outer.repartition(*number, "archive", "member").mapInPandas(_inner_stage(with_content), ENTRY_SCHEMA)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive, content in zip(batch["archive"], batch["content"]):
            try:
                files = _files(zipfile.ZipFile(io.BytesIO(content or b"")))
            except (zipfile.BadZipFile, NotImplementedError, ValueError, EOFError, struct.error):
                continue
            rows += [(archive, info.filename, info.file_size) for info in files]
        yield pd.DataFrame(rows, columns=["archive", "member", "bytes"])


def list_members(archives: DataFrame) -> DataFrame:
    """(archive, member, bytes) from the directory of every outer archive that
    opens as a ZIP. Members are not opened, so a damaged one is listed too."""
    src = first_deliveries(archives).select(F.col("path").alias("archive"), "content")
    return src.mapInPandas(_listed, MEMBER_SCHEMA)


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP files landed anywhere under ``folder`` as archives: archive_id, path
    (below the folder), arrived_ts (the file's time) and content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(folder)
    root = files.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    below = F.substring_index("path", root + "/", -1)
    return files.select(F.xxhash64("path").alias("archive_id"), below.alias("path"), F.col("modificationTime").alias("arrived_ts"), "content")


def entries_without_content(archives: DataFrame, once_per_path: bool = True) -> DataFrame:
    """Entry rows without member bytes (for listings and error reports)."""
    return expand_archives(archives, with_content=False, once_per_path=once_per_path)
