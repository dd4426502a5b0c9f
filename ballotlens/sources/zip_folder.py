"""ZIP deliveries read from a folder, of any size.

An archive is never held as one value. A first stage reads only its directory, at the
end of the file. Its members are then dealt to tasks, and each task reads the bytes
of its own members. Logs leave the tasks in blocks of whole lines with the number of
their first line, so a log may be larger than a value or a task's memory.

Archives nest as described in :mod:`ballotlens.sources.archives`: logs lie in members
whose name ends in ``jez`` and in such members inside them. An archive with a member
that cannot be read gives an error and nothing else.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.sources.archives import (
    LOG_FILE_SUFFIX, LOG_SUFFIX, REASON_UNREADABLE, REASON_UNSUPPORTED, REGISTRY_SUFFIX, SEVEN_ZIP_SIGNATURE,
)
from ballotlens.sources.event_log import LOG_CHARSET, fields_from_line, split_log_text
from ballotlens.sources.storage import open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What damaged archives raise. Trouble with the storage is none of these: it fails the task, which runs again.
DAMAGED = (zipfile.BadZipFile, RuntimeError, ValueError, EOFError, struct.error, zlib.error, lzma.LZMAError)
READ_BYTES = 1 << 20
#: Bytes of log text in a block, and of inner archives that are held in memory.
BLOCK_BYTES = 16 << 20

RECORDS = pa.schema([
    ("path", pa.string()), ("record", pa.string()), ("member", pa.string()), ("wave", pa.string()),
    ("first_line", pa.int64()), ("content", pa.binary()), ("reason", pa.string()),
])
RECORD_COLUMNS = "path string, record string, member string, wave string, first_line long, content binary, reason string"


def _reason(start: bytes) -> str:
    return REASON_UNSUPPORTED if start == SEVEN_ZIP_SIGNATURE else REASON_UNREADABLE


def _members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in archive.infolist() if not info.is_dir()]


def _directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every member in its archive's directory, or why there is none."""
    for batch in batches:
        rows = []
        for path in batch["path"].to_pylist():
            with open_file(path) as file:
                try:
                    found = len(_members(zipfile.ZipFile(file)))
                    rows += [{"path": path, "place": place} for place in range(found)]
                except DAMAGED:
                    file.seek(0)
                    rows.append({"path": path, "reason": _reason(file.read(6))})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("place", pa.int64()), ("reason", pa.string())]))


def line_blocks(file: BinaryIO, size: int) -> Iterator[tuple[int, bytes]]:
    """(number of the first line, bytes) for blocks of whole lines of about ``size`` bytes."""
    first, held = 1, []
    while data := file.read(size):
        end = data.rfind(b"\n") + 1
        if end:
            block = b"".join([*held, data[:end]])
            yield first, block
            first, held = first + block.count(b"\n"), []
        held.append(data[end:])
    if any(held):
        yield first, b"".join(held)


def _read_through(file: BinaryIO) -> None:
    """Read to the end, where the checksum is compared."""
    while file.read(READ_BYTES):
        pass


def _logs(file: BinaryIO, name: str, wave: str, block_bytes: int) -> Iterator[dict]:
    """Records of the logs in an inner archive; nothing but an error if it is damaged."""
    start = file.read(6)
    file.seek(0)
    try:
        archive = zipfile.ZipFile(file)
        large = sum(info.file_size for info in _members(archive)) > block_bytes
        if large:
            for info in _members(archive):
                _read_through(archive.open(info))
        records = _inner_records(archive, name, wave, block_bytes)
        yield from records if large else list(records)
    except DAMAGED:
        yield {"record": "error", "member": name, "reason": _reason(start)}


def _inner_records(archive: zipfile.ZipFile, name: str, wave: str, block_bytes: int) -> Iterator[dict]:
    for info in _members(archive):
        path = f"{name}/{info.filename}"
        if info.filename.endswith(LOG_SUFFIX):
            if wave == "A":
                yield from _logs(_member(archive, info, block_bytes), path, "B", block_bytes)
            else:
                _read_through(archive.open(info))
        elif info.filename.endswith(LOG_FILE_SUFFIX):
            for first, block in line_blocks(archive.open(info), block_bytes):
                yield {"record": "log", "member": path, "wave": wave, "first_line": first, "content": block}
        else:
            _read_through(archive.open(info))


def _member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, block_bytes: int) -> BinaryIO:
    """A member as a file that can be sought in: in memory if it is small, else read anew where needed."""
    if info.file_size <= block_bytes:
        return io.BytesIO(archive.read(info))
    _read_through(archive.open(info))
    return archive.open(info)


def _outer_records(archive: zipfile.ZipFile, info: zipfile.ZipInfo, block_bytes: int) -> Iterator[dict]:
    try:
        if info.filename.endswith(LOG_SUFFIX):
            inner = _member(archive, info, block_bytes)
        elif info.filename.endswith(REGISTRY_SUFFIX):
            yield {"record": "csv", "member": info.filename, "content": archive.read(info)}
            return
        else:
            return _read_through(archive.open(info))
    except DAMAGED:
        yield {"record": "error", "reason": REASON_UNREADABLE}
        return
    yield from _logs(inner, info.filename, "A", block_bytes)


def _reader(block_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive = None, None
        rows, size = [], 0
        for batch in batches:
            for member in batch.to_pylist():
                if member["place"] is None:
                    records = iter([{"record": "error", "reason": member["reason"]}])
                else:
                    if member["path"] != path:
                        path = member["path"]
                        archive = zipfile.ZipFile(open_file(path))
                    records = _outer_records(archive, _members(archive)[member["place"]], block_bytes)
                for record in records:
                    rows.append({"path": member["path"], **record})
                    size += len(record.get("content") or b"")
                    if size >= block_bytes:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return read


def expand_zip_files(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Records of the ZIP files at ``path``: ``log`` (a block of a log's lines), ``csv`` (a
    registry file) and ``error`` (``member`` is NULL for the archive itself).

    A damaged member in one task does not stop the others, so an archive with an error of
    its own may have other records too; callers leave them out.
    """
    # The number is given: these rows are tiny and would end up in one task, but not what they stand for.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = files.select("path").repartition(tasks, "path").mapInArrow(_directory, "path string, place long, reason string")
    # Members of one archive go to many tasks; each task opens an archive once.
    members = members.repartition(tasks, "path", "place").sortWithinPartitions("path", "place")
    return members.mapInArrow(_reader(block_bytes), RECORD_COLUMNS)


def lines_of_blocks(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """The raw six fields of every line that is not empty, with ``line_no`` and the columns ``keep``."""
    lines = blocks.select(*keep, "first_line", F.explode(split_log_text(F.decode("content", LOG_CHARSET))).alias("l"))
    return lines.select(*keep, (F.col("first_line") - 1 + F.col("l.line_no")).alias("line_no"), F.col("l.line").rlike(r"[^ \t]").alias("written"), *fields_from_line(F.col("l.line")))
