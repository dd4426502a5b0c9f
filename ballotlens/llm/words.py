"""Reading whole texts as bytes and words inside Spark's Arrow tasks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """The text column, with a null read as an empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column without nulls.

    ``bytes.split()`` on them cuts at the six ASCII white-space characters and
    ``bytes.lower()`` lower-cases A-Z only.
    """
    return column.cast(pa.binary()).to_pylist()
