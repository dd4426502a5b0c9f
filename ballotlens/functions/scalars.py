"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never fail a job on dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlens.functions.markers import END_MARKER, HEADER_PREFIXES, START_MARKER

_TIMESTAMP_SHAPE = (
    r"^(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# Key used for "no machine code": outside the 32-bit range, so it can never
# collide with a parsed code, and it lets NULL codes form one ordinary group.
NULL_DEVICE_KEY = -(2**31) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` as a UTC timestamp; anything else is NULL.

    The pattern admits only two-digit day, month, hour, minute and second in
    range and a four-digit year; the day is then checked against the month's
    length (leap years included), so 31/02 or hour 25 give NULL. The instant
    is built arithmetically from the parts (UTC, whatever the session time
    zone), which keeps the whole parse in generated code.
    """
    t = _col(text)
    shape = t.rlike(_TIMESTAMP_SHAPE)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    year, month, day = part(7, 4), part(4, 2), part(1, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                  .when(month.isin(4, 6, 9, 11), 30).otherwise(31))
    seconds = (F.unix_date(F.make_date(year, month, day)).cast("long") * 86400
               + part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2))
    valid = F.when(shape, (year >= 1) & (day <= month_days))
    return F.when(valid, F.timestamp_seconds(seconds))


def parse_device_id(text: Column | str) -> Column:
    """Read a machine code as a base-10, optionally signed, 32-bit integer.

    Anything else (letters, decimals, padding, overflow) is NULL.
    """
    t = _col(text)
    return F.when(t.rlike(_INTEGER_SHAPE), t.try_cast("int"))


def device_key(device_id: Column | str) -> Column:
    """A non-NULL grouping key for a machine code, with all NULL codes in one
    group of their own."""
    return F.coalesce(_col(device_id).cast("bigint"), F.lit(NULL_DEVICE_KEY).cast("bigint"))


def header_value(message: Column | str) -> Column:
    """Text between the first and second colon (or the end), trimmed of white
    space and kept as text so leading zeros survive."""
    m = _col(message)
    raw = F.split_part(m, F.lit(":"), F.lit(2))
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def classify_message(message: Column | str) -> Column:
    """Kind of a log line: one of the six headers (exact prefix), ``start``
    and ``end`` (exact text), else NULL. The first match wins."""
    m = _col(message)
    expr = None
    for name, prefix in HEADER_PREFIXES:
        cond = m.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(m == START_MARKER, F.lit("start")).when(m == END_MARKER, F.lit("end"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (epoch subtraction)."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def last_segment(path: Column | str) -> Column:
    """Part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """Base name of a path up to its first dot."""
    return F.substring_index(last_segment(path), ".", 1)


def dataset_tag(path: Column | str) -> Column:
    """Year, round and state tag such as ``2024_2t_SP`` in a path's last
    segment; NULL when there is none. Case-sensitive."""
    tag = F.regexp_extract(last_segment(path), r"([0-9]{4}_[0-9]t_[A-Z]{2})", 1)
    return F.when(tag != "", tag)


def state_from_source(source: Column | str) -> Column:
    """State code: the two letters after ``t_`` in a log source's first path
    segment (``2024_2t_SP/...`` gives ``SP``); NULL if absent."""
    first = F.substring_index(_col(source), "/", 1)
    st = F.regexp_extract(first, r"t_([A-Za-z]{2})", 1)
    return F.when(st != "", st)


def round_from_source(source: Column | str) -> Column:
    """Election round (``1t`` or ``2t``) of the dataset tag at the start of a
    log source; NULL if the source does not start with a tag."""
    r = F.regexp_extract(_col(source), r"^[0-9]{4}_([0-9]t)_[A-Z]{2}(/|$)", 1)
    return F.when(r != "", r)


def utc_timestamp(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` literal read as a UTC instant, whatever the
    session time zone."""
    from datetime import datetime, timezone

    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))
