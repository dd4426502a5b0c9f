"""Column expressions: parsing, classification and path helpers."""

from ballotlens.functions.markers import (
    END_MARKER,
    ENABLED_MARKER,
    HEADER_PREFIXES,
    HEADERS,
    START_MARKER,
)
from ballotlens.functions.scalars import (
    classify_message,
    dataset_tag,
    device_key,
    elapsed_seconds,
    file_stem,
    header_value,
    last_segment,
    parse_device_id,
    parse_timestamp,
    round_from_source,
    state_from_source,
    utc_timestamp,
)

__all__ = [
    "END_MARKER", "ENABLED_MARKER", "HEADER_PREFIXES", "HEADERS", "START_MARKER",
    "classify_message", "dataset_tag", "device_key", "elapsed_seconds", "file_stem",
    "header_value", "last_segment", "parse_device_id", "parse_timestamp",
    "round_from_source", "state_from_source", "utc_timestamp",
]
