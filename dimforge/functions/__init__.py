"""Column expressions used by the warehouse builds."""

from dimforge.functions.dates import (
    duration_label,
    elapsed_seconds,
    local_time_label,
    normalize_date,
    normalize_timestamp,
)
from dimforge.functions.hashing import hash_concat, hash_encoding, hash_fill_nulls, hash_skip_nulls
from dimforge.functions.paths import path_date, path_feed
from dimforge.functions.text import (
    blank_to_null,
    classify_activity,
    keyword_match,
    normalize_flag,
    sentinel_to_null,
    whole_number,
)

__all__ = [
    "blank_to_null",
    "classify_activity",
    "duration_label",
    "elapsed_seconds",
    "hash_concat",
    "hash_encoding",
    "hash_fill_nulls",
    "hash_skip_nulls",
    "keyword_match",
    "local_time_label",
    "normalize_date",
    "normalize_flag",
    "normalize_timestamp",
    "path_date",
    "path_feed",
    "sentinel_to_null",
    "whole_number",
]
