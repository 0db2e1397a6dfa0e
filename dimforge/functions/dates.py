"""Date and time parsing, durations and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` or ``M/d/yyyy`` text.

    Anything else is NULL: two-digit years, trailing times and impossible dates included.
    """
    text = _col(c).cast("string")
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))
    return F.coalesce(iso, us)


def normalize_timestamp(c: Column | str) -> Column:
    """Timestamp from text such as ``Mar  5 2024  9:07AM``; runs of blanks count as one."""
    text = F.regexp_replace(F.trim(_col(c).cast("string")), r"\s+", " ")
    return F.try_to_timestamp(text, F.lit("MMM d yyyy h:mma"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, each truncated to the second first."""
    s = F.date_trunc("second", _col(start).cast("timestamp_ntz")).cast("timestamp_ntz")
    e = F.date_trunc("second", _col(end).cast("timestamp_ntz")).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", s, e)


def duration_label(seconds: Column | str) -> Column:
    """``H:MM hours`` from 3,600 seconds up, otherwise ``M:SS minutes``."""
    s = _col(seconds).cast("long")
    hours = F.format_string("%d:%02d hours", F.floor(s / 3600), F.floor((s % 3600) / 60))
    minutes = F.format_string("%d:%02d minutes", F.floor(s / 60), s % 60)
    return F.when(s >= 3600, hours).otherwise(minutes)


def local_time_label(ts: Column | str, zone: str = "America/New_York") -> Column:
    """A UTC wall-clock time shown in ``zone``, like ``02:05 AM 06 January``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))
    return F.date_format(local, "hh:mm a dd MMMM")
