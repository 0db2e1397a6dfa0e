"""Text cleaning and classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: Column | str, token: str = "NULL") -> Column:
    """NULL where the text is exactly ``token``; case and blanks count."""
    return F.nullif(_col(c), F.lit(token))


def blank_to_null(c: Column | str) -> Column:
    """NULL where the text is empty; text made of blanks stays."""
    return F.nullif(_col(c), F.lit(""))


def normalize_flag(c: Column | str) -> Column:
    """Reduce an integer, text or boolean flag to true/false; NULL and unreadable become false."""
    return F.coalesce(_col(c).cast("string").try_cast("boolean"), F.lit(False))


def whole_number(c: Column | str, precision: int = 10) -> Column:
    """``decimal(precision, 0)`` of text holding a whole number; NULL for anything else."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(f"decimal({precision},0)"))


def keyword_match(c: Column | str, keywords: Sequence[str]) -> Column:
    """True when the upper-cased text contains any keyword; NULL text never matches."""
    upper = F.upper(_col(c))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.coalesce(upper.contains(k.upper()), F.lit(False))
    return cond


def classify_activity(first: Column | str, last: Column | str) -> Column:
    """``NEW`` when first equals last, ``REPEAT`` when first is earlier, otherwise NULL."""
    f, l_ = _col(first), _col(last)
    return F.when(f == l_, F.lit("NEW")).when(f < l_, F.lit("REPEAT"))
