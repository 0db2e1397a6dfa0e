"""Row fingerprints.

Three recipes are in use in the warehouse, and stored dimensions keep whichever recipe they were
loaded with:

* ``hash_skip_nulls``: SHA-256 of the non-NULL values joined by ``|``. ``(a, NULL, b)`` and
  ``(a, b, NULL)`` collide.
* ``hash_fill_nulls``: the same after NULLs become a default text (``''`` by default), so NULL
  and ``''`` collide.
* ``hash_concat``: SHA-256 of ``|`` followed by all values with no separator; any NULL gives a
  NULL hash, and ``(ab, c)`` collides with ``(a, bc)``.

Because each recipe can collide, change detection compares the tracked columns themselves and
uses the fingerprint only as a stored attribute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _text(c: ColumnLike) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def hash_skip_nulls(cols: Sequence[ColumnLike]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by ``|``."""
    return F.sha2(F.concat_ws("|", *[_text(c) for c in cols]), 256)


def hash_fill_nulls(cols: Sequence[ColumnLike], defaults: Mapping[str, str | None] | None = None,
                    default: str | None = "") -> Column:
    """``hash_skip_nulls`` after replacing NULLs.

    ``defaults`` maps a column name to its replacement; ``None`` there leaves that column out when
    it is NULL. Columns not named get ``default``.
    """
    defaults = dict(defaults or {})
    parts = []
    for c in cols:
        name = c if isinstance(c, str) else None
        fill = defaults.get(name, default) if name is not None else default
        parts.append(_text(c) if fill is None else F.coalesce(_text(c), F.lit(fill)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def hash_concat(cols: Sequence[ColumnLike]) -> Column:
    """Lower-case hex SHA-256 of ``|`` and the values concatenated; NULL if any value is NULL."""
    return F.sha2(F.concat(F.lit("|"), *[_text(c) for c in cols]), 256)


def hash_encoding(hex_hash: ColumnLike, encoding: str) -> Column:
    """Store a hex fingerprint as ``hex`` text, 32 raw ``bytes`` or the 64 ``text_bytes``."""
    col = F.col(hex_hash) if isinstance(hex_hash, str) else hex_hash
    if encoding == "hex":
        return col.cast("string")
    if encoding == "bytes":
        return F.unhex(col)
    if encoding == "text_bytes":
        return col.cast("binary")
    raise ValueError(f"unknown hash encoding {encoding!r}")
