"""Guards that stop a job before it writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A business key occurs more than once where it must be unique."""


def assert_unique_each(tables: Sequence[tuple[DataFrame, str]], keys: Sequence[str]) -> None:
    """:func:`assert_unique` for several tables sharing ``keys``, in one job."""
    tagged = None
    for df, what in tables:
        part = df.select(*keys, F.lit(what).alias("_table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    dup = (tagged.groupBy("_table", *keys).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).limit(1).collect())
    if dup:
        sample = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"{dup[0]['_table']}: key {sample} occurs {dup[0]['_n']} times")


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "input") -> None:
    """Raise :class:`DuplicateKeyError` when a key (NULLs equal) occurs twice.

    Runs one aggregation over the key columns only and brings back at most one row.
    """
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).limit(1).collect())
    if dup:
        sample = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"{what}: key {sample} occurs {dup[0]['_n']} times")
