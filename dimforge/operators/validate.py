"""Reconciliation against trusted copies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CountMismatchError(ValueError):
    """Row counts differ between a result and its expected count."""


def count_parity(actual: DataFrame, expected: DataFrame | int, fail: bool = True) -> DataFrame:
    """One report row with both counts; raises :class:`CountMismatchError` when they differ."""
    got = actual.count()
    want = expected if isinstance(expected, int) else expected.count()
    if fail and got != want:
        raise CountMismatchError(f"row count {got} differs from expected {want}")
    return actual.sparkSession.createDataFrame([(got, want, got == want)],
                                               "actual_rows long, expected_rows long, matches boolean")


def reconcile(actual: DataFrame, expected: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Rows on which two tables disagree, as bag differences both ways.

    Both sides are cut to ``actual``'s columns minus ``ignore``; a column missing from
    ``expected`` raises. Each differing row value comes out once with ``side`` (``actual_only``
    or ``expected_only``) and ``n`` = the difference of its counts. One shuffle: rows are tagged
    +1 and −1, unioned and summed per value (NULL equal to NULL), combining map-side first.
    """
    skip = {c.lower() for c in ignore}
    cols = [c for c in actual.columns if c.lower() not in skip]
    exp_cols = {c.lower(): c for c in expected.columns}
    missing = [c for c in cols if c.lower() not in exp_cols]
    if missing:
        raise ValueError(f"expected table lacks columns {missing}")
    types = dict(actual.dtypes)

    def as_actual(c: str):
        """Cast to the actual column's type; a value that this type can't hold fails instead of passing as NULL."""
        value = F.col(exp_cols[c.lower()])
        cast = value.try_cast(types[c])
        unreadable = value.isNotNull() & cast.isNull()
        message = F.concat(F.lit(f"expected table: {c} holds a value that is no {types[c]}: "), value.cast("string"))
        return F.when(unreadable, F.raise_error(message).cast(types[c])).otherwise(cast).alias(c)

    same = {c for c in cols if dict(expected.dtypes)[exp_cols[c.lower()]] == types[c]}
    a = actual.select(*cols, F.lit(1).alias("_rc_w"))
    e = expected.select(*[F.col(exp_cols[c.lower()]).alias(c) if c in same else as_actual(c) for c in cols],
                        F.lit(-1).alias("_rc_w"))
    diff = a.unionByName(e).groupBy(*cols).agg(F.sum("_rc_w").alias("_rc_d")).filter(F.col("_rc_d") != 0)
    return diff.select(*cols,
                       F.when(F.col("_rc_d") > 0, F.lit("actual_only")).otherwise(F.lit("expected_only")).alias("side"),
                       F.abs(F.col("_rc_d")).cast("long").alias("n"))
