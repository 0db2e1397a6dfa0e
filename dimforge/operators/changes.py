"""Change detection and dimension maintenance.

Stored tables here are Parquet, which has no in-place ``UPDATE``, ``DELETE`` or ``MERGE``; each
operator returns the table's next state instead, and a sink stores it.

``compare`` lines up a source and a target on their business key with one full outer join, with
NULL key parts matching NULL and explicit presence markers on both sides. Columns come out
prefixed ``s__`` (source) and ``t__`` (target).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.checks import assert_unique, assert_unique_each

S, T = "s__", "t__"
PRESENT = "present"


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns], F.lit(True).alias(prefix + PRESENT))


def _key_condition(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(S + k).eqNullSafe(F.col(T + k))
        cond = c if cond is None else cond & c
    return cond


def compare(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str = "full_outer") -> DataFrame:
    """Join source and target on ``keys``, NULL matching NULL; columns prefixed ``s__``/``t__``."""
    return _prefixed(source, S).join(_prefixed(target, T), _key_condition(keys), how)


def any_differs(cols: Sequence[str]) -> Column:
    """True when some tracked column differs between the two sides, NULL equal to NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(S + c).eqNullSafe(F.col(T + c))
    return cond


def change_type(tracked: Sequence[str]) -> Column:
    """``insert``, ``delete``, ``update`` or ``unchanged`` for a row of :func:`compare`."""
    return (F.when(F.col(T + PRESENT).isNull(), F.lit("insert"))
            .when(F.col(S + PRESENT).isNull(), F.lit("delete"))
            .when(any_differs(tracked), F.lit("update"))
            .otherwise(F.lit("unchanged")))


def side_value(c: str) -> Column:
    """The source's value, or the target's where the source has no row."""
    return F.when(F.col(S + PRESENT).isNull(), F.col(T + c)).otherwise(F.col(S + c))


def change_set(target: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               values: Sequence[str] = (), carry: Sequence[str] = (), check_target: bool = True) -> DataFrame:
    """One row per key found in either table, with its ``change_type``.

    ``values`` columns hold the source values, or the target values for deletes; ``carry``
    columns come from the target (NULL for inserts). Repeated keys raise before anything runs.
    """
    if check_target:
        assert_unique_each([(source, "source"), (target, "target")], keys)
    else:
        assert_unique(source, keys, "source")
    joined = compare(target, source, keys)
    cols = [side_value(k).alias(k) for k in keys]
    cols.append(change_type(tracked).alias("change_type"))
    cols += [F.col(T + c).alias(c) for c in carry]
    cols += [side_value(c).alias(c) for c in values]
    return joined.select(*cols)


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], hash_col: str = "dw_hash") -> DataFrame:
    """Source rows whose key is in the target with a different hash; a NULL target hash differs."""
    joined = compare(target.select(*keys, hash_col), source, keys, "inner")
    return joined.filter(~F.col(S + hash_col).eqNullSafe(F.col(T + hash_col))).select(
        *[F.col(S + c).alias(c) for c in source.columns])


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key does not occur in the target (NULL key parts match NULL)."""
    return compare(target.select(*keys), source, keys, "left_anti").select(
        *[F.col(S + c).alias(c) for c in source.columns])


def stale_rows(target: DataFrame, source_hashes: DataFrame, hash_col: str = "dw_hash") -> DataFrame:
    """Target rows whose hash no other side produces; a NULL hash never matches."""
    h = source_hashes.select(F.col(hash_col).alias("_src_hash"))
    return target.join(h, target[hash_col] == h["_src_hash"], "left_anti")


def delete_absent(target: DataFrame, source_hashes: DataFrame, hash_col: str = "dw_hash") -> DataFrame:
    """Target rows whose hash occurs among the source hashes (``NOT EXISTS`` semantics)."""
    h = source_hashes.select(F.col(hash_col).alias("_src_hash"))
    return target.join(h, target[hash_col] == h["_src_hash"], "left_semi")


def lookup_changed(source: DataFrame, target: DataFrame, keys: Sequence[str], carry: str,
                   hash_col: str = "dw_hash") -> DataFrame:
    """Every source row, with the target's ``carry`` where the key matches and the hash differs.

    A NULL hash on either side never counts as different.
    """
    t = target.select(*[F.col(k).alias(T + k) for k in keys], F.col(hash_col).alias(T + hash_col),
                      F.col(carry).alias(T + carry))
    s = source.select(*[F.col(c).alias(S + c) for c in source.columns])
    cond = _key_condition(keys) & (F.col(S + hash_col) != F.col(T + hash_col))
    return s.join(t, cond, "left").select(*[F.col(S + c).alias(c) for c in source.columns],
                                          F.col(T + carry).alias(carry))


def not_in(left: DataFrame, right: DataFrame, col: str, right_col: str | None = None) -> DataFrame:
    """``left WHERE col NOT IN (SELECT right_col FROM right)`` under SQL three-valued logic.

    Any NULL on the right returns nothing; an empty right returns every row, NULLs included;
    otherwise rows with a non-NULL value absent from the right. The right side is summarised
    first (row count and NULL count, one row), then a plain anti join does the rest, so neither
    side has to be broadcast whole.
    """
    rc = right_col or col
    summary = right.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(rc).isNull()).alias("nulls")).first()
    if summary["rows"] == 0:
        return left
    if summary["nulls"] > 0:
        return left.limit(0)
    values = right.select(F.col(rc).alias("_ni_value"))
    return left.filter(F.col(col).isNotNull()).join(values, left[col] == values["_ni_value"], "left_anti")


def not_in_group(left: DataFrame, right: DataFrame, col: str, group: str) -> DataFrame:
    """Left rows with no right row of the same non-NULL ``group`` whose ``col`` equals theirs or is NULL.

    The correlated ``NOT IN`` of a code within its group, as two equi-joins: one against the right
    side's (group, code) pairs and one against a per-group summary saying whether the group exists
    and holds a NULL code.
    """
    r = right.filter(F.col(group).isNotNull())
    groups = r.groupBy(F.col(group).alias("_ng_group")).agg(
        F.max(F.col(col).isNull()).alias("_ng_has_null"))
    pairs = r.filter(F.col(col).isNotNull()).select(
        F.col(group).alias("_ng_pg"), F.col(col).alias("_ng_pc")).distinct()
    no_pair = left.join(pairs, (left[group] == pairs["_ng_pg"]) & (left[col] == pairs["_ng_pc"]), "left_anti")
    with_group = no_pair.join(groups, no_pair[group] == groups["_ng_group"], "left")
    keep = (F.col(group).isNull() | F.col("_ng_group").isNull()
            | (~F.col("_ng_has_null") & F.col(col).isNotNull()))
    return with_group.filter(keep).select(*left.columns)


def update_where(df: DataFrame, assignments: dict[str, Column], condition: Column | None = None) -> DataFrame:
    """``UPDATE df SET ... WHERE condition`` as one projection."""
    cols = []
    for c in df.columns:
        if c in assignments:
            v = assignments[c] if condition is None else F.when(condition, assignments[c]).otherwise(F.col(c))
            cols.append(v.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
