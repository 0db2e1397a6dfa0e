"""Type 1 slowly changing dimensions: sync, update-only merge, insert of new keys, rebuild.

A :class:`DimensionSpec` names a dimension's business key, tracked attributes, fingerprint recipe
and surrogate key, so one set of operators serves every dimension.

Change is decided by comparing the tracked attributes NULL-safely, never by the fingerprint: the
stored recipes can collide (see ``dimforge.functions.hashing``), and a collision must not hide a
change. Surviving rows always carry the source's fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.context import RunContext, checkpoint_dir
from dimforge.operators.changes import PRESENT, S, T, any_differs, compare, change_type
from dimforge.operators.checks import assert_unique, assert_unique_each
from dimforge.operators.keys import dense_surrogate_key


@dataclass(frozen=True)
class DimensionSpec:
    """Shape of one dimension."""

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    fingerprint: Callable[[], Column]
    surrogate_key: str | None = None
    key_base: int = 10_000_000
    hash_col: str = "dw_hash"

    @property
    def business_columns(self) -> tuple[str, ...]:
        return self.keys + tuple(a for a in self.attributes if a not in self.keys)

    @property
    def output_columns(self) -> tuple[str, ...]:
        sk = (self.surrogate_key,) if self.surrogate_key else ()
        return sk + self.business_columns + (self.hash_col, "add_date", "change_date", "dirty_flag")


def _src(c: str) -> Column:
    return F.col(S + c)


def _tgt(c: str) -> Column:
    return F.col(T + c)


def sync_dimension(target: DataFrame, source: DataFrame, spec: DimensionSpec, ctx: RunContext,
                   reset_dirty: bool = True) -> DataFrame:
    """The dimension's next state after a full sync with today's source.

    One row per source key; target-only keys are deleted. Attributes and fingerprint come from
    the source. Unchanged rows keep their surrogate key, ``add_date`` and ``change_date``; changed
    rows keep key and ``add_date`` and get ``change_date`` = run time; new rows get both dates =
    run time and surrogate keys after the target's greatest, in business-key order. A key
    repeated in source or target raises before anything is computed. ``dirty_flag`` is false unless
    ``reset_dirty`` is off, when it marks the rows this sync touched.
    """
    assert_unique_each([(source, "source"), (target, "target")], spec.keys)
    src = source.select(*spec.business_columns).withColumn(spec.hash_col, spec.fingerprint())
    joined = compare(target, src, spec.keys, "left")
    kind = change_type(spec.attributes)
    run = ctx.ts()
    cols = []
    if spec.surrogate_key:
        cols.append(_tgt(spec.surrogate_key).alias(spec.surrogate_key))
    cols += [_src(c).alias(c) for c in spec.business_columns]
    cols.append(_src(spec.hash_col).alias(spec.hash_col))
    cols.append(F.when(_tgt(PRESENT).isNull(), run).otherwise(_tgt("add_date").cast("timestamp")).alias("add_date"))
    cols.append(F.when(kind == "unchanged", _tgt("change_date").cast("timestamp")).otherwise(run).alias("change_date"))
    dirty = F.lit(False) if reset_dirty else (kind != "unchanged")
    cols.append(dirty.alias("dirty_flag"))
    cols.append(kind.alias("_change_type"))
    state = joined.select(*cols)
    if not spec.surrogate_key:
        return state.drop("_change_type")
    # Materialised once: old rows and new rows below are both read from this copy.
    checkpoint_dir(state.sparkSession)
    state = state.checkpoint(eager=True)
    old = state.filter(F.col("_change_type") != "insert")
    new = state.filter(F.col("_change_type") == "insert")
    greatest = target.agg(F.max(spec.surrogate_key)).first()[0]
    base = spec.key_base if greatest is None else int(greatest) + 1
    order = [F.col(k).asc_nulls_first() for k in spec.keys]
    new = dense_surrogate_key(new.drop(spec.surrogate_key), order, spec.surrogate_key, base=base)
    return old.unionByName(new).drop("_change_type").select(*spec.output_columns)


def merge_update(target: DataFrame, source: DataFrame, spec: DimensionSpec, ctx: RunContext) -> DataFrame:
    """Update-only merge: changed target rows take the source's attributes and fingerprint.

    One row per target row; changed rows get ``change_date`` = run time and ``dirty_flag`` true,
    keeping surrogate key and ``add_date``. Source-only keys are not added.
    """
    assert_unique(source, spec.keys, "source")
    src = source.select(*spec.business_columns).withColumn(spec.hash_col, spec.fingerprint())
    joined = src.select(*[F.col(c).alias(S + c) for c in src.columns], F.lit(True).alias(S + PRESENT)).join(
        target.select(*[F.col(c).alias(T + c) for c in target.columns]),
        _key_match(spec.keys), "right")
    changed = _src(PRESENT).isNotNull() & any_differs(spec.attributes)
    cols = []
    for c in target.columns:
        if c in spec.attributes or c == spec.hash_col:
            cols.append(F.when(changed, _src(c)).otherwise(_tgt(c)).alias(c))
        elif c == "change_date":
            cols.append(F.when(changed, ctx.ts()).otherwise(_tgt(c).cast("timestamp")).alias(c))
        elif c == "dirty_flag":
            cols.append(F.when(changed, F.lit(True)).otherwise(_tgt(c)).alias(c))
        elif c == "add_date":
            cols.append(_tgt(c).cast("timestamp").alias(c))
        else:
            cols.append(_tgt(c).alias(c))
    return joined.select(*cols)


def _key_match(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = _src(k).eqNullSafe(_tgt(k))
        cond = c if cond is None else cond & c
    return cond


def insert_missing(target: DataFrame, source: DataFrame, spec: DimensionSpec, ctx: RunContext) -> DataFrame:
    """Target rows unchanged, plus source rows with unseen keys: dirty, dated now, no surrogate key."""
    src = source.select(*spec.business_columns).withColumn(spec.hash_col, spec.fingerprint())
    unseen = compare(target.select(*spec.keys), src, spec.keys, "left_anti").select(
        *[_src(c).alias(c) for c in src.columns])
    run = ctx.ts()
    added = unseen.withColumns({"add_date": run, "change_date": run, "dirty_flag": F.lit(True)})
    if spec.surrogate_key:
        added = added.withColumn(spec.surrogate_key, F.lit(None).cast("long"))
    existing = target.withColumns({"add_date": F.col("add_date").cast("timestamp"),
                                   "change_date": F.col("change_date").cast("timestamp")})
    return existing.select(*spec.output_columns).unionByName(added.select(*spec.output_columns))


def rebuild_dimension(source: DataFrame, spec: DimensionSpec, ctx: RunContext,
                      order_by: Sequence[Column] | None = None) -> DataFrame:
    """Full refresh from the source alone: fingerprint and stamp every row; repeats survive."""
    run = ctx.ts()
    rows = source.select(*spec.business_columns).withColumn(spec.hash_col, spec.fingerprint()).withColumns(
        {"add_date": run, "change_date": run, "dirty_flag": F.lit(False)})
    if spec.surrogate_key:
        order = list(order_by) if order_by else [F.col(k).asc_nulls_first() for k in spec.keys]
        rows = dense_surrogate_key(rows, order, spec.surrogate_key, spec.key_base)
    return rows.select(*spec.output_columns)
