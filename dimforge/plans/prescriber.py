"""The prescriber dimension: fingerprints, change detection and the sync with the master snapshot.

The dimension is keyed by ``prof_id`` and carries the surrogate key ``prof_sk``. Its fingerprint is
``hash_skip_nulls`` over ``prof_id`` and the eleven attributes. Every step below is one lazy
plan: scans of the snapshot and the stored dimension, one join on ``prof_id``, one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.functions.hashing import hash_concat, hash_encoding, hash_fill_nulls, hash_skip_nulls
from dimforge.operators import changes
from dimforge.operators.dimension import (
    DimensionSpec,
    insert_missing,
    merge_update,
    rebuild_dimension,
    sync_dimension,
)
from dimforge.operators.keys import dense_surrogate_key
from dimforge.operators.validate import reconcile
from dimforge.sources.tables import TableFolder, Warehouse

ATTRIBUTES = ("first_name", "middle_initial", "last_name", "npi", "spec_cd", "prof_type", "address_line",
              "city", "state", "zip", "status")
HASHED = ("prof_id",) + ATTRIBUTES
DIM_COLUMNS = ("prof_sk", "prof_id") + ATTRIBUTES + ("dw_hash", "add_date", "change_date", "dirty_flag")


def fingerprint():
    """The prescriber fingerprint: non-NULL values of key and attributes joined by ``|``."""
    return hash_skip_nulls(list(HASHED))


SPEC = DimensionSpec(keys=("prof_id",), attributes=ATTRIBUTES, fingerprint=fingerprint,
                     surrogate_key="prof_sk")


def with_fingerprint(prescribers: DataFrame) -> DataFrame:
    return prescribers.select(*HASHED).withColumn("dw_hash", fingerprint())


def stored_dimension(dim: DataFrame) -> DataFrame:
    """The stored dimension with its control columns in their warehouse types."""
    return dim.select(*[F.col(c).cast("timestamp").alias(c) if c in ("add_date", "change_date") else F.col(c)
                        for c in DIM_COLUMNS])


def prescriber_fingerprints(prescribers: DataFrame) -> DataFrame:
    """All three fingerprint recipes per prescriber, in text and byte forms."""
    skip = hash_skip_nulls(list(HASHED))
    return prescribers.select(
        "prof_id",
        skip.alias("hash_skip_nulls"),
        hash_fill_nulls(list(HASHED)).alias("hash_fill_nulls"),
        hash_concat(list(HASHED)).alias("hash_concat"),
        hash_encoding(skip, "bytes").alias("hash_bytes"),
        hash_encoding(skip, "text_bytes").alias("hash_text_bytes"),
    )


def prescriber_change_set(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Each prescriber key classed insert, update, delete or unchanged."""
    return changes.change_set(dim, prescribers, ["prof_id"], ATTRIBUTES, values=ATTRIBUTES, carry=["prof_sk"]) \
        .select("prof_id", "change_type", "prof_sk", *ATTRIBUTES)


def prescriber_changed_rows(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    return changes.changed_rows(dim, with_fingerprint(prescribers), ["prof_id"])


def prescriber_new_rows(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    return changes.new_rows(prescribers, dim, ["prof_id"])


def prescriber_stale_rows(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    return changes.stale_rows(stored_dimension(dim), with_fingerprint(prescribers))


def prescriber_delete_absent(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    return changes.delete_absent(stored_dimension(dim), with_fingerprint(prescribers))


def prescriber_changed_carry_key(dim: DataFrame, prescribers: DataFrame) -> DataFrame:
    return changes.lookup_changed(with_fingerprint(prescribers), dim, ["prof_id"], "prof_sk")


def dense_prescriber_keys(prescribers: DataFrame) -> DataFrame:
    """Gap-free ``prof_sk`` from 10,000,000 in ``prof_id`` order."""
    return dense_surrogate_key(prescribers.select("prof_id"), [F.col("prof_id").asc_nulls_first()], "prof_sk")


def reconcile_prescriber_dim(prescribers: DataFrame, dim: DataFrame) -> DataFrame:
    """Bag differences between the snapshot and the dimension, without the volatile ``update_ts``."""
    return reconcile(prescribers, dim, ignore=["update_ts"])


def prescribers_unknown_specialty(prescribers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Prescribers whose ``spec_cd`` is ``NOT IN`` the specialty codes, under SQL NULL rules."""
    return changes.not_in(prescribers, specialties, "spec_cd")


def reset_dirty_flags(dim: DataFrame) -> DataFrame:
    return changes.update_where(dim, {"dirty_flag": F.lit(False)})


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def _pair(spark: SparkSession, source_dir: str):
    src = TableFolder(spark, source_dir)
    return src("prescriber_dim"), src("prescribers")


def _store(spark, warehouse, df, name="prescriber_dim"):
    return (warehouse or Warehouse(spark)).replace(df, "dw", name)


def prescriber_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_fingerprints(TableFolder(spark, source_dir)("prescribers"))


def prescriber_dim_sync_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Sync the dimension with today's snapshot and replace ``dw.prescriber_dim``."""
    dim, src = _pair(spark, source_dir)
    return _store(spark, warehouse, sync_dimension(stored_dimension(dim), src, SPEC, ctx or RunContext()))


def prescriber_change_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_change_set(*_pair(spark, source_dir))


def prescriber_dim_rebuild_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the dimension from the snapshot alone and replace ``dw.prescriber_dim``."""
    src = TableFolder(spark, source_dir)("prescribers")
    return _store(spark, warehouse, rebuild_dimension(src, SPEC, ctx or RunContext()))


def prescriber_merge_update_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                                warehouse: Warehouse | None = None) -> DataFrame:
    dim, src = _pair(spark, source_dir)
    return _store(spark, warehouse, merge_update(stored_dimension(dim), src, SPEC, ctx or RunContext()))


def prescriber_insert_new_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                              warehouse: Warehouse | None = None) -> DataFrame:
    dim, src = _pair(spark, source_dir)
    return _store(spark, warehouse, insert_missing(stored_dimension(dim), src, SPEC, ctx or RunContext()))


def prescriber_delete_absent_job(spark: SparkSession, source_dir: str,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    return _store(spark, warehouse, prescriber_delete_absent(*_pair(spark, source_dir)))


def prescriber_changed_carry_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_changed_carry_key(*_pair(spark, source_dir))


def prescriber_changed_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_changed_rows(*_pair(spark, source_dir))


def prescriber_new_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_new_rows(*_pair(spark, source_dir))


def prescriber_stale_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return prescriber_stale_rows(*_pair(spark, source_dir))


def dense_prescriber_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dense_prescriber_keys(TableFolder(spark, source_dir)("prescribers"))


def reconcile_prescriber_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, src = _pair(spark, source_dir)
    return reconcile_prescriber_dim(src, dim)


def prescribers_unknown_specialty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return prescribers_unknown_specialty(src("prescribers"), src("specialties"))


def reset_dirty_flags_job(spark: SparkSession, warehouse: Warehouse, name: str = "prescriber_dim",
                          layer: str = "dw") -> DataFrame:
    """Clear the dirty flags of a stored dimension and store it back under its own name."""
    return warehouse.rewrite(layer, name, reset_dirty_flags)
