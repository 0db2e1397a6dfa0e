"""Quarantined fact rows let back into the clean fact once the master tables have caught up with them.

Two stored tables change together, and a job can stop at any point between. So the release is stored
first as a whole, under one name that appears in a single step: the rows that go, as files ready for
the clean fact, and the rows that stay. A rerun finds it there and only carries it out: it moves the
files that haven't moved yet, and swaps in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir
from dimforge.plans.quality import FACT_COLUMNS, copies_by_reason, repeated
from dimforge.sources.tables import Warehouse

CLEAN, QUARANTINE = "rx_fact_clean", "rx_fact_quarantine"
PENDING, DONE = "rx_fact_release_pending", "rx_fact_released"


def judged_again(held: DataFrame, clean: DataFrame, prescribers: DataFrame, products: DataFrame) -> DataFrame:
    """Quarantined rows with ``old_reason`` and the ``reason`` that today's masters give them.

    Of identical rows one at most is ``valid``, and none if the clean fact holds that row already. Equal
    rows are counted before they are compared with the clean fact, which is read only for the weeks
    concerned.
    """
    groups = copies_by_reason(held.withColumnRenamed("reason", "old_reason"), prescribers, products, extra=("old_reason",))
    checkpoint_dir(held.sparkSession)
    groups = groups.groupBy(*FACT_COLUMNS, "old_reason", "reason").agg(F.sum("_k").alias("_k")).checkpoint()
    fit = groups.where("reason is null").groupBy(*FACT_COLUMNS).agg(F.min("old_reason").alias("_first"))
    weeks = fit.agg(F.min("date_id_week"), F.max("date_id_week")).first()
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in FACT_COLUMNS]
    there = clean.where(F.col("date_id_week").between(*(F.lit(w) for w in weeks)))
    free = fit.alias("f").join(there.alias("c"), same, "left_anti")
    both = [F.col(f"g.{c}").eqNullSafe(F.col(f"f.{c}")) for c in FACT_COLUMNS]
    goes = F.col("g.reason").isNull() & F.col("g.old_reason").eqNullSafe(F.col("f._first"))
    marked = groups.alias("g").join(free.alias("f"), both, "left").select("g.*", F.coalesce(goes, F.lit(False)).alias("_goes"))
    kept = F.struct(F.coalesce("reason", F.lit("duplicate")).alias("reason"), (F.col("_k") - F.col("_goes").cast("int")).alias("_k"))
    gone = F.struct(F.lit("valid").alias("reason"), F.col("_goes").cast("long").alias("_k"))
    rows = marked.select(*FACT_COLUMNS, "old_reason", F.explode(F.array(kept, gone)).alias("_r")).select(*FACT_COLUMNS, "old_reason", "_r.*")
    return repeated(rows.where("_k > 0")).select(*FACT_COLUMNS, "old_reason", "reason")


def plan_release(warehouse: Warehouse, prescribers: DataFrame, products: DataFrame) -> None:
    """Store the next release as a whole: ``released`` rows, the same as ``fact`` files, and the ``held`` rest."""
    rows = judged_again(warehouse.read("dw", QUARANTINE), warehouse.read("dw", CLEAN), prescribers, products).checkpoint()
    valid = rows.where("reason = 'valid'")

    def write(folder: str) -> None:
        valid.select(*FACT_COLUMNS, "old_reason").write.parquet(f"{folder}/released")
        valid.select(*FACT_COLUMNS).write.parquet(f"{folder}/fact")
        rows.where("reason <> 'valid'").select(*FACT_COLUMNS, "reason").write.parquet(f"{folder}/held")

    warehouse.replace_files(write, "dw", PENDING)


def carry_out(warehouse: Warehouse) -> None:
    """Carry out the stored release; every step can be repeated."""
    pending = warehouse.path("dw", PENDING)
    warehouse.take_files(f"{pending}/fact", "dw", CLEAN)
    warehouse.replace(warehouse.spark.read.parquet(f"{pending}/held"), "dw", QUARANTINE)
    warehouse.rename("dw", PENDING, DONE)


def release_quarantined(warehouse: Warehouse, prescribers: DataFrame, products: DataFrame) -> DataFrame:
    """Move quarantined rows that are valid by today's masters to the clean fact; returns them with ``old_reason``.

    If an earlier call was stopped half-way, its release is completed and returned instead. Rows that
    stay get their new reason. Clean rows stay, whatever the masters say today.
    """
    if not warehouse.exists("dw", f"{PENDING}/held"):
        plan_release(warehouse, prescribers, products)
    carry_out(warehouse)
    return warehouse.spark.read.parquet(f"{warehouse.path('dw', DONE)}/released")
