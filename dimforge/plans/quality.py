"""Fact quality: give every delivered fact row one reason, the first defect that applies.

Reasons, in order: ``null_prescriber``, ``unknown_prescriber``, ``null_product``,
``unknown_product``, ``null_period``, ``bad_count`` (a NULL or negative count), ``duplicate``
(of k identical rows, k − 1; one goes on) and otherwise ``valid``.

Exact repeats are found by grouping identical rows per input partition first, so a row value
repeated across a large share of the fact is split by partition instead of gathered in one task;
within each value the copy in the lowest partition keeps one ``valid`` row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.lookup import spread_lookup
from dimforge.sources.tables import TableFolder, Warehouse

FACT_COLUMNS = ("prof_id", "internal_prod_id", "date_id_week", "date_id_mth", "trx_cnt", "nrx_cnt", "channel",
                "load_ts")
#: Copies of a row are written out in runs of this length, so no array grows with their number.
RUN = 4096
REASONS = ("null_prescriber", "unknown_prescriber", "null_product", "unknown_product", "null_period", "bad_count",
           "duplicate", "valid")


def _early_reason() -> Column:
    c = F.col
    return (F.when(c("prof_id").isNull(), "null_prescriber")
            .when(c("_known_prescriber").isNull(), "unknown_prescriber")
            .when(c("internal_prod_id").isNull(), "null_product")
            .when(c("_known_product").isNull(), "unknown_product")
            .when(c("date_id_week").isNull() | c("date_id_mth").isNull(), "null_period")
            .when(c("trx_cnt").isNull() | c("nrx_cnt").isNull() | (c("trx_cnt") < 0) | (c("nrx_cnt") < 0),
                  "bad_count"))


def _with_early_reason(fact: DataFrame, prescribers: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with their input partition and first defect.

    Prescribers are looked up in slices, so one that holds a large share of the fact is dealt out to
    several tasks, and so are rows without one.
    """
    known_p = prescribers.select("prof_id", F.lit(True).alias("_known_prescriber")).dropDuplicates(["prof_id"])
    known_q = products.select(F.col("internal_prod_id").alias("_kq"), F.lit(True).alias("_known_product")) \
        .filter(F.col("_kq").isNotNull()).dropDuplicates(["_kq"])
    rows = fact.select(*FACT_COLUMNS, *extra, F.spark_partition_id().alias("_part"))
    rows = spread_lookup(rows, known_p, "prof_id", ["_known_prescriber"])
    rows = rows.join(known_q, rows["internal_prod_id"] == known_q["_kq"], "left")
    return rows.select(*FACT_COLUMNS, *extra, "_part", _early_reason().alias("reason"))


def copies_by_reason(fact: DataFrame, prescribers: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Identical rows with the same early reason, counted per input partition (``_k`` copies).

    The reason is NULL for rows without a defect of their own. ``extra`` columns tell rows apart as well.
    """
    rows = _with_early_reason(fact, prescribers, products, extra)
    return rows.groupBy(*FACT_COLUMNS, *extra, "reason", "_part").agg(F.count(F.lit(1)).alias("_k"))


def rx_fact_quality_report(fact: DataFrame, prescribers: DataFrame, products: DataFrame) -> DataFrame:
    """Number of fact rows per reason, for the reasons that occur; the counts add up to the fact.

    One scan of the fact: copies are counted per row value, and each value without an earlier
    defect contributes one ``valid`` row and its other copies as ``duplicate``.
    """
    per_value = copies_by_reason(fact, prescribers, products).groupBy(*FACT_COLUMNS, "reason").agg(
        F.sum("_k").alias("_k"))
    late = F.col("reason").isNull()
    first = F.struct(F.when(late, F.lit("valid")).otherwise(F.col("reason")).alias("reason"),
                     F.when(late, F.lit(1)).otherwise(F.col("_k")).alias("_n"))
    rest = F.struct(F.lit("duplicate").alias("reason"), F.when(late, F.col("_k") - 1).otherwise(0).alias("_n"))
    counted = per_value.select(F.explode(F.array(first, rest)).alias("_r")).select("_r.*")
    return (counted.groupBy("reason").agg(F.sum("_n").cast("long").alias("fact_rows"))
            .filter(F.col("fact_rows") > 0))


def repeated(groups: DataFrame) -> DataFrame:
    """Each row ``_k`` times, numbered from 1 in ``_i``, written out in runs of :data:`RUN`."""
    runs = groups.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_k"), F.lit(RUN))))
    return runs.withColumn("_i", F.explode(F.sequence("_i", F.least(F.col("_k"), F.col("_i") + RUN - 1))))


def rx_fact_quarantine(fact: DataFrame, prescribers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row, as often as it occurs, with its reason.

    One scan of the fact. Copies of a row value are grouped per input partition, so even a value
    held by a large share of the fact is spread over as many groups as there are input
    partitions; the group in the lowest partition of each value without an earlier defect emits
    the one ``valid`` row.
    """
    groups = copies_by_reason(fact, prescribers, products)
    first = F.min("_part").over(Window.partitionBy(*FACT_COLUMNS, "reason"))
    groups = groups.withColumn("_valid", F.col("reason").isNull() & (F.col("_part") == first))
    expanded = repeated(groups.select(*FACT_COLUMNS, "reason", "_valid", "_k"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("_valid") & (F.col("_i") == 1), F.lit("valid"))
              .otherwise(F.lit("duplicate")))
    return expanded.select(*FACT_COLUMNS, reason.alias("reason"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def rx_fact_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return rx_fact_quality_report(src("rx_fact"), src("prescribers"), src("products"))


def split_fact(fact: DataFrame, prescribers: DataFrame, products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid rows to ``dw.rx_fact_clean`` and the rest, with reason, to ``dw.rx_fact_quarantine``.

    The classified fact is kept on the executors' disks until both tables are written; each is a
    full replacement, so a rerun after a stop yields the same two tables. Returns every row with
    its reason, read back from the two tables.
    """
    classified = rx_fact_quarantine(fact, prescribers, products).persist(StorageLevel.DISK_ONLY)
    clean = warehouse.replace(classified.filter(F.col("reason") == "valid").select(*FACT_COLUMNS), "dw",
                              "rx_fact_clean")
    held = warehouse.replace(classified.filter(F.col("reason") != "valid"), "dw", "rx_fact_quarantine")
    classified.unpersist()
    return clean.withColumn("reason", F.lit("valid")).unionByName(held)


def rx_fact_quarantine_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split the delivered fact into the clean fact table and the quarantine table."""
    src = TableFolder(spark, source_dir)
    return split_fact(src("rx_fact"), src("prescribers"), src("products"), warehouse or Warehouse(spark))
