"""Brand reporting over the prescription fact: volumes, reach, deciles and approximate metrics.

All of these group the fact after joining it to the fixed-size product table, which Spark
broadcasts by its size estimate; every aggregate combines map-side first, so a product or
prescriber holding a large share of the fact does not concentrate rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir
from dimforge.operators.keys import dense_surrogate_key
from dimforge.plans.summary import BRAND, known_prescribers
from dimforge.sources.tables import TableFolder, Warehouse


def _product_fact(fact: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Fact rows of known products with their ``brand_id``; NULL and unknown products drop out."""
    prods = products.select("internal_prod_id", "brand_id", "brand_name")
    return fact.select("internal_prod_id", *cols).join(prods, "internal_prod_id", "inner")


def brand_weekly_volume(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total and new prescriptions, fact rows and distinct prescribers per brand and week."""
    rows = _product_fact(fact, products, "prof_id", "date_id_week", "trx_cnt", "nrx_cnt")
    return rows.groupBy("brand_id", F.col("date_id_week").alias("week")).agg(
        F.sum("trx_cnt").alias("trx"), F.sum("nrx_cnt").alias("nrx"),
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("prof_id").alias("prescribers"))


def prescribers_per_brand_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Exact distinct prescribers per brand and month."""
    rows = _product_fact(fact, products, "prof_id", "date_id_mth")
    return rows.groupBy("brand_id", F.col("date_id_mth").alias("month")).agg(
        F.count_distinct("prof_id").alias("prescribers"))


def prescriber_sketches(fact: DataFrame, products: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of the prescribers per brand and week.

    The sketches are built map-side and merged in the shuffle, so no group's prescribers are ever
    gathered; stored, they can be unioned into months or brands without re-reading the fact.
    Below a few thousand distinct values a sketch keeps its values' hashes, so small groups are
    counted exactly; above, the relative standard error is about 1.04 / sqrt(2 ** ``lg_config_k``).
    """
    rows = _product_fact(fact, products, "prof_id", "date_id_week")
    return rows.groupBy("brand_id", F.col("date_id_week").alias("week")).agg(
        F.hll_sketch_agg("prof_id", lg_config_k).alias("prescriber_sketch"))


def approx_prescribers_per_brand_week(fact: DataFrame, products: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct prescribers per brand and week, estimated from HyperLogLog sketches."""
    return prescriber_sketches(fact, products, lg_config_k).select(
        "brand_id", "week", F.hll_sketch_estimate("prescriber_sketch").alias("approx_prescribers"))


def approx_prescribers_per_brand(weekly_sketches: DataFrame) -> DataFrame:
    """All-time distinct prescribers per brand, by unioning stored weekly sketches.

    Reads only the sketch table (one row per brand and week), never the fact.
    """
    return weekly_sketches.groupBy("brand_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("prescriber_sketch")).alias("approx_prescribers"))


def approx_prescribers_per_period(weekly_sketches: DataFrame) -> DataFrame:
    """Distinct prescribers per brand and calendar month and quarter, by unioning stored weekly sketches.

    A week belongs to the period that holds its date; rows without a week form one group per grain.
    """
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("week", g).cast("date").alias("period_start"))
                                 for g in ("month", "quarter")]))
    return weekly_sketches.select("brand_id", "prescriber_sketch", grains.alias("_p")).groupBy(
        F.col("_p.grain").alias("grain"), "brand_id", F.col("_p.period_start").alias("period_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("prescriber_sketch")).alias("approx_prescribers"))


def _prescriber_totals(fact: DataFrame, products: DataFrame, prescribers: DataFrame,
                       brand: str | None) -> DataFrame:
    prods = products.select("internal_prod_id", "brand_id", "brand_name")
    if brand is not None:
        prods = prods.filter(F.col("brand_name") == F.lit(brand))
    rows = fact.select("prof_id", "internal_prod_id", "trx_cnt").filter(F.col("prof_id").isNotNull()).join(
        prods.select("internal_prod_id", "brand_id"), "internal_prod_id", "inner")
    keys = ["prof_id"] if brand is not None else ["brand_id", "prof_id"]
    totals = rows.groupBy(*keys).agg(F.sum("trx_cnt").alias("total_trx"))
    return known_prescribers(totals, prescribers)


def approx_trx_percentiles_by_brand(fact: DataFrame, products: DataFrame, prescribers: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-prescriber volume for each brand.

    Per-prescriber totals are aggregated first; the percentiles are mergeable quantile sketches,
    so no brand's totals are ever gathered in one place. Rank error is at most N / ``accuracy``.
    """
    totals = _prescriber_totals(fact, products, prescribers, None).filter(F.col("total_trx").isNotNull())
    return totals.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.percentile_approx("total_trx", [0.5, 0.9], accuracy).alias("_p")).select(
        "brand_id", "prescribers", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def prescriber_trx_deciles(fact: DataFrame, products: DataFrame, prescribers: DataFrame,
                           brand: str = BRAND, groups: int = 10) -> DataFrame:
    """A brand's prescribers ranked by total prescriptions into ``groups`` near-equal volume groups.

    The fact is read once. Ranks come from the dense numbering; the group of a rank follows from the total count alone
    (read once as a number): ``min(groups, N)`` groups whose sizes differ by at most one,
    larger groups first, the first group getting the highest decile.
    """
    totals = _prescriber_totals(fact, products, prescribers, brand).filter(F.col("total_trx") > 0)
    checkpoint_dir(fact.sparkSession)
    totals = totals.checkpoint()  # one row per prescriber, counted and ranked below
    ranked = dense_surrogate_key(totals, [F.col("total_trx").desc(), F.col("prof_id").asc()], "_rank", base=0)
    n = totals.count()
    if n == 0:
        return ranked.select("prof_id", "total_trx", F.lit(None).cast("int").alias("decile"))
    k = min(groups, n)
    size, big = n // k, n % k
    cut = big * (size + 1)
    r = F.col("_rank")
    group = F.when(r < cut, F.floor(r / (size + 1))).otherwise(big + F.floor((r - cut) / size))
    return ranked.select("prof_id", "total_trx", (F.lit(groups) - group).cast("int").alias("decile"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def brand_weekly_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return brand_weekly_volume(src("rx_fact"), src("products"))


def prescribers_per_brand_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return prescribers_per_brand_month(src("rx_fact"), src("products"))


def approx_prescribers_per_brand_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return approx_prescribers_per_brand_week(src("rx_fact"), src("products"))


def _stored_sketches(spark: SparkSession, source_dir: str, warehouse: Warehouse | None) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return (warehouse or Warehouse(spark)).replace(prescriber_sketches(src("rx_fact"), src("products")), "dw",
                                                   "prescriber_sketches_weekly")


def approx_prescribers_per_brand_job(spark: SparkSession, source_dir: str,
                                     warehouse: Warehouse | None = None) -> DataFrame:
    """Store the weekly prescriber sketches, then roll them up into all-time reach per brand."""
    return approx_prescribers_per_brand(_stored_sketches(spark, source_dir, warehouse))


def prescriber_brand_summary_from_sketches_job(spark: SparkSession, source_dir: str,
                                               warehouse: Warehouse | None = None) -> DataFrame:
    """Store the weekly prescriber sketches, then roll them up into monthly and quarterly reach."""
    return approx_prescribers_per_period(_stored_sketches(spark, source_dir, warehouse))


def approx_trx_percentiles_by_brand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return approx_trx_percentiles_by_brand(src("rx_fact"), src("products"), src("prescribers"))


def prescriber_trx_deciles_job(spark: SparkSession, source_dir: str, brand: str = BRAND) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return prescriber_trx_deciles(src("rx_fact"), src("products"), src("prescribers"), brand)
