"""Prescriber x brand activity summary.

For each known prescriber and brand: the first and last week and month with a prescription, and
whether the prescriber wrote in one period only (``NEW``) or in several (``REPEAT``), at both
grains.

Plan, as Spark runs it: the fact is joined to the products of the brand (a fixed-size table that
Spark broadcasts by its size estimate), then grouped by (prescriber, brand) with ``min``/``max``,
which combine map-side, so a prescriber holding a large share of the fact costs one row per input
partition in the shuffle. Only the aggregate, one row per (prescriber, brand), is joined to the
prescriber keys; the fact itself is never shuffled by prescriber.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.operators.activity import activity_span, classify_spans, merge_spans
from dimforge.operators.validate import reconcile
from dimforge.sources.tables import TableFolder, Warehouse

DATA_WEEK = dt.date(2024, 12, 27)
BRAND = "VELORIX"
KEYS = ("prof_id", "brand_id")
SUMMARY_COLUMNS = ("prof_id", "brand_id", "first_rx_week", "first_rx_mth", "last_rx_week", "last_rx_mth",
                   "writer_type", "writer_type_mth", "rx_data_date", "refresh_date")
SPANS = "prescriber_product_spans"
VOLATILE = ("rx_data_date", "refresh_date")


def brand_fact(fact: DataFrame, products: DataFrame, brand: str | None = None,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with a prescriber, joined to their product's brand.

    ``brand`` keeps only products whose ``brand_name`` equals it exactly; ``None`` keeps every
    product. Rows with NULL or unknown products drop out.
    """
    prods = products.select("internal_prod_id", "brand_id", "brand_name")
    if brand is not None:
        prods = prods.filter(F.col("brand_name") == F.lit(brand))
    rows = fact.select("prof_id", "internal_prod_id", "date_id_week", "date_id_mth", *extra).filter(
        F.col("prof_id").isNotNull())
    return rows.join(prods.select("internal_prod_id", "brand_id"), "internal_prod_id", "inner")


def known_prescribers(df: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Keep rows whose ``prof_id`` is in the prescriber master (an inner join on distinct keys)."""
    keys = prescribers.select("prof_id").filter(F.col("prof_id").isNotNull()).dropDuplicates(["prof_id"])
    return df.join(keys, "prof_id", "inner")


def brand_spans(fact: DataFrame, products: DataFrame, prescribers: DataFrame, brand: str | None) -> DataFrame:
    """First and last week and month per known (prescriber, brand)."""
    spans = activity_span(brand_fact(fact, products, brand), KEYS)
    return known_prescribers(spans, prescribers)


def finish(spans: DataFrame, data_week: dt.date | str, ctx: RunContext) -> DataFrame:
    return classify_spans(spans, data_week, ctx).select(*SUMMARY_COLUMNS)


def prescriber_brand_summary(fact: DataFrame, products: DataFrame, prescribers: DataFrame,
                             brand: str = BRAND, data_week: dt.date | str = DATA_WEEK,
                             ctx: RunContext | None = None) -> DataFrame:
    """The summary for one brand, matched exactly on ``brand_name``."""
    return finish(brand_spans(fact, products, prescribers, brand), data_week, ctx or RunContext())


def prescriber_summary_all_brands(fact: DataFrame, products: DataFrame, prescribers: DataFrame,
                                  data_week: dt.date | str = DATA_WEEK,
                                  ctx: RunContext | None = None) -> DataFrame:
    """The summary for every brand at once; products sharing a ``brand_id`` are one brand."""
    return finish(brand_spans(fact, products, prescribers, None), data_week, ctx or RunContext())


def summary_incremental(stored: DataFrame, increment: DataFrame, products: DataFrame, prescribers: DataFrame,
                        brand: str = BRAND, data_week: dt.date | str = DATA_WEEK,
                        ctx: RunContext | None = None) -> DataFrame:
    """Bring a stored summary up to date with newly landed fact rows, late ones included.

    The increment's spans are merged with the stored spans (least firsts, greatest lasts) and the
    writer types are recomputed, so history is never re-read. Because ``min`` and ``max`` are
    idempotent, merging the same increment twice gives the same table. The merged spans are
    kept for the prescribers known today, as a rebuild would.
    """
    new_spans = activity_span(brand_fact(increment, products, brand), KEYS)
    old_spans = stored.select(*KEYS, "first_rx_week", "first_rx_mth", "last_rx_week", "last_rx_mth")
    merged = known_prescribers(merge_spans(old_spans.unionByName(new_spans), KEYS), prescribers)
    return finish(merged, data_week, ctx or RunContext())


def read_data_week(control: DataFrame) -> dt.date:
    """The data week from a control table's first column; anything but one row raises."""
    rows = control.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the control table of the data week must hold exactly one row")
    return rows[0][0]


def new_writers_per_week(summary: DataFrame) -> DataFrame:
    """Per brand and first week: prescribers who started then, and how many are still ``NEW``."""
    return (summary.filter(F.col("first_rx_week").isNotNull())
            .groupBy("brand_id", F.col("first_rx_week").alias("week"))
            .agg(F.count(F.lit(1)).alias("new_writers"),
                 F.count_if(F.col("writer_type") == "NEW").alias("still_single_week")))


def writer_mix_by_specialty(summary: DataFrame, prescribers: DataFrame, specialties: DataFrame) -> DataFrame:
    """NEW/REPEAT writers per specialty group; a code listed twice uses its least group code."""
    groups = specialties.filter(F.col("spec_cd").isNotNull()).groupBy("spec_cd").agg(
        F.min("spec_grp_cd").alias("spec_grp_cd"))
    codes = prescribers.select("prof_id", "spec_cd").dropDuplicates(["prof_id"])
    rows = summary.select("prof_id", "writer_type").join(codes, "prof_id", "left").join(groups, "spec_cd", "left")
    return rows.groupBy("spec_grp_cd", "writer_type").agg(F.count(F.lit(1)).alias("writers"))


def reconcile_summary(actual: DataFrame, trusted: DataFrame) -> DataFrame:
    """Differences between a summary and a trusted copy, ignoring the run-dependent dates."""
    return reconcile(actual, trusted, ignore=VOLATILE)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def _inputs(spark: SparkSession, source_dir: str):
    src = TableFolder(spark, source_dir)
    return src("rx_fact"), src("products"), src("prescribers")


def prescriber_brand_summary_job(spark: SparkSession, source_dir: str, brand: str = BRAND,
                                 data_week: dt.date | str = DATA_WEEK, ctx: RunContext | None = None,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Build one brand's summary and replace the ``dw.prescriber_brand_summary`` table."""
    fact, products, prescribers = _inputs(spark, source_dir)
    result = prescriber_brand_summary(fact, products, prescribers, brand, data_week, ctx)
    return (warehouse or Warehouse(spark)).replace(result, "dw", "prescriber_brand_summary")


def prescriber_summary_all_brands_job(spark: SparkSession, source_dir: str,
                                      data_week: dt.date | str = DATA_WEEK, ctx: RunContext | None = None,
                                      warehouse: Warehouse | None = None) -> DataFrame:
    """Build the all-brand summary and replace the ``dw.prescriber_summary_all_brands`` table."""
    fact, products, prescribers = _inputs(spark, source_dir)
    result = prescriber_summary_all_brands(fact, products, prescribers, data_week, ctx)
    return (warehouse or Warehouse(spark)).replace(result, "dw", "prescriber_summary_all_brands")


def refresh_summary(fact: DataFrame, products: DataFrame, prescribers: DataFrame, warehouse: Warehouse,
                    brand: str | None = BRAND, data_week: dt.date | str = DATA_WEEK, ctx: RunContext | None = None,
                    table: str = "prescriber_brand_summary") -> DataFrame:
    """Bring the stored summary of a brand (``None``: of all) up to date with the fact rows landed since the last run.

    The state is ``dw.prescriber_product_spans``, first and last periods per prescriber and product
    for every brand and also for prescribers unknown so far, and a one-row mark beside it (the
    greatest ``load_ts`` already merged). Only rows with a later ``load_ts`` are read, a filter that
    Parquet applies to row groups. Brand and master are applied when publishing ``dw.<table>``, so
    a prescriber or product that is added later brings its whole history. A run that stops before
    moving the mark merges the same rows again on the next run, which changes nothing because
    spans merge with ``min`` and ``max``. Loads are assumed to stamp ``load_ts`` later than every
    row of earlier loads.
    """
    wh = warehouse
    keys = ("prof_id", "internal_prod_id")
    known = wh.exists("dw", SPANS) and wh.exists("dw", f"{SPANS}_mark")
    mark = wh.read("dw", f"{SPANS}_mark").first()["merged_through"] if known else None
    landed = fact if mark is None else fact.filter(F.col("load_ts") > F.lit(mark))
    high = landed.agg(F.max("load_ts").alias("_new")).select(
        F.coalesce("_new", F.lit(mark).cast("timestamp_ntz")).alias("merged_through"))
    spans = activity_span(landed.filter("prof_id is not null and internal_prod_id is not null"), keys)
    if known:
        spans = merge_spans(wh.read("dw", SPANS).unionByName(spans), keys)
    spans = wh.replace(spans, "dw", SPANS)
    wh.replace(high, "dw", f"{SPANS}_mark")
    wanted = F.lit(True) if brand is None else F.col("brand_name") == F.lit(brand)
    of_brand = products.filter(wanted).select("internal_prod_id", "brand_id")
    merged = merge_spans(spans.join(of_brand, "internal_prod_id").drop("internal_prod_id"), KEYS)
    return wh.replace(finish(known_prescribers(merged, prescribers), data_week, ctx or RunContext()), "dw", table)


def prescriber_summary_incremental_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                                       brand: str = BRAND, data_week: dt.date | str = DATA_WEEK,
                                       ctx: RunContext | None = None,
                                       table: str = "prescriber_brand_summary") -> DataFrame:
    """:func:`refresh_summary` over the input tables in ``source_dir``."""
    fact, products, prescribers = _inputs(spark, source_dir)
    return refresh_summary(fact, products, prescribers, warehouse or Warehouse(spark), brand, data_week, ctx, table)


def new_writers_per_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, products, prescribers = _inputs(spark, source_dir)
    return new_writers_per_week(prescriber_summary_all_brands(fact, products, prescribers))


def writer_mix_by_specialty_job(spark: SparkSession, source_dir: str, brand: str = BRAND) -> DataFrame:
    fact, products, prescribers = _inputs(spark, source_dir)
    summary = prescriber_brand_summary(fact, products, prescribers, brand)
    return writer_mix_by_specialty(summary, prescribers, TableFolder(spark, source_dir)("specialties"))
