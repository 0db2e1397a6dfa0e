"""Text files for outside vendors, who read back exactly what the warehouse holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.quality import rx_fact_quarantine
from dimforge.sources.landing import EXACT_READ, EXACT_TEXT
from dimforge.sources.tables import TableFolder, Warehouse

VOLUMES = ("brand_id bigint, prof_id bigint, npi string, last_name string, city string, date_id_week date, "
           "trx_cnt double, nrx_cnt double")


def vendor_volumes(fact: DataFrame, products: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Weekly volumes of each brand and prescriber over the valid fact rows, with who the prescriber is.

    The fact is summed up before it meets the prescribers' names. Products without a brand count
    as one brand, NULL.
    """
    valid = rx_fact_quarantine(fact, prescribers, products).where(F.col("reason") == "valid")
    weekly = (valid.join(products.select("internal_prod_id", "brand_id"), "internal_prod_id")
              .groupBy("brand_id", "prof_id", "date_id_week")
              .agg(F.sum("trx_cnt").alias("trx_cnt"), F.sum("nrx_cnt").alias("nrx_cnt")))
    named = weekly.join(prescribers.select("prof_id", "npi", "last_name", "city"), "prof_id")
    return named.select(*(column.split()[0] for column in VOLUMES.split(", ")))


def export_by_brand(volumes: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Replace an export with one folder of comma-separated files per brand; returns what they hold.

    All files are swapped in together, so a brand that has no rows any more leaves none behind. A
    brand's rows are brought together to write few files, and a large brand is split over several.
    """
    dealt = volumes.hint("rebalance", "brand_id")
    path = warehouse.replace_files(dealt.write.partitionBy("brand_id").options(**EXACT_TEXT).csv, "export", name)
    return volumes.sparkSession.read.schema(VOLUMES).options(**EXACT_READ).csv(path).select(volumes.columns)


def vendor_file_export_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export each brand's weekly prescriber volumes."""
    src = TableFolder(spark, source_dir)
    volumes = vendor_volumes(src("rx_fact"), src("products"), src("prescribers"))
    return export_by_brand(volumes, warehouse or Warehouse(spark), "vendor_volumes")
