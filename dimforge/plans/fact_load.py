"""The warehouse's weekly prescription fact, loaded from whatever has landed since the load before.

Late rows change weeks that are stored already. So the fact is kept in one partition per week, and a
load writes whole new versions of just the weeks that its rows belong to. These versions and the load
time reached are stored first, under one name that appears in a single step, and then moved into
place. A load that stops before that name appears has changed nothing; one that stops later is
completed by the next, which moves what hasn't moved yet. Sums are never added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.quality import FACT_COLUMNS
from dimforge.sources.tables import TableFolder, Warehouse

TABLE, MARK = "rx_weekly_fact", "rx_weekly_fact_mark"
PENDING, DONE = "rx_weekly_fact_pending", "rx_weekly_fact_last_load"
KEY = ("prof_id", "internal_prod_id", "date_id_week", "channel")
COLUMNS = ("prof_id bigint, internal_prod_id bigint, date_id_week date, channel string, date_id_mth date, prof_sk bigint, "
           "trx_cnt double, nrx_cnt double, fact_rows bigint, last_load_ts timestamp_ntz")
PARTITION = "stored_week"


def stored_fact(warehouse: Warehouse) -> DataFrame:
    """The stored fact, with the text of its week (``none`` for NULL) in :data:`PARTITION`; empty before the first load."""
    schema = f"{COLUMNS}, {PARTITION} string"
    if not warehouse.folders("dw", TABLE):
        return warehouse.spark.createDataFrame([], schema)
    return warehouse.spark.read.schema(schema).parquet(warehouse.path("dw", TABLE))


def summed(rows: DataFrame) -> DataFrame:
    """One row per key; sums ignore NULLs, and NULL key parts form groups of their own."""
    return rows.groupBy(*KEY).agg(F.max("date_id_mth").alias("date_id_mth"), F.sum("trx_cnt").alias("trx_cnt"), F.sum("nrx_cnt").alias("nrx_cnt"),
                                  F.sum("fact_rows").alias("fact_rows"), F.max("last_load_ts").alias("last_load_ts"))


def corrected_weeks(landed: DataFrame, stored: DataFrame, dimension: DataFrame) -> DataFrame:
    """All rows of the weeks that the landed rows belong to, with these added and surrogate keys looked up.

    Exact copies of a landed row count once. The number of weeks grows with the calendar only, so their
    list prunes the stored partitions. The dimension meets the sums, not the single rows, so a prescriber
    with a large share of the fact has few rows there.
    """
    week = F.coalesce(F.col("date_id_week").cast("string"), F.lit("none"))
    weeks = [r[0] for r in landed.select(week).distinct().collect()]
    once = landed.select(*FACT_COLUMNS).distinct()
    new = summed(once.withColumns({"channel": F.upper("channel"), "fact_rows": F.lit(1), "last_load_ts": F.col("load_ts").cast("timestamp_ntz")}))
    before = stored.where(F.col(PARTITION).isin(weeks)).select(new.columns)
    keys = dimension.where("prof_id is not null").groupBy("prof_id").agg(F.min("prof_sk").cast("long").alias("prof_sk"))
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return summed(before.unionByName(new)).join(keys, "prof_id", "left").select(*names, week.alias(PARTITION))


def carry_out(warehouse: Warehouse) -> None:
    """Move the weeks of a stored load into the fact, then its load time; every step can be repeated."""
    for week in warehouse.folders("dw", f"{PENDING}/weeks"):
        warehouse.rename("dw", f"{PENDING}/weeks/{week}", f"{TABLE}/{week}")
    if "mark" in warehouse.folders("dw", PENDING):
        warehouse.rename("dw", f"{PENDING}/mark", MARK)
    if warehouse.folders("dw", PENDING):
        warehouse.rename("dw", PENDING, DONE)


def load_fact(fact: DataFrame, dimension: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Take in the fact rows that landed later than those of the last load; returns the stored fact.

    Rows of a later load must have a later ``load_ts`` than all before. A surrogate key is looked up when
    its week is written. Without new rows nothing changes.
    """
    carry_out(warehouse)
    reached = warehouse.read("dw", MARK).first()[0] if warehouse.exists("dw", MARK) else None
    landed = fact if reached is None else fact.where(F.col("load_ts") > F.lit(reached))
    high = landed.agg(F.max("load_ts").cast("timestamp_ntz").alias("loaded_to"))
    high = warehouse.spark.createDataFrame(high.collect(), high.schema)
    if high.first()[0] is not None:
        weeks = corrected_weeks(landed, stored_fact(warehouse), dimension)

        def write(folder: str) -> None:
            weeks.hint("rebalance", F.col(PARTITION)).write.partitionBy(PARTITION).parquet(f"{folder}/weeks")
            high.write.parquet(f"{folder}/mark")

        warehouse.replace_files(write, "dw", PENDING)
        carry_out(warehouse)
    return stored_fact(warehouse).drop(PARTITION)


def daily_fact_load_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """:func:`load_fact` over the input tables in ``source_dir``."""
    src = TableFolder(spark, source_dir)
    return load_fact(src("rx_fact"), src("prescriber_dim"), warehouse or Warehouse(spark))
