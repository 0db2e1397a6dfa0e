"""Streaming versions of the prescriber summary, the load monitor and the landing-feed watch.

With ``available_now`` (the default) a build processes every file present, stops and returns the
published table; otherwise it keeps running and returns the started ``StreamingQuery``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.functions.paths import path_date, path_feed
from dimforge.operators.activity import activity_span
from dimforge.plans.exclusions import DIMENSION_COLUMNS, sync_stored_exclusions
from dimforge.plans.summary import BRAND, DATA_WEEK, KEYS, brand_fact, finish, known_prescribers
from dimforge.sources.tables import TableFolder, Warehouse
from dimforge.streaming.common import parquet_stream, run_batches, run_complete, stream_location


def prescriber_summary_stream(spark: SparkSession, fact_path: str, products: DataFrame, prescribers: DataFrame,
                              warehouse: Warehouse, brand: str = BRAND, data_week: dt.date | str = DATA_WEEK,
                              ctx: RunContext | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True, table: str | None = None) -> DataFrame:
    """Keep one brand's summary current as fact files land; late rows still move first and last.

    No watermark is set: the state holds one row per (prescriber, brand), bounded by the
    dimensions rather than by the fact, and a row arriving weeks late updates its group like any
    other. Each batch publishes the summary for the prescribers known at that moment.
    """
    ctx = ctx or RunContext()
    checkpoint, table = stream_location(spark, warehouse, "prescriber_summary_stream", fact_path, table)
    spans = activity_span(brand_fact(parquet_stream(spark, fact_path, max_files_per_trigger), products, brand), KEYS)

    def publish(batch: DataFrame):
        warehouse.replace(finish(known_prescribers(batch, prescribers), data_week, ctx), "dw", table)

    query = run_complete(spans, publish, checkpoint, table, available_now)
    return warehouse.read("dw", table) if available_now else query


def load_audit_stream(spark: SparkSession, history_path: str, warehouse: Warehouse,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      table: str | None = None) -> DataFrame:
    """Each table's newest succeeded commit, kept current as commit records arrive in any order."""
    checkpoint, table = stream_location(spark, warehouse, "load_audit_stream", history_path, table)
    rows = parquet_stream(spark, history_path, max_files_per_trigger).filter(F.col("status") == "SUCCEEDED")
    newest = F.max_by(F.struct("version", "load_ts", "user_name"), F.struct("load_ts", "version"))
    latest = rows.groupBy(F.lower("table_name").alias("table_name")).agg(newest.alias("_c"))

    def publish(batch: DataFrame):
        warehouse.replace(batch.select("table_name", "_c.version", "_c.load_ts", "_c.user_name"), "audit", table)

    query = run_complete(latest, publish, checkpoint, table, available_now)
    return warehouse.read("audit", table) if available_now else query


def landing_feed_watch_stream(spark: SparkSession, listing_path: str, warehouse: Warehouse,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              table: str | None = None) -> DataFrame:
    """Each landing feed's newest file date, kept current as listing rows arrive; repeats count once."""
    checkpoint, table = stream_location(spark, warehouse, "landing_feed_watch", listing_path, table)
    files = parquet_stream(spark, listing_path, max_files_per_trigger).select(
        path_feed("path").alias("feed"), path_date("path").alias("file_date"))
    latest = files.groupBy("feed").agg(F.max("file_date").alias("latest_date"))
    query = run_complete(latest, lambda batch: warehouse.replace(batch, "dw", table), checkpoint, table,
                         available_now)
    return warehouse.read("dw", table) if available_now else query


def exclusion_dim_sync_stream(spark: SparkSession, extracts_path: str, prior: DataFrame, warehouse: Warehouse,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              table: str | None = None) -> DataFrame:
    """Keep the exclusion dimension in step with weekly extracts as their files arrive, oldest first.

    The stored dimension carries the date of the last extract it has taken in, so table and progress
    change in one swap, and a batch that a restart brings again changes nothing. An extract with two
    different rows for one key stops the stream; the dimension keeps the state before it.
    """
    checkpoint, table = stream_location(spark, warehouse, "exclusion_dim_sync", extracts_path, table)
    extracts = parquet_stream(spark, extracts_path, max_files_per_trigger)
    query = run_batches(extracts, lambda batch: sync_stored_exclusions(batch, prior, warehouse, table), checkpoint, table, available_now)
    return warehouse.read("dw", table).select(*DIMENSION_COLUMNS) if available_now else query


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def prescriber_summary_stream_job(spark: SparkSession, source_dir: str,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return prescriber_summary_stream(spark, src.path("rx_fact"), src("products"), src("prescribers"),
                                     warehouse or Warehouse(spark))


def load_audit_stream_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return load_audit_stream(spark, TableFolder(spark, source_dir).path("load_history"),
                             warehouse or Warehouse(spark))


def landing_feed_watch_stream_job(spark: SparkSession, source_dir: str,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    return landing_feed_watch_stream(spark, TableFolder(spark, source_dir).path("landing_files"),
                                     warehouse or Warehouse(spark))


def exclusion_dim_sync_stream_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return exclusion_dim_sync_stream(spark, src.path("exclusion_extracts"), src("exclusion_dim"), warehouse or Warehouse(spark))
