"""Load audit: latest commit per table, the audit log, and run durations.

The commit history is an ordinary table of load events (one row per commit), so "latest load" is a
grouped top-1: ``max_by`` over (load time, version), which combines map-side, so a table reloaded
far more often than the rest still reaches the reducer as one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.functions.dates import duration_label, elapsed_seconds, local_time_label
from dimforge.sources.tables import TableFolder, Warehouse


def latest_load(history: DataFrame, succeeded_only: bool = True) -> DataFrame:
    """Newest commit per lower-cased table name: greatest ``load_ts``, ties by greatest ``version``."""
    rows = history.filter(F.col("status") == "SUCCEEDED") if succeeded_only else history
    newest = F.max_by(F.struct("version", "load_ts", "user_name"), F.struct("load_ts", "version"))
    return rows.groupBy(F.lower("table_name").alias("table_name")).agg(newest.alias("_c")).select(
        "table_name", "_c.version", "_c.load_ts", "_c.user_name")


def load_audit_log(history: DataFrame, monitored: DataFrame, ctx: RunContext) -> DataFrame:
    """One audit row per monitored table (column ``table_name``, case ignored).

    Tables without a succeeded commit fall back to the run time and user, marked ``is_fallback``.
    """
    names = monitored.select(F.lower("table_name").alias("qualified_name")).filter(
        F.col("qualified_name").isNotNull()).distinct()
    latest = latest_load(history).withColumnRenamed("table_name", "qualified_name")
    rows = names.join(latest, "qualified_name", "left")
    fallback = F.col("version").isNull()
    return rows.select(
        F.lit(ctx.client).alias("client"), F.lit(ctx.environment).alias("environment"),
        F.lit(ctx.scenario).alias("scenario_name"),
        F.expr("substring(qualified_name, instr(qualified_name, '.') + 1)").alias("table_name"),
        "qualified_name",
        F.when(fallback, ctx.ts_ntz()).otherwise(F.col("load_ts")).alias("load_time"),
        F.when(fallback, ctx.user_col()).otherwise(F.col("user_name")).alias("run_by"),
        fallback.alias("is_fallback"))


def run_duration(history: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Elapsed wall time of each load run with a readable label and a local start-time label."""
    runs = history.groupBy("run_id").agg(F.min("start_ts").alias("run_start"), F.max("load_ts").alias("run_end"))
    secs = elapsed_seconds("run_start", "run_end")
    return runs.select("run_id", "run_start", "run_end", secs.cast("long").alias("total_run_time_seconds"),
                       duration_label(secs).alias("duration_label"),
                       local_time_label("run_start", zone).alias("start_label"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def latest_load_per_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_load(TableFolder(spark, source_dir)("load_history"))


def run_duration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_duration(TableFolder(spark, source_dir)("load_history"))


def load_audit_log_job(spark: SparkSession, history: DataFrame, monitored: DataFrame,
                       ctx: RunContext | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Append this run's audit rows to ``audit.load_audit_log`` and return them."""
    rows = load_audit_log(history, monitored, ctx or RunContext())
    (warehouse or Warehouse(spark)).append(rows, "audit", "load_audit_log")
    return rows
