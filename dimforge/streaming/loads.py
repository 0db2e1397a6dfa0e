"""Live views of the warehouse's commits: working sessions of each user, and tables whose load is overdue.

Both keep runs of commits instead of the commits themselves. A late commit can only prolong a run or join
two, never split one, so the runs are all that later batches need, whatever order commits arrive in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.runs import merge_runs
from dimforge.sources.tables import TableFolder, Warehouse
from dimforge.streaming.common import parquet_stream, run_numbered_batches, stream_location

SESSION_GAP, FINAL_AFTER = dt.timedelta(minutes=30), dt.timedelta(days=1)
ALLOWED_INTERVAL = dt.timedelta(days=14)


# ---------------------------------------------------------------------------------------------
# Sessions


def add_commits(commits: DataFrame, batch: int, warehouse: Warehouse, table: str) -> None:
    """Merge a batch of commits into the stored sessions; a batch that they hold already changes nothing.

    Commits of sessions that were final before the batch go to ``<table>_late`` as well, which is stored first.
    """
    stored = warehouse.read("audit", table) if warehouse.exists("audit", table) else None
    reached = stored.agg(F.max("batch"), F.max("end")).first() if stored is not None else (None, None)
    if reached[0] is not None and reached[0] >= batch:
        return
    late = commits.where(F.col("load_ts") < F.lit(reached[1]).cast("timestamp_ntz") - F.lit(FINAL_AFTER)).withColumn("batch", F.lit(batch).cast("long"))
    if warehouse.exists("audit", f"{table}_late"):
        late = warehouse.read("audit", f"{table}_late").where(F.col("batch") < batch).unionByName(late)
    warehouse.replace(late, "audit", f"{table}_late")
    spans = commits.groupBy("user_name", F.col("load_ts").alias("start"), F.col("load_ts").alias("end")).agg(
        F.count("*").alias("commits"), F.count_if(F.col("status") == "FAILED").alias("failed_commits"), F.collect_set(F.lower("table_name")).alias("tables"))
    if stored is not None:
        spans = stored.drop("batch").unionByName(spans)
    sums = [F.sum("commits").alias("commits"), F.sum("failed_commits").alias("failed_commits"),
            F.array_distinct(F.flatten(F.collect_list("tables"))).alias("tables")]
    merged = merge_runs(spans, ["user_name"], F.lit(SESSION_GAP), sums)
    warehouse.replace(merged.withColumn("batch", F.lit(batch).cast("long")), "audit", table)


def sessions(stored: DataFrame) -> DataFrame:
    """The stored sessions as a report, unfinished ones included."""
    return stored.select("user_name", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "commits", "failed_commits",
                         F.size("tables").cast("long").alias("tables"))


def load_session_stream(spark: SparkSession, history_path: str, warehouse: Warehouse, max_files_per_trigger: int | None = None,
                        available_now: bool = True, table: str | None = None) -> DataFrame:
    """Each user's sessions: commits at most :data:`SESSION_GAP` apart, kept current as commits arrive in any order.

    A session is final once a commit a day younger than its end has been seen. A commit that comes later
    is listed in a table of its own and still merged, where it can join two sessions.
    """
    checkpoint, table = stream_location(spark, warehouse, "load_sessions", history_path, table)
    commits = parquet_stream(spark, history_path, max_files_per_trigger)
    query = run_numbered_batches(commits, lambda rows, batch: add_commits(rows, batch, warehouse, table), checkpoint, table, available_now)
    return sessions(warehouse.read("audit", table)) if available_now else query


# ---------------------------------------------------------------------------------------------
# Overdue tables


def add_loads(commits: DataFrame, warehouse: Warehouse, table: str, interval: dt.timedelta) -> None:
    """Merge a batch of commits into the stored runs of loads in time; a repeated batch changes nothing.

    The run without a table name is the clock: it ends with the newest commit of any table and status.
    """
    loads = commits.where("status = 'SUCCEEDED' and table_name is not null").select(F.lower("table_name").alias("table_name"), F.col("load_ts").alias("start"))
    clock = commits.agg(F.max("load_ts").alias("start")).where("start is not null").select(F.lit(None).cast("string").alias("table_name"), "start")
    spans = loads.unionByName(clock).distinct().withColumn("end", F.col("start"))
    if warehouse.exists("audit", table):
        spans = warehouse.read("audit", table).unionByName(spans)
    warehouse.replace(merge_runs(spans, ["table_name"], F.lit(interval)), "audit", table)


def overdue_loads(runs: DataFrame, interval: dt.timedelta = ALLOWED_INTERVAL) -> DataFrame:
    """One row for each time that a table went without a load for longer than the interval, the present time included."""
    clock = runs.where("table_name is null").agg(F.max("end")).first()[0]
    following = F.lead("start").over(Window.partitionBy("table_name").orderBy("start"))
    spells = runs.where("table_name is not null").select(
        "table_name", F.col("end").alias("last_load_ts"), (F.col("end") + F.lit(interval)).alias("overdue_since"), following.alias("next_load_ts"))
    return spells.where(F.col("next_load_ts").isNotNull() | (F.col("overdue_since") < F.lit(clock).cast("timestamp_ntz")))


def overdue_load_stream(spark: SparkSession, history_path: str, warehouse: Warehouse, interval: dt.timedelta = ALLOWED_INTERVAL,
                        max_files_per_trigger: int | None = None, available_now: bool = True, table: str | None = None) -> DataFrame:
    """Tables that were not loaded in time, as ``<table>_alerts``, kept current as commits arrive in any order.

    Time is told by the newest commit seen. A load that arrives after its alert corrects or withdraws it.
    """
    checkpoint, table = stream_location(spark, warehouse, "load_runs", history_path, table)

    def take(rows: DataFrame, _batch: int) -> None:
        add_loads(rows, warehouse, table, interval)
        warehouse.replace(overdue_loads(warehouse.read("audit", table), interval), "audit", f"{table}_alerts")

    query = run_numbered_batches(parquet_stream(spark, history_path, max_files_per_trigger), take, checkpoint, table, available_now)
    return warehouse.read("audit", f"{table}_alerts") if available_now else query


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def load_session_stream_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return load_session_stream(spark, TableFolder(spark, source_dir).path("load_history"), warehouse or Warehouse(spark))


def overdue_load_stream_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return overdue_load_stream(spark, TableFolder(spark, source_dir).path("load_history"), warehouse or Warehouse(spark))
