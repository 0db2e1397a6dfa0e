"""Prescription volume credited to the sales teams that held each prescriber's territories in the very week.

The fact is summed per prescriber, brand and week before it meets any team, so a prescriber with a
large share of the fact has no more rows than brands times weeks. Territories and their moves become
the spans of time in which a prescriber belonged to a team. They are few for each prescriber and never
spelled out by week: a row of volume looks up its week among those of its own prescriber.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.exclusions import excluded_teams_by_week
from dimforge.sources.tables import TableFolder, Warehouse


def territory_teams(moves: DataFrame) -> DataFrame:
    """internal_terr_id, team_id, since, until: who held a territory from when until before when (NULL: still).

    Of moves on one date the one recorded last counts. Times without a team are left out.
    """
    last = moves.groupBy("internal_terr_id", "effective_date").agg(F.max_by("team_id", "move_id").alias("team_id"))
    until = F.lead("effective_date").over(Window.partitionBy("internal_terr_id").orderBy("effective_date"))
    return last.select("internal_terr_id", "team_id", F.col("effective_date").alias("since"), until.alias("until")).where("team_id is not null")


def team_spans(alignments: DataFrame, moves: DataFrame) -> DataFrame:
    """prof_id, team_id, first, last: the days, both included, on which the team held one of the prescriber's territories.

    Spans of one prescriber and team don't overlap: each begins after all that began before it. ``last`` is the
    greatest date if the team still holds the territory.
    """
    spans = alignments.select("prof_id", "internal_terr_id", "start_date", "end_date").distinct().join(territory_teams(moves), "internal_terr_id")
    last = F.coalesce(F.least("end_date", F.date_sub("until", 1)), F.lit(dt.date.max))
    spans = spans.select("prof_id", "team_id", F.greatest("start_date", "since").alias("first"), last.alias("last")).where("first <= last")
    earlier = Window.partitionBy("prof_id", "team_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1))).where("first <= last")


def teams_by_week(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` once for each of their prescriber's spans that their week lies in, or once without a span's columns."""
    held = (rows["prof_id"] == spans["prof_id"]) & rows["week"].between(spans["first"], spans["last"])
    return rows.join(spans, held, "left").drop(spans["prof_id"], spans["first"], spans["last"])


def team_sales_credit(fact: DataFrame, products: DataFrame, prescribers: DataFrame, alignments: DataFrame,
                      moves: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Credited and excluded volume, and credited prescribers, per team, brand and week.

    Volume counts in full for every team concerned. It is excluded for a team if the prescriber's
    specialty was excluded for that team in that week. Volume that belongs to no team, or has no
    prescriber or week, is credited to the team NULL. Rows without a known product drop out.
    """
    brands = products.select("internal_prod_id", "brand_id")
    rows = fact.select("prof_id", "internal_prod_id", F.col("date_id_week").alias("week"), "trx_cnt").join(brands, "internal_prod_id")
    volume = rows.groupBy("prof_id", "brand_id", "week").agg(F.coalesce(F.sum("trx_cnt"), F.lit(0.0)).alias("trx"))
    weeks = sorted(r[0] for r in fact.select("date_id_week").distinct().collect() if r[0])
    barred = excluded_teams_by_week(exclusions, weeks).select("spec_cd", "week", F.explode("excluded_teams").alias("team_id"), F.lit(True).alias("excluded"))
    codes = prescribers.where("prof_id is not null").select("prof_id", "spec_cd")
    shares = teams_by_week(volume, team_spans(alignments, moves).join(codes, "prof_id", "left"))
    shares = shares.join(barred, ["spec_cd", "week", "team_id"], "left")
    credited = F.col("excluded").isNull()
    return shares.groupBy("team_id", "brand_id", "week").agg(
        F.sum(F.when(credited, F.col("trx")).otherwise(0.0)).alias("credited_trx"),
        F.sum(F.when(credited, 0.0).otherwise(F.col("trx"))).alias("excluded_trx"),
        F.count(F.when(credited, F.col("prof_id"))).alias("credited_prescribers"))  # a prescriber has one row here


def team_sales_credit_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the credit of all teams and replace the ``dw.team_sales_credit`` table."""
    src = TableFolder(spark, source_dir)
    names = ("rx_fact", "products", "prescribers", "alignments", "territory_moves", "exclusion_log")
    return (warehouse or Warehouse(spark)).replace(team_sales_credit(*map(src, names)), "dw", "team_sales_credit")
