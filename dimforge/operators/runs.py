"""Runs of events that follow each other closely, merged as more of them arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(spans: DataFrame, keys: Sequence[str], gap: Column, measures: Sequence[Column] = ()) -> DataFrame:
    """Join spans (``start``, ``end``) of equal keys whose distance is ``gap`` at most; ``measures`` aggregate each run.

    A single event is a span of no length, and the result is a table of spans again, so stored runs and
    new events can be merged in any order and grouping.
    """
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("end").over(before)
    opened = spans.withColumn("_opens", F.coalesce(F.col("start") > reached + gap, F.lit(True)).cast("long"))
    numbered = opened.withColumn("_run", F.sum("_opens").over(so_far))
    return numbered.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"), *measures).drop("_run")
