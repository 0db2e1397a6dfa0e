"""Lookups of a large table's keys in a dimension, safe against keys that hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A larger dimension is repeated for so many slices of the rows, so no key's rows meet in one task.
SLICES = 16
#: A dimension of so many rows at most is sent to every task as it is.
BROADCAST_ROWS = 100_000


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, columns: Sequence[str], slices: int = SLICES) -> DataFrame:
    """``rows`` with ``columns`` of the ``table`` row that has their key; NULL where there is none.

    ``table`` has one row per key. If it is large, the rows of one key are dealt out by input partition,
    and rows without a match or with a NULL key as well. That join is always a merge join: Spark's size
    estimate leaves out what the slices add, and would have the repeated table broadcast.
    """
    known = table.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in columns))
    same = F.col(key) == F.col("_key")
    if known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(known), same, "left")
    else:
        known = known.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).hint("merge")
        dealt = rows.withColumn("_dealt", F.spark_partition_id() % slices)
        joined = dealt.join(known, same & (F.col("_dealt") == F.col("_slice")), "left")
    return joined.select(*rows.columns, *(F.col(f"_{c}").alias(c) for c in columns))
