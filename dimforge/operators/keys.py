"""Surrogate keys and numbering.

``dense_surrogate_key`` numbers a whole table in a total order without a single-task window:
rows are range-partitioned on the order, sorted within each partition and written once to the
checkpoint folder, so the partition layout is fixed. Each partition's row count is summed into an
offset (a table with one row per partition, so its broadcast is bounded by the partition count,
not the data), and a row's number is its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.context import checkpoint_dir

_PID, _MID, _CNT, _OFF = "_sk_pid", "_sk_mid", "_sk_cnt", "_sk_off"


def dense_surrogate_key(df: DataFrame, order_by: Sequence[Column], out: str,
                        base: int = 10_000_000, num_partitions: int | None = None,
                        spread_ties: bool = False) -> DataFrame:
    """Add ``out`` = ``base`` + rank − 1 in the order ``order_by`` (ties in any order).

    Gap-free and independent of how the input is split, provided the order is total. With
    ``spread_ties``, rows equal in the whole order (such as exact repeats) are told apart by
    their position in the input, so even a value held by a large share of the rows is split
    across range partitions instead of landing in one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order_by)
    if spread_ties:
        df = df.withColumn("_sk_tie", F.monotonically_increasing_id())
        order.append(F.col("_sk_tie").asc())
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    tagged = ranged.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PID)
    return numbered.select(*[F.col(c) for c in df.columns if c != "_sk_tie"],
                           (F.lit(base).cast("long") + F.col(_OFF) + position).alias(out))


def row_number_in_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                        out: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order (ties in any order).

    No group is numbered in one task: rows are range-partitioned on
    (group, order), so a group holding a large share of the table spans several partitions,
    sorted within each and checkpointed once. A group's rows in one partition are then numbered
    from the count of its rows in earlier partitions (a table with one row per partition and
    group) plus their position in the partition.
    """
    spark = df.sparkSession
    group_cols = [F.col(c) for c in partition_by]
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c.asc_nulls_first() for c in group_cols] + list(order_by)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    keys = [_PID, *partition_by]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias("_rn_first"))
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_rn_first", F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    cond = F.col(f"t.{_PID}") == F.col(f"o.{_PID}")
    for c in partition_by:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}"))
    numbered = tagged.alias("t").join(offsets.alias("o"), cond)
    rank = F.col(f"o.{_OFF}") + F.col(f"t.{_MID}") - F.col("o._rn_first") + 1
    return numbered.select(*[F.col(f"t.{c}") for c in df.columns], rank.cast("int").alias(out))


def unique_surrogate_key(df: DataFrame, out: str, base: int = 10_000_000) -> DataFrame:
    """Add unique, non-consecutive ids from ``base`` without ordering or shuffling the data."""
    return df.withColumn(out, F.monotonically_increasing_id() + F.lit(base))
