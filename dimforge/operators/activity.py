"""Prescriber activity spans: first and last period of activity per group, and NEW/REPEAT."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.context import RunContext, date_lit
from dimforge.functions.text import classify_activity

# (period column, first-of column, last-of column)
PERIODS = (("date_id_week", "first_rx_week", "last_rx_week"),
           ("date_id_mth", "first_rx_mth", "last_rx_mth"))
SPAN_COLUMNS = ("first_rx_week", "first_rx_mth", "last_rx_week", "last_rx_mth")


def activity_span(df: DataFrame, keys: Sequence[str], periods=PERIODS) -> DataFrame:
    """Least and greatest of each period per group; NULLs are ignored, all-NULL gives NULL.

    A plain grouped ``min``/``max``, so Spark combines map-side before the shuffle and a group
    holding a large share of the rows reaches the reducer as one row per input partition.
    """
    aggs = []
    for period, first, last in periods:
        aggs += [F.min(period).alias(first), F.max(period).alias(last)]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *_span_order(periods))


def _span_order(periods=PERIODS) -> list[str]:
    firsts = [first for _, first, _ in periods]
    lasts = [last for _, _, last in periods]
    return firsts + lasts


def merge_spans(spans: DataFrame, keys: Sequence[str], periods=PERIODS) -> DataFrame:
    """Combine spans of the same group (from separate loads): least firsts, greatest lasts."""
    aggs = []
    for _, first, last in periods:
        aggs += [F.min(first).alias(first), F.max(last).alias(last)]
    return spans.groupBy(*keys).agg(*aggs).select(*keys, *_span_order(periods))


def classify_spans(spans: DataFrame, data_week: dt.date | str, ctx: RunContext) -> DataFrame:
    """Add ``writer_type`` (weeks), ``writer_type_mth`` (months), ``rx_data_date`` and ``refresh_date``."""
    return spans.withColumns({
        "writer_type": classify_activity("first_rx_week", "last_rx_week"),
        "writer_type_mth": classify_activity("first_rx_mth", "last_rx_mth"),
        "rx_data_date": date_lit(data_week),
        "refresh_date": ctx.date(),
    })


def attach_scalar(df: DataFrame, control: DataFrame, col: str, out: str) -> DataFrame:
    """Put the single value of ``control.col`` on every row; more than one control row is an error."""
    rows = control.select(col).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"control table must hold exactly one row, found {len(rows)}")
    return df.withColumn(out, F.lit(rows[0][0]))
