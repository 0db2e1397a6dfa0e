"""Whole-table projections, casts, stamps and the control-table scalar."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from dimforge.context import RunContext
from dimforge.operators.activity import attach_scalar
from dimforge.operators.changes import update_where
from dimforge.operators.cleanse import (
    add_constants,
    align_types,
    blank_to_null,
    cast_columns,
    drop_columns,
    fill_nulls,
    project_rename,
    stamp_audit,
)
from dimforge.operators.sets import union_by_name


def test_projections(spark):
    df = spark.createDataFrame([("1", "", None, "x")], "a string, b string, c string, DW_HASH string")
    out = project_rename(df, {"b": "bee", "a": "ay"})
    assert out.columns == ["bee", "ay"]
    assert drop_columns(df, ["dw_hash", "nope"]).columns == ["a", "b", "c"]
    tagged = add_constants(df, {"tag": ("GENERAL", "string"), "note": (None, "string")})
    assert tagged.select("tag", "note").first() == ("GENERAL", None)
    assert dict(tagged.dtypes)["note"] == "string"
    assert tuple(blank_to_null(df, ["b"]).select("b").first()) == (None,)
    assert fill_nulls(df, {"c": "0"}).select("c").first()[0] == "0"


def test_casts_never_raise_unless_strict(spark):
    df = spark.createDataFrame([("12", "x", "2024-01-05")], "n string, bad string, d string")
    out = cast_columns(df, {"N": "decimal(10,0)", "bad": "int", "d": "date"}).first()
    assert (out["n"], out["bad"], out["d"]) == (12, None, dt.date(2024, 1, 5))
    with pytest.raises(Exception):
        cast_columns(df, {"bad": "int"}, strict=True).collect()
    target = T.StructType([T.StructField("N", T.LongType()), T.StructField("zz", T.StringType())])
    aligned = align_types(df, target)
    assert dict(aligned.dtypes) == {"n": "bigint", "bad": "string", "d": "string"}


def test_stamps_and_updates(spark):
    ctx = RunContext(run_ts=dt.datetime(2025, 1, 6, 8, 30), user="loader")
    df = stamp_audit(spark.range(2), ctx, {"ts": "timestamp", "day": "date", "who": "user"})
    row = df.first()
    assert (row["ts"], row["day"], row["who"]) == (dt.datetime(2025, 1, 6, 8, 30), dt.date(2025, 1, 6), "loader")
    flags = spark.createDataFrame([(1, True), (2, True)], "k long, dirty boolean")
    from pyspark.sql import functions as F
    got = sorted(tuple(r) for r in update_where(flags, {"dirty": F.lit(False)}, F.col("k") == 1).collect())
    assert got == [(1, False), (2, True)]


def test_attach_scalar_and_union(spark):
    control = spark.createDataFrame([(dt.date(2024, 12, 27),)], "current_week date")
    df = attach_scalar(spark.range(3), control, "current_week", "rx_data_date")
    assert {r["rx_data_date"] for r in df.collect()} == {dt.date(2024, 12, 27)}
    with pytest.raises(ValueError):
        attach_scalar(spark.range(3), control.unionAll(control), "current_week", "rx_data_date")
    u = union_by_name(spark.range(1), spark.range(2), spark.range(3))
    assert u.count() == 6


def test_run_context_now_reads_clock_once(spark):
    ctx = RunContext.now(spark, client="demo")
    assert isinstance(ctx.run_ts, dt.datetime) and ctx.user and ctx.client == "demo"
    row = spark.range(1).select(ctx.ts().alias("a"), ctx.ts_ntz().alias("b"), ctx.date().alias("c")).first()
    assert row["a"] == ctx.run_ts and row["b"] == ctx.run_ts and row["c"] == ctx.run_date
