"""Scans and sinks: landing listings, JDBC slices, table replacement and bulk copies."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from dimforge.plans.prescriber import reset_dirty_flags
from dimforge.sources.bulk import promote_tables
from dimforge.sources.landing import file_listing, latest_file_per_feed


def test_listing_real_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel in ["vendor_a/rx_20240105_p01.csv", "vendor_a/rx_20240112_p01.csv", "2024q3/rx_20230101.csv",
                "vendor_b/undated.csv"]:
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w") as fh:
            fh.write("x\n")
    listing = file_listing(spark, root)
    assert set(listing.columns) == {"path", "modification_time", "length"}
    assert listing.count() == 4
    feeds = {r["feed"].split(root)[-1]: r["latest_date"] for r in latest_file_per_feed(listing).collect()}
    assert feeds == {"/vendor_a/rx_.csv": "20240112", "/2024q3/rx_.csv": "20230101",
                     "/vendor_b/undated.csv": None}


def test_rewrite_in_place_twice(spark, warehouse):
    dim = spark.createDataFrame([(1, True), (2, None), (3, False)], "prof_sk long, dirty_flag boolean")
    warehouse.replace(dim, "dw", "d")
    once = warehouse.rewrite("dw", "d", reset_dirty_flags).collect()
    twice = warehouse.rewrite("dw", "d", reset_dirty_flags).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice)) == [(1, False), (2, False), (3, False)]


def test_failed_promotion_keeps_old_copy(spark, warehouse):
    warehouse.replace(spark.range(5), "curated", "t")

    def broken(name):
        raise OSError(f"cannot read {name}")

    out = promote_tables(spark, ["T"], broken, warehouse).collect()
    assert [(r["table_name"], r["status"]) for r in out] == [("t", "failed")]
    assert warehouse.read("curated", "t").count() == 5


def test_replace_refuses_nothing_else(spark, warehouse):
    stored = warehouse.create_table_as("dw", "sq", "SELECT 1 AS a UNION ALL SELECT 2")
    assert sorted(r["a"] for r in stored.collect()) == [1, 2]
    with pytest.raises(Exception):
        warehouse.read("dw", "missing").count()
    assert warehouse.exists("dw", "sq") and not warehouse.exists("dw", "missing")
    assert stored.agg(F.sum("a")).first()[0] == 3


def test_failing_source_mid_read_keeps_old_target(spark, warehouse):
    from dimforge.sources.bulk import ingest_manifest

    warehouse.replace(spark.range(7), "raw", "t")
    # A source whose rows raise only while the copy job runs (made up for the test).
    broken = spark.range(100).select(F.when(F.col("id") == 50, F.raise_error(F.lit("bad row")))
                                     .otherwise(F.col("id")).alias("id"))
    out = ingest_manifest(spark, ["t"], lambda name: broken, warehouse).collect()
    assert out[0]["status"] == "failed"
    assert warehouse.read("raw", "t").count() == 7
