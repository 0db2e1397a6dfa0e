"""Streams resume from their checkpoint and end equal to the batch builds."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from dimforge.plans.audit import latest_load
from dimforge.plans.summary import prescriber_brand_summary
from dimforge.sources.landing import latest_file_per_feed
from dimforge.streaming.builds import landing_feed_watch_stream, load_audit_stream, prescriber_summary_stream

from helpers import canon


def _split(df, parts, order):
    """Write ``df`` as ``parts`` files, newest ``order`` first, and return them in that order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.repartitionByRange(parts, F.col(order).desc()).write.parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return folder, [f"{folder}/all/{f}" for f in files]


def _land(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_summary_stream_restart_with_late_rows(spark, data_root, warehouse):
    src = f"{data_root}/sf0.01"
    fact = spark.read.parquet(f"{src}/rx_fact.parquet")
    products = spark.read.parquet(f"{src}/products.parquet")
    prescribers = spark.read.parquet(f"{src}/prescribers.parquet")
    folder, files = _split(fact, 6, "load_ts")
    landing = f"{folder}/landing"
    _land(files[:3], landing)
    first = prescriber_summary_stream(spark, landing, products, prescribers, warehouse, max_files_per_trigger=1)
    partial = canon(first.collect())
    _land(files[3:], landing)
    final = prescriber_summary_stream(spark, landing, products, prescribers, warehouse, max_files_per_trigger=2)
    expected = canon(prescriber_brand_summary(fact, products, prescribers).collect())
    assert canon(final.collect()) == expected
    assert partial != expected
    again = prescriber_summary_stream(spark, landing, products, prescribers, warehouse)
    assert canon(again.collect()) == expected


def test_audit_and_landing_streams(spark, data_root, warehouse):
    src = f"{data_root}/sf0.01"
    history = spark.read.parquet(f"{src}/load_history.parquet")
    folder, files = _split(history, 4, "load_ts")
    _land(files[:2], f"{folder}/h")
    load_audit_stream(spark, f"{folder}/h", warehouse, max_files_per_trigger=1)
    _land(files[2:], f"{folder}/h")
    got = load_audit_stream(spark, f"{folder}/h", warehouse)
    assert canon(got.collect()) == canon(latest_load(history).collect())

    listing = spark.read.parquet(f"{src}/landing_files.parquet")
    folder, files = _split(listing.unionAll(listing), 3, "modification_time")
    _land(files, f"{folder}/l")
    got = landing_feed_watch_stream(spark, f"{folder}/l", warehouse, max_files_per_trigger=1)
    assert canon(got.collect()) == canon(latest_file_per_feed(listing).collect())


def test_stream_locations_are_per_source(spark, warehouse):
    from dimforge.streaming.common import stream_location

    a = stream_location(spark, warehouse, "s", "/data/a")
    b = stream_location(spark, warehouse, "s", "/data/b/")
    named = stream_location(spark, warehouse, "s", "/data/a", "summary_live")
    assert a != b and a[0] != named[0]
    assert named[1] == "summary_live"


def test_running_stream_returns_query(spark, data_root, warehouse):
    src = f"{data_root}/sf0.001"
    query = landing_feed_watch_stream(spark, f"{src}/landing_files.parquet", warehouse, available_now=False,
                                      table="feeds_live")
    try:
        query.processAllAvailable()
        listing = spark.read.parquet(f"{src}/landing_files.parquet")
        assert canon(warehouse.read("dw", "feeds_live").collect()) == canon(latest_file_per_feed(listing).collect())
    finally:
        query.stop()
