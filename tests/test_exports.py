"""Exports for vendors: texts come back exactly, and brands keep to their own files."""

import datetime as dt
from pathlib import Path

from dimforge.plans.exports import VOLUMES, export_by_brand, vendor_volumes

WEEK = dt.date(2024, 3, 1)
#: Made-up prescribers with texts that careless text files change.
ROWS = [
    (1, 10, "007", ' O"Hara, ', "", WEEK, 0.1, 1e-9),
    (1, 11, None, "two\r\nlines", "Zürich 中", WEEK, 3.0, 0.0),
    (None, 10, "", "\\", " ", WEEK, 1e17, 2.5),
    (2, 12, "#1", '"', "null", WEEK, 1.0, 1.0),
]


def test_texts_come_back_and_lost_brands_leave_no_file(spark, warehouse):
    first = export_by_brand(spark.createDataFrame(ROWS, VOLUMES), warehouse, "volumes")
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(ROWS, key=repr)
    again = export_by_brand(spark.createDataFrame(ROWS[:3], VOLUMES), warehouse, "volumes")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(ROWS[:3], key=repr)
    brands = {p.name for p in Path(warehouse.path("export", "volumes")).iterdir() if p.is_dir()}
    assert brands == {"brand_id=1", "brand_id=__HIVE_DEFAULT_PARTITION__"}


def test_export_without_rows(spark, warehouse):
    assert export_by_brand(spark.createDataFrame([], VOLUMES), warehouse, "volumes").count() == 0


def test_many_prescribers_are_not_broadcast_in_slices(spark):
    """Spark takes 200,000 prescribers for a small table, but not the 16 slices of them."""
    prescribers = spark.range(200_000).selectExpr("id as prof_id", "'007' as npi", "'Doe' as last_name", "'Bonn' as city")
    products = spark.createDataFrame([(1, 5)], "internal_prod_id long, brand_id long")
    fact = spark.createDataFrame([(p, 1, WEEK, WEEK, 2.0, 1.0, "MAIL", dt.datetime(2024, 3, 2)) for p in (7, 200_000)],
                                 "prof_id long, internal_prod_id long, date_id_week date, date_id_mth date, trx_cnt double, nrx_cnt double, channel string, load_ts timestamp_ntz")
    volumes = vendor_volumes(fact, products, prescribers)
    assert "SortMergeJoin [prof_id" in volumes._jdf.queryExecution().executedPlan().toString()
    assert list(map(tuple, volumes.collect())) == [(5, 7, "007", "Doe", "Bonn", WEEK, 2.0, 1.0)]
