"""Fact quality with more prescribers than one task should hold. All rows are made up."""

import datetime as dt

import pytest

from dimforge.plans import quality

WEEK, MONTH, LANDED = dt.date(2024, 3, 8), dt.date(2024, 3, 1), dt.datetime(2024, 3, 9, 1)
FACT = "prof_id long, internal_prod_id long, date_id_week date, date_id_mth date, trx_cnt double, nrx_cnt double, channel string, load_ts timestamp_ntz"


@pytest.fixture()
def given(spark):
    """Spark takes the prescribers for a small table, but not the 16 slices of them."""
    fact = spark.createDataFrame([(p, 1, WEEK, MONTH, 1.0, 0.5, "MAIL", LANDED) for p in (7, 7, 8, 200_000, None)], FACT)
    return fact, spark.range(200_000).toDF("prof_id"), spark.createDataFrame([(1,)], "internal_prod_id long")


def test_report_does_not_broadcast_slices_of_prescribers(given):
    report = quality.rx_fact_quality_report(*given)
    assert "SortMergeJoin [prof_id" in report._jdf.queryExecution().executedPlan().toString()
    assert dict(map(tuple, report.collect())) == {"valid": 2, "duplicate": 1, "unknown_prescriber": 1, "null_prescriber": 1}


def test_split_does_not_broadcast_slices_of_prescribers(given):
    rows = quality.rx_fact_quarantine(*given)
    assert "SortMergeJoin [prof_id" in rows._jdf.queryExecution().executedPlan().toString()
    found = sorted((r["reason"], r["prof_id"]) for r in rows.where("prof_id is not null").collect())
    assert found == [("duplicate", 7), ("unknown_prescriber", 200_000), ("valid", 7), ("valid", 8)]
