"""Quarantined fact rows that today's masters let in. All rows are made up."""

import datetime as dt
from collections import Counter

import pytest

from dimforge.plans import release
from dimforge.plans.quality import FACT_COLUMNS, copies_by_reason, split_fact

WEEK, MONTH, LANDED = dt.date(2024, 3, 8), dt.date(2024, 3, 1), dt.datetime(2024, 3, 9, 1)
FACT = "prof_id long, internal_prod_id long, date_id_week date, date_id_mth date, trx_cnt double, nrx_cnt double, channel string, load_ts timestamp_ntz"


def fact_row(prof, prod=1, week=WEEK, trx=1.0, channel="MAIL"):
    return prof, prod, week, MONTH, trx, 0.5, channel, LANDED


@pytest.fixture()
def yesterday(spark, warehouse):
    """Prescriber 1 is known; 2 arrives today, 1 leaves, 3 stays unknown."""
    rows = [fact_row(1)] * 3 + [fact_row(2)] * 3 + [fact_row(2, trx=None), fact_row(2, channel=None), fact_row(2, channel=None), fact_row(3), fact_row(None), fact_row(2, week=None)]
    masters = [spark.createDataFrame([(k,) for k in ids], f"{name} long") for ids, name in (([1], "prof_id"), ([2], "prof_id"), ([1], "internal_prod_id"))]
    split_fact(spark.createDataFrame(rows, FACT).repartition(3), masters[0], masters[2], warehouse)
    return rows, warehouse, masters[1], masters[2]


def tables(warehouse):
    return [Counter(map(tuple, warehouse.read("dw", name).collect())) for name in (release.CLEAN, release.QUARANTINE)]


RELEASED = Counter({(*fact_row(2), "unknown_prescriber"): 1, (*fact_row(2, channel=None), "unknown_prescriber"): 1})
CLEAN = Counter([fact_row(1), fact_row(2), fact_row(2, channel=None)])
HELD = Counter({(*fact_row(1), "unknown_prescriber"): 2, (*fact_row(2), "duplicate"): 2, (*fact_row(2, channel=None), "duplicate"): 1, (*fact_row(2, trx=None), "bad_count"): 1,
                (*fact_row(3), "unknown_prescriber"): 1, (*fact_row(None), "null_prescriber"): 1, (*fact_row(2, week=None), "null_period"): 1})


def test_rows_are_released_once(yesterday):
    rows, warehouse, prescribers, products = yesterday
    assert Counter(map(tuple, release.release_quarantined(warehouse, prescribers, products).collect())) == RELEASED
    assert tables(warehouse) == [CLEAN, HELD]
    assert release.release_quarantined(warehouse, prescribers, products).isEmpty()
    assert tables(warehouse) == [CLEAN, HELD]


def test_a_row_that_the_clean_fact_holds_is_not_released(spark, yesterday):
    _, warehouse, _, products = yesterday
    everyone = spark.createDataFrame([(1,), (2,)], "prof_id long")
    assert Counter(map(tuple, release.release_quarantined(warehouse, everyone, products).collect())) == RELEASED
    held = warehouse.read("dw", release.QUARANTINE).where("prof_id = 1").select("reason").collect()
    assert [r["reason"] for r in held] == ["duplicate"] * 2


@pytest.mark.parametrize("step", ["take_files", "replace", "rename"])
def test_a_stopped_release_is_completed(yesterday, monkeypatch, step):
    _, warehouse, prescribers, products = yesterday

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, step, stop)
        with pytest.raises(KeyboardInterrupt):
            release.release_quarantined(warehouse, prescribers, products)
    assert Counter(map(tuple, release.release_quarantined(warehouse, prescribers, products).collect())) == RELEASED
    assert tables(warehouse) == [CLEAN, HELD]
    assert warehouse.read("dw", release.CLEAN).columns == list(FACT_COLUMNS)


def test_many_prescribers_are_not_broadcast_in_slices(spark):
    """Spark takes 200,000 prescribers for a small table, but not the 16 slices of them."""
    held = spark.createDataFrame([(*fact_row(p), "unknown_prescriber") for p in (7, 200_000)], f"{FACT}, old_reason string")
    judged = copies_by_reason(held, spark.range(200_000).toDF("prof_id"), spark.createDataFrame([(1,)], "internal_prod_id long"), extra=("old_reason",))
    assert "SortMergeJoin [prof_id" in judged._jdf.queryExecution().executedPlan().toString()
    assert {(r["prof_id"], r["reason"]) for r in judged.collect()} == {(7, None), (200_000, "unknown_prescriber")}
