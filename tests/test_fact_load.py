"""The weekly fact over several loads, and the teams that are credited. All small rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.plans import fact_load, sales_credit

from helpers import canon

FACT = ("prof_id long, internal_prod_id long, date_id_week date, date_id_mth date, trx_cnt double, nrx_cnt double, "
        "channel string, load_ts timestamp_ntz")
W1, W2 = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
DAYS = [dt.datetime(2024, 1, d) for d in (6, 13, 20)]
ROWS = [
    (1, 10, W1, W1, 2.0, None, "MAIL", DAYS[0]), (1, 10, W1, W1, 2.0, None, "MAIL", DAYS[0]), (1, 10, W1, None, -1.0, None, "mail", DAYS[0]),
    (None, 10, None, None, None, 0.0, None, DAYS[0]), (2, 10, W2, W2, 4.0, 1.0, "MAIL", DAYS[1]), (1, 10, W1, W1, 8.0, None, "MAIL", DAYS[2]),
]
LOADED = [
    (1, 10, W1, "MAIL", W1, 5, 9.0, None, 3, DAYS[2]), (None, 10, None, None, None, None, None, 0.0, 1, DAYS[0]), (2, 10, W2, "MAIL", W2, None, 4.0, 1.0, 1, DAYS[1]),
]


@pytest.fixture(scope="module")
def given(spark):
    return spark.createDataFrame(ROWS, FACT), spark.createDataFrame([(1, 6), (1, 5), (None, 7)], "prof_id long, prof_sk long")


def test_late_rows_correct_stored_weeks(given, warehouse):
    fact, dimension = given
    assert fact_load.load_fact(fact.where("false"), dimension, warehouse).count() == 0
    for day in DAYS:
        for _ in range(2):
            loaded = fact_load.load_fact(fact.where(F.col("load_ts") <= F.lit(day)), dimension, warehouse)
    assert canon(loaded.collect()) == canon(LOADED)


@pytest.mark.parametrize("steps", range(5))
def test_a_stopped_load_counts_nothing_twice(given, warehouse, monkeypatch, steps):
    fact, dimension = given
    fact_load.load_fact(fact.where(F.col("load_ts") < F.lit(DAYS[2])), dimension, warehouse)
    move, left = warehouse._move, [steps]

    def stopping(*names):
        left[0] -= 1
        if left[0] < 0:
            raise OSError("stopped")
        move(*names)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_move", stopping)
        with pytest.raises(OSError, match="stopped"):
            fact_load.load_fact(fact, dimension, warehouse)
    assert canon(fact_load.load_fact(fact, dimension, warehouse).collect()) == canon(LOADED)


def test_credit_follows_the_holder_of_the_week(spark):
    fact = spark.createDataFrame([(1, 10, W1, 2.0), (1, 10, W1, 2.0), (1, 10, W2, 4.0), (2, 10, W1, None), (None, 10, W1, 1.0), (1, 10, None, 8.0), (1, 99, W1, 16.0)],
                                 "prof_id long, internal_prod_id long, date_id_week date, trx_cnt double")
    products = spark.createDataFrame([(10, 7)], "internal_prod_id long, brand_id long")
    prescribers = spark.createDataFrame([(1, "A")], "prof_id long, spec_cd string")
    start = dt.date(2023, 1, 1)
    alignments = spark.createDataFrame([(1, 100, start, None), (1, 100, start, W1), (1, 101, W1, W1), (1, 102, W2, W1), (2, 103, start, None)],
                                       "prof_id long, internal_terr_id long, start_date date, end_date date")
    moves = spark.createDataFrame([(1, 100, start, 50), (3, 100, W2, 51), (2, 100, W2, 52), (4, 101, start, 50), (5, 101, W1, 53), (6, 102, start, 54), (7, 103, start, 50), (8, 103, W1, None)],
                                  "move_id long, internal_terr_id long, effective_date date, team_id long")
    log = spark.createDataFrame([(1, start, "A", 53, "SET"), (2, W2, "A", 53, "END")], "log_id long, effective_date date, spec_cd string, team_id long, action string")
    found = sales_credit.team_sales_credit(fact, products, prescribers, alignments, moves, log)
    assert canon(found.collect()) == canon([
        (50, 7, W1, 4.0, 0.0, 1), (53, 7, W1, 0.0, 4.0, 0), (51, 7, W2, 4.0, 0.0, 1), (None, 7, W1, 1.0, 0.0, 1), (None, 7, None, 8.0, 0.0, 1)])


ALIGNED = "prof_id long, internal_terr_id long, start_date date, end_date date"
MOVED = "move_id long, internal_terr_id long, effective_date date, team_id long"


def test_spans_of_a_team_do_not_overlap(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 32)]
    alignments = spark.createDataFrame([(1, 100, day[0], day[9]), (1, 101, day[2], day[4]), (1, 101, day[4], day[19]), (1, 102, day[24], None), (1, 103, day[27], day[28]), (2, 100, day[9], day[4])], ALIGNED)
    moves = spark.createDataFrame([(n, terr, day[0], 50) for n, terr in enumerate((100, 101, 102, 103))] + [(9, 103, day[28], 51)], MOVED)
    found = sales_credit.team_spans(alignments, moves)
    assert canon(found.collect()) == canon([(1, 50, day[0], day[9]), (1, 50, day[10], day[19]), (1, 50, day[24], dt.date.max), (1, 51, day[28], day[28])])


def test_credit_with_missing_dates_and_repeated_prescribers(spark):
    fact = spark.createDataFrame([(1, 10, W1, 2.0), (1, 10, W2, 4.0), (3, 10, W1, 1.0), (4, 10, W1, 16.0)], "prof_id long, internal_prod_id long, date_id_week date, trx_cnt double")
    products = spark.createDataFrame([(10, 7)], "internal_prod_id long, brand_id long")
    prescribers = spark.createDataFrame([(1, "A"), (1, "A"), (None, "A"), (3, None)], "prof_id long, spec_cd string")
    start = dt.date(2023, 1, 1)
    alignments = spark.createDataFrame([(1, 100, None, None), (1, 101, W2, W1), (None, 100, start, None), (3, 100, start, None), (3, None, start, None), (4, 102, start, None)], ALIGNED)
    moves = spark.createDataFrame([(1, 100, start, 50), (2, 101, start, 51), (3, None, start, 52)], MOVED)
    log = spark.createDataFrame([(1, start, "A", 50, "SET")], "log_id long, effective_date date, spec_cd string, team_id long, action string")
    given = [fact, products, prescribers, alignments, moves, log]
    found = sales_credit.team_sales_credit(*given)
    assert canon(found.collect()) == canon([(50, 7, W1, 1.0, 4.0, 1), (50, 7, W2, 0.0, 8.0, 0), (None, 7, W1, 16.0, 0.0, 1)])
    assert sales_credit.team_sales_credit(fact.limit(0), *given[1:]).count() == 0
    alone = sales_credit.team_sales_credit(*given[:3], alignments.limit(0), *given[4:])
    assert canon(alone.collect()) == canon([(None, 7, W1, 19.0, 0.0, 3), (None, 7, W2, 4.0, 0.0, 1)])
