"""Exclusions over weekly extracts: the dimension kept in step, and its history. All small rows are made up."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.plans import exclusions
from dimforge.plans.dimensions import dim_specialty_exclusion
from dimforge.streaming.builds import exclusion_dim_sync_stream

from helpers import canon

ROW = "extract_date date, spec_cd string, spec_desc string, spec_grp_cd string, spec_grp_desc string, move_to_terr string, team_id string, market_id string"
W1, W2, W3, W4 = (dt.date(2025, 1, 10) + dt.timedelta(weeks=k) for k in range(4))


def row(day, code, desc="d", team="9"):
    return day, code, desc, "g", "gd", None, team, "m"


def extracts(spark, rows):
    return spark.createDataFrame(rows, ROW)


@pytest.fixture(scope="module")
def given(spark, data_root):
    return tuple(spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("exclusion_extracts", "exclusion_dim"))


def one_by_one(source, prior):
    """The dimension after a separate sync with every extract, with add dates that stay."""
    state, added = prior, {}
    for day in exclusions.extract_dates(source):
        state = dim_specialty_exclusion(source.where(F.col("extract_date") == F.lit(day)), state, RunContext(run_ts=dt.datetime.combine(day, dt.time())))
        rows = state.collect()
        added = {(r["spec_cd"], r["team_id"]): r["add_date"] or added.get((r["spec_cd"], r["team_id"])) for r in rows}
        state = source.sparkSession.createDataFrame(rows, state.schema)
    at = state.columns.index("add_date")
    return canon((*r[:at], added[r["spec_cd"], r["team_id"]], *r[at + 1 :]) for r in rows)


def test_stream_equals_separate_syncs_across_restarts(spark, given, warehouse):
    source, prior = given
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = exclusions.extract_dates(source)
    for k, some in enumerate((days[:1], days[1:3], days[3:4], days[4:])):
        source.where(F.col("extract_date").isin(some)).coalesce(1).write.parquet(f"{folder}/made{k}")
        made = next(f for f in os.listdir(f"{folder}/made{k}") if f.startswith("part-"))
        os.makedirs(f"{folder}/landing", exist_ok=True)
        shutil.copy(f"{folder}/made{k}/{made}", f"{folder}/landing/{k}.parquet")
        if k != 1:  # the second and third file are taken in together
            found = exclusion_dim_sync_stream(spark, f"{folder}/landing", prior, warehouse, table="live", max_files_per_trigger=1 + k % 2)
    wanted = one_by_one(source, prior)
    assert canon(found.collect()) == wanted
    exclusions.sync_stored_exclusions(source, prior, warehouse, "live")  # a batch that a restart brings again
    assert canon(warehouse.read("dw", "live").select(*exclusions.DIMENSION_COLUMNS).collect()) == wanted


def test_conflicting_extract_stops_after_those_before_it(spark, warehouse):
    prior = spark.createDataFrame([("9", *row(None, "A", "old")[1:], None, "2024-05-05", "0"), ("10", *row(None, "A")[1:], None, "2023-03-03", "0")],
                                  "internal_exclusion_id string, " + ROW.split(", ", 1)[1] + ", dw_hash string, change_date string, dirty_flag string")
    source = extracts(spark, [row(W1, "A"), row(W1, "A"), row(W1, None), row(W2, "A"), row(W3, "B"), row(W3, "B", "other"), row(W4, "C")])
    for _ in range(2):
        with pytest.raises(exclusions.DuplicateKeyError, match="2025-01-24"):
            exclusions.sync_stored_exclusions(source, prior, warehouse, "stopped")
        kept = warehouse.read("dw", "stopped").collect()
        # Of the prior rows of key A, '10' comes first as text; it equals the extracts, so its change date stays.
        assert [(r["spec_cd"], r["change_date"], r["add_date"]) for r in kept] == [("A", dt.datetime(2023, 3, 3), None)]


def test_history_of_states(spark, warehouse):
    rows = [row(W1, "A"), row(W1, "A"), row(W2, "A", "x"), row(W3, "A"), row(W4, "A"), row(W1, "B"), row(W3, "B"), row(W4, "B", "x"), row(W4, "B", "y"),
            row(W2, None, team=None), row(W3, None, team=None), row(W2, "C"), row(W4, "D")]
    wanted = [("A", "d", W1, W2, "new"), ("A", "x", W2, W3, "changed"), ("A", "d", W3, None, "changed"), ("B", "d", W1, W2, "new"), ("B", "d", W3, W4, "returned"),
              ("B", "x", W4, None, "changed"), ("B", "y", W4, None, "changed"), (None, "d", W2, W4, "new"), ("C", "d", W2, W3, "new"), ("D", "d", W4, None, "new")]
    columns = ("spec_cd", "spec_desc", "valid_from", "valid_to", "started_as")
    source = extracts(spark, rows)
    assert canon(exclusions.exclusion_history(source).select(*columns).collect()) == canon(wanted)
    for until in (W1, W2, W2, W4):
        stored = exclusions.store_exclusion_history(source.where(F.col("extract_date") <= F.lit(until)), warehouse)
    assert canon(stored.select(*columns).collect()) == canon(wanted)


def test_history_gives_back_every_extract(given, warehouse):
    source, _ = given
    history = exclusions.exclusion_history(source)
    for day in exclusions.extract_dates(source):
        exclusions.store_exclusion_history(source.where(F.col("extract_date") <= F.lit(day)), warehouse, "step_by_step")
        valid = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        held = source.where(F.col("extract_date") == F.lit(day)).select(*exclusions.EXCLUSION_COLUMNS).distinct()
        assert canon(valid.select(*exclusions.EXCLUSION_COLUMNS).collect()) == canon(held.collect())
    assert canon(warehouse.read("dw", "step_by_step").collect()) == canon(history.collect())


def test_exclusions_as_of_a_week(spark):
    log = spark.createDataFrame([(1, W1, "A", 2, "SET"), (9, W1, "A", 1, "SET"), (3, W2, "A", 2, "END"), (5, W3, "A", 2, "SET"), (4, W3, "A", 2, "END"),
                                 (6, W1, None, 3, "SET"), (7, W1, "A", None, "SET"), (8, W4, "A", 1, "other"), (10, W1, "a", 7, "SET")],
                                "log_id long, effective_date date, spec_cd string, team_id long, action string")
    prescribers = spark.createDataFrame([(1, "A"), (2, None)], "prof_id long, spec_cd string")
    weeks = [dt.date(2025, 1, 9), W1, W2, W3, W4, None]
    fact = spark.createDataFrame([(p, w) for w in weeks for p in (1, 2, 3, None)] + [(1, W1)], "prof_id long, date_id_week date").repartition(3)
    found = exclusions.rx_exclusion_as_of(fact, prescribers, log)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    teams = dict(zip(weeks, ([], [1, 2], [1], [1, 2], [2], [])))
    assert canon(found.collect()) == canon([(p, w, "A" if p == 1 else None, teams[w] if p == 1 else []) for w in weeks for p in (1, 2, 3, None)] + [(1, W1, "A", [1, 2])])


def test_many_prescribers_are_not_broadcast_in_slices(spark):
    """Spark takes 200,000 prescribers for a small table, but not the 16 slices of them."""
    prescribers = spark.range(200_000).selectExpr("id as prof_id", "'A' as spec_cd")
    log = spark.createDataFrame([(1, W1, "A", 2, "SET")], "log_id long, effective_date date, spec_cd string, team_id long, action string")
    fact = spark.createDataFrame([(7, W1), (7, W1), (200_000, W1), (None, W1)], "prof_id long, date_id_week date")
    found = exclusions.rx_exclusion_as_of(fact, prescribers, log)
    assert "SortMergeJoin [prof_id" in found._jdf.queryExecution().executedPlan().toString()
    assert canon(found.collect()) == canon([(7, W1, "A", [2])] * 2 + [(200_000, W1, None, []), (None, W1, None, [])])
