"""The daily load end to end, over one warehouse and several days."""

import datetime as dt
import os

import pytest

from dimforge.context import RunContext
from dimforge.plans import reporting, summary
from dimforge.plans.daily import STORED_AS, daily_load_run
from dimforge.sources.tables import Warehouse

from helpers import canon


def test_daily_load_twice(spark, data_root, warehouse):
    folder = f"{data_root}/sf0.001"
    first = daily_load_run(spark, folder, warehouse).collect()
    assert all(r["status"] == "ok" for r in first), [tuple(r) for r in first if r["status"] != "ok"]
    second = daily_load_run(spark, folder, warehouse).collect()
    assert all(r["status"] == "ok" for r in second), [tuple(r) for r in second if r["status"] != "ok"]
    steps = [r["step"] for r in second]
    assert steps.index("ingest") < steps.index("dimension") < steps.index("summary") < steps.index("reconcile") \
        < steps.index("promote") < steps.index("archive") < steps.index("audit") < steps.index("run_duration")
    recon = [r for r in second if r["step"] == "reconcile"][0]
    assert recon["row_count"] == 0
    assert warehouse.read("audit", "load_audit_log").count() == 2 * [r for r in first if r["step"] == "audit"][0]["row_count"]
    clean = warehouse.read("dw", "rx_fact_clean").count()
    held = warehouse.read("dw", "rx_fact_quarantine").count()
    assert clean + held == spark.read.parquet(f"{folder}/rx_fact.parquet").count()


def test_copies_are_counted_without_reading_them_back(spark, data_root, warehouse, tmp_path):
    class WriteOnly(Warehouse):
        def replace(self, df, layer, name, partition_by=None):
            stored = super().replace(df, layer, name, partition_by)
            return stored if layer == "dw" and name.startswith("prescriber_") or name.startswith("rx_") else None

    for table in os.listdir(f"{data_root}/sf0.001"):
        if table != "media_plan.parquet":
            os.symlink(f"{data_root}/sf0.001/{table}", tmp_path / table)
    spark.read.parquet(f"{data_root}/sf0.001/media_plan.parquet").limit(0).write.parquet(f"{tmp_path}/media_plan.parquet")
    steps = daily_load_run(spark, str(tmp_path), WriteOnly(spark, warehouse.root)).collect()
    assert {s["status"] for s in steps} == {"ok"}
    for s in steps:
        if s["step"] in ("ingest", "dimension", "promote", "archive"):
            layer, name = s["target"].split(".")
            assert s["row_count"] == warehouse.read(layer, STORED_AS.get(name, name)).count(), name
    assert {s["row_count"] for s in steps if "media_plan" in s["target"]} == {0}


def test_builds_share_one_reading_of_the_data_week(spark, data_root, warehouse, monkeypatch):
    read, weeks = summary.read_data_week, []
    monkeypatch.setattr(summary, "read_data_week", lambda control: weeks.append(read(control)) or weeks[-1])
    steps = daily_load_run(spark, f"{data_root}/sf0.001", warehouse).collect()
    assert {s["status"] for s in steps} == {"ok"}
    assert len(weeks) == 1
    for table in ("prescriber_brand_summary", "prescriber_summary_all_brands"):
        assert {r[0] for r in warehouse.read("dw", table).select("rx_data_date").distinct().collect()} == set(weeks)


def test_daily_load_validates_unassigned_counts(spark, data_root, warehouse):
    bad = spark.createDataFrame([("CURR", 10_000)], "period string, expected_rows long")
    warehouse.replace(bad, "dw", "dim_unassigned_territory_validation")
    steps = {r["target"]: r["status"] for r in daily_load_run(spark, f"{data_root}/sf0.001", warehouse).collect()}
    assert steps["dw.dim_unassigned_territory"] == "failed: CountMismatchError"
    assert not warehouse.exists("dw", "dim_unassigned_territory")
    assert steps["dw.prescriber_brand_summary"] == "ok"


def test_second_day_goes_on_from_stored_state(spark, data_root, warehouse, tmp_path):
    folder = f"{data_root}/sf0.001"
    people = spark.read.parquet(f"{folder}/prescribers.parquet")
    days = [people.filter("prof_id % 5 <> 0"), people]
    kept = []
    for number, master in enumerate(days):
        today = tmp_path / str(number)
        today.mkdir()
        for table in os.listdir(folder):
            if table != "prescribers.parquet":
                os.symlink(f"{folder}/{table}", today / table)
        master.write.parquet(f"{today}/prescribers.parquet")
        ctx = RunContext(run_ts=dt.datetime(2025, 1, 6 + number, 9, 30))
        steps = daily_load_run(spark, str(today), warehouse, ctx, brand="VELORIX").collect()
        assert {s["status"] for s in steps} == {"ok"}
        kept.append({r["prof_id"]: (r["prof_sk"], r["add_date"]) for r in warehouse.read("dw", "prescriber_dim").collect()})
    assert len(kept[0]) < len(kept[1]) == len({key for key, _ in kept[1].values()})
    assert all(kept[1][prof_id] == row for prof_id, row in kept[0].items())
    fact, products = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("rx_fact", "products"))
    rebuilt = summary.prescriber_brand_summary(fact, products, people, "VELORIX", ctx=ctx)
    assert canon(warehouse.read("dw", "prescriber_brand_summary").collect()) == canon(rebuilt.collect())
    # Exclusions that day two found unchanged keep the change time of day one.
    changed = {str(r[0]) for r in warehouse.read("dw", "dim_specialty_exclusion").select("change_date").distinct().collect()}
    assert "2025-01-06 09:30:00" in changed and "2025-01-07 09:30:00" not in changed
    history = warehouse.read("audit", "load_history")
    assert history.select("run_id").distinct().count() == 2
    assert history.filter("load_ts < start_ts or status <> 'SUCCEEDED'").count() == 0


def test_failed_table_stops_only_what_needs_it(spark, data_root, warehouse, tmp_path):
    for table in os.listdir(f"{data_root}/sf0.001"):
        if table != "teams.parquet":
            os.symlink(f"{data_root}/sf0.001/{table}", tmp_path / table)
    daily_load_run(spark, str(tmp_path), warehouse)
    failed = {(r["step"], r["target"]) for r in warehouse.read("audit", "load_history").filter("status = 'FAILED'").collect()}
    assert failed == {("ingest", "teams"), ("dimension", "dim_team_current"), ("dimension", "dim_team_future"),
                      ("promote", "teams"), ("archive", "teams_arch"), ("archive", "dim_team_current_arch"),
                      ("archive", "dim_team_future_arch")}
    fallback = warehouse.read("audit", "load_audit_log").filter("is_fallback").collect()
    assert {(r["scenario_name"], r["table_name"]) for r in fallback} == {
        ("Raw", "teams"), ("Curated", "teams"), ("Curated", "dim_team_current"), ("Curated", "dim_team_future")}


def test_data_week_comes_from_one_control_row(spark, data_root, warehouse):
    weeks = spark.createDataFrame([(dt.date(2024, 12, 20),), (dt.date(2024, 12, 27),)], "data_week date")
    assert summary.read_data_week(weeks.limit(1)) == dt.date(2024, 12, 20)
    for wrong in (weeks, weeks.limit(0)):
        with pytest.raises(ValueError, match="exactly one row"):
            summary.read_data_week(wrong)


def test_reach_per_month_and_quarter_counts_a_prescriber_once(spark):
    fact = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 5)), (1, 7, dt.date(2024, 3, 29)), (2, 7, dt.date(2024, 3, 29)),
         (None, 7, dt.date(2024, 4, 5)), (3, 7, None), (4, 8, dt.date(2024, 1, 5)), (4, None, dt.date(2024, 1, 5))],
        "prof_id long, internal_prod_id long, date_id_week date")
    products = spark.createDataFrame([(7, 70, "B")], "internal_prod_id long, brand_id long, brand_name string")
    reach = reporting.approx_prescribers_per_period(reporting.prescriber_sketches(fact, products))
    day = dt.date
    assert {tuple(r) for r in reach.collect()} == {
        ("month", 70, day(2024, 1, 1), 1), ("month", 70, day(2024, 3, 1), 2), ("month", 70, day(2024, 4, 1), 0),
        ("month", 70, None, 1), ("quarter", 70, day(2024, 1, 1), 2), ("quarter", 70, day(2024, 4, 1), 0),
        ("quarter", 70, None, 1)}
