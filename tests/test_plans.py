"""Plan checks: no Python in the hot path, pruned and filtered scans, no fact shuffle by prescriber."""

import pytest

from dimforge.plans import dimensions, prescriber, quality, reporting, summary
from dimforge.sources.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, data_root):
    return TableFolder(spark, f"{data_root}/sf0.01")


def _builds(src):
    fact, products, prescribers = src("rx_fact"), src("products"), src("prescribers")
    return {
        "summary": summary.prescriber_brand_summary(fact, products, prescribers),
        "all_brands": summary.prescriber_summary_all_brands(fact, products, prescribers),
        "volume": reporting.brand_weekly_volume(fact, products),
        "approx": reporting.approx_prescribers_per_brand_week(fact, products),
        "percentiles": reporting.approx_trx_percentiles_by_brand(fact, products, prescribers),
        "quality": quality.rx_fact_quality_report(fact, prescribers, products),
        "quarantine": quality.rx_fact_quarantine(fact, prescribers, products),
        "change_set": prescriber.prescriber_change_set(src("prescriber_dim"), prescribers),
        "reconcile": prescriber.reconcile_prescriber_dim(prescribers, src("prescriber_dim")),
        "not_in": prescriber.prescribers_unknown_specialty(prescribers, src("specialties")),
        "team_prior": dimensions.dim_team_prior(src("teams")),
    }


def test_no_python_evaluation(src):
    for name, df in _builds(src).items():
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_fact_scan_is_pruned_and_filtered(src):
    df = summary.prescriber_brand_summary(src("rx_fact"), src("products"), src("prescribers"))
    plan = _plan(df)
    fact_scan = [line for line in plan.splitlines() if "rx_fact.parquet" in line][0]
    assert "trx_cnt" not in fact_scan and "load_ts" not in fact_scan
    assert "IsNotNull(prof_id)" in fact_scan
    product_scan = [line for line in plan.splitlines() if "products.parquet" in line][0]
    assert "EqualTo(brand_name,VELORIX)" in product_scan


def test_summary_aggregates_before_joining_prescribers(src):
    df = summary.prescriber_brand_summary(src("rx_fact"), src("products"), src("prescribers"))
    lines = _plan(df).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join [prof_id" in line)
    agg = next(i for i, line in enumerate(lines)
               if "HashAggregate(keys=[prof_id" in line and "min(date_id_week" in line)
    fact = next(i for i, line in enumerate(lines) if "rx_fact.parquet" in line)
    pres = next(i for i, line in enumerate(lines) if "prescribers.parquet" in line)
    assert join < agg < fact < pres, "prescribers must join the aggregate, not the raw fact"


def test_no_cartesian_or_nested_loop_joins(src):
    for name, df in _builds(src).items():
        plan = _plan(df)
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_fact_quality_scans_the_fact_once(src):
    for df in (quality.rx_fact_quality_report(src("rx_fact"), src("prescribers"), src("products")),
               quality.rx_fact_quarantine(src("rx_fact"), src("prescribers"), src("products"))):
        scans = [line for line in _plan(df).splitlines() if "rx_fact.parquet" in line and "Scan" in line]
        assert len(scans) == 1, scans
