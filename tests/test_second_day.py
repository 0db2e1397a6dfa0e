"""What a stored warehouse holds after a second run on changed inputs."""

import pytest
from pyspark.sql import functions as F

from dimforge.operators.checks import DuplicateKeyError
from dimforge.operators.validate import reconcile
from dimforge.plans import dimensions, prescriber, summary
from dimforge.context import RunContext
from dimforge.operators.dimension import sync_dimension

from helpers import canon


def test_late_prescriber_and_second_brand_bring_their_history(spark, data_root, warehouse):
    fact, products, people = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("rx_fact", "products", "prescribers"))
    cut = F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    summary.refresh_summary(fact.filter(F.col("load_ts") < cut), products, people.filter("prof_id % 3 <> 0"), warehouse)
    for brand in [r[0] for r in products.select("brand_name").filter("brand_name is not null").distinct().limit(3).collect()]:
        stored = summary.refresh_summary(fact, products, people, warehouse, brand)
        assert canon(stored.collect()) == canon(summary.prescriber_brand_summary(fact, products, people, brand).collect())


def test_a_period_without_unassigned_territories_is_cleared(spark, warehouse, tmp_path):
    rows = [(1, "CURR", 7, "Unassigned East", "t1"), (2, "PRIOR", 7, "Unassigned West", "t2")]
    kind = "internal_terr_id long, period string, team_id long, terr_name string, terr_id string"
    days = [(rows, {"CURR": 1, "PRIOR": 1}), ([rows[0], (2, "PRIOR", 7, "West", "t2")], {"CURR": 1, "PRIOR": 0})]
    for day, (territories, expected) in enumerate(days):
        spark.createDataFrame(territories, kind).write.parquet(f"{tmp_path}/{day}/territories.parquet")
        out = dimensions.dim_unassigned_territory_job(spark, f"{tmp_path}/{day}", expected, warehouse=warehouse)
        assert {r["period"] for r in out.collect()} == {p for p, n in expected.items() if n}


def test_replace_keeps_the_old_table_until_the_new_one_is_whole(spark, warehouse):
    warehouse.replace(spark.range(3), "dw", "t")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), "dw", "t")
    assert warehouse.read("dw", "t").count() == 3
    files, path = warehouse._files()
    files.mkdirs(path(warehouse._aside("dw", "t")))
    assert files.rename(path(warehouse.path("dw", "t")), path(warehouse._aside("dw", "t") + "/1"))  # as if a run stopped in a swap
    assert warehouse.read("dw", "t").count() == 3


def test_repeated_dimension_key_and_unreadable_value_fail(spark, data_root):
    dim, people = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("prescriber_dim", "prescribers"))
    with pytest.raises(DuplicateKeyError):
        sync_dimension(prescriber.stored_dimension(dim.union(dim.limit(1))), people, prescriber.SPEC, RunContext())
    with pytest.raises(Exception, match="holds a value"):
        reconcile(spark.createDataFrame([(None,)], "a int"), spark.createDataFrame([("x",)], "a string")).collect()
