"""The incremental summary job against a full rebuild, as fact files land over several runs."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from dimforge.plans.summary import prescriber_brand_summary, prescriber_summary_incremental_job

from helpers import canon


def test_incremental_runs_equal_full_build(spark, data_root, warehouse):
    src = f"{data_root}/sf0.01"
    fact = spark.read.parquet(f"{src}/rx_fact.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "prescribers"):
        shutil.copy(f"{src}/{name}.parquet", folder)
    cut1, cut2 = "2024-03-01 00:00:00", "2024-09-01 00:00:00"
    parts = [fact.filter(F.col("load_ts") < cut1),
             fact.filter((F.col("load_ts") >= cut1) & (F.col("load_ts") < cut2)),
             fact.filter(F.col("load_ts") >= cut2)]
    landed = f"{folder}/rx_fact.parquet"
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landed)
        out = prescriber_summary_incremental_job(spark, folder, warehouse)
        so_far = spark.read.parquet(landed)
        expected = prescriber_brand_summary(so_far, spark.read.parquet(f"{src}/products.parquet"),
                                            spark.read.parquet(f"{src}/prescribers.parquet"))
        assert canon(out.collect()) == canon(expected.collect()), f"after landing part {i}"
    again = prescriber_summary_incremental_job(spark, folder, warehouse)
    assert canon(again.collect()) == canon(expected.collect())
    assert os.path.isdir(warehouse.path("dw", "prescriber_product_spans_mark"))
