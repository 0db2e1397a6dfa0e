"""Small hand-built cases for the rules the builds follow on edge values."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.functions import (
    blank_to_null,
    duration_label,
    hash_concat,
    hash_encoding,
    hash_fill_nulls,
    hash_skip_nulls,
    keyword_match,
    local_time_label,
    normalize_date,
    normalize_flag,
    normalize_timestamp,
    sentinel_to_null,
)
from dimforge.operators import changes
from dimforge.operators.checks import DuplicateKeyError
from dimforge.operators.dimension import DimensionSpec, sync_dimension
from dimforge.operators.keys import dense_surrogate_key
from dimforge.operators.validate import CountMismatchError, count_parity, reconcile
from dimforge.plans.summary import prescriber_brand_summary
from dimforge.sources.bulk import TargetCollisionError, archive_tables, ingest_manifest
from dimforge.sources.landing import latest_file_per_feed

FACT = "prof_id long, internal_prod_id long, date_id_week date, date_id_mth date"
D = dt.date


def _summary(spark, facts):
    fact = spark.createDataFrame(facts, FACT)
    products = spark.createDataFrame([(1, 500, "VELORIX"), (2, 600, "OTHER")],
                                     "internal_prod_id long, brand_id long, brand_name string")
    prescribers = spark.createDataFrame([(10,), (20,)], "prof_id long")
    rows = prescriber_brand_summary(fact, products, prescribers, "VELORIX", D(2024, 12, 27),
                                    RunContext()).collect()
    return {r["prof_id"]: r for r in rows}


def test_summary_new_and_repeat(spark):
    out = _summary(spark, [
        (10, 1, D(2024, 1, 8), D(2024, 1, 1)), (10, 1, D(2024, 1, 8), D(2024, 1, 1)),
        (20, 1, D(2024, 1, 8), D(2024, 1, 1)), (20, 1, D(2024, 1, 15), D(2024, 1, 1)),
    ])
    assert (out[10]["writer_type"], out[10]["writer_type_mth"]) == ("NEW", "NEW")
    assert (out[20]["writer_type"], out[20]["writer_type_mth"]) == ("REPEAT", "NEW")
    assert out[10]["rx_data_date"] == D(2024, 12, 27) and out[10]["refresh_date"] == D(2025, 1, 6)


def test_summary_repeat_both_grains_and_null_periods(spark):
    out = _summary(spark, [
        (10, 1, D(2024, 1, 8), D(2024, 1, 1)), (10, 1, D(2024, 2, 5), D(2024, 2, 1)),
        (20, 1, None, None),
    ])
    assert (out[10]["writer_type"], out[10]["writer_type_mth"]) == ("REPEAT", "REPEAT")
    assert out[20]["first_rx_week"] is None and out[20]["writer_type"] is None and out[20]["writer_type_mth"] is None


def test_summary_drops_unknown_and_other_brand(spark):
    out = _summary(spark, [(None, 1, D(2024, 1, 8), D(2024, 1, 1)), (99, 1, D(2024, 1, 8), D(2024, 1, 1)),
                           (10, 2, D(2024, 1, 8), D(2024, 1, 1))])
    assert out == {}


SPEC = DimensionSpec(keys=("k",), attributes=("v",), fingerprint=lambda: hash_skip_nulls(["k", "v"]),
                     surrogate_key="sk")
TARGET = "sk long, k long, v string, dw_hash string, add_date timestamp, change_date timestamp, dirty_flag boolean"


def _target(spark):
    old = dt.datetime(2024, 1, 1)
    rows = [(100 + k, k, v, "h", old, old, False) for k, v in [(1, "a"), (2, "b"), (3, "c"), (5, "e")]]
    return spark.createDataFrame(rows, TARGET)


def test_change_set_and_sync(spark):
    target = _target(spark)
    source = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d"), (5, None)], "k long, v string")
    kinds = {r["k"]: r["change_type"] for r in changes.change_set(target, source, ["k"], ["v"]).collect()}
    assert kinds == {1: "unchanged", 2: "update", 3: "delete", 4: "insert", 5: "update"}
    synced = {r["k"]: r for r in sync_dimension(target, source, SPEC, RunContext()).collect()}
    assert sorted(synced) == [1, 2, 4, 5]
    assert synced[1]["change_date"] == dt.datetime(2024, 1, 1) and synced[1]["sk"] == 101
    assert synced[2]["v"] == "x" and synced[2]["change_date"] == dt.datetime(2025, 1, 6)
    assert synced[2]["add_date"] == dt.datetime(2024, 1, 1)
    assert synced[4]["sk"] == 106 and synced[4]["add_date"] == dt.datetime(2025, 1, 6)
    assert synced[5]["v"] is None


def test_sync_sees_change_that_fingerprint_hides(spark):
    spec = DimensionSpec(keys=("k",), attributes=("a", "b", "c"),
                         fingerprint=lambda: hash_skip_nulls(["a", "b", "c"]))
    old = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, "a", None, "b", "x", old, old, False)],
                                   "k long, a string, b string, c string, dw_hash string, add_date timestamp, "
                                   "change_date timestamp, dirty_flag boolean")
    source = spark.createDataFrame([(1, "a", "b", None)], "k long, a string, b string, c string")
    row = sync_dimension(target, source, spec, RunContext()).first()
    assert row["change_date"] == dt.datetime(2025, 1, 6)
    h = spark.range(1).select(hash_skip_nulls([F.lit("a"), F.lit(None).cast("string"), F.lit("b")]).alias("x"),
                              hash_skip_nulls([F.lit("a"), F.lit("b"), F.lit(None).cast("string")]).alias("y")).first()
    assert h["x"] == h["y"]


def test_sync_empty_source_and_duplicate_key(spark):
    target = _target(spark)
    empty = spark.createDataFrame([], "k long, v string")
    assert sync_dimension(target, empty, SPEC, RunContext()).count() == 0
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(DuplicateKeyError):
        sync_dimension(target, dup, SPEC, RunContext())


def test_sync_twice_changes_nothing(spark):
    target = _target(spark)
    source = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "k long, v string")
    once = sync_dimension(target, source, SPEC, RunContext())
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = sync_dimension(once, source, SPEC, RunContext(run_ts=dt.datetime(2025, 2, 1)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_stale_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, dw_hash string")
    source = spark.createDataFrame([(1, "a"), (2, "x")], "k long, dw_hash string")
    assert sorted(r["k"] for r in changes.stale_rows(target, source).collect()) == [2, 3]


@pytest.mark.parametrize("right, expected", [([1], [2]), ([1, None], []), ([], [1, 2, None])])
def test_not_in(spark, right, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "c long")
    r = spark.createDataFrame([(v,) for v in right], "c long")
    got = sorted((x["c"] for x in changes.not_in(left, r, "c").collect()), key=lambda v: (v is None, v))
    assert got == expected


def test_not_in_group(spark):
    left = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "a"), ("t3", "a")], "g string, c string")
    right = spark.createDataFrame([("t1", "a"), ("t2", None)], "g string, c string")
    got = sorted(tuple(r) for r in changes.not_in_group(left, right, "c", "g").collect())
    assert got == [("t1", "b"), ("t3", "a")]


def test_hash_recipes(spark):
    row = spark.range(1).select(
        hash_fill_nulls([F.lit("a"), F.lit(None).cast("string")]).alias("f1"),
        hash_fill_nulls([F.lit("a"), F.lit("")]).alias("f2"),
        hash_concat([F.lit("ab"), F.lit("c")]).alias("c1"),
        hash_concat([F.lit("a"), F.lit("bc")]).alias("c2"),
        hash_concat([F.lit("a"), F.lit(None).cast("string")]).alias("c3"),
        hash_encoding(hash_skip_nulls([F.lit("a")]), "bytes").alias("b"),
        hash_encoding(hash_skip_nulls([F.lit("a")]), "text_bytes").alias("t"),
        hash_skip_nulls([F.lit("a"), F.lit("b")]).alias("s"),
    ).first()
    assert row["f1"] == row["f2"]
    assert row["c1"] == row["c2"] and row["c3"] is None
    assert len(row["b"]) == 32 and len(row["t"]) == 64
    assert row["s"] == hashlib.sha256(b"a|b").hexdigest()


def test_dense_keys_order_and_independence(spark):
    rows = [(("10", "A")), ("9", "B"), ("9", "A")]
    df = spark.createDataFrame(rows, "team string, code string")
    order = [F.col("team").desc_nulls_last(), F.col("code").asc_nulls_first()]
    got = {(r["team"], r["code"]): r["id"] for r in dense_surrogate_key(df, order, "id").collect()}
    assert got == {("10", "A"): 10000002, ("9", "B"): 10000001, ("9", "A"): 10000000}
    big = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 3, 8):
        keyed = dense_surrogate_key(big.repartition(parts), [F.col("k").asc()], "sk", base=0, num_partitions=parts + 2)
        assert keyed.filter(F.col("sk") != F.col("k")).count() == 0


def test_sentinel_and_blank(spark):
    df = spark.createDataFrame([("NULL",), ("null",), (" NULL",), ("",), (" ",)], "t string")
    got = [tuple(r) for r in df.select(sentinel_to_null("t").alias("a"), blank_to_null("t").alias("b")).collect()]
    assert got == [(None, "NULL"), ("null", "null"), (" NULL", " NULL"), ("", None), (" ", " ")]


def test_sentinel_leaves_numbers(spark):
    from dimforge.operators.cleanse import sentinel_to_null as table_sentinel
    df = spark.createDataFrame([(1, "NULL")], "n long, t string")
    assert tuple(table_sentinel(df).first()) == (1, None)


def test_keyword_filter(spark):
    df = spark.createDataFrame([("Unassigned East",), ("west whitespace",), ("White Space",), (None,)], "n string")
    got = [r["n"] for r in df.filter(keyword_match("n", ["UNASSIGNED", "WHITESPACE"])).collect()]
    assert got == ["Unassigned East", "west whitespace"]


def test_dates_and_flags(spark):
    df = spark.createDataFrame([("03/05/2024", "Mar  5 2024  9:07AM", "1"), ("3/5/2024", "Mar 15 2024 11:07PM", "false"),
                                ("02/30/2024", "junk", None), ("2024-03-05", None, "true"), ("3/5/24", "", "x")],
                               "d string, t string, f string")
    got = [tuple(r) for r in df.select(normalize_date("d"), normalize_timestamp("t"), normalize_flag("f")).collect()]
    assert got == [(D(2024, 3, 5), dt.datetime(2024, 3, 5, 9, 7), True),
                   (D(2024, 3, 5), dt.datetime(2024, 3, 15, 23, 7), False),
                   (None, None, False), (D(2024, 3, 5), None, True), (None, None, False)]


def test_duration_and_local_labels(spark):
    df = spark.createDataFrame([(59,), (3599,), (3600,), (3725,)], "s long")
    assert [r[0] for r in df.select(duration_label("s")).collect()] == [
        "0:59 minutes", "59:59 minutes", "1:00 hours", "1:02 hours"]
    ts = spark.createDataFrame([(dt.datetime(2024, 7, 1, 16, 5),), (dt.datetime(2024, 1, 6, 7, 5),)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(local_time_label("t")).collect()] == ["12:05 PM 01 July", "02:05 AM 06 January"]


def test_latest_file_per_feed(spark):
    listing = spark.createDataFrame([("/in/a_20240101.csv",), ("/in/a_20240301_v2.txt",), ("/in/b.csv",),
                                     ("/in/a_20240301_v2.txt",), ("/2024q3/20230101/c_x.csv",)], "path string")
    got = sorted(tuple(r) for r in latest_file_per_feed(listing).collect())
    assert got == [("/2024q3/20230101/c_x.csv", None), ("/in/a_.csv", "20240301"), ("/in/b.csv", None)]


def test_count_parity(spark):
    with pytest.raises(CountMismatchError, match="3.*4"):
        count_parity(spark.range(3), spark.range(4))
    assert count_parity(spark.range(3), 3).first()["matches"]


def test_reconcile_bag_difference(spark):
    actual = spark.createDataFrame([("x",), ("x",), (None,)], "v string")
    expected = spark.createDataFrame([("x",), (None,), ("y",)], "v string")
    got = sorted(tuple(r) for r in reconcile(actual, expected).collect())
    assert got == [("x", "actual_only", 1), ("y", "expected_only", 1)]
    with pytest.raises(ValueError):
        reconcile(actual.withColumn("w", F.lit(1)), expected)


def test_ingest_collision_and_dedup(spark, warehouse):
    tables = {"s1.t": spark.range(2), "s2.t": spark.range(3)}
    with pytest.raises(TargetCollisionError):
        ingest_manifest(spark, ["s1.t", "s2.t"], tables.__getitem__, warehouse, suffix="")
    assert not warehouse.exists("raw", "t")
    out = ingest_manifest(spark, ["s1.t", "S1.T"], tables.__getitem__, warehouse).collect()
    assert [(r["target_table"], r["row_count"], r["status"]) for r in out] == [("t", 2, "loaded")]


def test_archive_skips_and_reports(spark, warehouse):
    tables = {"orders": spark.range(4)}

    def read(name):
        return tables[name]

    out = {r["table_name"]: r for r in archive_tables(spark, ["orders", "orders_TEST", "missing"], read, warehouse,
                                                       RunContext()).collect()}
    assert out["orders"]["status"] == "archived" and out["orders"]["row_count"] == 4
    assert out["orders_test"]["status"] == "skipped" and out["missing"]["status"] == "failed"
    arch = warehouse.read("archive", "orders_arch")
    assert "etl_create_date" in arch.columns and arch.count() == 4


def test_row_number_in_group_distributed_matches_window(spark):
    from pyspark.sql import Window

    from dimforge.operators.keys import row_number_in_group

    # One hot group holds most rows, plus small groups and a NULL group.
    rows = [("hot", i) for i in range(400)] + [("a", i) for i in range(5)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(3)
    order = [F.col("v").desc()]
    got = row_number_in_group(df, ["g"], order, "rn", num_partitions=6)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_sketch_counts_small_groups_exactly_and_nulls_as_zero(spark):
    from dimforge.plans.reporting import approx_prescribers_per_brand, approx_prescribers_per_brand_week, \
        prescriber_sketches

    week = D(2024, 1, 5)
    facts = [(p, 1, week) for p in range(19)] + [(None, 2, week), (None, 2, week)] + [(5, 2, D(2024, 1, 12))]
    fact = spark.createDataFrame(facts, "prof_id long, internal_prod_id long, date_id_week date")
    products = spark.createDataFrame([(1, 500, "A"), (2, 600, "B")],
                                     "internal_prod_id long, brand_id long, brand_name string")
    got = {(r["brand_id"], r["week"]): r["approx_prescribers"]
           for r in approx_prescribers_per_brand_week(fact, products).collect()}
    assert got == {(500, week): 19, (600, week): 0, (600, D(2024, 1, 12)): 1}
    reach = {r["brand_id"]: r["approx_prescribers"]
             for r in approx_prescribers_per_brand(prescriber_sketches(fact, products)).collect()}
    assert reach == {500: 19, 600: 1}


def test_percentiles_and_deciles_against_brute_force(spark):
    import math

    from dimforge.plans.reporting import approx_trx_percentiles_by_brand, prescriber_trx_deciles

    totals = {p: float((p * 37) % 101) for p in range(1, 241)}
    facts = [(p, 1, t / 2) for p, t in totals.items()] * 2 + [(None, 1, 5.0), (999, 1, 7.0), (3, 1, None)]
    fact = spark.createDataFrame(facts, "prof_id long, internal_prod_id long, trx_cnt double")
    products = spark.createDataFrame([(1, 500, "VELORIX")], "internal_prod_id long, brand_id long, brand_name string")
    prescribers = spark.createDataFrame([(p,) for p in totals], "prof_id long")
    row = approx_trx_percentiles_by_brand(fact, products, prescribers).first()
    ordered = sorted(totals.values())
    n = len(ordered)
    assert row["prescribers"] == n
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
        want = math.ceil(q * n)
        assert any(abs(i + 1 - want) <= max(1, 0.01 * n) for i, v in enumerate(ordered) if v == got)
    deciles = {r["prof_id"]: r["decile"] for r in prescriber_trx_deciles(fact, products, prescribers).collect()}
    ranked = sorted((p for p, t in totals.items() if t > 0), key=lambda p: (-totals[p], p))
    sizes = [len(ranked) // 10 + (1 if i < len(ranked) % 10 else 0) for i in range(10)]
    want, start = {}, 0
    for g, size in enumerate(sizes):
        for p in ranked[start:start + size]:
            want[p] = 10 - g
        start += size
    assert deciles == want


def test_unassigned_count_check_stops_before_publishing(spark, data_root, warehouse):
    from dimforge.plans.dimensions import dim_unassigned_territory_job

    folder = f"{data_root}/sf0.001"
    with pytest.raises(CountMismatchError, match="expected 999"):
        dim_unassigned_territory_job(spark, folder, {"CURR": 999, "FUTURE": 0, "PRIOR": 0}, warehouse=warehouse)
    assert not warehouse.exists("dw", "dim_unassigned_territory")


def test_feed_names_edge_cases(spark):
    from dimforge.functions.paths import path_date, path_feed

    df = spark.createDataFrame([("a_20240101.csv",), ("/x/b_123456789_z.csv",), ("/x/ c 20240102.CSV",),
                                ("/x/1234567.csv",)], "p string")
    got = [tuple(r) for r in df.select(path_feed("p"), path_date("p")).collect()]
    assert got == [("a_.csv", "20240101"), ("/x/b_.csv", "12345678"), ("/x/ c .csv", "20240102"),
                   ("/x/1234567.csv", None)]
