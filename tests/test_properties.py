"""Properties of the change, key and reconciliation operators on generated tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.functions.hashing import hash_skip_nulls
from dimforge.operators.dimension import DimensionSpec, rebuild_dimension, sync_dimension
from dimforge.operators.keys import dense_surrogate_key
from dimforge.operators.validate import reconcile

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "", " a", "A"]))
SPEC = DimensionSpec(keys=("k",), attributes=("v", "w"), fingerprint=lambda: hash_skip_nulls(["k", "v", "w"]),
                     surrogate_key="sk")


@SETTINGS
@given(st.lists(st.tuples(values, values), max_size=12), st.lists(st.tuples(values, values), max_size=12))
def test_reconcile_equals_two_except_alls(spark, a, b):
    left = spark.createDataFrame(a, "v string, w string")
    right = spark.createDataFrame(b, "v string, w string")
    got = sorted((((r["v"], r["w"], r["side"]), r["n"]) for r in reconcile(left, right).collect()), key=repr)
    want = {}
    for side, x, y in (("actual_only", left, right), ("expected_only", right, left)):
        for r in x.exceptAll(y).collect():
            want[(r["v"], r["w"], side)] = want.get((r["v"], r["w"], side), 0) + 1
    assert got == sorted(want.items(), key=repr)


@SETTINGS
@given(st.dictionaries(st.integers(0, 30), st.tuples(values, values), max_size=15),
       st.dictionaries(st.integers(0, 30), st.tuples(values, values), max_size=15))
def test_sync_takes_source_values_and_is_stable(spark, old, new):
    ts = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(100 + k, k, v, w, "h", ts, ts, False) for k, (v, w) in old.items()],
                                   "sk long, k long, v string, w string, dw_hash string, add_date timestamp, "
                                   "change_date timestamp, dirty_flag boolean")
    source = spark.createDataFrame([(k, v, w) for k, (v, w) in new.items()], "k long, v string, w string")
    out = sync_dimension(target, source, SPEC, RunContext())
    rows = out.collect()
    assert sorted(((r["k"], r["v"], r["w"]) for r in rows), key=repr) == sorted(
        ((k, v, w) for k, (v, w) in new.items()), key=repr)
    sks = [r["sk"] for r in rows]
    assert len(set(sks)) == len(sks)
    for r in rows:
        if r["k"] in old and old[r["k"]] == (r["v"], r["w"]):
            assert r["change_date"] == ts
    again = sync_dimension(spark.createDataFrame(rows, out.schema), source, SPEC, RunContext())
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    if not old:
        rebuilt = rebuild_dimension(source, SPEC, RunContext())
        assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


@SETTINGS
@given(st.lists(st.integers(-50, 50), unique=True, max_size=40), st.integers(1, 6), st.integers(1, 9))
def test_dense_keys_match_global_row_number(spark, keys, in_parts, out_parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(in_parts)
    got = sorted((r["k"], r["sk"]) for r in dense_surrogate_key(df, [F.col("k").asc()], "sk", 7,
                                                                  num_partitions=out_parts).collect())
    assert got == [(k, 7 + i) for i, k in enumerate(sorted(keys))]


@SETTINGS
@given(st.dictionaries(st.integers(0, 30), st.tuples(values, values), max_size=15),
       st.dictionaries(st.integers(0, 30), st.tuples(values, values), max_size=15))
def test_sync_equals_update_insert_delete_reset(spark, old, new):
    from pyspark.sql import functions as F

    from dimforge.operators.changes import delete_absent, update_where
    from dimforge.operators.dimension import insert_missing, merge_update

    ts = dt.datetime(2024, 1, 1)
    rows = [(100 + k, k, v, w, None, ts, ts, False) for k, (v, w) in old.items()]
    target = spark.createDataFrame(rows, "sk long, k long, v string, w string, dw_hash string, add_date timestamp, "
                                         "change_date timestamp, dirty_flag boolean")
    target = target.withColumn("dw_hash", hash_skip_nulls([F.col("k"), F.coalesce("v", F.lit("~")),
                                                           F.coalesce("w", F.lit("~"))]))
    source = spark.createDataFrame([(k, v, w) for k, (v, w) in new.items()], "k long, v string, w string")
    sound = DimensionSpec(keys=("k",), attributes=("v", "w"), surrogate_key="sk",
                          fingerprint=lambda: hash_skip_nulls([F.col("k"), F.coalesce("v", F.lit("~")),
                                                               F.coalesce("w", F.lit("~"))]))
    ctx = RunContext()
    synced = sync_dimension(target, source, sound, ctx)
    stepwise = merge_update(target, source, sound, ctx)
    stepwise = insert_missing(stepwise, source, sound, ctx)
    hashes = source.withColumn("dw_hash", sound.fingerprint())
    stepwise = delete_absent(stepwise, hashes)
    stepwise = update_where(stepwise, {"dirty_flag": F.lit(False)})
    cols = ["k", "v", "w", "dw_hash", "add_date", "change_date", "dirty_flag"]
    assert sorted(map(tuple, synced.select(cols).collect()), key=repr) == \
        sorted(map(tuple, stepwise.select(cols).collect()), key=repr)
