"""Sessions and overdue tables from commits in any order, against a plain pass over all of them. Small rows are made up."""

import datetime as dt
import random
import tempfile

import pytest

from dimforge.streaming import loads

from helpers import canon

HISTORY = "table_name string, user_name string, status string, load_ts timestamp_ntz"


def made_history():
    rng, t0 = random.Random(4), dt.datetime(2024, 1, 1)
    at = [t0 + dt.timedelta(minutes=rng.choice((0, 10, 30, 31, 900, 30_000)) * k) for k in range(1, 60)]
    rows = [(rng.choice(("dw.a", "DW.A", "dw.b", "dw.c")), rng.choice(("ann", None)), rng.choice(("SUCCEEDED", "SUCCEEDED", "FAILED")), t) for t in at]
    rows += [("dw.in_time", "bob", "SUCCEEDED", t0 + dt.timedelta(days=14 * k)) for k in range(3)] + [("dw.never", "bob", "FAILED", t0)] * 2
    return rows


def plain_sessions(rows):
    out = []
    for user in {r[1] for r in rows}:
        own, run = sorted((r for r in rows if r[1] == user), key=lambda r: r[3]), []
        for r in [*own, None]:
            if run and (r is None or r[3] - run[-1][3] > dt.timedelta(minutes=30)):
                out.append((user, run[0][3], run[-1][3], len(run), sum(x[2] == "FAILED" for x in run), len({x[0].lower() for x in run})))
                run = []
            run.append(r)
    return out


def plain_overdue(rows, interval=dt.timedelta(days=14)):
    clock, out = max(r[3] for r in rows), []
    for table in {r[0].lower() for r in rows if r[2] == "SUCCEEDED"}:
        times = sorted({r[3] for r in rows if r[0].lower() == table and r[2] == "SUCCEEDED"})
        out += [(table, a, a + interval, b) for a, b in zip(times, [*times[1:], None]) if (b or clock) - a > interval]
    return out


@pytest.fixture(scope="module")
def landing(spark):
    """Commits in five files, each of any time, that arrive one after the other."""
    rows, folder = made_history(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    random.Random(1).shuffle(rows)
    parts = [rows[k::5] for k in range(5)]
    return rows, folder, [spark.createDataFrame(p, HISTORY).coalesce(1) for p in parts]


def test_streams_equal_a_plain_pass_across_restarts(landing, spark, warehouse):
    rows, folder, parts = landing
    for k, part in enumerate(parts):
        part.write.mode("append").parquet(f"{folder}/history")
        if k in (0, 2, 4):
            sessions = loads.load_session_stream(spark, f"{folder}/history", warehouse, max_files_per_trigger=1, table="sessions")
            overdue = loads.overdue_load_stream(spark, f"{folder}/history", warehouse, table="runs")
    assert canon(sessions.collect()) == canon(plain_sessions(rows))
    assert canon(overdue.collect()) == canon(plain_overdue(rows))
    late = warehouse.read("audit", "sessions_late")
    assert 0 < late.count() < len(rows)
    last = warehouse.read("audit", "sessions").selectExpr("max(batch)").first()[0]
    loads.add_commits(parts[-1], last, warehouse, "sessions")  # a batch that a restart brings again
    loads.add_loads(parts[-1], warehouse, "runs", loads.ALLOWED_INTERVAL)
    assert canon(loads.sessions(warehouse.read("audit", "sessions")).collect()) == canon(plain_sessions(rows))
    assert canon(loads.overdue_loads(warehouse.read("audit", "runs")).collect()) == canon(plain_overdue(rows))


def test_given_history_equals_a_plain_pass(spark, data_root, warehouse):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/load_history.parquet").select("table_name", "user_name", "status", "load_ts").collect()]
    assert canon(loads.load_session_stream_job(spark, folder, warehouse).collect()) == canon(plain_sessions(rows))
    assert canon(loads.overdue_load_stream_job(spark, folder, warehouse).collect()) == canon(plain_overdue(rows))
