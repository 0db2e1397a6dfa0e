"""The daily load, end to end: ingest, dimensions, summaries, reconciliation, promotion, archive,
audit and run timing, in that order, over one warehouse.

State carries over from day to day. The prescriber and exclusion dimensions are synced with what
the last run stored (with the ingested ones on the first day), so surrogate keys stay, and the
brand summary merges only fact rows landed after its stored load-time mark. The data week comes
from the one-row table ``control.data_week`` when there is one, else from the ingested fact.

Every table write is a commit in ``audit.load_history`` with its real start and end, and the audit
log is filled from those commits. A failed write stops only the writes that need its table. The
unassigned-territory counts are checked before publishing against
``dw.dim_unassigned_territory_validation`` (``period``, ``expected_rows``) when it is provided.

Each write is a Spark job (or a few) over stored tables. The writes of one stage do not depend on
each other, so they are submitted together (up to ``parallel`` at a time) and share the cluster.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimforge.context import RunContext
from dimforge.operators.dimension import sync_dimension
from dimforge.plans import audit, dimensions, prescriber, quality, summary
from dimforge.sources.bulk import manifest_targets, snapshot
from dimforge.sources.tables import TableFolder, Warehouse

log = logging.getLogger(__name__)

SOURCE_TABLES = ("rx_fact", "prescribers", "prescriber_dim", "products", "specialties", "exclusions",
                 "exclusion_dim", "teams", "territories", "media_plan", "load_history", "landing_files")
STEP_SCHEMA = "step_no int, step string, target string, row_count bigint, status string, seconds double, note string"
HISTORY_SCHEMA = ("run_id long, step string, target string, rows_written long, status string, "
                  "start_ts timestamp_ntz, load_ts timestamp_ntz, table_name string, version long, user_name string")
# Reports and checks can be repeated at any time from the stored tables, so they are no commits.
UNLOGGED = ("fact_quality", "report", "reconcile")


@dataclass(frozen=True)
class Write:
    """One table to store: ``store`` returns its rows; ``needs`` names tables this run must have stored."""

    step: str
    layer: str
    target: str
    store: Callable[[], int]
    needs: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.target}"


@dataclass(frozen=True)
class Commit:
    """What became of a write."""

    write: Write
    rows: int | None
    status: str
    start: dt.datetime
    end: dt.datetime


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _commit(write: Write, stored: set[str]) -> Commit:
    start = _now()
    missing = [name for name in write.needs if name not in stored]
    if missing:
        return Commit(write, None, f"not run: needs {', '.join(missing)}", start, _now())
    try:
        return Commit(write, int(write.store()), "ok", start, _now())
    except Exception as exc:  # reported in the step's row and in the load history
        log.exception("could not store %s", write.table)
        return Commit(write, None, f"failed: {type(exc).__name__}", start, _now())


def _stage(writes: Iterable[Write], done: list[Commit], parallel: int) -> None:
    """Run writes side by side and add their commits to ``done``."""
    stored = {c.write.table for c in done if c.status == "ok"}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done += list(pool.map(lambda write: _commit(write, stored), writes))


def _replace(wh: Warehouse, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace a table; returns its number of rows, counted while they are written."""
    written = Observation()
    wh.replace(df.observe(written, F.count(F.lit(1)).alias("rows")), layer, name, partition_by)
    return written.get["rows"]


def daily_load_run(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                   ctx: RunContext | None = None, manifest: Sequence[str] = SOURCE_TABLES,
                   brand: str = summary.BRAND, parallel: int = 8) -> DataFrame:
    """Run the daily load over the source tables in ``source_dir``; one status row per write."""
    wh = warehouse or Warehouse(spark)
    ctx = ctx or RunContext.now(spark)
    source = TableFolder(spark, source_dir)
    targets = manifest_targets(manifest)
    done: list[Commit] = []

    def copy(read: Callable[[], DataFrame], layer: str, name: str) -> Callable[[], int]:
        return lambda: _replace(wh, read(), layer, name)

    _stage([Write("ingest", "raw", target, copy(lambda name=name: source(name), "raw", target))
            for target, name in targets.items()], done, parallel)

    had_summary = wh.exists("dw", "prescriber_brand_summary")
    if had_summary:
        wh.replace(wh.read("dw", "prescriber_brand_summary"), "dw", "prescriber_brand_summary_previous")
    raw = cache(lambda name: wh.read("raw", name))  # finding out a table's schema is a job of its own
    builds = _builds(wh, ctx, brand, raw)
    _stage(builds, done, parallel)
    if had_summary:
        _stage([Write("reconcile", "dw", "prescriber_brand_summary", lambda: summary.reconcile_summary(
            wh.read("dw", "prescriber_brand_summary"), wh.read("dw", "prescriber_brand_summary_previous")).count(),
            ("dw.prescriber_brand_summary",))], done, parallel)

    _stage([Write("promote", "curated", t, copy(lambda t=t: raw(t), "curated", t), (f"raw.{t}",))
            for t in targets], done, parallel)

    curated = [("curated", t, t) for t in targets]
    curated += [("dw", w.target, STORED_AS.get(w.target, w.target)) for w in builds if w.step not in UNLOGGED]
    _stage([Write("archive", "archive", f"{name}_arch", copy(
        lambda layer=layer, table=table: snapshot(wh.read(layer, table), ctx), "archive", f"{name}_arch"),
        (f"{layer}.{name}",)) for layer, name, table in curated], done, parallel)

    run_id = uuid.uuid4().int >> 65  # 63 random bits
    history = _append_history(spark, wh, ctx, run_id, done)

    def fill_audit_log() -> int:
        logs = [("Raw", [f"raw.{t}" for t in targets]), ("Curated", [f"{layer}.{name}" for layer, name, _ in curated])]
        for scenario, names in logs:
            audit.load_audit_log_job(spark, history, spark.createDataFrame([(n,) for n in names], "table_name string"),
                                     replace(ctx, scenario=scenario), wh)
        return sum(len(names) for _, names in logs)  # a table has one row, loaded or not

    _stage([Write("audit", "audit", "load_audit_log", fill_audit_log)], done, parallel)

    timing = audit.run_duration(history.filter(F.col("run_id") == run_id)).first()
    rows = [(i, c.write.step, c.write.table, c.rows, c.status, (c.end - c.start).total_seconds(), None)
            for i, c in enumerate(done, 1)]
    seconds = timing["total_run_time_seconds"]
    rows.append((len(rows) + 1, "run_duration", "audit.load_history", seconds, "ok", float(seconds),
                 f"{timing['duration_label']}, started {timing['start_label']}"))
    return spark.createDataFrame(rows, STEP_SCHEMA)


# Builds whose table has another name than the build.
STORED_AS = {"dim_team_current": "dim_team_curr", "prescriber_dim_sync": "prescriber_dim"}


def _once(read: Callable[[], dt.date]) -> Callable[[], dt.date]:
    """``read``, run only for the first of the threads that ask; a failure is raised and tried anew by the next."""
    lock, kept = threading.Lock(), cache(read)

    def value() -> dt.date:
        with lock:
            return kept()
    return value


def _builds(wh: Warehouse, ctx: RunContext, brand: str, raw: Callable[[str], DataFrame]) -> list[Write]:
    """The dimensions, summaries and reports; they read the raw layer and the last run's state."""

    def build(step: str, name: str, make: Callable[[], DataFrame], *needs: str,
              partition_by: list[str] | None = None) -> Write:
        return Write(step, "dw", name, lambda: _replace(
            wh, make(), "dw", STORED_AS.get(name, name), partition_by), tuple(f"raw.{n}" for n in needs))

    # The ingested dimensions are needed only until this warehouse has its own.
    first_prescribers = () if wh.exists("dw", "prescriber_dim") else ("prescriber_dim",)
    first_exclusions = () if wh.exists("dw", "dim_specialty_exclusion") else ("exclusion_dim",)

    def prescribers() -> DataFrame:
        prior = prescriber.stored_dimension(raw("prescriber_dim")) if first_prescribers else wh.read("dw", "prescriber_dim")
        return sync_dimension(prior, raw("prescribers"), prescriber.SPEC, ctx)

    def exclusions() -> DataFrame:
        prior = raw("exclusion_dim") if first_exclusions else wh.read("dw", "dim_specialty_exclusion")
        return dimensions.dim_specialty_exclusion(raw("exclusions"), prior, ctx)

    def unassigned() -> DataFrame:
        rows = dimensions.dim_unassigned_territory(raw("territories"), ctx)
        if wh.exists("dw", "dim_unassigned_territory_validation"):
            dimensions.check_period_counts(rows, wh.read("dw", "dim_unassigned_territory_validation"))
        return rows

    @_once
    def data_week() -> dt.date:
        if wh.exists("control", "data_week"):
            return summary.read_data_week(wh.read("control", "data_week"))
        return summary.read_data_week(raw("rx_fact").agg(F.max("date_id_week")))

    def brand_summary() -> int:
        return summary.refresh_summary(raw("rx_fact"), raw("products"), raw("prescribers"), wh, brand,
                                       data_week(), ctx).count()

    def quarantine() -> int:
        split = quality.split_fact(raw("rx_fact"), raw("prescribers"), raw("products"), wh)
        return split.filter(F.col("reason") != "valid").count()

    facts = ("rx_fact", "products", "prescribers")
    raw_facts = tuple(f"raw.{n}" for n in facts)
    return [
        build("dimension", "prescriber_dim_sync", prescribers, "prescribers", *first_prescribers),
        build("dimension", "dim_specialty", lambda: dimensions.dim_specialty(raw("specialties"), ctx), "specialties"),
        build("dimension", "dim_specialty_exclusion", exclusions, "exclusions", *first_exclusions),
        build("dimension", "dim_team_current", lambda: dimensions.dim_team_current(raw("teams"), ctx), "teams"),
        build("dimension", "dim_team_future", lambda: dimensions.dim_team_future(raw("teams"), ctx), "teams"),
        build("dimension", "dim_sales_force", lambda: dimensions.dim_sales_force(raw("territories")), "territories",
              partition_by=["period"]),
        build("dimension", "dim_media_plan", lambda: dimensions.dim_media_plan(
            raw("media_plan"), "MEDIA_VENDOR", ctx), "media_plan"),
        build("dimension", "dim_unassigned_territory", unassigned, "territories", partition_by=["period"]),
        Write("summary", "dw", "prescriber_brand_summary", brand_summary, raw_facts),
        Write("fact_quality", "dw", "rx_fact_quarantine", quarantine, raw_facts),
        build("report", "dim_team_prior_changes", lambda: dimensions.dim_team_prior(raw("teams")), "teams"),
        build("report", "prescriber_summary_all_brands", lambda: summary.prescriber_summary_all_brands(
            *(raw(n) for n in facts), data_week(), ctx), *facts),
    ]


def _append_history(spark: SparkSession, wh: Warehouse, ctx: RunContext, run_id: int, done: list[Commit]) -> DataFrame:
    """Append the run's commits to ``audit.load_history``; returns the whole history."""
    rows = [(run_id, c.write.step, c.write.target, c.rows, "SUCCEEDED" if c.status == "ok" else "FAILED", c.start,
             c.end, c.write.table, number, ctx.user)
            for number, c in enumerate(done) if c.write.step not in UNLOGGED]
    return wh.append(spark.createDataFrame(rows, HISTORY_SCHEMA), "audit", "load_history")


def load_prescriber_activity(fact: DataFrame, products: DataFrame, master: DataFrame, first_dimension: DataFrame,
                             control: DataFrame, warehouse: Warehouse, ctx: RunContext) -> DataFrame:
    """One day's prescriber dimension and all-brand activity, published with surrogate keys.

    ``first_dimension`` is the prior dimension of the first day; later days go on from the stored
    one, so keys stay. Only fact rows landed since the last day are read. ``control`` holds the
    data week in its one row; any other number of rows raises before something is stored.
    """
    week = summary.read_data_week(control)
    known = warehouse.exists("dw", "prescriber_dim")
    prior = warehouse.read("dw", "prescriber_dim") if known else first_dimension
    people = warehouse.replace(sync_dimension(prior, master, prescriber.SPEC, ctx), "dw", "prescriber_dim")
    activity = summary.refresh_summary(fact, products, master, warehouse, None, week, ctx,
                                       "prescriber_summary_all_brands")
    keyed = activity.join(people.select("prof_id", "prof_sk"), "prof_id")
    return warehouse.replace(keyed.select("prof_sk", *summary.SUMMARY_COLUMNS), "dw", "prescriber_activity")
