"""Specialty exclusions over time: the dimension kept in step with weekly extracts, its history, and fact rows as of their week.

Each extract is a full snapshot. All extracts at hand are handled in one pass: they are numbered in
date order, the stored state counts as the extract before the first, and windows over each key tell
where it appears, changes, vanishes and returns. Numbers of extracts and weeks grow with the calendar
and not with the data, so the driver may hold their dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.hashing import hash_concat
from dimforge.operators.checks import DuplicateKeyError
from dimforge.operators.keys import dense_surrogate_key
from dimforge.operators.lookup import spread_lookup
from dimforge.plans.dimensions import EXCLUSION_COLUMNS, EXCLUSION_KEYS, EXCLUSION_TRACKED, KEY_BASE, prior_exclusions
from dimforge.sources.tables import TableFolder, Warehouse

DATED = "extract_date"
#: The stored tables carry the date of the last extract they have taken in, so that table and progress change as one.
SYNCED = "synced_to"
DIMENSION_COLUMNS = ("internal_exclusion_id", *EXCLUSION_COLUMNS, "dw_hash", "add_date", "change_date", "dirty_flag")
HISTORY_COLUMNS = (*EXCLUSION_COLUMNS, "valid_from", "valid_to", "started_as")


def extract_dates(extracts: DataFrame, after: dt.date | None = None) -> list[dt.date]:
    """The dates of the extracts later than ``after``, in order."""
    return sorted(r[0] for r in extracts.select(DATED).distinct().collect() if r[0] and (after is None or r[0] > after))


def _listed(dates: Sequence[dt.date]) -> Column:
    return F.array(*map(F.lit, dates)).cast("array<date>")


def _numbered(extracts: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The different rows of the dated extracts, with ``seq`` 1, 2, ... in date order."""
    seq = F.array_position(_listed(dates), F.col(DATED)).cast("int")
    columns = [F.col(c).cast("string").alias(c) for c in EXCLUSION_COLUMNS]
    return extracts.select(*columns, seq.alias("seq")).where("seq > 0").distinct()


def _date_of(seq: Column, dates: Sequence[dt.date]) -> Column:
    """The date of the extract numbered ``seq``; NULL for others."""
    return F.get(_listed(dates), seq - 1)


def first_conflict(extracts: DataFrame) -> tuple[dt.date, dict] | None:
    """Date and key of the earliest extract that holds two different rows for one key."""
    rows = extracts.select(DATED, *EXCLUSION_COLUMNS).distinct()
    bad = rows.groupBy(DATED, *EXCLUSION_KEYS).count().where("count > 1").orderBy(DATED).limit(1).collect()
    return (bad[0][DATED], {k: bad[0][k] for k in EXCLUSION_KEYS}) if bad else None


# ---------------------------------------------------------------------------------------------
# The dimension, kept in step


def initial_state(prior: DataFrame) -> DataFrame:
    """The dimension of the previous load as a first state: one row per key, ``add_date`` not known."""
    change = F.try_to_timestamp("change_date", F.lit("yyyy-MM-dd"))
    return prior_exclusions(prior).select(*EXCLUSION_COLUMNS, F.lit(None).cast("timestamp").alias("add_date"), change.alias("change_date"))


def synced_exclusions(state: DataFrame, extracts: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The dimension after one sync with each of the dated extracts, oldest first.

    The result equals that of a type 1 sync for every extract in turn, run at midnight of its date. A
    changed key is dated with the last extract that changed it. A key that an extract lacks and a later
    one brings back counts as new. ``add_date`` stays NULL for keys never absent since the first state.
    """
    days = [F.col("add_date"), F.col("change_date")]
    before = state.select(*EXCLUSION_COLUMNS, F.lit(0).alias("seq"), *days)
    after = _numbered(extracts, dates).select("*", *(F.lit(None).cast("timestamp").alias(c) for c in ("add_date", "change_date")))
    own = Window.partitionBy(*EXCLUSION_KEYS).orderBy("seq")
    appears = (F.col("seq") > 0) & (F.coalesce(F.lag("seq").over(own), F.lit(-1)) < F.col("seq") - 1)
    tracked = F.struct(*EXCLUSION_TRACKED)
    changes = appears | ((F.col("seq") > 0) & ~tracked.eqNullSafe(F.lag(tracked).over(own)))
    midnight = _date_of(F.col("seq"), dates).cast("timestamp")
    rows = before.unionByName(after).select(
        *EXCLUSION_COLUMNS, "seq", F.when(appears, midnight).otherwise(F.col("add_date")).alias("add_date"),
        F.when(changes, midnight).otherwise(F.col("change_date")).alias("change_date"), changes.alias("_changes"))
    last = F.max_by(F.struct(*EXCLUSION_COLUMNS, "seq"), "seq").alias("_last")
    # The last date at which something happened counts, even where the stored date lies later or is unreadable.
    latest = F.max_by("change_date", F.when(F.col("_changes") | (F.col("seq") == 0), F.col("seq"))).alias("change_date")
    merged = rows.groupBy(*(F.col(k).alias(f"_{k}") for k in EXCLUSION_KEYS)).agg(
        last, F.max_by("add_date", F.when(F.col("add_date").isNotNull(), F.col("seq"))).alias("add_date"), latest)
    kept = merged.where(F.col("_last.seq") == len(dates)).select("_last.*", "add_date", "change_date").drop("seq")
    state = kept.withColumns({"dw_hash": hash_concat(list(EXCLUSION_COLUMNS)), "dirty_flag": F.lit(False)})
    order = [F.col("team_id").desc_nulls_last(), F.col("spec_cd").asc_nulls_first()]
    numbered = dense_surrogate_key(state, order, "_id", KEY_BASE)
    return numbered.withColumn("internal_exclusion_id", F.col("_id").cast("string")).select(*DIMENSION_COLUMNS)


def sync_stored_exclusions(extracts: DataFrame, prior: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Bring the stored dimension up to the newest of the given extracts; those it has taken in already are skipped.

    Without a stored table, ``prior`` is the state to start from. If an extract holds two different rows
    for one key, the extracts before it are taken in, and then :class:`DuplicateKeyError` is raised.
    """
    stored = warehouse.read("dw", table) if warehouse.exists("dw", table) else None
    reached = stored.agg(F.max(SYNCED)).first()[0] if stored is not None else None
    dates = extract_dates(extracts, reached)
    conflict = first_conflict(extracts.where(F.col(DATED).isin(dates))) if dates else None
    if conflict:
        dates = [d for d in dates if d < conflict[0]]
    if dates:
        state = initial_state(prior) if stored is None else stored.select(*EXCLUSION_COLUMNS, "add_date", "change_date")
        after = synced_exclusions(state, extracts, dates)
        warehouse.replace(after.withColumn(SYNCED, F.lit(dates[-1])), "dw", table)
    if conflict:
        raise DuplicateKeyError(f"extract of {conflict[0]}: key {conflict[1]} has different rows")


# ---------------------------------------------------------------------------------------------
# History


def exclusion_history(extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """From when until when each exclusion state was valid, with :data:`SYNCED` beside the history's columns.

    A state is a combination of all seven columns; it has one row for each unbroken run of extracts that
    hold it. ``valid_to`` is the date of the first extract after the run, NULL while it lasts.
    ``started_as`` tells whether the key was in the extract just before (``changed``), only in older ones
    (``returned``) or in none (``new``). ``history`` is the result for earlier extracts: closed rows stay,
    and the open ones count as the extract before the first new one.
    """
    reached = history.agg(F.max(SYNCED)).first()[0] if history is not None else None
    dates = extract_dates(extracts, reached)
    if history is not None and not dates:
        return history
    carried = {"valid_from": "date", "started_as": "string"}
    rows = _numbered(extracts, dates).select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in carried.items()))
    closed = None
    if history is not None:
        closed = history.where("valid_to is not null")
        opened = history.where("valid_to is null").select(*EXCLUSION_COLUMNS, F.lit(0).alias("seq"), *carried)
        nothing = [F.lit(None).cast("string").alias(c) for c in EXCLUSION_TRACKED]
        gone = closed.select(*EXCLUSION_KEYS).distinct().select("*", *nothing, F.lit(-1).alias("seq"), *(F.lit(None).cast(kind).alias(c) for c, kind in carried.items()))
        rows = rows.unionByName(opened).unionByName(gone)
    earlier = Window.partitionBy(*EXCLUSION_KEYS).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    before = F.max("seq").over(earlier)
    start = F.when(before.isNull(), "new").when((before == F.col("seq") - 1) & (before >= 0), "changed").otherwise("returned")
    rows = rows.withColumn("started_as", F.coalesce("started_as", start)).where("seq >= 0")
    own = Window.partitionBy(*EXCLUSION_COLUMNS).orderBy("seq")
    runs = rows.withColumn("_run", F.col("seq") - F.row_number().over(own))  # the same for successive extracts
    spans = runs.groupBy(*EXCLUSION_COLUMNS, "_run").agg(
        F.coalesce(F.min("valid_from"), _date_of(F.min("seq"), dates)).alias("valid_from"), _date_of(F.max("seq") + 1, dates).alias("valid_to"),
        F.min_by("started_as", "seq").alias("started_as")).select(*HISTORY_COLUMNS)
    spans = spans if closed is None else spans.unionByName(closed.select(*HISTORY_COLUMNS))
    return spans.withColumn(SYNCED, F.lit(dates[-1] if dates else None).cast("date"))


def store_exclusion_history(extracts: DataFrame, warehouse: Warehouse, table: str = "exclusion_history") -> DataFrame:
    """Add the extracts that the stored history doesn't know yet; returns the history."""
    stored = warehouse.read("dw", table) if warehouse.exists("dw", table) else None
    return warehouse.replace(exclusion_history(extracts, stored), "dw", table).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Fact rows as of their week


def excluded_teams_by_week(log: DataFrame, weeks: Sequence[dt.date]) -> DataFrame:
    """spec_cd, week and the ascending teams for which the specialty is excluded then; only where there are any.

    Each log entry holds until the next one of its specialty and team. Of entries on one date, that with
    the greatest ``log_id`` counts.
    """
    known = log.where("spec_cd is not null and team_id is not null")
    own = Window.partitionBy("spec_cd", "team_id").orderBy("effective_date", "log_id")
    spans = known.select("spec_cd", "team_id", "action", F.col("effective_date").alias("since"), F.lead("effective_date").over(own).alias("until"))
    valid = F.filter(_listed(weeks), lambda w: (w >= F.col("since")) & (F.col("until").isNull() | (w < F.col("until"))))
    rows = spans.where("action = 'SET'").select("spec_cd", "team_id", F.explode(valid).alias("week"))
    return rows.groupBy("spec_cd", "week").agg(F.sort_array(F.collect_set("team_id")).alias("excluded_teams"))


def rx_exclusion_as_of(fact: DataFrame, prescribers: DataFrame, log: DataFrame) -> DataFrame:
    """Every fact row with its prescriber's specialty and the teams it was excluded for in that very week.

    The log is turned into one row per specialty and week of the fact first, so the fact meets it in a
    plain equality join. Prescribers are looked up in slices, so one that holds a large share of the
    fact is dealt out to several tasks.
    """
    weeks = [r[0] for r in fact.select("date_id_week").distinct().collect() if r[0]]
    teams = excluded_teams_by_week(log, weeks).select(F.col("spec_cd").alias("_spec"), F.col("week").alias("_week"), "excluded_teams")
    rows = spread_lookup(fact, prescribers, "prof_id", ["spec_cd"])
    found = rows.join(teams, (F.col("spec_cd") == F.col("_spec")) & (F.col("date_id_week") == F.col("_week")), "left")
    return found.select(*fact.columns, "spec_cd", F.coalesce("excluded_teams", F.array().cast("array<bigint>")).alias("excluded_teams"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def exclusion_dim_history_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the history from all extracts of the folder and store it."""
    history = exclusion_history(TableFolder(spark, source_dir)("exclusion_extracts"))
    return (warehouse or Warehouse(spark)).replace(history, "dw", "exclusion_history").select(*HISTORY_COLUMNS)


def rx_exclusion_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return rx_exclusion_as_of(src("rx_fact"), src("prescribers"), src("exclusion_log"))
