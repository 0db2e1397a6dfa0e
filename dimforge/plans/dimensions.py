"""Dimension builds: media plan, deciles, sales force, specialties, exclusions, teams, territories.

Each build is one projection or one keyed join over its staging input, with the dimension's own
fingerprint recipe taken on the raw values before any cleaning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from dimforge.context import RunContext
from dimforge.functions.dates import normalize_date, normalize_timestamp
from dimforge.functions.hashing import hash_concat, hash_encoding, hash_fill_nulls, hash_skip_nulls
from dimforge.functions.text import blank_to_null, keyword_match, whole_number
from dimforge.operators import changes
from dimforge.operators.checks import assert_unique, assert_unique_each
from dimforge.operators.cleanse import sentinel_to_null
from dimforge.operators.dimension import DimensionSpec, rebuild_dimension, sync_dimension
from dimforge.operators.keys import dense_surrogate_key, row_number_in_group, unique_surrogate_key
from dimforge.operators.validate import CountMismatchError
from dimforge.sources.tables import TableFolder, Warehouse

KEY_BASE = 10_000_000
PERIODS = ("CURR", "FUTURE", "PRIOR")

# ---------------------------------------------------------------------------------------------
# Media plan

MEDIA_COLUMNS = ("media_id", "campaign", "dcm_campaign_name", "publisher", "placement_name",
                 "placement_description", "placement_group", "tactic", "audience", "ad_type", "placement_type",
                 "creative_id", "inventory_location", "ad_server", "ad_unit_size", "pricing_type",
                 "flight_start_date", "flight_end_date", "impressions", "includes_rich_media", "primary_contact",
                 "source", "creation_date", "direct_feed")
MEDIA_KEEP_NAMES = {"dcm_campaign_name", "creation_date", "direct_feed"}


def _media_name(c: str) -> str:
    if c in MEDIA_KEEP_NAMES:
        return c
    return "src_source_entry" if c == "source" else f"src_{c}"


def dim_media_plan(src: DataFrame, record_source: str, ctx: RunContext) -> DataFrame:
    """Every placement row, renamed, tagged with its source, stamped and given a dense id.

    ``media_plan_id`` follows ``media_id`` and then every other column, ascending, NULLs first;
    exact repeats get adjacent ids.
    """
    order = [F.col(c).asc_nulls_first() for c in MEDIA_COLUMNS]
    numbered = dense_surrogate_key(src.select(*MEDIA_COLUMNS), order, "media_plan_id", KEY_BASE,
                                   spread_ties=True)
    return numbered.select(F.lit(record_source).alias("record_source"),
                           *[F.col(c).alias(_media_name(c)) for c in MEDIA_COLUMNS],
                           ctx.ts().alias("insert_date"), "media_plan_id")


def unique_media_plan_ids(src: DataFrame) -> DataFrame:
    """Every placement row with a unique id of at least 10,000,000, assigned without a shuffle."""
    return unique_surrogate_key(src.select(*MEDIA_COLUMNS), "media_plan_id", KEY_BASE)


# ---------------------------------------------------------------------------------------------
# Decile lookups (labels only; no deciles are computed here)

DECILE_COLUMNS = ("decile_id", "decile_group", "decile_cat", "decile_group_sort")
DECILE_SPEC = DimensionSpec(keys=("decile_id",), attributes=DECILE_COLUMNS[1:],
                            fingerprint=lambda: hash_skip_nulls(list(DECILE_COLUMNS)))
DEFINITION_COLUMNS = ("decile_definition_id", "internal_prod_id", "decile_definition_name", "note")
DEFINITION_SPEC = DimensionSpec(keys=("decile_definition_id", "internal_prod_id"),
                                attributes=DEFINITION_COLUMNS[2:],
                                fingerprint=lambda: hash_skip_nulls(list(DEFINITION_COLUMNS)))


def _lookup(src: DataFrame, spec: DimensionSpec, ctx: RunContext, target: DataFrame | None) -> DataFrame:
    if target is None:
        return rebuild_dimension(src, spec, ctx)
    return sync_dimension(target, src, spec, ctx)


def dim_decile(src: DataFrame, ctx: RunContext, target: DataFrame | None = None) -> DataFrame:
    """Decile labels keyed by ``decile_id`` (decimal(10,0)); a full load, or a sync with ``target``."""
    typed = src.select(F.col("decile_id").cast("decimal(10,0)").alias("decile_id"),
                       F.col("decile_group").cast("string").alias("decile_group"),
                       F.col("decile_cat").cast("int").alias("decile_cat"),
                       F.col("decile_group_sort").cast("int").alias("decile_group_sort"))
    return _lookup(typed, DECILE_SPEC, ctx, target)


def dim_decile_definition(src: DataFrame, ctx: RunContext, target: DataFrame | None = None) -> DataFrame:
    """Decile definitions keyed by (definition, product); the name is text."""
    typed = src.select(F.col("decile_definition_id").cast("string").alias("decile_definition_id"),
                       F.col("internal_prod_id").cast("int").alias("internal_prod_id"),
                       F.col("decile_definition_name").cast("string").alias("decile_definition_name"),
                       F.col("note").cast("string").alias("note"))
    return _lookup(typed, DEFINITION_SPEC, ctx, target)


# ---------------------------------------------------------------------------------------------
# Sales force and unassigned territories

TERRITORY_COLUMNS = ("internal_terr_id", "period", "team_id", "terr_name", "terr_id")


def dim_sales_force(src: DataFrame, period: str | None = None) -> DataFrame:
    """Staged territories with the exact text ``NULL`` turned into NULL in every text column."""
    rows = src if period is None else src.filter(F.col("period") == period)
    return sentinel_to_null(rows)


# Upper-case words that mark a territory as not assigned to a representative.
UNASSIGNED_KEYWORDS = ("UNASSIGNED", "WHITESPACE")


def dim_unassigned_territory(src: DataFrame, ctx: RunContext, period: str | None = None) -> DataFrame:
    """Territories named unassigned or whitespace, tagged ``GENERAL`` and stamped with the run."""
    rows = src if period is None else src.filter(F.col("period") == period)
    return rows.filter(keyword_match("terr_name", UNASSIGNED_KEYWORDS)).select(
        *TERRITORY_COLUMNS, F.lit("GENERAL").alias("unassign_type"), F.lit(None).cast("string").alias("note"),
        ctx.date().alias("update_date"), ctx.user_col().alias("update_user"))


def check_period_counts(df: DataFrame, expected: Mapping[str, int] | DataFrame) -> None:
    """Compare each period's row count with its expected count; raise naming both on a difference."""
    spark = df.sparkSession
    exp = expected if isinstance(expected, DataFrame) else spark.createDataFrame(
        list(expected.items()), "period string, expected_rows long")
    got = df.groupBy("period").agg(F.count(F.lit(1)).alias("actual_rows"))
    bad = (got.join(exp, "period", "full_outer")
           .select("period", F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"),
                   F.coalesce("expected_rows", F.lit(0)).alias("expected_rows"))
           .filter(F.col("actual_rows") != F.col("expected_rows")).limit(1).collect())
    if bad:
        r = bad[0]
        raise CountMismatchError(
            f"period {r['period']}: {r['actual_rows']} rows, expected {r['expected_rows']}")


# ---------------------------------------------------------------------------------------------
# Specialties and exclusions

SPECIALTY_COLUMNS = ("spec_cd", "spec_desc", "spec_grp_cd", "spec_grp_desc", "update_date", "update_user")


def dim_specialty(src: DataFrame, ctx: RunContext) -> DataFrame:
    """Full rebuild of the specialty dimension: fingerprint raw rows, parse times, add ids."""
    raw = src.select(*SPECIALTY_COLUMNS).withColumn("dw_hash", hash_concat(list(SPECIALTY_COLUMNS)))
    order = [F.col(c).asc_nulls_first() for c in SPECIALTY_COLUMNS]
    numbered = dense_surrogate_key(raw, order, "spec_id", KEY_BASE, spread_ties=True)
    run = ctx.ts()
    none = F.lit(None).cast("string")
    return numbered.select(
        "spec_id", "spec_cd", "spec_desc", "spec_grp_cd", "spec_grp_desc",
        normalize_timestamp("update_date").alias("update_date"), "update_user",
        none.alias("spec_grp_sfa_desc"), none.alias("spec_grp_sfa_cd"), none.alias("custom_spec_grp_desc"),
        "dw_hash", run.alias("add_date"), run.alias("change_date"), F.lit(False).alias("dirty_flag"))


EXCLUSION_COLUMNS = ("spec_cd", "spec_desc", "spec_grp_cd", "spec_grp_desc", "move_to_terr", "team_id", "market_id")
EXCLUSION_KEYS = ("spec_cd", "team_id")
EXCLUSION_TRACKED = tuple(c for c in EXCLUSION_COLUMNS if c not in EXCLUSION_KEYS)


def _exclusion_source(src: DataFrame) -> DataFrame:
    rows = src.select(*[F.col(c).cast("string").alias(c) for c in EXCLUSION_COLUMNS]).dropDuplicates()
    assert_unique(rows, EXCLUSION_KEYS, "exclusions")
    return rows


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def prior_exclusions(prior: DataFrame) -> DataFrame:
    """The prior exclusions as text, one row per key: the one whose id comes first as text.

    A grouped ``min_by`` combines map-side, so even a key repeated across many rows is cheap.
    """
    text = _as_text(prior)
    pick = F.min_by(F.struct(*[F.col(c) for c in text.columns]), "internal_exclusion_id")
    return text.groupBy(*[F.col(k).alias(f"_key_{k}") for k in EXCLUSION_KEYS]).agg(pick.alias("_row")).select("_row.*")


def dim_specialty_exclusion(src: DataFrame, prior: DataFrame, ctx: RunContext) -> DataFrame:
    """Sync the exclusion dimension with today's source, then renumber every row.

    Exact repeated source rows count once; two different rows for one key raise; a key repeated
    in the prior dimension counts with its least-id row. Unchanged keys
    keep the prior change date; changed and new keys are dated now; new keys get ``add_date``.
    Ids follow ``team_id`` as text descending, then ``spec_cd``, over the whole table.
    """
    source = _exclusion_source(src)
    joined = changes.compare(prior_exclusions(prior), source, EXCLUSION_KEYS, "left")
    kind = changes.change_type(EXCLUSION_TRACKED)
    run = ctx.ts()
    S, T = changes.S, changes.T
    prior_change = F.try_to_timestamp(F.col(T + "change_date"), F.lit("yyyy-MM-dd"))
    if isinstance(prior.schema["change_date"].dataType, TimestampType):  # the dimension as an earlier run stored it
        prior_change = F.col(T + "change_date").try_cast("timestamp")
    state = joined.select(
        *[F.col(S + c).alias(c) for c in EXCLUSION_COLUMNS],
        hash_concat([F.col(S + c) for c in EXCLUSION_COLUMNS]).alias("dw_hash"),
        F.when(kind == "insert", run).otherwise(F.lit(None).cast("timestamp")).alias("add_date"),
        F.when(kind == "unchanged", prior_change).otherwise(run).alias("change_date"),
        F.lit(False).alias("dirty_flag"))
    order = [F.col("team_id").desc_nulls_last(), F.col("spec_cd").asc_nulls_first()]
    numbered = dense_surrogate_key(state, order, "_exclusion_id", KEY_BASE)
    return numbered.select(F.col("_exclusion_id").cast("string").alias("internal_exclusion_id"),
                           *EXCLUSION_COLUMNS, "dw_hash", "add_date", "change_date", "dirty_flag")


def exclusion_change_set(src: DataFrame, prior: DataFrame) -> DataFrame:
    """Each exclusion key classed insert, update, delete or unchanged, with the prior id."""
    return changes.change_set(prior_exclusions(prior), _exclusion_source(src), EXCLUSION_KEYS, EXCLUSION_TRACKED,
                              carry=["internal_exclusion_id"], check_target=False) \
        .select(*EXCLUSION_KEYS, "change_type", "internal_exclusion_id")


def exclusion_codes_missing_in_team(src: DataFrame, prior: DataFrame) -> DataFrame:
    """Source exclusions whose code is not yet in the prior dimension for the same team."""
    return changes.not_in_group(src.select(*EXCLUSION_COLUMNS), prior, "spec_cd", "team_id")


# ---------------------------------------------------------------------------------------------
# Teams

TEAM_ATTRIBUTES = ("team_id", "team_name", "group_id", "group_name", "sfa_team_id", "sfa_team_id_num",
                   "alignment_flag", "alignment_type", "team_acronym", "launch_date", "sfa_alignment_flag",
                   "system_alignment_handle")
TEAM_OUTPUT = ("team_id", "team_name", "group_id", "group_name", "sfa_team_id", "sfa_team_id_num",
               "alignment_flag", "alignment_type", "team_acronym", "launch_date", "system_alignment_handle",
               "sfa_alignment_flag")
# The prior-period fingerprint swaps the last two attributes and fills NULLs.
PRIOR_HASH_ORDER = TEAM_OUTPUT
PRIOR_HASH_DEFAULTS = {"group_id": "0", "team_id": None}


def extract(teams: DataFrame, period: str, rank: int = 1) -> DataFrame:
    """A period's rows from its ``rank``-th latest extract (1 = latest, 2 = the one before).

    The extract dates are looked up first (at most ``rank`` values come back), and the rows are
    then read with a literal date filter, which Parquet pushdown and partition pruning can use.
    A period with fewer extracts gives no rows.
    """
    rows = teams.filter(F.col("period") == period)
    dates = [r[0] for r in rows.select("extract_date").distinct()
             .orderBy(F.col("extract_date").desc()).limit(rank).collect()]
    if len(dates) < rank:
        return rows.limit(0)
    return rows.filter(F.col("extract_date") == F.lit(dates[rank - 1]))


def _team_dimension(latest: DataFrame, ctx: RunContext, encoding: str) -> DataFrame:
    raw_hash = hash_skip_nulls(list(TEAM_ATTRIBUTES))
    run = ctx.ts()
    cleaned = {
        "team_id": whole_number("team_id"),
        "group_id": whole_number("group_id"),
        "sfa_team_id": blank_to_null("sfa_team_id"),
        "sfa_team_id_num": whole_number(blank_to_null("sfa_team_id_num")),
        "team_acronym": blank_to_null("team_acronym"),
        "launch_date": normalize_date("launch_date").cast("timestamp"),
    }
    return latest.select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in TEAM_OUTPUT],
        hash_encoding(raw_hash, encoding).alias("dw_hash"),
        run.alias("add_date"), run.alias("change_date"), F.lit(False).alias("dirty_flag"))


def dim_team_current(teams: DataFrame, ctx: RunContext) -> DataFrame:
    """Current-period teams from the latest extract; fingerprint stored as 32 raw bytes."""
    return _team_dimension(extract(teams, "CURR"), ctx, "bytes")


def dim_team_future(teams: DataFrame, ctx: RunContext) -> DataFrame:
    """Future-period teams from the latest extract; fingerprint stored as 64 bytes of hex text."""
    return _team_dimension(extract(teams, "FUTURE"), ctx, "text_bytes")


def _prior_hash() -> Column:
    return hash_fill_nulls(list(PRIOR_HASH_ORDER), PRIOR_HASH_DEFAULTS)


def dim_team_prior(teams: DataFrame) -> DataFrame:
    """How the prior-period teams changed between the previous and the latest extract."""
    previous = extract(teams, "PRIOR", 2).select(*TEAM_ATTRIBUTES)
    latest = extract(teams, "PRIOR", 1).select(*TEAM_ATTRIBUTES)
    cs = changes.change_set(previous, latest, ["team_id"], TEAM_ATTRIBUTES, values=TEAM_ATTRIBUTES[1:])
    return cs.select("team_id", "change_type", *TEAM_ATTRIBUTES[1:]).withColumn("dw_hash", _prior_hash())


def stale_team_rows(teams: DataFrame) -> DataFrame:
    """Previous-extract prior teams whose fingerprint the latest extract no longer produces."""
    previous = extract(teams, "PRIOR", 2).select(*TEAM_ATTRIBUTES).withColumn("dw_hash", _prior_hash())
    latest = extract(teams, "PRIOR", 1).select(*TEAM_ATTRIBUTES).withColumn("dw_hash", _prior_hash())
    return changes.stale_rows(previous, latest).select(*TEAM_ATTRIBUTES, "dw_hash")


def first_team_row_per_name(teams: DataFrame) -> DataFrame:
    """Number latest current-period rows within each team name; flag the first."""
    latest = extract(teams, "CURR").select("row_id", "team_id", "team_name")
    order = [whole_number("team_id", 38).asc_nulls_last(), F.col("row_id").asc_nulls_last()]
    numbered = row_number_in_group(latest, ["team_name"], order, "rn")
    return numbered.select("row_id", "team_id", "team_name", "rn", (F.col("rn") == 1).alias("is_first"))


def territory_period_changes(territories: DataFrame, before: str = "CURR", after: str = "FUTURE") -> DataFrame:
    """Territories added, removed, moved between teams, renamed or the same between two periods."""
    cur = territories.filter(F.col("period") == before).select("internal_terr_id", "team_id", "terr_name", "terr_id")
    fut = territories.filter(F.col("period") == after).select("internal_terr_id", "team_id", "terr_name", "terr_id")
    assert_unique_each([(cur, f"{before} territories"), (fut, f"{after} territories")], ["internal_terr_id"])
    S, T = changes.S, changes.T
    joined = changes.compare(cur, fut, ["internal_terr_id"])
    kind = (F.when(F.col(T + "present").isNull(), "added")
            .when(F.col(S + "present").isNull(), "removed")
            .when(~F.col(S + "team_id").eqNullSafe(F.col(T + "team_id")), "moved")
            .when(changes.any_differs(["terr_name", "terr_id"]), "renamed")
            .otherwise("same"))
    return joined.select(
        F.coalesce(F.col(S + "internal_terr_id"), F.col(T + "internal_terr_id")).alias("internal_terr_id"),
        kind.alias("change_type"),
        F.col(T + "team_id").alias("curr_team_id"), F.col(S + "team_id").alias("future_team_id"),
        F.col(T + "terr_name").alias("curr_terr_name"), F.col(S + "terr_name").alias("future_terr_name"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables


def _wh(spark, warehouse):
    return warehouse or Warehouse(spark)


def _replace_periods(df: DataFrame, wh: Warehouse, name: str, period: str | None) -> DataFrame:
    """Replace a period-partitioned table, or only one period of it; a period without rows ends up empty.

    Read back with the written schema, so partition values are never re-typed from folder names.
    """
    if period is None:
        return wh.replace(df, "dw", name, ["period"])
    if df.isEmpty():
        if not wh.exists("dw", name):
            return df
        return wh.rewrite("dw", name, lambda old: old.filter(~F.col("period").eqNullSafe(F.lit(period))), ["period"])
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period") \
        .option("compression", wh.compression).parquet(wh.path("dw", name))
    return wh.spark.read.schema(df.schema).parquet(wh.path("dw", name))


def dim_media_plan_job(spark: SparkSession, source_dir: str, record_source: str = "MEDIA_VENDOR",
                       ctx: RunContext | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    df = dim_media_plan(TableFolder(spark, source_dir)("media_plan"), record_source, ctx or RunContext())
    return _wh(spark, warehouse).replace(df, "dw", "dim_media_plan")


def unique_media_plan_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_media_plan_ids(TableFolder(spark, source_dir)("media_plan"))


def dim_sales_force_job(spark: SparkSession, source_dir: str, period: str | None = None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the staged sales force and replace one table partition per period.

    A run without ``period`` replaces the whole table; a run for one period replaces that period only.
    """
    df = dim_sales_force(TableFolder(spark, source_dir)("territories"), period)
    wh = _wh(spark, warehouse)
    stored = _replace_periods(df, wh, "dim_sales_force", period)
    if period is not None:
        stored = stored.filter(F.col("period") == period)
    return stored.select(*TERRITORY_COLUMNS)


def dim_unassigned_territory_job(spark: SparkSession, source_dir: str, expected: Mapping[str, int] | DataFrame,
                                 ctx: RunContext | None = None, period: str | None = None,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Unassigned territories per period, count-checked against ``expected`` before publishing."""
    df = dim_unassigned_territory(TableFolder(spark, source_dir)("territories"), ctx or RunContext(), period)
    check_period_counts(df, expected)
    stored = _replace_periods(df, _wh(spark, warehouse), "dim_unassigned_territory", period)
    if period is not None:
        stored = stored.filter(F.col("period") == period)
    return stored.select(*TERRITORY_COLUMNS, "unassign_type", "note", "update_date", "update_user")


def dim_specialty_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    df = dim_specialty(TableFolder(spark, source_dir)("specialties"), ctx or RunContext())
    return _wh(spark, warehouse).replace(df, "dw", "dim_specialty")


def dim_specialty_exclusion_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                                warehouse: Warehouse | None = None) -> DataFrame:
    src = TableFolder(spark, source_dir)
    df = dim_specialty_exclusion(src("exclusions"), src("exclusion_dim"), ctx or RunContext())
    return _wh(spark, warehouse).replace(df, "dw", "dim_specialty_exclusion")


def exclusion_change_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return exclusion_change_set(src("exclusions"), src("exclusion_dim"))


def exclusion_codes_missing_in_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TableFolder(spark, source_dir)
    return exclusion_codes_missing_in_team(src("exclusions"), src("exclusion_dim"))


def dim_team_current_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                         warehouse: Warehouse | None = None) -> DataFrame:
    df = dim_team_current(TableFolder(spark, source_dir)("teams"), ctx or RunContext())
    return _wh(spark, warehouse).replace(df, "dw", "dim_team_curr")


def dim_team_future_job(spark: SparkSession, source_dir: str, ctx: RunContext | None = None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    df = dim_team_future(TableFolder(spark, source_dir)("teams"), ctx or RunContext())
    return _wh(spark, warehouse).replace(df, "dw", "dim_team_future")


def dim_team_prior_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_team_prior(TableFolder(spark, source_dir)("teams"))


def stale_team_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_team_rows(TableFolder(spark, source_dir)("teams"))


def first_team_row_per_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_team_row_per_name(TableFolder(spark, source_dir)("teams"))


def territory_period_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return territory_period_changes(TableFolder(spark, source_dir)("territories"))
