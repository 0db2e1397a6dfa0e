"""Bulk table copies: ingest from a source by manifest, promote raw to curated, archive snapshots.

Each copy is one Spark job (a parallel scan and a parallel Parquet write). The manifest loop only
submits jobs, up to ``parallel`` at a time from a thread pool, so many small tables share the
cluster instead of running one after another, and collects one status row per table. A failing
table is reported and the others go on; its old target stays, because a copy
takes its target's place only once it is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dimforge.context import RunContext
from dimforge.sources.tables import Warehouse

log = logging.getLogger(__name__)

STATUS_SCHEMA = "target_table string, source_table string, row_count bigint, status string"


class TargetCollisionError(ValueError):
    """Two different sources would be written to one target."""


def _distinct_ci(names: Iterable[str]) -> list[str]:
    """Names in first-seen order, repeats ignoring case dropped; the first spelling is kept."""
    seen, out = set(), []
    for n in names:
        k = n.lower()
        if k not in seen:
            seen.add(k)
            out.append(n)
    return out


def _copy(df: DataFrame, warehouse: Warehouse, layer: str, target: str) -> int:
    return warehouse.replace(df, layer, target).count()


def _each(items: Sequence, fn, parallel: int) -> list:
    """``fn`` over ``items`` in input order, at most ``parallel`` Spark jobs at a time."""
    if parallel <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fn, items))


def manifest_targets(manifest: Sequence[str], suffix: str = "") -> dict[str, str]:
    """Target table to source name; two sources for one target raise."""
    targets: dict[str, str] = {}
    for s in _distinct_ci(manifest):
        t = s.lower().rsplit(".", 1)[-1] + suffix
        if t in targets:
            raise TargetCollisionError(f"sources {targets[t]!r} and {s!r} both map to {t!r}")
        targets[t] = s
    return targets


def snapshot(df: DataFrame, ctx: RunContext) -> DataFrame:
    """A table's rows stamped with the time they are archived."""
    return df.withColumn("etl_create_date", ctx.ts())


def ingest_manifest(spark: SparkSession, manifest: Sequence[str], reader: Callable[[str], DataFrame],
                    warehouse: Warehouse, layer: str = "raw", suffix: str = "", parallel: int = 8) -> DataFrame:
    """Fully reload every table in ``manifest`` into ``layer``.

    Names compare ignoring case and load once; target = the lower-cased table name, without any
    schema qualifier, + ``suffix``, so ``s1.t`` and ``s2.t`` collide.
    Target collisions raise before anything is written. Returns ``target_table``,
    ``source_table``, ``row_count`` (NULL when failed) and ``status`` (``loaded``/``failed``).
    """
    targets = manifest_targets(manifest, suffix)

    def load(item):
        target, source = item
        try:
            return target, source.lower(), _copy(reader(source), warehouse, layer, target), "loaded"
        except Exception:  # reported in the status row
            log.exception("could not load %s", source)
            return target, source.lower(), None, "failed"

    return spark.createDataFrame(_each(list(targets.items()), load, parallel), STATUS_SCHEMA)


def promote_tables(spark: SparkSession, names: Sequence[str], reader: Callable[[str], DataFrame],
                   warehouse: Warehouse, layer: str = "curated", parallel: int = 8) -> DataFrame:
    """Copy listed tables unchanged into ``layer``; one status row per distinct name."""

    def promote(name):
        try:
            return name.lower(), _copy(reader(name), warehouse, layer, name.lower()), "promoted"
        except Exception:  # reported in the status row
            log.exception("could not promote %s", name)
            return name.lower(), None, "failed"

    rows = _each(_distinct_ci(names), promote, parallel)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


# Name endings of scratch copies that are never archived: validation, SQL and warehouse copies,
# archives, dated one-off copies, test and history tables.
SCRATCH_SUFFIXES = ("_val", "_sql_copy", "_snowflakecopy", "_arch", "_july3rd", "_july7th", "_test", "_hist")


def archive_tables(spark: SparkSession, names: Sequence[str], reader: Callable[[str], DataFrame],
                   warehouse: Warehouse, ctx: RunContext, layer: str = "archive",
                   skip_suffixes: Sequence[str] = SCRATCH_SUFFIXES, parallel: int = 8) -> DataFrame:
    """Snapshot each non-scratch table T into ``T_arch`` with ``etl_create_date`` = run time.

    Names ending (case ignored) in a scratch suffix are ``skipped``; failures are reported as
    ``failed`` and keep the earlier archive.
    """

    def archive(name):
        low = name.lower()
        if any(low.endswith(s.lower()) for s in skip_suffixes):
            return low, None, None, "skipped"
        target = f"{low}_arch"
        try:
            return low, target, _copy(snapshot(reader(name), ctx), warehouse, layer, target), "archived"
        except Exception:  # reported in the status row
            log.exception("could not archive %s", name)
            return low, None, None, "failed"

    rows = _each(_distinct_ci(names), archive, parallel)
    return spark.createDataFrame(rows, "table_name string, archive_name string, row_count bigint, status string")
