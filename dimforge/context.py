"""Run context and session helpers.

Every load stamps rows with one clock value and one user name, read once per run, so a run is
reproducible and all its tables agree on when they were loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Clock, user and labels of one load run.

    The defaults describe a fixed, reproducible as-of run (2025-01-06 00:00:00, user ``etl``);
    production callers build one with :meth:`now`.
    """

    run_ts: dt.datetime = dt.datetime(2025, 1, 6, 0, 0, 0)
    user: str = "etl"
    client: str = "demo"
    environment: str = "test"
    scenario: str = "Raw"

    @classmethod
    def now(cls, spark: SparkSession, **labels: str) -> RunContext:
        """Read the session clock and user once."""
        row = spark.range(1).select(
            F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("ts"),
            F.current_user().alias("user"),
        ).first()
        ts = dt.datetime.strptime(row["ts"], "%Y-%m-%d %H:%M:%S")
        return cls(run_ts=ts, user=labels.pop("user", row["user"]), **labels)

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    def ts(self) -> Column:
        """The run time as a session-zone timestamp literal."""
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")

    def ts_ntz(self) -> Column:
        """The run time as a zone-less timestamp literal."""
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def date(self) -> Column:
        return F.lit(self.run_date.isoformat()).cast("date")

    def user_col(self) -> Column:
        return F.lit(self.user)


def date_lit(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or ISO text."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    Uses the SparkContext checkpoint folder or the ``spark.checkpoint.dir`` setting; only when
    neither is set does it fall back to ``_checkpoints`` under the warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
