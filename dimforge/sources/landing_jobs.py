"""Landing-file jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.landing import latest_file_per_feed
from dimforge.sources.tables import TableFolder


def latest_landing_file_per_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest file date per feed from the stored listing of landing files."""
    return latest_file_per_feed(TableFolder(spark, source_dir)("landing_files"))
