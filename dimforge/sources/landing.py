"""Landing folders: list the files that arrived, find each feed's newest file and load it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.paths import path_date, path_feed
from dimforge.sources.tables import Warehouse

#: Text files in which every text comes back as it was: NULL is nothing at all, empty text a pair of quotes.
EXACT_TEXT = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
#: To read them: Spark takes every text equal to nullValue for NULL, so that is one that no text file holds.
EXACT_READ = EXACT_TEXT | {"multiLine": "true", "nullValue": "\0", "enforceSchema": "false", "mode": "FAILFAST"}


def file_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``: ``path``, ``modification_time``, ``length``.

    Uses the ``binaryFile`` source and never selects ``content``, so Spark reads only file
    metadata, listing folders in parallel on the cluster.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modification_time"), "length")


def latest_file_per_feed(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Per feed, the greatest ``yyyyMMdd`` date in its file names; undated files are feeds of their own."""
    files = listing.select(path_feed(path_col).alias("feed"), path_date(path_col).alias("file_date"))
    return files.groupBy("feed").agg(F.max("file_date").alias("latest_date"))


def _plain_path(path: Column) -> Column:
    """A file's path without scheme and host."""
    return F.regexp_replace(path, r"^[^:/]+:(//[^/]*)?", "")


def load_latest_extracts(spark: SparkSession, root: str, columns: list[str], warehouse: Warehouse, table: str) -> DataFrame:
    """Replace a raw table with the rows of each feed's newest file below ``root``.

    The files are comma-separated text with the header ``columns``; another header is an error.
    Returns ``feed`` (path below the root without the date), ``file_date`` and the columns as text,
    one row per data line. Undated files are not loaded. Of several files with a feed's newest date
    the one with the greatest name is. Only the newest files are read; their names, one per feed,
    pass through the driver, as Spark's readers take them from there.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    below = lambda p: F.substring(_plain_path(p), len(full.rstrip("/")) + 2, 1 << 30)

    files = file_listing(spark, root).select("path", below(F.col("path")).alias("below")).where(path_date("below").isNotNull())
    newest = files.groupBy(path_feed("below")).agg(F.max_by("path", F.struct(path_date("below"), "below")).alias("path"))
    paths = [r["path"] for r in newest.select("path").toLocalIterator()]
    schema = ", ".join(f"`{c}` string" for c in columns)
    if paths:
        rows = spark.read.schema(schema).options(**EXACT_READ).csv(paths)
        file = below(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    else:
        rows, file = spark.createDataFrame([], schema), F.lit(None).cast("string")
    date = F.try_to_timestamp(path_date(file), F.lit("yyyyMMdd")).cast("date")
    return warehouse.replace(rows.select(path_feed(file).alias("feed"), date.alias("file_date"), *columns), "raw", table)
