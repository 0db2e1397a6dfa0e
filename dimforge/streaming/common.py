"""Shared plumbing for the streaming builds."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.tables import Warehouse


def stream_location(spark: SparkSession, warehouse: Warehouse, name: str, source_path: str,
                    table: str | None = None) -> tuple[str, str]:
    """Checkpoint folder and published table name of one stream over one source folder.

    Both are derived from the source path unless ``table`` names the published table, so streams
    over different sources never share progress. The checkpoint lives under
    ``spark.sql.streaming.checkpointLocation`` when set, otherwise next to the warehouse tables.
    """
    key = hashlib.sha1(source_path.rstrip("/").encode()).hexdigest()[:12]
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or f"{warehouse.root}/_streams"
    published = table or f"{name}_{key}"
    return f"{root.rstrip('/')}/{published}-{key}", published


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with its stored schema.

    A table stored as a single file is watched through its folder, filtered to its file name.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    clean = path.rstrip("/")
    at = spark._jvm.org.apache.hadoop.fs.Path(clean)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_complete(aggregate: DataFrame, publish: Callable[[DataFrame], object], checkpoint: str,
                 name: str, available_now: bool = True, timeout: float | None = None):
    """Run a streaming aggregate in complete mode, publishing the whole result after each batch."""
    return run_batches(aggregate, publish, checkpoint, name, available_now, timeout, mode="complete")


def run_batches(rows: DataFrame, take: Callable[[DataFrame], object], checkpoint: str, name: str,
                available_now: bool = True, timeout: float | None = None, mode: str = "append"):
    """Run a stream, handing each batch to ``take``."""
    return run_numbered_batches(rows, lambda batch, _number: take(batch), checkpoint, name, available_now, timeout, mode)


def run_numbered_batches(rows: DataFrame, take: Callable[[DataFrame, int], object], checkpoint: str, name: str,
                         available_now: bool = True, timeout: float | None = None, mode: str = "append"):
    """Run a stream, handing each batch and its number to ``take``; a restart can repeat the last batch, number included.

    With ``available_now`` the stream processes everything present and stops; otherwise it runs
    until stopped and the started query is returned.
    """
    writer = (rows.writeStream.outputMode(mode)
              .foreachBatch(take)
              .option("checkpointLocation", checkpoint)
              .queryName(name))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        return query
    return writer.start()
