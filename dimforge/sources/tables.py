"""Table folders and the warehouse's layers.

A ``TableFolder`` reads the Parquet tables a load receives, one ``<name>.parquet`` per table.
A ``Warehouse`` stores the load's own tables as Parquet under one root folder (by default the
session's ``spark.sql.warehouse.dir``), one subfolder per layer (``raw``, ``curated``, ``dw``,
``archive``, ``audit``). Tables are addressed by path rather than by a session catalog, so a new
session sees what an earlier run wrote.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Read-only folder of ``<name><suffix>`` Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    __call__ = table


class Warehouse:
    """Parquet tables of the warehouse, one folder per layer."""

    def __init__(self, spark: SparkSession, root: str | None = None, compression: str = "snappy"):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.compression = compression
        self._written: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name.lower()}"

    def _files(self):
        """Hadoop's file system of the root folder, and its path type."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _aside(self, layer: str, name: str) -> str:
        return f"{self.root}/_replaced/{layer}/{name.lower()}"

    def read(self, layer: str, name: str) -> DataFrame:
        """The stored table. If a run stopped half-way through a swap, the table it had moved aside."""
        files, path = self._files()
        at = self.path(layer, name)
        if not files.exists(path(at)) and files.exists(path(self._aside(layer, name))):
            at = max(str(f.getPath()) for f in files.listStatus(path(self._aside(layer, name))))
        return self.spark.read.parquet(at)

    def exists(self, layer: str, name: str) -> bool:
        files, path = self._files()
        if not any(files.exists(path(at)) for at in (self.path(layer, name), self._aside(layer, name))):
            return False  # without trying to read it: query listeners would log that as an error
        try:
            self.read(layer, name).schema
            return True
        except AnalysisException:
            return False

    def layer(self, layer: str) -> TableFolder:
        """The layer as a folder of tables, for jobs that read it by name."""
        return TableFolder(self.spark, f"{self.root}/{layer}", suffix="")

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's rows and schema; returns the stored table read back.

        The rows are written once, to a new folder. Only when that is complete, the old table is
        moved aside and the new folder takes its name, so a failing source or computation leaves
        the old table as it was. ``df`` may read the table that it replaces. A table that this
        object wrote is dropped once it is replaced; tables of earlier runs stay below
        ``_replaced``. Object stores copy on rename, so there a swap takes a copy's time.
        """
        writer = df.write.option("compression", self.compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self.replace_files(writer.parquet, layer, name)
        if partition_by:  # a partitioned table without rows has no file to tell its schema
            return self.spark.read.schema(df.schema).parquet(self.path(layer, name))
        return self.read(layer, name)

    def replace_files(self, write: Callable[[str], None], layer: str, name: str) -> str:
        """Swap in whatever ``write`` stores in the new folder it is given; returns the folder's final path."""
        fresh = f"{self.root}/_incoming/{layer}/{name.lower()}-{uuid.uuid4().hex}"
        write(fresh)
        self._swap(fresh, layer, name)
        return self.path(layer, name)

    def _swap(self, fresh: str, layer: str, name: str) -> None:
        files, path = self._files()
        target = path(self.path(layer, name))
        aside = path(f"{self._aside(layer, name)}/{time.time_ns():020d}")
        had = files.exists(target)
        if had:
            files.mkdirs(aside.getParent())
            self._move(files, target, aside)
        files.mkdirs(target.getParent())
        try:
            self._move(files, path(fresh), target)
        except OSError:
            if had:
                self._move(files, aside, target)
            raise
        if had and str(target) in self._written:
            files.delete(aside, True)
        self._written.add(str(target))

    def take_files(self, folder: str, layer: str, name: str) -> None:
        """Move the data files of a folder into a stored table, as more rows of it.

        Spark gives each file a name of its own, so a call that repeats a stopped one moves only the rest.
        """
        files, path = self._files()
        for found in files.listStatus(path(folder)):
            if found.isFile() and found.getPath().getName().startswith("part-"):
                self._move(files, found.getPath(), path(f"{self.path(layer, name)}/{found.getPath().getName()}"))

    def folders(self, layer: str, name: str) -> list[str]:
        """Names of the folders within a stored one, such as its partitions; none if it doesn't exist."""
        files, path = self._files()
        at = path(self.path(layer, name))
        return sorted(f.getPath().getName() for f in files.listStatus(at) if f.isDirectory()) if files.exists(at) else []

    def rename(self, layer: str, name: str, new_name: str) -> None:
        """Give a stored table another name, in place of the table that had it."""
        self._swap(self.path(layer, name), layer, new_name)

    @staticmethod
    def _move(files, old, new) -> None:
        if not files.rename(old, new):
            raise OSError(f"{old} can't be moved to {new}")

    def create_table_as(self, layer: str, name: str, query: str) -> DataFrame:
        """Replace a table with the result of a SQL query over the session's views."""
        return self.replace(self.spark.sql(query), layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows to a table, creating it if needed; returns the whole table read back."""
        df.write.mode("append").option("compression", self.compression).parquet(self.path(layer, name))
        return self.read(layer, name)

    def rewrite(self, layer: str, name: str, transform, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``transform(table)`` under the table's own name; a failure keeps the old table."""
        return self.replace(transform(self.read(layer, name)), layer, name, partition_by)

    def scratch(self, prefix: str) -> str:
        """A fresh folder path under the warehouse's scratch area."""
        return f"{self.root}/_scratch/{prefix}-{uuid.uuid4().hex[:12]}"
