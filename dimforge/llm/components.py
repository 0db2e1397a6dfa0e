"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); root is the smallest node it is connected to.

    Each round gives a node the least root among its own and its neighbours' roots, and then the root
    of that root, so chains halve and few rounds are needed. Minimums combine before each shuffle, so
    a node with very many links costs one row per task. Rounds are stored in the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").select(F.col("a").alias("node"), "root")
        least = near.union(roots).groupBy("node").agg(F.min("root").alias("root"))
        over = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = least.join(over, "root").select("node", F.least("root", "above").alias("root")).checkpoint()
        changed = moved.join(roots.withColumnRenamed("root", "old"), "node").where("root <> old")
        done = changed.isEmpty()
        roots = moved
        if done:
            return roots
