"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a, b``) that is not the
    smallest of its group; the root is the smallest.

    In each pass a node tells its neighbours the smallest node it knows, then all
    follow their root's own root. Passes grow slowly with the longest chain, and
    each is written to the shared folder."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        heard = both.join(roots.withColumnsRenamed({"node": "b", "root": "near"}), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = roots.join(heard, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
        new = materialize(lower.join(above, "root", "left").select("node", "old", F.least("root", "top").alias("root")))
        if new.where("old != root").isEmpty():
            return roots.where("node != root")
        roots = new.drop("old")
