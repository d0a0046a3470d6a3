"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that has an edge and is not the smallest
    of its component; the root is the smallest. Each pass ties every node to
    the smallest of its neighbours; the number of passes grows with the
    logarithm of the longest chain. Passes are written to the shared folder, so
    a lost executor costs one pass at most."""
    tidy = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    now = materialize(tidy.where("node != root").distinct())
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        wide = (both.join(least, "node").where("root > node")
                .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        least = wide.groupBy("node").agg(F.min("root").alias("low"))
        tied = wide.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                              F.struct("node", F.col("low").alias("root")))).alias("e")).select("e.*")
        now = materialize(tied.where("node != root").distinct())
        before, state = state, _state(now)
        if before == state:
            break
    return now
