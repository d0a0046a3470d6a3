"""Distributed numbering against a brute-force numbering of the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from cinelake.operators.numbering import number_rows


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_numbering_matches_sorted_positions(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.randint(0, 50), rng.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    order = [F.col("v").asc(), F.col("s").asc_nulls_first(), F.col("k").asc()]
    got = {r.k: r.n for r in number_rows(df, order, "n", partitions=partitions).collect()}
    want = sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


@pytest.mark.parametrize("partitions", [2, 8])
def test_grouped_numbering_restarts_per_group(spark, partitions):
    rng = random.Random(7)
    # One group holds most rows, as a hot key would.
    rows = [(i, "hot" if rng.random() < 0.6 else rng.choice(["x", "y", "z"]), rng.random()) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, g string, v double")
    got = {r.k: r.n for r in number_rows(df, [F.col("v"), F.col("k")], "n", partitions=partitions,
                                         partition_by=["g"]).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))):
            want[r[0]] = i + 1
    assert got == want


def test_numbering_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")], "n").count() == 0
