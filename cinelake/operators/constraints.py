"""Warehouse constraints reported as rows instead of enforced by a database.

Each rule is an aggregate or an anti-join, so violations are found in a few
distributed passes and reported with counts, never by collecting rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import LENGTH_LIMITS

VIOLATION_COLUMNS = ["rule", "table_name", "column_name", "movie_id", "path", "n"]


def _shape(df: DataFrame, rule: str, table: str, column: str | None = None,
           movie_id: str | None = "movie_id", path: str | None = None, n: str = "n") -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        (F.col(movie_id) if movie_id else F.lit(None)).cast("bigint").alias("movie_id"),
        (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
        F.col(n).cast("bigint").alias("n"))


def check_constraints(lake: DataFrame, movies: DataFrame, directors: DataFrame,
                      genres: DataFrame) -> DataFrame:
    """Null keys in the lake, repeated keys in the parent table, orphan child
    rows and over-long strings, one row per violation group."""
    null_key = _shape(lake.where(F.col("id").isNull()).select("path", F.lit(1).alias("n")),
                      "null_key", "lake_docs", movie_id=None, path="path")
    dup = _shape(movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1),
                 "duplicate_key", "warehouse_movies")
    parents = movies.select("movie_id").distinct()
    orphans = [
        _shape(child.join(parents, "movie_id", "left_anti").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")),
               "orphan", name)
        for name, child in (("warehouse_directors", directors), ("warehouse_genres", genres))
    ]
    tables = {"warehouse_movies": movies, "warehouse_directors": directors, "warehouse_genres": genres}
    too_long = []
    for table, df in tables.items():
        limits = [(c, limit) for t, c, limit in LENGTH_LIMITS if t == table]
        if not limits:
            continue
        # One scan per table for all its length rules: each row yields the
        # names of its over-long columns.
        over = F.filter(F.array(*[F.when(F.length(c) > limit, F.lit(c)) for c, limit in limits]),
                        lambda x: x.isNotNull())
        hits = df.select("movie_id", F.explode(over).alias("column_name"))
        counted = hits.groupBy("column_name", "movie_id").agg(F.count(F.lit(1)).alias("n"))
        too_long.append(counted.select(
            F.lit("too_long").alias("rule"), F.lit(table).alias("table_name"), "column_name",
            F.col("movie_id").cast("bigint").alias("movie_id"), F.lit(None).cast("string").alias("path"),
            F.col("n").cast("bigint").alias("n")))
    return reduce(DataFrame.unionByName, [null_key, dup, *orphans, *too_long])


def nest_metadata(flat: DataFrame, page: str = "page", index: str = "index",
                  time_craw: str = "time_craw") -> DataFrame:
    """Move flat provenance columns into one `metadata` struct (null when all are null)."""
    all_null = F.col(page).isNull() & F.col(index).isNull() & F.col(time_craw).isNull()
    meta = F.when(~all_null, F.struct(F.col(page).cast("int").alias("page"),
                                      F.col(index).cast("int").alias("index"),
                                      F.col(time_craw).cast("string").alias("time_craw")))
    return flat.withColumn("metadata", meta).drop(page, index, time_craw)
