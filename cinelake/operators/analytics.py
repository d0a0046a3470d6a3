"""Analysis of the loaded catalogue: score bands, genre trends, summaries, source union."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.schemas import NOTEBOOK_COLUMNS, RECORD_FIELDS


def score_band(score) -> F.Column:
    """`unrated` (null or 0), `low` (< 50), `medium` (< 70) or `high`."""
    return (F.when(score.isNull() | (score == 0), "unrated")
            .when(score < 50, "low").when(score < 70, "medium").otherwise("high"))


def score_bands(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "score", score_band(F.col("score")).alias("band"))


def genre_trends(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Films per release year and genre, the genre's share of the year's films
    and its rank in the year (ties share a rank, gaps follow).

    Both aggregates shrink the data to (year, genre) rows before the window, so
    the per-year window sorts only the genres of one year.
    """
    dated = movies.where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    pairs = genres.select("movie_id", "genre").distinct().join(dated, "movie_id")
    per_genre = pairs.groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("films"))
    per_year = pairs.groupBy("release_year").agg(F.countDistinct("movie_id").alias("year_films"))
    in_year = Window.partitionBy("release_year").orderBy(F.desc("films"))
    return (
        per_genre.join(per_year, "release_year")
        .select("release_year", "genre", "films",
                (F.col("films") / F.col("year_films")).alias("share"),
                F.rank().over(in_year).cast("int").alias("rank"))
    )


def summary_tables(movies: DataFrame) -> DataFrame:
    """Per language and per status: film count, mean score, total budget and revenue.

    Both dimensions are stacked first, so a single aggregation (with partial
    aggregation on every task) computes them together.
    """
    stacked = movies.select(
        F.explode(F.array(
            F.struct(F.lit("language").alias("dimension"), F.col("language").alias("value")),
            F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
        )).alias("d"), "score", "budget", "revenue")
    return stacked.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("films"), F.avg("score").alias("mean_score"),
        F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"))


def unify_sources(lake: DataFrame, notebook: DataFrame) -> DataFrame:
    """Notebook rows renamed into the raw document schema, stacked with the lake's."""
    lake_rows = lake.select(F.lit("lake").alias("source"), *RECORD_FIELDS)
    renamed = notebook.select(*NOTEBOOK_COLUMNS).withColumnsRenamed(
        {"film_name": "name", "released_year": "release_year"})
    nb_rows = renamed.select(
        F.lit("notebook").alias("source"), F.lit(None).cast("bigint").alias("id"),
        *[F.col(c) if c in renamed.columns else F.lit(None).cast("string").alias(c)
          for c in RECORD_FIELDS[1:]])
    return lake_rows.unionByName(nb_rows)
