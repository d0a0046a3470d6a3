"""Shaping of clean films into the warehouse's parent and child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import MOVIE_COLUMNS


def build_movie_info(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parent rows: renamed key and money columns, numeric nulls as 0 (plus the
    ``keep`` columns of ``clean`` unchanged)."""
    zero = F.lit(0.0)
    return clean.select(
        *keep, F.col("id").alias("movie_id"), "name", "release_year",
        F.coalesce(F.col("runtime_h").cast("double"), zero).alias("runtime_h"),
        F.coalesce(F.col("score").cast("double"), zero).alias("score"),
        "status", "language",
        F.coalesce(F.col("budget_usd").cast("double"), zero).alias("budget"),
        F.coalesce(F.col("revenue_usd").cast("double"), zero).alias("revenue"),
        "image", "overview",
    ).select(*MOVIE_COLUMNS, *keep)


# The same statement over a SQL view of the clean table.
MOVIE_INFO_SQL = """
SELECT id AS movie_id, name, release_year,
       COALESCE(CAST(runtime_h AS DOUBLE), 0) AS runtime_h,
       COALESCE(CAST(score AS DOUBLE), 0) AS score,
       status, language,
       COALESCE(CAST(budget_usd AS DOUBLE), 0) AS budget,
       COALESCE(CAST(revenue_usd AS DOUBLE), 0) AS revenue,
       image, overview
FROM {view}
"""


def build_movie_info_sql(clean: DataFrame, view: str = "movies") -> DataFrame:
    """Register ``clean`` as a temporary view and build the parent table in SQL."""
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(MOVIE_INFO_SQL.format(view=view))


def build_director_info(clean: DataFrame) -> DataFrame:
    """Director rows of films with a director (after filling, every film)."""
    return clean.where(F.col("director").isNotNull()).select(
        F.col("id").alias("movie_id"), F.col("director").alias("director_name"))


def split_to_rows(df: DataFrame, column: str, keep: list[str], pos: str | None = None) -> DataFrame:
    """One row per comma-separated piece of ``column``, outer spaces removed.

    Repeats are kept; an empty string gives one empty piece. With ``pos`` the
    1-based place of the piece is added.
    """
    pieces = F.split(F.col(column), ",")
    rows = df.where(F.col(column).isNotNull()).select(*keep, F.posexplode(pieces).alias("_pos", "_piece"))
    cols = [*keep]
    if pos:
        cols.append((F.col("_pos") + 1).cast("int").alias(pos))
    cols.append(F.trim(F.col("_piece")).alias(column))
    return rows.select(*cols)


def build_movie_genres(clean: DataFrame) -> DataFrame:
    """Genre rows: one per token of the comma-separated genre, not deduplicated."""
    rows = split_to_rows(clean.select(F.col("id").alias("movie_id"), "genre"), "genre", ["movie_id"])
    return rows.select("movie_id", "genre")
