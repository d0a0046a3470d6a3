"""Jobs over the loaded warehouse tables: search, detail view and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators import analytics as A
from cinelake.operators import search as S
from cinelake.session import read_table

# The flagship search: English action films scoring at least 60 and lasting at
# most two and a half hours.
FLAGSHIP = dict(genre="Action", release_year=None, language="English", score=60, runtime=2.5)


def _tables(spark: SparkSession, base: str):
    return (read_table(spark, base, "warehouse_movies"),
            read_table(spark, base, "warehouse_genres"),
            read_table(spark, base, "warehouse_directors"))


def search_catalog(spark: SparkSession, base: str, **params) -> DataFrame:
    """Flagship search: films with their genres and directors, filtered by the optional genre,
    year, language, minimum score and maximum runtime (English action films scoring 60+
    within 2.5 hours by default), newest first, runtime rounded to whole hours and poster
    links on HTTPS."""
    movies, genres, directors = _tables(spark, base)
    return S.search_catalog(movies, genres, directors, **(params or FLAGSHIP))


def join_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every film joined with each of its genre rows and director rows (inner join on
    movie_id)."""
    return S.join_catalog(*_tables(spark, base))


def optional_filters(spark: SparkSession, base: str, **params) -> DataFrame:
    """The joined catalogue narrowed by the search filters that are on (the flagship filters by
    default)."""
    return S.optional_filters(join_catalog(spark, base), **(params or FLAGSHIP))


def newest_first(spark: SparkSession, base: str) -> DataFrame:
    """The joined catalogue with its 1-based place in newest-first order."""
    return S.newest_first(join_catalog(spark, base))


def movie_detail(spark: SparkSession, base: str, movie_id=None) -> DataFrame:
    """Detail of one film; by default the film with the smallest key."""
    movies, genres, directors = _tables(spark, base)
    if movie_id is None:
        movie_id = movies.agg(F.min("movie_id")).scalar()
    return S.movie_detail(movies, genres, directors, movie_id)


def round_runtime(spark: SparkSession, base: str) -> DataFrame:
    """Each film's runtime rounded to whole hours, halves to even."""
    movies = read_table(spark, base, "warehouse_movies")
    return movies.select("movie_id", CF.round_half_even("runtime_h").alias("runtime_h"))


def force_https(spark: SparkSession, base: str) -> DataFrame:
    """Each film's poster link with `http://` rewritten to `https://`."""
    movies = read_table(spark, base, "warehouse_movies")
    return movies.select("movie_id", CF.force_https("image").alias("image"))


def normalize_year(spark: SparkSession, base: str) -> DataFrame:
    """Each film's release year read back as a four-digit calendar year (null when it is not
    one)."""
    movies = read_table(spark, base, "warehouse_movies")
    return movies.select("movie_id", CF.normalize_year("release_year").alias("release_year"))


def score_bands(spark: SparkSession, base: str) -> DataFrame:
    """Each film's score band: unrated, low, medium or high."""
    return A.score_bands(read_table(spark, base, "warehouse_movies"))


def genre_trends(spark: SparkSession, base: str) -> DataFrame:
    """Films per release year and genre, with the genre's share and rank within the year."""
    return A.genre_trends(read_table(spark, base, "warehouse_movies"),
                          read_table(spark, base, "warehouse_genres"))


def summary_tables(spark: SparkSession, base: str) -> DataFrame:
    """Film count, mean score and total budget and revenue per language and per status."""
    return A.summary_tables(read_table(spark, base, "warehouse_movies"))
