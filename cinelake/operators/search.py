"""Catalogue search: the three-way join, optional filters, ordering and detail view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators.numbering import totals_before

CATALOG_COLUMNS = [
    "movie_id", "name", "release_year", "language", "score", "runtime_h", "status",
    "budget", "revenue", "image", "overview", "director_name", "genre",
]


def join_catalog(movies: DataFrame, genres: DataFrame, directors: DataFrame) -> DataFrame:
    """Inner equi-join on movie_id: one row per film, genre row and director row.

    Filters placed on the result are pushed by the optimizer into each side's
    scan before the join; AQE picks broadcast or sort-merge from runtime sizes.
    """
    return (
        movies.join(genres.select("movie_id", "genre"), "movie_id")
        .join(directors.select("movie_id", "director_name"), "movie_id")
        .select(*CATALOG_COLUMNS)
    )


def _is_on(value) -> bool:
    return value is not None and value != 0 and value != ""


def filter_predicate(genre=None, release_year=None, language=None, score=None,
                     runtime=None) -> Column:
    """AND of the filters that are on; null, 0 and the empty string switch one off."""
    conds: list[Column] = []
    if _is_on(genre):
        conds.append(F.col("genre") == F.lit(genre))
    if _is_on(release_year):
        conds.append(F.col("release_year") == F.lit(release_year))
    if _is_on(language):
        conds.append(F.col("language") == F.lit(language))
    if _is_on(score):
        conds.append(F.col("score") >= F.lit(score))
    if _is_on(runtime):
        conds.append(F.col("runtime_h") <= F.lit(runtime))
    if not conds:
        return F.lit(True)
    pred = conds[0]
    for c in conds[1:]:
        pred = pred & c
    return pred


def optional_filters(catalog: DataFrame, **params) -> DataFrame:
    """Keep rows meeting every parameter that is on; a null in a filtered column
    fails (a null predicate drops the row). Plain conjuncts, so the optimizer
    pushes each one down to the scan of the table that holds its column."""
    return catalog.where(filter_predicate(**params))


def newest_order() -> list[Column]:
    """Newest first as PostgreSQL orders it: null years first, other nulls last."""
    return [F.col("release_year").desc_nulls_first(), F.col("movie_id").asc_nulls_last(),
            F.col("genre").asc_nulls_last(), F.col("director_name").asc_nulls_last()]


def newest_first(catalog: DataFrame) -> DataFrame:
    """The catalogue numbered newest first: `pos` is the 1-based place in the order.

    Only one row per film, with its number of catalogue rows, is ordered globally;
    the rows of a film are then numbered among themselves.
    """
    film = ["release_year", "movie_id"]
    sizes = catalog.groupBy(*film).agg(F.count(F.lit(1)).alias("_rows"))
    films = totals_before(sizes, newest_order()[:2], "_rows", "_before")
    films = films.select(F.col("movie_id").alias("_id"), F.col("release_year").alias("_year"), "_before")
    same = (F.col("movie_id") == F.col("_id")) & F.col("release_year").eqNullSafe(F.col("_year"))
    own = F.row_number().over(Window.partitionBy("movie_id", "release_year").orderBy(*newest_order()[2:]))
    return catalog.join(films, same).select((F.col("_before") + own).alias("pos"), *CATALOG_COLUMNS)


def present(catalog: DataFrame) -> DataFrame:
    """Display form: whole hours rounded half to even, poster links on HTTPS."""
    return catalog.withColumns({
        "runtime_h": CF.round_half_even("runtime_h"),
        "image": CF.force_https("image"),
    }).select(*CATALOG_COLUMNS)


def search_catalog(movies: DataFrame, genres: DataFrame, directors: DataFrame,
                   genre=None, release_year=None, language=None, score=None,
                   runtime=None) -> DataFrame:
    """Filtered search, newest first: release year descending (nulls first),
    then movie_id, then genre. Runtime is filtered before it is rounded."""
    hits = optional_filters(join_catalog(movies, genres, directors), genre=genre,
                            release_year=release_year, language=language,
                            score=score, runtime=runtime)
    return present(hits).orderBy(*newest_order()[:3])


def movie_detail(movies: DataFrame, genres: DataFrame, directors: DataFrame,
                 movie_id: int) -> DataFrame:
    """One film by key with its distinct genres and directors, sorted by code point."""
    key = F.col("movie_id") == F.lit(movie_id)
    film = movies.where(key)
    g = genres.where(key).groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    d = directors.where(key).groupBy("movie_id").agg(
        F.array_sort(F.collect_set("director_name")).alias("directors"))
    empty = F.array().cast("array<string>")
    return (
        film.join(g, "movie_id", "left").join(d, "movie_id", "left")
        .select(
            "movie_id", "name", "release_year",
            CF.round_half_even("runtime_h").alias("runtime_h"),
            "score", "status", "language", "budget", "revenue",
            CF.force_https("image").alias("image"), "overview",
            F.coalesce("genres", empty).alias("genres"),
            F.coalesce("directors", empty).alias("directors"),
        )
    )
