"""Films followed across tables: from listing page to warehouse, and from rows without an id to lake films."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import functions as CF
from cinelake.operators.extract import DETAIL_URL, listing_ids, listing_pages

TITLE_AND_YEAR = r"(?s)^(.*)\(([0-9]{4})\)\z"


def trace_films(pages: DataFrame, lake: DataFrame, movies: DataFrame, directors: DataFrame,
                genres: DataFrame) -> DataFrame:
    """One row per film that a listing page, a detail url, the lake or the
    warehouse names, with how far it came.

    Every table gives narrow rows that say one thing about a film. They are
    summed up in a single aggregate, partly before the shuffle, so a film with
    millions of documents weighs no more than any other.
    """
    details = pages.where(F.col("url").rlike(DETAIL_URL)).select(
        F.regexp_extract("url", DETAIL_URL, 1).try_cast("long").alias("film_id"),
        F.when(F.col("status_code") == 200, "fetched").otherwise("failed").alias("mark"))
    marks = details
    for table, key, mark in ((listing_ids(listing_pages(pages)), "film_id", "listed"), (lake, "id", "landed"),
                             (movies, "movie_id", "loaded"), (directors, "movie_id", "directed"),
                             (genres, "movie_id", "sorted")):
        marks = marks.unionByName(table.select(F.col(key).cast("long").alias("film_id"), F.lit(mark).alias("mark")))
    seen = lambda mark: F.count_if(F.col("mark") == mark)
    films = marks.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        *[(seen(m) > 0).alias(m) for m in ("listed", "fetched", "landed", "loaded", "directed", "sorted")],
        seen("failed").alias("failed_fetches"))
    named = F.col("listed") | F.col("fetched") | (F.col("failed_fetches") > 0) | F.col("landed") | F.col("loaded")
    return films.where(named).select(
        "film_id", "listed", "fetched", "failed_fetches", "landed", "loaded",
        (F.col("loaded") & F.col("directed") & F.col("sorted")).alias("complete"))


@F.pandas_udf(T.StringType())
def comparable(texts: pd.Series) -> pd.Series:
    """Text without what comparisons ignore: letter case, outer white space, the
    kind and length of inner white space, and how accents are composed."""
    return texts.map(lambda t: unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", t).casefold().split())),
                     na_action="ignore")


def known(column: str) -> Column:
    return comparable(CF.null_if_sentinel(column))


def link_films(rows: DataFrame, lake: DataFrame) -> DataFrame:
    """``rows`` with ``movie_id``, the one lake film of the same title and year
    whose known directors do not rule it out, and ``candidates``, how many there are.

    Each distinct title, year and director is looked up once, however often the
    rows repeat it.
    """
    name = lambda part: F.regexp_extract("name", TITLE_AND_YEAR, part)
    crawled = lake.where(F.col("id").isNotNull()).select("id", "name", "director").distinct()
    films = crawled.select(
        "id", known("director").alias("director"),
        F.when(F.col("name").rlike(TITLE_AND_YEAR), F.struct(comparable(name(1)).alias("title"), name(2).alias("year"))).alias("named"))
    films = films.groupBy("id").agg(F.collect_set("director").alias("directors"), F.collect_set("named").alias("names"))
    films = films.select("id", "directors", F.explode("names").alias("n")).select("id", "directors", "n.title", "n.year")

    asked = rows.withColumns({"_title": known("film_name"), "_year": known("released_year"), "_director": known("director")})
    keys = asked.where("_title is not null and _year is not null").select("_title", "_year", "_director").distinct()
    fits = F.col("_director").isNull() | (F.size("directors") == 0) | F.array_contains("directors", F.col("_director"))
    found = (keys.join(films, (F.col("_title") == F.col("title")) & (F.col("_year") == F.col("year"))).where(fits)
             .groupBy("_title", "_year", "_director").agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("movie_id")))
    same = [F.col("a._title") == F.col("f._title"), F.col("a._year") == F.col("f._year"), F.col("a._director").eqNullSafe(F.col("f._director"))]
    return asked.alias("a").join(found.alias("f"), same, "left").select(
        *[F.col(f"a.{c}") for c in rows.columns],
        F.when(F.col("candidates") == 1, F.col("f.movie_id")).alias("movie_id"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
