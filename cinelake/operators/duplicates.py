"""Films that the catalogue holds under several ids, misspelt titles included.

Titles that differ by one character share a text that one deletion leaves, so
candidates meet by an equi-join on year, director and such a text. Films with the
same year, director and title are linked in a star first; only different titles
are compared, and few of those share a text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.components import linked_groups
from cinelake.session import materialize


def plain(text: Column) -> Column:
    """Text without differences of case, white space and Unicode composition; null for blank and `N/A`."""
    @F.pandas_udf("string")
    def simplify(texts: pd.Series) -> pd.Series:
        compose = lambda t: unicodedata.normalize("NFC", t)
        return pd.Series([None if t is None else compose(" ".join(compose(t).lower().split())) for t in texts], dtype=object)

    return F.nullif(F.nullif(simplify.asNondeterministic()(text), F.lit("")), F.lit("n/a"))


def one_letter_apart(a: Column, b: Column) -> Column:
    """Whether one added, removed or replaced character that is no digit makes the texts equal."""
    digits = lambda text: F.regexp_replace(text, r"\P{Nd}", "")
    return (F.levenshtein(a, b, 1) == 1) & (digits(a) == digits(b))


def similar_titles(titles: DataFrame) -> DataFrame:
    """``(title, second)``: numbers of titles with the same year and director that share
    a text which at most one deletion leaves; a pair comes once for each such text."""
    text = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    left_over = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.xxhash64("release_year", "director", text(i)))
    keys = titles.select("title", F.explode(F.array_distinct(left_over)).alias("key"))
    # One shuffle brings the titles of a key together. A join would be planned by the size of the
    # titles, without their many keys, and would send all keys to every executor.
    alike = keys.withColumn("titles", F.collect_set("title").over(Window.partitionBy("key")))
    return alike.where(F.size("titles") > 1).select("title", F.explode("titles").alias("second")).where("title < second")


def merge_duplicates(movies: DataFrame, directors: DataFrame) -> DataFrame:
    """``(movie_id, canonical_id, group_size)`` for every film; the canonical id is the least of its group."""
    films = movies.where("release_year is not null").select("movie_id", "release_year", plain(F.col("name")).alias("name"))
    people = directors.select("movie_id", plain(F.col("director_name")).alias("director")).where("director is not null").distinct()
    titled = materialize(films.where("name is not null").join(people, "movie_id"))
    same = ["release_year", "director", "name"]
    titles = materialize(titled.groupBy(*same).agg(F.min("movie_id").alias("first")).withColumn("title", F.xxhash64(*same)))
    stars = titled.join(titles, same).select(F.col("movie_id").alias("a"), F.col("first").alias("b"))
    pairs = materialize(similar_titles(titles).distinct())
    other = titles.select(F.col("title").alias("second"), F.struct(*same, "first").alias("other"))
    near = titles.join(pairs, "title").join(other, "second").where(
        "release_year = other.release_year and director = other.director").where(one_letter_apart(F.col("name"), F.col("other.name")))
    groups = linked_groups(stars.union(near.select("first", "other.first")))
    placed = movies.select("movie_id").join(groups.withColumnRenamed("node", "movie_id"), "movie_id", "left").select(
        "movie_id", F.coalesce("root", "movie_id").alias("canonical_id"))
    sizes = placed.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("group_size"))
    return placed.join(sizes, "canonical_id").select("movie_id", "canonical_id", "group_size")
