"""Full-text search over titles and plots.

The texts are read once to write a word index: for each word the films that hold
it, how often, and how long their texts are. It is sorted by word, so a query reads
only the row groups of its own words. A common word's films span several files.
"""

from __future__ import annotations

import posixpath
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.similar import best

WORD = r"([\p{L}\p{M}\p{Nd}]+)"
SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_WEIGHT = 0.75  # how far long texts are marked down


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits, without differences of case and Unicode composition."""
    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return pd.Series([unicodedata.normalize("NFC", unicodedata.normalize("NFD", t).casefold()) for t in texts], dtype=object)

    return F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(1))


def write_index(movies: DataFrame, folder: str) -> None:
    """Write the index of all films' names and overviews below ``folder``; null and `N/A` are empty texts."""
    known = lambda name: F.coalesce(F.nullif(F.col(name), F.lit("N/A")), F.lit(""))
    films = movies.select("movie_id", words(F.concat_ws(" ", known("name"), known("overview"))).alias("words"))
    found = films.select("movie_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = found.groupBy("word", "movie_id", "length").agg(F.count(F.lit(1)).alias("times"))
    counted.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id").write.parquet(posixpath.join(folder, "words"))
    movies.agg(F.count(F.lit(1)).alias("films")).write.parquet(posixpath.join(folder, "size"))


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """``(query, rank, movie_id, relevance)``: the ``k`` films that match each query
    best (Okapi BM25). Films with none of its words are left out."""
    index = spark.read.parquet(posixpath.join(folder, "words"))
    films = spark.read.parquet(posixpath.join(folder, "size")).first()["films"]
    total = index.agg(F.sum("times")).first()[0] or 0
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = [(r.query, w) for r in asked.select("query", F.array_distinct(words(F.col("query"))).alias("words")).collect() for w in r.words]
    hits = index.where(F.col("word").isin(sorted({w for _, w in terms})))
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    # Both small sides have one row per word asked for.
    wanted = F.broadcast(spark.createDataFrame(terms, "query string, word string").join(spread, "word"))
    rarity = F.log(1 + (films - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    size = F.lit(1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") * films / max(total, 1)
    weight = rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * size)
    scored = hits.join(wanted, "word").groupBy("query", "movie_id").agg(F.sum(weight).alias("relevance"))
    order = [F.round("relevance", 9).desc(), F.col("movie_id")]
    return best(scored, ["query"], order, k, "rank").select("query", "rank", "movie_id", "relevance")
