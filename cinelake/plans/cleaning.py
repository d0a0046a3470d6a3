"""Jobs over the raw lake documents: parsing, cleaning and shaping for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators import clean as C
from cinelake.operators import model as M
from cinelake.schemas import RECORD_FIELDS, TEXT_FIELDS
from cinelake.session import read_table


def lake_docs(spark: SparkSession, base: str) -> DataFrame:
    """The raw lake documents table."""
    return read_table(spark, base, "lake_docs")


def clean_films(spark: SparkSession, base: str) -> DataFrame:
    """The clean film table built from all lake documents."""
    return C.clean_catalog(lake_docs(spark, base))


def clean_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The typed clean film table: newest crawl per film, parsed and filled."""
    return clean_films(spark, base)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """One lake document per film: the newest crawl, all columns unchanged."""
    lake = lake_docs(spark, base)
    cols = ["id", "path", "ingest_date", "batch", *TEXT_FIELDS, "metadata"]
    return C.latest_per_key(lake).select(*cols)


def null_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents with missing-value markers turned into nulls in every text field."""
    lake = lake_docs(spark, base)
    return C.null_sentinels(lake).select("path", *RECORD_FIELDS)


def fill_strings(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents with markers nulled and the descriptive text fields' nulls filled with
    `N/A`."""
    lake = C.null_sentinels(lake_docs(spark, base))
    return C.fill_strings(lake).select("path", *RECORD_FIELDS)


def drop_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Raw documents without provenance (path, lake partition, crawl metadata)."""
    return C.drop_metadata(lake_docs(spark, base)).select(*RECORD_FIELDS)


def drop_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw documents once provenance is dropped and markers are nulled."""
    rows = C.null_sentinels(C.drop_metadata(lake_docs(spark, base)))
    return C.drop_duplicate_rows(rows.select(*RECORD_FIELDS))


def extract_year(spark: SparkSession, base: str) -> DataFrame:
    """The release year of each document: the first four digits of its release date."""
    return lake_docs(spark, base).select("path", CF.extract_year("release_year").alias("year"))


def strip_title_year(spark: SparkSession, base: str) -> DataFrame:
    """Each document's title without its trailing `(yyyy)`."""
    return lake_docs(spark, base).select("path", CF.strip_title_year("name").alias("name"))


def strip_list_literal(spark: SparkSession, base: str) -> DataFrame:
    """Each document's genre list literal as a plain comma-separated string."""
    return lake_docs(spark, base).select("path", CF.strip_list_literal("genre").alias("genre"))


def parse_runtime(spark: SparkSession, base: str) -> DataFrame:
    """Each document's runtime in hours, strictly (`Hh Mm` only) and leniently (also `Mm` or
    `Hh` alone)."""
    return lake_docs(spark, base).select(
        "path",
        CF.parse_runtime("runtime").alias("runtime_h"),
        CF.parse_runtime("runtime", lenient=True).alias("runtime_h_lenient"),
    )


def parse_money(spark: SparkSession, base: str) -> DataFrame:
    """Each document's budget and revenue as numbers."""
    return lake_docs(spark, base).select(
        "path", CF.parse_money("budget").alias("budget_usd"),
        CF.parse_money("revenue").alias("revenue_usd"))


def lenient_cast(spark: SparkSession, base: str) -> DataFrame:
    """Score and year text to numbers; bad text gives null, never an error."""
    lake = C.null_sentinels(lake_docs(spark, base))
    year = CF.extract_year("release_year")
    return lake.select(
        "path", CF.parse_decimal("score").alias("score"), year.alias("release_year"),
        year.cast("string").alias("year_text"))


def _parsed_numbers(spark: SparkSession, base: str) -> DataFrame:
    lake = C.null_sentinels(C.with_ids(lake_docs(spark, base)))
    return lake.select(
        "path",
        CF.parse_runtime("runtime").alias("runtime_h"),
        CF.parse_decimal("score").alias("score"),
        CF.parse_money("budget").alias("budget_usd"),
        CF.parse_money("revenue").alias("revenue_usd"),
    )


def default_zero(spark: SparkSession, base: str) -> DataFrame:
    """Parsed runtime, score, budget and revenue of documents with an id, missing values as 0."""
    nums = _parsed_numbers(spark, base)
    return nums.select("path", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in C.NUMERIC_COLUMNS])


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Parsed runtime, score, budget and revenue of documents with an id, missing values filled
    with the column mean."""
    return C.impute_mean(_parsed_numbers(spark, base)).select("path", *C.NUMERIC_COLUMNS)


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    """Release year of documents with an id, missing years filled with the most frequent year."""
    rows = C.with_ids(lake_docs(spark, base)).select(
        "path", CF.extract_year("release_year").alias("release_year"))
    return C.impute_mode(rows, "release_year")


def top_by_count(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """The k most frequent release years of documents with an id."""
    years = C.with_ids(lake_docs(spark, base)).select(CF.extract_year("release_year").alias("year"))
    counts = years.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("year")).limit(k)
    # `top` holds at most k rows, so the window below runs over k rows only.
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("year"))))
    return ranked.select(F.col("rank").cast("int"), "year", "n")


def split_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per genre of each document, with its place in the list."""
    lake = lake_docs(spark, base).select("path", CF.strip_list_literal("genre").alias("genre"))
    return M.split_to_rows(lake, "genre", ["path"], pos="pos").select("path", "pos", "genre")


def build_movie_info(spark: SparkSession, base: str) -> DataFrame:
    """Clean films shaped into warehouse parent rows (renamed columns, numeric nulls as 0)."""
    return M.build_movie_info(clean_films(spark, base))


def build_director_info(spark: SparkSession, base: str) -> DataFrame:
    """Clean films shaped into warehouse director rows."""
    return M.build_director_info(clean_films(spark, base))


def build_movie_genres(spark: SparkSession, base: str) -> DataFrame:
    """Clean films shaped into warehouse genre rows, one per genre token."""
    return M.build_movie_genres(clean_films(spark, base))


def sql_over_view(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse parent rows built by a SQL statement over the clean films registered as the
    view `movies`."""
    return M.build_movie_info_sql(clean_films(spark, base), view="movies")


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n clean films with the smallest ids, ascending (a top-n report)."""
    return clean_films(spark, base).orderBy("id").limit(n)


def recrawl_changes(spark: SparkSession, base: str) -> DataFrame:
    """Films whose score changed between crawls, one row per distinct score."""
    return C.recrawl_changes(lake_docs(spark, base), "score")
