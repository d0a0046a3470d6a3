"""Jobs profiling the exploratory notebook's film table and the raw lake documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import analytics as A
from cinelake.operators import clean as C
from cinelake.operators import profile as P
from cinelake.schemas import NOTEBOOK_COLUMNS, RECORD_FIELDS
from cinelake.session import read_table, spread


def notebook_films(spark: SparkSession, base: str) -> DataFrame:
    """The exploratory notebook's ten-column film table."""
    return read_table(spark, base, "notebook_films").select(*NOTEBOOK_COLUMNS)


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the notebook's film table."""
    return P.table_shape(notebook_films(spark, base))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the notebook's film table seen more than once, with their extra copies."""
    return P.duplicate_rows(notebook_films(spark, base))


def column_info(spark: SparkSession, base: str) -> DataFrame:
    """Type and filled-cell count of each column of the notebook's film table."""
    return P.column_info(notebook_films(spark, base))


def missing_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and share of each column of the notebook's film table, flagged over half."""
    return P.missing_ratio(notebook_films(spark, base))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each value in each column of the notebook's film table, most frequent
    first."""
    return P.value_counts(notebook_films(spark, base))


def multi_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token frequencies of the notebook's genre and language columns."""
    return P.multi_value_counts(notebook_films(spark, base))


def categorical_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distinct-value count and distribution of the notebook's genre, status and language
    columns."""
    return P.categorical_profile(notebook_films(spark, base))


def numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean, standard deviation, minimum, quartiles and maximum of the notebook's numeric
    columns."""
    return P.numeric_profile(notebook_films(spark, base))


def quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the raw documents before any imputation (markers nulled)."""
    lake = C.null_sentinels(C.drop_metadata(spread(read_table(spark, base, "lake_docs"))))
    return P.quality_profile(lake.select(*RECORD_FIELDS))


def unify_sources(spark: SparkSession, base: str) -> DataFrame:
    """The notebook's rows in the raw document schema, stacked with the lake's documents."""
    lake = C.drop_metadata(read_table(spark, base, "lake_docs"))
    return A.unify_sources(lake, notebook_films(spark, base))
