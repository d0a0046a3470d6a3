"""Read-only jobs over the lake and warehouse: constraint report and new-film filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import clean as C
from cinelake.operators import constraints as K
from cinelake.plans.load import new_rows_only as _new_rows_only
from cinelake.session import read_table


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Constraint violations of the lake and warehouse as rows: null keys, repeated keys,
    orphan child rows and over-long strings."""
    return K.check_constraints(*[read_table(spark, base, t) for t in (
        "lake_docs", "warehouse_movies", "warehouse_directors", "warehouse_genres")])


def new_rows_only(spark: SparkSession, base: str) -> DataFrame:
    """Clean films not yet in warehouse_movies."""
    clean = C.clean_catalog(read_table(spark, base, "lake_docs"))
    return _new_rows_only(clean, read_table(spark, base, "warehouse_movies"))
