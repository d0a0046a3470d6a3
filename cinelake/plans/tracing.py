"""Jobs that follow films across tables and keep the lake compact."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import matching
from cinelake.session import new_run_folder, read_table
from cinelake.sources import compaction


def trace_films(spark: SparkSession, base: str) -> DataFrame:
    """How far every film came from listing page to warehouse, to show where films are lost."""
    return matching.trace_films(*[read_table(spark, base, t) for t in (
        "web_pages", "lake_docs", "warehouse_movies", "warehouse_directors", "warehouse_genres")])


def link_notebook_films(spark: SparkSession, base: str) -> DataFrame:
    """The notebook's rows, which have no id, with the lake film each one describes."""
    return matching.link_films(read_table(spark, base, "notebook_films"), read_table(spark, base, "lake_docs"))


def compact_lake(spark: SparkSession, base: str) -> DataFrame:
    """The lake's distinct documents, written by crawl day in large files and read back."""
    folder = new_run_folder(spark, "compact-lake")
    return compaction.compact(read_table(spark, base, "lake_docs"), posixpath.join(folder, "documents"),
                              posixpath.join(folder, "quarantine"))
