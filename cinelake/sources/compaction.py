"""Compaction of the lake's one-document files into a dataset by crawl day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import TEXT_FIELDS
from cinelake.streaming.events import event_time

CRAWL_FIELDS = ["page", "index", "time_craw"]


def distinct_documents(lake: DataFrame) -> DataFrame:
    """One row per distinct document with an id: its crawl day, its fields, the
    first and last day it landed, and its number of copies. Copies are counted
    per task before the shuffle, which deals by the whole document, so neither a
    film crawled all the time nor a file landed again and again fills one task."""
    fields = ["id", *TEXT_FIELDS, *CRAWL_FIELDS]
    flat = lake.where(F.col("id").isNotNull()).select(
        "id", *TEXT_FIELDS, *[F.col(f"metadata.{c}").alias(c) for c in CRAWL_FIELDS], "ingest_date")
    merged = flat.groupBy(*fields).agg(F.min("ingest_date").alias("first_landed"), F.max("ingest_date").alias("last_landed"),
                                       F.count(F.lit(1)).alias("copies"))
    return merged.select(event_time(F.col("time_craw")).cast("date").alias("crawl_date"), "*")


def compact(lake: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Write the distinct documents to ``path``, partitioned by crawl day, and rows
    without an id, all columns kept, to ``quarantine``; return what was written.

    Both folders must be new: a run never touches an earlier one, so readers
    switch to its result when it is complete. Spark evens out the files: days with
    few documents share a task, large ones are split.
    """
    lake.where(F.col("id").isNull()).write.parquet(quarantine)
    rows = distinct_documents(lake)
    rows.hint("rebalance", F.col("crawl_date")).write.partitionBy("crawl_date").parquet(path)
    return lake.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
