"""Jobs that draw conclusions from the catalogue, the lake and the run history."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import clean, forecast, similar, summaries, textsearch, timeline
from cinelake.session import new_run_folder, read_table
from cinelake.streaming import monitor


def similar_films(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every loaded film the k most similar others by genre, director and language, best rated first among equals."""
    return similar.similar_films(*[read_table(spark, base, t) for t in ("warehouse_movies", "warehouse_genres", "warehouse_directors")], k=k)


QUERIES = ("secret island detective", "Bí mật gia đình", "the lonely river")


def search_text(spark: SparkSession, base: str, queries: tuple[str, ...] = QUERIES, k: int = 10) -> DataFrame:
    """The films whose title and plot match each query best, from a word index written first."""
    folder = new_run_folder(spark, "word-index")
    textsearch.write_index(read_table(spark, base, "warehouse_movies"), folder)
    return textsearch.search(spark, folder, queries, k)


def forecast_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Each film's revenue as the best of several models forecasts it; their errors are written beside it."""
    parsed = clean.parse_fields(clean.null_sentinels(clean.latest_per_key(read_table(spark, base, "lake_docs"))))
    return forecast.forecast_revenue(parsed, posixpath.join(new_run_folder(spark, "forecast"), "comparison"))


def trace_events(spark: SparkSession, base: str) -> DataFrame:
    """For each control event the run that last delivered data before it."""
    return timeline.trace_events(read_table(spark, base, "control_events"), read_table(spark, base, "task_events"))


def plan_recrawl(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The n films whose score has most likely changed since they were last crawled."""
    return timeline.plan_recrawl(read_table(spark, base, "lake_docs"), n)


def monitor_runs(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every ingestion run, from its status updates read as a stream."""
    table, folder = posixpath.join(base, "task_events.parquet"), new_run_folder(spark, "monitor")
    # The file source takes a plain path for a folder; a pattern may also name one file.
    updates = spark.readStream.schema(read_table(spark, base, "task_events").schema).parquet(f"{table[:-1]}[{table[-1]}]")
    monitor.follow_runs(updates, folder, available_now=True).awaitTermination()
    return monitor.current_runs(spark, folder)


def summarize_periods(spark: SparkSession, base: str, periods: DataFrame | None = None) -> DataFrame:
    """Documents, films and scores per language for every calendar week and month, or the given periods."""
    folder = new_run_folder(spark, "summaries")
    summaries.add_days(read_table(spark, base, "lake_docs"), folder)
    return summaries.summarize_periods(summaries.read_summaries(spark, folder), periods)
