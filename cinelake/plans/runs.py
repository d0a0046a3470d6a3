"""Jobs over the ingestion runs' task status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import runs as R
from cinelake.session import read_table


def task_events(spark: SparkSession, base: str) -> DataFrame:
    """The ingestion runs' task status updates table."""
    return read_table(spark, base, "task_events")


def latest_task_status(spark: SparkSession, base: str) -> DataFrame:
    """The current state of every task of every ingestion run (its last update)."""
    return R.latest_task_status(task_events(spark, base))


def run_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each ingestion run is complete, whether it failed, and its overall status."""
    return R.run_status(task_events(spark, base))


def duration_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Each status update's duration in seconds and as report text."""
    return R.duration_seconds(task_events(spark, base))


def format_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Each status update's time as day, second, clock, compact and marker stamps."""
    return R.format_timestamps(task_events(spark, base))


def run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-run, per-task status report: status, clock times, duration, error and run outcome."""
    return R.run_report(task_events(spark, base))
