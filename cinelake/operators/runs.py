"""Status of the daily ingestion runs from their task status updates.

Updates are ordered by their sequence number, never by their (possibly late)
clocks. The latest update of a task is a max over a struct led by `seq`, which
aggregates partially on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import functions as CF

TASK_COLUMNS = ["run_id", "task_id", "seq", "status", "event_time", "start_time",
                "end_time", "error", "details"]
FINISHED = ["success", "failed"]


def latest_task_status(events: DataFrame) -> DataFrame:
    """One row per (run, task): the update with the greatest seq."""
    payload = [c for c in TASK_COLUMNS if c not in ("run_id", "task_id")]
    return (events.groupBy("run_id", "task_id")
            .agg(F.max(F.struct(*payload)).alias("_u"))
            .select("run_id", "task_id", *[F.col("_u").getField(c).alias(c) for c in payload]))


def run_status(events: DataFrame) -> DataFrame:
    """Per run: complete (every task finished), failed (any failed) and overall status."""
    latest = latest_task_status(events)
    per_run = latest.groupBy("run_id").agg(
        F.bool_and(F.coalesce(F.col("status").isin(FINISHED), F.lit(False))).alias("complete"),
        F.bool_or(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("failed"))
    status = (F.when(F.col("failed"), "failed").when(~F.col("complete"), "running")
              .otherwise("success"))
    return per_run.select("run_id", "complete", "failed", status.alias("status"))


def duration_seconds(events: DataFrame) -> DataFrame:
    """Each update's end minus start in seconds, and its report text."""
    secs = CF.seconds_between(F.col("start_time"), F.col("end_time"))
    return events.select("seq", secs.cast("double").alias("seconds"),
                         CF.duration_text(secs).alias("text"))


def format_timestamps(events: DataFrame) -> DataFrame:
    return events.select("seq", *CF.format_stamps(F.col("event_time")))


def run_report(events: DataFrame) -> DataFrame:
    """Per run and task: upper-case status, start and end clock times, duration,
    error, and the run's overall outcome and total seconds."""
    per_task = events.groupBy("run_id", "task_id").agg(
        F.max(F.struct("seq", "status", "end_time", "error")).alias("last"),
        F.min(F.struct("seq", "start_time", "event_time")).alias("first"))
    start = F.coalesce(F.col("first.start_time"), F.col("first.event_time"))
    end = F.when(F.col("last.status").isin(FINISHED), F.col("last.end_time"))
    tasks = per_task.select(
        "run_id", "task_id", F.col("last.status").alias("_status"), start.alias("_start"),
        end.alias("_end"), F.col("last.error").alias("_error"))
    runs = tasks.groupBy("run_id").agg(
        F.bool_or(F.coalesce(F.col("_status") == "failed", F.lit(False))).alias("_failed"),
        F.bool_or(F.coalesce(F.col("_status") != "success", F.lit(True))).alias("_unfinished"),
        F.bool_or(F.col("_end").isNull()).alias("_open"),
        F.min("_start").alias("_run_start"), F.max("_end").alias("_run_end"))
    overall = (F.when(F.col("_failed"), "FAILED").when(F.col("_unfinished"), "RUNNING")
               .otherwise("SUCCESS"))
    run_secs = F.when(F.col("_open"), F.lit(0.0)).otherwise(
        CF.seconds_between(F.col("_run_start"), F.col("_run_end")).cast("double"))
    secs = CF.seconds_between(F.col("_start"), F.col("_end"))
    return tasks.join(runs, "run_id").select(
        "run_id", "task_id", F.upper("_status").alias("status"),
        CF.stamp(F.col("_start"), "clock").alias("start_hms"),
        F.coalesce(CF.stamp(F.col("_end"), "clock"), F.lit("-")).alias("end_hms"),
        CF.duration_text(secs).alias("duration"),
        F.coalesce(F.col("_error"), F.lit("")).alias("error"),
        overall.alias("run_status"), run_secs.alias("run_seconds"))


def finished_etl_triggers(events: DataFrame, task: str = "trigger_etl") -> DataFrame:
    """Runs whose `task` latest update is a success, with that update's time."""
    latest = latest_task_status(events.where(F.col("task_id") == task))
    return latest.where(F.col("status") == "success").select("run_id", "event_time")
