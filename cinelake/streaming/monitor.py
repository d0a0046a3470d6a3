"""A live view of the ingestion runs.

Each batch of status updates is reduced to one row per run and task and added to a
folder. The latest update is the one with the greatest number, whenever it
arrives, so late, repeated and replayed updates leave the view as it is.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.runs import FINISHED

UPDATES = "run_id string, task_id string, seq long, status string, event_time timestamp_ntz"


def follow_runs(updates: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Start following a stream of status updates; ``folder`` holds the state and
    the checkpoint from which a restarted stream goes on."""
    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("run_id", "task_id").agg(F.max(F.struct("seq", "status", "event_time")).alias("u"))
        latest.select("run_id", "task_id", "u.*").write.mode("append").parquet(posixpath.join(folder, "updates"))

    stream = updates.writeStream.foreachBatch(keep_latest).option("checkpointLocation", posixpath.join(folder, "_checkpoint"))
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def current_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every run so far, readable while the stream runs."""
    seen = spark.read.schema(UPDATES).parquet(posixpath.join(folder, "updates"))
    tasks = seen.groupBy("run_id", "task_id").agg(F.max(F.struct("seq", "task_id", "status", "event_time")).alias("u"))
    is_open = ~F.coalesce(F.col("u.status").isin(FINISHED), F.lit(False))
    runs = tasks.groupBy("run_id").agg(
        F.count_if(is_open).alias("open_tasks"), F.count_if(F.col("u.status") == "failed").alias("bad"), F.max("u").alias("last"))
    complete, failed = F.col("open_tasks") == 0, F.col("bad") > 0
    return runs.select("run_id", complete.alias("complete"), failed.alias("failed"),
                       F.when(failed, "failed").when(complete, "success").otherwise("running").alias("status"),
                       "open_tasks", F.col("last.task_id").alias("last_task"), F.col("last.event_time").alias("last_update"))
