"""The event-triggered ETL: every new_data control event runs the daily ETL
for the day it names, once per day, surviving restarts.

The control stream is checkpointed; each micro-batch runs the ETL for all its
distinct, not yet processed event days in one pass, with the result of running
them one by one in ascending order. A processed-days
table and the insert-only, anti-joined loads make a replayed micro-batch add
nothing, so at-least-once delivery of `foreachBatch` is enough.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.etl import run_etl_days
from cinelake.plans.load import current_user
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming import events as E

PROCESSED_DAYS = "etl_days"
LOADED_FILMS = "loaded_films"
LOADED_DDL = (
    "event_day DATE, movie_id BIGINT, name STRING, release_year INT, runtime_h DOUBLE, score DOUBLE, "
    "status STRING, language STRING, budget DOUBLE, revenue DOUBLE, image STRING, overview STRING"
)


def valid_events(records: DataFrame, topic: str = "new_data") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid events carry status new_data and a readable
    timestamp, and name the day of that timestamp; everything else is rejected."""
    dec = E.decoded(records.where(F.col("topic") == topic))
    ts = E.event_time(F.col("_ev.timestamp"))
    ok = F.coalesce(F.col("_ok") & (F.col("_ev.status") == "new_data") & ts.isNotNull(), F.lit(False))
    valid = dec.where(ok).select("topic", "partition", "offset", F.to_date(ts).alias("event_day"))
    reason = F.when(F.col("_ok"), F.lit("invalid")).otherwise(F.lit("undecodable"))
    rejected = E.reject_rows(dec.where(~ok), reason)
    return valid, rejected


def load_on_events(spark: SparkSession, records: DataFrame, read_lake: Callable[[], DataFrame], wh: Warehouse,
                   out_dir: str, user: str | None = None, trigger_once: bool = True) -> DataFrame:
    """Run the daily ETL for each new event day; returns the films loaded, with
    the event day whose run appended them. ``read_lake`` is called for each
    micro-batch, so that documents landed since the start are seen.

    With ``trigger_once`` the stream drains what is available and stops; without
    it the two streaming queries keep running in the session (see
    `spark.streams.active`) and the returned table grows as events arrive.
    """
    user = user or current_user()
    wh.ensure_tables({PROCESSED_DAYS: "event_day DATE", LOADED_FILMS: LOADED_DDL})
    valid, rejected = valid_events(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Distinct days of one micro-batch and the processed days: both bounded by the calendar.
        days = [r[0] for r in batch.select("event_day").distinct().orderBy("event_day").collect()]
        done = {r[0] for r in wh.table(PROCESSED_DAYS).collect()}
        todo = [d for d in days if d not in done]
        if not todo:
            return

        def log_new(parent: DataFrame) -> None:
            # Reading the log while appending to it is safe: the scan's file
            # list is fixed when the job is planned.
            known = wh.table(LOADED_FILMS).select("movie_id")
            rows = parent.join(known, "movie_id", "left_anti").withColumnRenamed("ingest_date", "event_day")
            wh.append(LOADED_FILMS, rows)

        run_etl_days(spark, read_lake(), wh, todo, posixpath.join(out_dir, "runs", f"batch_{batch_id}"),
                     user, on_new=log_new)
        wh.append(PROCESSED_DAYS, spark.createDataFrame([(d,) for d in todo], "event_day date"))

    ck = posixpath.join(out_dir, "_checkpoints")
    runs = valid.writeStream.foreachBatch(handle).option("checkpointLocation", posixpath.join(ck, "etl"))
    rejects = (rejected.writeStream.format("parquet")
               .option("checkpointLocation", posixpath.join(ck, "rejects")))
    if trigger_once:
        runs, rejects = runs.trigger(availableNow=True), rejects.trigger(availableNow=True)
    queries = [runs.start(), rejects.start(posixpath.join(out_dir, "rejects"))]
    if trigger_once:
        for q in queries:
            q.awaitTermination()
    return wh.table(LOADED_FILMS)
