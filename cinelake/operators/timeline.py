"""Questions about what came before, answered by one sort over all rows.

Rows are dealt to tasks by ranges of the order, each task looks back within its own
rows, and one summary row per task carries on what earlier tasks saw. So neither a
single window over everything nor a hot key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import null_if_sentinel, parse_decimal
from cinelake.operators.runs import finished_etl_triggers
from cinelake.session import materialize


def in_ranges(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` written in ranges of ``order``, with the range's number as ``part``."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))


def trace_events(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each control record the ingestion run that delivered last at or before
    it; of runs that delivered at the same moment the greatest id. Records before
    the first delivery have none."""
    runs = finished_etl_triggers(tasks).select(F.col("event_time").alias("record_ts"), F.struct(F.col("event_time").alias("delivered_at"), "run_id").alias("run"))
    record = ["topic", "partition", "offset"]
    asked = events.select(*record, F.col("timestamp").cast("timestamp_ntz").alias("record_ts"))
    rows = in_ranges(asked.unionByName(runs, allowMissingColumns=True), "record_ts")  # equal times share a range
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window and the table sent to every task are small.
    before = F.broadcast(rows.groupBy("part").agg(F.max("run").alias("run")).select("part", F.max("run").over(earlier).alias("before")))
    so_far = F.max("run").over(Window.partitionBy("part").orderBy("record_ts").rangeBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("so_far", so_far).where("topic is not null").join(before, "part").withColumn("last", F.coalesce("so_far", "before"))
    return found.select(*record, "record_ts", "last.run_id", "last.delivered_at")


def score_history(lake: DataFrame) -> DataFrame:
    """``(id, first_crawl, last_crawl, changes)`` of each film with a readable crawl time."""
    text = F.col("metadata.time_craw")
    time = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz"))
    crawls = lake.select("id", time.alias("t"), null_if_sentinel("score").alias("score")).select("id", "t", parse_decimal("score").alias("score"))
    crawls = crawls.where("id is not null and t is not null").groupBy("id", "t").agg(F.max("score").alias("score"))
    rows = in_ranges(crawls, "id", "t")  # a film crawled very often spans several ranges
    known = rows.where("score is not null").withColumn("last", F.lag("score").over(Window.partitionBy("part", "id").orderBy("t")))
    pieces = known.groupBy("id", "part").agg(
        F.count_if(F.col("last") != F.col("score")).alias("inside"), F.min_by("score", "t").alias("first"), F.max_by("score", "t").alias("final"))
    border = F.lag("final").over(Window.partitionBy("id").orderBy("part"))
    changes = pieces.withColumn("border", border).groupBy("id").agg(
        F.sum(F.col("inside") + F.coalesce((F.col("border") != F.col("first")).cast("long"), F.lit(0))).alias("changes"))
    spans = rows.groupBy("id").agg(F.min("t").alias("first_crawl"), F.max("t").alias("last_crawl"))
    return spans.join(changes, "id", "left").fillna(0, ["changes"])


def plan_recrawl(lake: DataFrame, n: int = 1000, now=None) -> DataFrame:
    """``(id, last_crawl, changes, expected_changes)`` of the ``n`` films whose score
    has most likely changed since they were last crawled, up to ``now`` (by default
    the latest crawl). A film's rate of change is drawn towards that of all films,
    so that one seen only once is not taken for one that never changes."""
    days = lambda start, end: F.timestamp_diff("MICROSECOND", start, end) / 86_400_000_000
    films = materialize(score_history(lake))
    films = films.withColumn("watched", days(F.col("first_crawl"), F.col("last_crawl")))
    latest, watched, changes = films.agg(F.max("last_crawl"), F.sum("watched"), F.sum("changes")).first()
    expected = days(F.col("last_crawl"), F.lit(now or latest).cast("timestamp_ntz")) * (F.col("changes") + 1) / (
        F.col("watched") + F.lit(watched / changes)) if changes else F.lit(0.0)
    return films.select("id", "last_crawl", "changes", expected.alias("expected_changes")).orderBy(F.desc("expected_changes"), "last_crawl", "id").limit(n)
