"""Control-topic events as Structured Streaming jobs.

A control record is shaped like a Kafka record (key and value bytes, topic,
partition, offset, timestamp). Sources are either Kafka (when a connector and
servers are configured) or a folder of such records written as Parquet.
Outputs use exactly-once file sinks with checkpoints, so a restarted query
delivers no record twice.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import functions as CF
from cinelake.operators.numbering import number_rows
from cinelake.schemas import CONTROL_EVENT

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

EVENT_COLUMNS = ["topic", "partition", "offset", "key", "status", "event_ts", "source", "record_ts"]


def read_control_stream(spark: SparkSession, table: str, kafka: dict | None = None) -> DataFrame:
    """Stream of control records, from Kafka when ``kafka`` options are given,
    else from the Parquet ``table``: one file, or a folder to which files may be added."""
    if kafka:
        return spark.readStream.format("kafka").options(**kafka).load()
    # The file source takes a plain path for a folder; a pattern may also name one file.
    head, last = table.rstrip("/")[:-1], table.rstrip("/")[-1]
    return spark.readStream.schema(RECORD_SCHEMA).parquet(f"{head}[{last}]")


def decoded(records: DataFrame) -> DataFrame:
    """Records with the JSON value decoded; ``_ok`` marks decodable objects."""
    ev = CF.decode_json_object(F.col("value"), CONTROL_EVENT)
    return records.withColumn("_ev", ev).withColumn("_ok", F.col("_ev").isNotNull())


def event_time(text: Column) -> Column:
    """The event's own time, `yyyy-MM-dd HH:mm:ss`; null when absent or unreadable."""
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def event_rows(dec: DataFrame) -> DataFrame:
    ts = event_time(F.col("_ev.timestamp"))
    return dec.where(F.col("_ok")).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("_ev.status").alias("status"), ts.alias("event_ts"),
        F.col("_ev.source").alias("source"), F.col("timestamp").cast("timestamp_ntz").alias("record_ts"))


def reject_rows(dec: DataFrame, reason: Column | None = None) -> DataFrame:
    """Raw records of ``dec`` that are undecodable (or, with ``reason``, all given rows)."""
    rows = dec if reason is not None else dec.where(~F.col("_ok"))
    return rows.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        (reason if reason is not None else F.lit("undecodable")).alias("reason"))


def start_consume(records: DataFrame, topic: str, out_dir: str,
                  available_now: bool = False) -> list[StreamingQuery]:
    """Start decoding one topic's records into `out_dir/events`, routing
    undecodable ones to `out_dir/rejects`. Each output is a file sink with its
    own checkpoint, so a restarted query delivers no record twice."""
    dec = decoded(records.where(F.col("topic") == topic))
    sinks = {"events": event_rows(dec), "rejects": reject_rows(dec)}
    queries = []
    for name, df in sinks.items():
        writer = (df.writeStream.format("parquet")
                  .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", name)))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start(posixpath.join(out_dir, name)))
    return queries


def consume(spark: SparkSession, records: DataFrame, topic: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Drain what the topic holds now (see `start_consume`) and return the
    events and rejects outputs read back."""
    for q in start_consume(records, topic, out_dir, available_now=True):
        q.awaitTermination()
    return (spark.read.parquet(posixpath.join(out_dir, "events")),
            spark.read.parquet(posixpath.join(out_dir, "rejects")))


def control_event(status: str, ts: Column, source: str) -> list[Column]:
    """Key `<status>_<yyyyMMddHHmmss>` and compact JSON value {status, timestamp, source}."""
    key = F.concat(F.lit(status + "_"), CF.stamp(ts, "compact"))
    value = CF.encode_json(F.lit(status).alias("status"),
                           CF.stamp(ts, "second").alias("timestamp"),
                           F.lit(source).alias("source"))
    return [F.lit(status).alias("topic"), key.alias("key"), value.alias("value")]


def publish(events: DataFrame, target: str | None = None, kafka: dict | None = None) -> None:
    """Send (topic, key, value) rows: to Kafka when ``kafka`` options are given,
    else append them as control records to the Parquet topic folder ``target``,
    whose offsets go on from the last one there. A failed write raises."""
    out = events.select("topic", F.col("key").cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"))
    if kafka:
        out.write.format("kafka").options(**kafka).save()
        return
    numbered = number_rows(out, [F.col("key"), F.col("value")], name="offset")
    numbered = numbered.withColumn("offset", F.col("offset") + F.lit(last_offset(events.sparkSession, target)))
    (numbered.withColumn("partition", F.lit(0)).withColumn("timestamp", F.localtimestamp())
     .withColumn("timestampType", F.lit(0)).write.mode("append").parquet(target))


def last_offset(spark: SparkSession, target: str) -> int:
    """The highest offset in a topic folder; -1 when it has none yet."""
    try:
        records = spark.read.schema(RECORD_SCHEMA).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    last = records.agg(F.max("offset")).first()[0]
    return -1 if last is None else last
