"""Jobs that write the catalogue to files or topics and return what they wrote.

Each job writes into a fresh folder under the shared checkpoint root and
returns the written data read back, so a caller sees exactly what landed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import format_list_literal
from cinelake.operators import clean as C
from cinelake.operators import extract as X
from cinelake.operators import model as M
from cinelake.operators import runs as R
from cinelake.operators.numbering import number_rows
from cinelake.schemas import CLEAN_SCHEMA, NOTEBOOK_COLUMNS, RECORD_FIELDS, TEXT_FIELDS
from cinelake.session import new_run_folder, read_table
from cinelake.sources import documents as D
from cinelake.sources import lake as L
from cinelake.sources.csvfiles import read_csv, write_csv
from cinelake.streaming import events as E

BATCH_SIZE = 20
RAW_CSV_COLUMNS = [*RECORD_FIELDS, "page", "index", "time_craw"]


def batch_of(n) -> F.Column:
    return ((n - 1) / BATCH_SIZE).cast("long").cast("int") + 1


def crawl_sorted(lake: DataFrame) -> list:
    return [F.col("metadata.time_craw").asc_nulls_last(), F.col("metadata.page").asc_nulls_last(),
            F.col("metadata.index").asc_nulls_last(), F.col("path").asc_nulls_last()]


def latest_day(lake: DataFrame):
    """The newest ingest day of a lake (one aggregate value)."""
    return lake.agg(F.max("ingest_date")).first()[0]


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    """Crawl-order numbers and batches of twenty for every document with an id."""
    lake = C.with_ids(read_table(spark, base, "lake_docs"))
    numbered = number_rows(lake.select("path", "metadata"), crawl_sorted(lake), name="n")
    return numbered.select("path", "n", batch_of(F.col("n")).alias("batch"))


def write_json_batches(spark: SparkSession, base: str) -> DataFrame:
    """Documents with an id, numbered in crawl order, written one per file as
    `batch_<b>/movie_<n>.json`, twenty per batch directory; read back."""
    lake = C.with_ids(read_table(spark, base, "lake_docs"))
    numbered = number_rows(lake, crawl_sorted(lake), name="n")
    docs = numbered.withColumn("batch", batch_of(F.col("n"))).withColumn(
        "file", F.format_string("batch_%d/movie_%d.json", F.col("batch"), F.col("n")))
    root = new_run_folder(spark, "json-batches")
    D.write_documents(docs, root).agg(F.count(F.lit(1))).collect()
    back = D.read_documents(spark, root)
    file = F.regexp_replace(F.col("path"), "^/", "")
    parts = F.regexp_extract(file, r"^batch_([0-9]+)/movie_([0-9]+)\.json$", 0)
    return back.where(parts != "").select(
        file.alias("file"),
        F.regexp_extract(file, r"^batch_([0-9]+)/", 1).cast("int").alias("batch"),
        F.regexp_extract(file, r"movie_([0-9]+)\.json$", 1).cast("long").alias("n"),
        F.col("id").try_cast("long").alias("id"), *TEXT_FIELDS, "metadata")


def archive_snapshot(spark: SparkSession, base: str, day=None, label: str | None = None) -> DataFrame:
    """Copy one day's documents (default: the newest day) to a snapshot labelled
    `yyyyMMddHHmmss` (default: that day at midnight), leaving the source as it is."""
    lake = read_table(spark, base, "lake_docs")
    day = day or latest_day(lake)
    label = label or day.strftime("%Y%m%d") + "000000"
    root = posixpath.join(new_run_folder(spark, "archive"), "snapshots")
    L.archive(L.read_lake_day(lake, day).select(*L.LAKE_COLUMNS), root, label)
    return L.read_snapshot(spark, root, label, lake.select(*L.LAKE_COLUMNS).schema)


def write_raw_csv(spark: SparkSession, base: str) -> DataFrame:
    """Crawl records with an id as a headed CSV in the raw column order; read back as text."""
    lake = C.with_ids(read_table(spark, base, "lake_docs"))
    rows = lake.select(F.col("id").cast("string").alias("id"), *TEXT_FIELDS,
                       F.col("metadata.page").cast("string").alias("page"),
                       F.col("metadata.index").cast("string").alias("index"),
                       F.col("metadata.time_craw").alias("time_craw"))
    path = posixpath.join(new_run_folder(spark, "raw-csv"), "movies.csv")
    write_csv(rows, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_CSV_COLUMNS])
    return read_csv(spark, path, schema)


def export_csv(spark: SparkSession, base: str) -> DataFrame:
    """The clean film table as a headed CSV, read back under the clean types."""
    clean = C.clean_catalog(read_table(spark, base, "lake_docs"))
    path = posixpath.join(new_run_folder(spark, "export"), "movies_clean.csv")
    write_csv(clean, path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def partition_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Clean films, one row per genre token, written as Parquet partitioned by genre; read back."""
    clean = C.clean_catalog(read_table(spark, base, "lake_docs"))
    others = [c for c in clean.columns if c != "genre"]
    rows = M.split_to_rows(clean, "genre", others)
    root = posixpath.join(new_run_folder(spark, "by-genre"), "movies")
    rows.write.mode("overwrite").partitionBy("genre").parquet(root)
    schema = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != "genre"]
                          + [T.StructField("genre", T.StringType())])
    back = spark.read.schema(schema).parquet(root)
    return back.select("genre", *others)


def collect_notebook_rows(spark: SparkSession, base: str) -> DataFrame:
    """The exploratory notebook's table from good detail pages, saved as a
    headed CSV dataset (written in parallel) and read back."""
    rows = X.notebook_rows(read_table(spark, base, "web_pages"))
    path = posixpath.join(new_run_folder(spark, "notebook"), "movie.csv")
    write_csv(rows, path)
    schema = T.StructType([T.StructField("page_id", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in NOTEBOOK_COLUMNS])
    return read_csv(spark, path, schema)


def daily_ingest(spark: SparkSession, base: str, day=None) -> DataFrame:
    """Stored pages to lake documents: records numbered in (page, index) order,
    batched by twenty, landed under the day's lake directories, then one
    new_data event is published. Returns the records."""
    pages = read_table(spark, base, "web_pages")
    records = number_rows(X.crawl_records(pages), [F.col("page"), F.col("index")], name="record")
    records = records.withColumn("batch", batch_of(F.col("record")))
    day = day or pages.agg(F.to_date(F.max("fetched_at"))).first()[0]
    run = new_run_folder(spark, "ingest")
    docs = records.select(
        F.format_string("/lake/movies/%s/batch_%d/movie_%d.json", F.lit(str(day)), F.col("batch"),
                        F.col("record")).alias("path"),
        F.lit(day).cast("date").alias("ingest_date"), "batch", "id",
        *[format_list_literal("genre").alias(c) if c == "genre" else F.col(c) for c in TEXT_FIELDS],
        F.struct(F.col("page").cast("int").alias("page"), F.col("index").cast("int").alias("index"),
                 F.col("time_craw").alias("time_craw")).alias("metadata"))
    lake_root = posixpath.join(run, "lake")
    L.land(spark, lake_root, docs.select(*L.LAKE_COLUMNS), day)
    event = spark.range(1).select(*E.control_event("new_data", F.localtimestamp(), "etl_process"))
    E.publish(event, posixpath.join(run, "topics", "new_data"))
    return records.select("page", "index", "record", "batch", "id", *TEXT_FIELDS, "time_craw")


def publish_events(spark: SparkSession, base: str) -> DataFrame:
    """One new_data event per run whose trigger task finished successfully,
    sent to a control-topic folder; returns the events sent."""
    finished = R.finished_etl_triggers(read_table(spark, base, "task_events"))
    events = finished.select("run_id", *E.control_event("new_data", F.col("event_time"), "etl_process"))
    E.publish(events, posixpath.join(new_run_folder(spark, "publish"), "topics", "new_data"))
    return events


def consume_events(spark: SparkSession, base: str, topic: str = "new_data") -> DataFrame:
    """Decode the control topic's records as a stream; undecodable ones go to rejects."""
    stream = E.read_control_stream(spark, posixpath.join(base, "control_events.parquet"))
    good, _ = E.consume(spark, stream, topic, new_run_folder(spark, "consume"))
    return good.select(*E.EVENT_COLUMNS)


def json_codec(spark: SparkSession, base: str) -> DataFrame:
    """Decode control-event values into fields and encode them back to compact JSON."""
    records = read_table(spark, base, "control_events")
    dec = E.decoded(records).where(F.col("_ok"))
    ev = F.col("_ev")
    return dec.select(
        "topic", "partition", "offset", ev["status"].alias("status"), ev["timestamp"].alias("timestamp"),
        ev["source"].alias("source"),
        F.to_json(F.struct(ev["status"].alias("status"), ev["timestamp"].alias("timestamp"),
                           ev["source"].alias("source"))).alias("json"))


def preprocess_notebook(spark: SparkSession, base: str) -> DataFrame:
    """The exploratory notebook's processed table saved as a headed CSV dataset, read back."""
    from cinelake.operators.profile import preprocess_notebook as preprocess
    rows = preprocess(read_table(spark, base, "notebook_films").select(*NOTEBOOK_COLUMNS))
    path = posixpath.join(new_run_folder(spark, "notebook-processed"), "movie_processed.csv")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)
