"""The date-partitioned film lake: JSON documents under ingest_date and batch.

The store uses Spark's partitioned JSON layout (`ingest_date=<day>/batch=<n>/`),
many documents per file; each record keeps its document name, so the logical
path `<prefix>/<day>/batch_<n>/<name>` survives relocation. Reads of one day
are pruned to that day's directories.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import LAKE_PARTITIONS, METADATA, TEXT_FIELDS
from cinelake.session import materialize
from cinelake.sources.documents import open_filesystem

LAKE_COLUMNS = ["path", "ingest_date", "batch", "id", *TEXT_FIELDS, "metadata"]
DEFAULT_PREFIX = "/lake/movies"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STORED = T.StructType(
    [T.StructField("doc", T.StringType()), T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    + [T.StructField("metadata", METADATA),
       T.StructField("ingest_date", T.DateType()), T.StructField("batch", T.IntegerType())]
)


def logical_path(prefix: str = DEFAULT_PREFIX):
    return F.concat(F.lit(prefix.rstrip("/") + "/"), F.date_format("ingest_date", "yyyy-MM-dd"),
                    F.lit("/batch_"), F.col("batch").cast("string"), F.lit("/"), F.col("doc"))


def doc_name(path_col) -> F.Column:
    """File name of a logical document path."""
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def write_lake(docs: DataFrame, root: str, mode: str = "append") -> None:
    """Write documents (LAKE_COLUMNS) partitioned by ingest_date and batch, each batch
    by one task as one file.

    ``mode="overwrite"`` replaces only the (day, batch) partitions present in
    ``docs`` (dynamic partition overwrite)."""
    stored = docs.withColumn("doc", doc_name(F.col("path"))).select(*[f.name for f in STORED.fields]).repartition("ingest_date", "batch")
    if mode == "append":
        _append(stored, root)
    else:
        (stored.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_date", "batch").json(root))


def _append(stored: DataFrame, root: str) -> None:
    """Add a file to each batch folder. A lake has a folder for every few documents;
    Spark's writer needs far longer to put a file in place than to write it, so tasks
    write the files under their final names, which a retried task writes again."""
    name = f"part-{uuid.uuid4().hex}.json"

    def write(batches):
        filesystem, base = open_filesystem(root)
        current, out = None, None
        for batch in batches:
            for folder, lines in batch.groupby("folder", sort=False)["line"]:
                if folder != current:
                    if out:
                        out.close()
                    filesystem.create_dir(posixpath.join(base, folder), recursive=True)
                    current, out = folder, filesystem.open_output_stream(posixpath.join(base, folder, name))
                out.write(("\n".join(lines) + "\n").encode("utf-8"))
            yield batch[["folder"]].drop_duplicates()
        if out:
            out.close()

    part = lambda c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    lines = stored.select(F.concat_ws("/", part("ingest_date"), part("batch")).alias("folder"),
                          F.to_json(F.struct(*[c for c in stored.columns if c not in LAKE_PARTITIONS])).alias("line"))
    lines.sortWithinPartitions("folder").mapInPandas(write, "folder string").write.format("noop").mode("overwrite").save()


def read_lake(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX, day=None) -> DataFrame:
    """The lake's documents; a lake not yet written holds none. With ``day``, only
    that day's folders are listed and read, however many other days there are."""
    if day is not None:
        folder = posixpath.join(root, f"ingest_date={day}")
        return read_lake_day(_stored(spark, folder, root, prefix), day)
    return _stored(spark, root, root, prefix)


def _stored(spark: SparkSession, folder: str, root: str, prefix: str) -> DataFrame:
    # A day has a folder for every few documents, and Spark would start a task to list each.
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        df = spark.read.schema(STORED).option("basePath", root).json(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        df = spark.createDataFrame([], STORED)
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    return df.withColumn("path", logical_path(prefix)).select(*LAKE_COLUMNS)


def read_lake_day(lake: DataFrame, day) -> DataFrame:
    """Documents of one ingest day, all batches (a partition filter on a lake store)."""
    return lake.where(F.col("ingest_date") == F.lit(day).cast("date"))


def land(spark: SparkSession, root: str, staged: DataFrame, day, prefix: str = DEFAULT_PREFIX) -> None:
    """Land staged documents under ``day``, keeping batch and file name.

    Same-named documents of that day are replaced, other documents of the day
    stay, other days are untouched. The new content of the day is materialised
    before its partitions are overwritten, so the job never overwrites what it
    is still reading, and landing twice gives the same lake.
    """
    day_col = F.lit(day).cast("date")
    incoming = staged.select(*LAKE_COLUMNS).withColumn("ingest_date", day_col)
    incoming = incoming.withColumn("doc", doc_name(F.col("path")))
    current = read_lake(spark, root, prefix, day).withColumn("doc", doc_name(F.col("path")))
    kept = current.join(incoming.select("batch", "doc"), ["batch", "doc"], "left_anti")
    new_day = materialize(kept.unionByName(incoming).drop("doc"))
    write_lake(new_day, root, mode="append" if current.isEmpty() else "overwrite")


def archive(lake_day: DataFrame, root: str, label: str) -> None:
    """Append one day's documents to a snapshot store under ``snapshot=<label>``."""
    (lake_day.withColumn("snapshot", F.lit(label)).write.mode("append")
     .partitionBy("snapshot").parquet(root))


def read_snapshot(spark: SparkSession, root: str, label: str, lake_schema: T.StructType) -> DataFrame:
    schema = T.StructType(list(lake_schema.fields) + [T.StructField("snapshot", T.StringType())])
    df = spark.read.schema(schema).parquet(root)
    return df.where(F.col("snapshot") == label).select("snapshot", *LAKE_COLUMNS)

