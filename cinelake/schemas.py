"""Column lists and schemas shared by the pipeline stages."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve text fields of a crawl record, in document order (after `id`).
TEXT_FIELDS = [
    "name", "release_year", "genre", "runtime", "score", "director",
    "status", "language", "budget", "revenue", "image", "overview",
]
RECORD_FIELDS = ["id"] + TEXT_FIELDS
LAKE_PARTITIONS = ["ingest_date", "batch"]

METADATA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("time_craw", T.StringType()),
])

# Fixed read schema of one JSON film document: every field a string.
RAW_DOCUMENT = T.StructType(
    [T.StructField(c, T.StringType()) for c in RECORD_FIELDS]
    + [T.StructField("metadata", METADATA)]
)

# Missing-value markers written by the crawler and by pandas.
SENTINELS = ["[]", "-", " -", "NaN", "N/A"]

# Text fields that get `N/A` when still missing after cleaning.
FILLED_TEXT = ["name", "genre", "director", "status", "language", "image", "overview"]

CLEAN_COLUMNS = [
    "id", "name", "release_year", "genre", "runtime_h", "score", "director",
    "status", "language", "budget_usd", "revenue_usd", "image", "overview",
]

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("runtime_h", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("director", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("budget_usd", T.DoubleType()),
    T.StructField("revenue_usd", T.DoubleType()),
    T.StructField("image", T.StringType()),
    T.StructField("overview", T.StringType()),
])

MOVIE_COLUMNS = [
    "movie_id", "name", "release_year", "runtime_h", "score", "status",
    "language", "budget", "revenue", "image", "overview",
]

# Warehouse layout: table name -> DDL column list, in declared order.
WAREHOUSE_DDL = {
    "warehouse_movies": (
        "movie_id BIGINT NOT NULL, name STRING, release_year INT, runtime_h DOUBLE, "
        "score DOUBLE, status STRING, language STRING, budget DOUBLE, revenue DOUBLE, "
        "image STRING, overview STRING"
    ),
    "warehouse_directors": "movie_id BIGINT, director_name STRING",
    "warehouse_genres": "movie_id BIGINT, genre STRING",
}
AUDIT_DDL = "execution_date DATE, num_records_processed BIGINT, status STRING, executed_by STRING"

# Character limits of the warehouse's declared VARCHAR columns.
LENGTH_LIMITS = [
    ("warehouse_movies", "name", 255),
    ("warehouse_movies", "status", 50),
    ("warehouse_movies", "language", 50),
    ("warehouse_directors", "director_name", 100),
    ("warehouse_genres", "genre", 100),
]

# Tables that replication never copies.
REPLICATION_EXCLUDED = ["temp_table", "logs", "etl_log"]

NOTEBOOK_COLUMNS = [
    "film_name", "released_year", "genre", "director", "runtime", "score",
    "status", "language", "budget", "revenue",
]

CONTROL_EVENT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
])
