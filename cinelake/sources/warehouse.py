"""The film warehouse: three tables in a Spark catalog database.

Tables are created only when absent and are only ever appended to, except by
replication, which replaces a target's rows wholesale. Key reads treat a
missing table as holding no keys; any other failure propagates.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import AUDIT_DDL, REPLICATION_EXCLUDED, WAREHOUSE_DDL

AUDIT_TABLE = "etl_log"


class Warehouse:
    """A catalog database holding the warehouse tables, optionally at ``location``.

    With ``buckets``, tables keyed by movie_id are created bucketed (and sorted)
    by it, so joins between them line up bucket by bucket without a shuffle.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self.buckets = buckets

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure_database(self) -> None:
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{loc}")

    def ensure_tables(self, ddl: dict[str, str] = WAREHOUSE_DDL) -> None:
        """Create the database and each table if absent; existing ones stay as they are."""
        self.ensure_database()
        for table, cols in ddl.items():
            layout = ""
            if self.buckets and cols.lower().startswith("movie_id "):
                layout = f" CLUSTERED BY (movie_id) SORTED BY (movie_id) INTO {int(self.buckets)} BUCKETS"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet{layout}")

    def ensure_audit(self) -> None:
        self.ensure_tables({AUDIT_TABLE: AUDIT_DDL})

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def existing_keys(self, table: str = "warehouse_movies", key: str = "movie_id") -> DataFrame:
        """Distinct non-null keys already loaded; empty when the table does not exist."""
        if not self.exists(table):
            return self.spark.createDataFrame([], T.StructType([T.StructField(key, T.LongType())]))
        return self.table(table).select(key).where(F.col(key).isNotNull()).distinct()

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` by column name, in the table's column order."""
        cols = self.table(table).columns
        rows.select(*cols).write.insertInto(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace all rows of ``table``, which ``rows`` may be computed from.

        The new rows are written to a folder of their own, with the table's layout;
        then the table is pointed there in one step. A run stopped before that step
        leaves the old rows, one stopped after it the new ones. The old folder stays
        for readers that are still at work."""
        run = uuid.uuid4().hex[:12]
        new = f"{table}_{run}"
        home = self.spark.catalog.getDatabase(self.database).locationUri
        path = posixpath.join(home, f"{table}-{run}").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self.name(new)} LIKE {self.name(table)} USING parquet LOCATION '{path}'")
        self.append(new, rows)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.sql(f"DROP TABLE {self.name(new)}")  # external: only its name goes
        self.spark.catalog.refreshTable(self.name(table))

    def list_tables(self, excluded: list[str] = REPLICATION_EXCLUDED) -> list[str]:
        """Tables (not views) of the database whose names are not excluded."""
        out = []
        for t in self.spark.catalog.listTables(self.database):
            if t.isTemporary or (t.tableType or "").upper() == "VIEW":
                continue
            if t.name not in excluded:
                out.append(t.name)
        return sorted(out)

    def schema(self, table: str) -> T.StructType:
        return self.table(table).schema


def layout_rows(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """(table_name, position, column_name, data_type, nullable) of the given schemas."""
    rows = [(t, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for t, s in tables.items() for i, f in enumerate(s.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def copy_table_layout(source: Warehouse, target: Warehouse, table: str) -> None:
    """Create ``table`` in the target with the source's columns, types and
    nullability (no keys) when it does not exist there."""
    target.ensure_database()
    if target.exists(table):
        return
    # The catalog's description keeps text lengths, which the schema of a DataFrame lacks.
    types = {r.col_name: r.data_type for r in source.spark.sql(f"DESCRIBE TABLE {source.name(table)}").collect()}
    cols = ", ".join(f"`{f.name}` {types[f.name]}{'' if f.nullable else ' NOT NULL'}"
                     for f in source.schema(table).fields)
    source.spark.sql(f"CREATE TABLE IF NOT EXISTS {target.name(table)} ({cols}) USING parquet")


def replicate(source: Warehouse, target: Warehouse) -> dict[str, int]:
    """Full refresh of every listed source table into the target: create missing
    targets from the source layout, then replace their rows with the source's."""
    counts = {}
    for table in source.list_tables():
        copy_table_layout(source, target, table)
        cols = target.table(table).columns
        source.table(table).select(*cols).write.insertInto(target.name(table), overwrite=True)
        counts[table] = target.table(table).count()
    return counts
