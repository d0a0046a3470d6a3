"""Headed UTF-8 CSV files that keep every value exactly.

Quotes are doubled, fields with commas, quotes or newlines are quoted, outer
white space is kept (Spark trims it by default), a null is an empty cell and an
empty string is `""`. Reads are multi-line aware and schema-driven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""',
}
_READ = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST",
    # An unquoted empty cell is null and a quoted one (`""`) the empty string:
    # the parser reports unquoted empties as this never-seen marker.
    "nullValue": "\u0000", "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              partition_by: str | None = None) -> None:
    """Overwrite ``path`` with a headed CSV of ``df``.

    By default every task writes its own headed part file in parallel; with
    ``single_file`` the rows are gathered into one part file, which suits small
    exports only. With ``partition_by`` the rows go under `<column>=<value>/`
    folders, each written by all tasks in parallel (one headed part file per
    task and value); ``single_file`` then gives one file per value instead.
    """
    if partition_by:
        out = df.repartition(partition_by) if single_file else df
        out.write.mode("overwrite").options(**_WRITE).partitionBy(partition_by).csv(path)
        return
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV with ``schema`` (all strings by header when omitted).

    Values equal to one of ``null_values`` become null.
    """
    reader = spark.read.options(**_READ)
    if schema is None:
        header = spark.read.options(**_READ).csv(path).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = reader.schema(schema).csv(path)
    if null_values:
        df = df.withColumns({
            f.name: F.when(F.col(f.name).isin(list(null_values)), None).otherwise(F.col(f.name))
            for f in schema.fields if isinstance(f.dataType, T.StringType)})
    return df
