"""Cleaning of raw lake documents into the typed film table.

The chain is: drop rows without an id, keep the newest crawl of each film,
null the missing-value markers, parse the fields, fill missing years with the
batch's mode and missing numbers with the batch's means, and fill missing text
with `N/A`. Batch statistics are scalar subqueries, so the plan stays lazy and
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.schemas import (
    CLEAN_COLUMNS, FILLED_TEXT, LAKE_PARTITIONS, SENTINELS, TEXT_FIELDS,
)

NUMERIC_COLUMNS = ["runtime_h", "score", "budget_usd", "revenue_usd"]


def crawl_order() -> list[Column]:
    """Order of crawls: crawl time (as text), listing page, position, then file path."""
    return [F.col("metadata.time_craw"), F.col("metadata.page"),
            F.col("metadata.index"), F.col("path")]


def with_ids(lake: DataFrame) -> DataFrame:
    """Documents that carry a film id (corrupt files have none)."""
    return lake.where(F.col("id").isNotNull())


def latest_per_key(lake: DataFrame, key: str | Sequence[str] = "id",
                   order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the newest crawl.

    A max over a struct whose leading fields are the order keys: the aggregate
    runs partially on every map task, so a film crawled millions of times
    shrinks to one row per task before the shuffle and never lands whole in a
    single task.
    """
    order = list(order or crawl_order())
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in lake.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in payload])
    return (
        lake.where(F.col("id").isNotNull() if "id" in keys else F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.max(packed).alias("_w"))
        .select(*keys, *[F.col("_w").getField(c).alias(c) for c in payload])
    )


def null_sentinels(df: DataFrame, columns: Sequence[str] = TEXT_FIELDS,
                   sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Values exactly equal to a marker become null in the given text columns."""
    return df.withColumns({c: CF.null_if_sentinel(c, sentinels) for c in columns})


def fill_strings(df: DataFrame, columns: Sequence[str] = FILLED_TEXT,
                 value: str = "N/A") -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def drop_metadata(lake: DataFrame) -> DataFrame:
    """Remove provenance (file path, lake partition and crawl metadata)."""
    return lake.drop("path", *LAKE_PARTITIONS, "metadata")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal. Aggregates partially per task."""
    return df.dropDuplicates()


def parse_fields(df: DataFrame) -> DataFrame:
    """Typed fields from raw text (expects markers already nulled)."""
    return df.withColumns({
        "name": CF.strip_title_year("name"),
        "release_year": CF.extract_year("release_year"),
        "genre": CF.strip_list_literal("genre"),
        "runtime_h": CF.parse_runtime("runtime"),
        "score": CF.parse_decimal("score"),
        "budget_usd": CF.parse_money("budget"),
        "revenue_usd": CF.parse_money("revenue"),
    })


def mode_value(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the most frequent non-null value, the smallest on ties
    (the aggregate holds one entry per distinct value)."""
    return df.agg(F.mode(column, deterministic=True)).scalar()


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls of ``column`` with its mode over ``df``; all-null stays null."""
    return df.withColumn(column, F.coalesce(F.col(column), mode_value(df, column)))


def impute_mean(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Fill nulls with each column's mean over ``df`` (zeros count; all-null stays null).

    The means are one aggregate, evaluated once as a scalar subquery.
    """
    means = df.agg(F.struct(*[F.avg(c).alias(c) for c in columns]).alias("m")).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), means.getField(c)) for c in columns})


def batch_statistics(parsed: DataFrame) -> list[Column]:
    """The batch's fill values in one aggregate: the most frequent year (the
    smallest on ties; its buffer holds one entry per distinct year) and the
    mean of each numeric column."""
    return [F.mode("release_year", deterministic=True).alias("release_year"),
            *[F.avg(c).alias(c) for c in NUMERIC_COLUMNS]]


def clean_catalog(lake: DataFrame, by: str | None = None) -> DataFrame:
    """Raw lake documents -> one typed, filled row per film (columns of CLEAN_COLUMNS).

    With ``by`` (such as `ingest_date`), every group is its own batch: one row
    per film and group, with modes and means taken within the group; the
    group column is kept first. The fill values of all batches come from one
    aggregate (a scalar subquery, or a join on the group column).
    """
    keys = [by, "id"] if by else ["id"]
    batch = latest_per_key(lake.select(*keys[:-1], "path", "metadata", "id", *TEXT_FIELDS), key=keys)
    parsed = parse_fields(null_sentinels(batch)).select(*keys[:-1], *CLEAN_COLUMNS)
    filled_cols = ["release_year", *NUMERIC_COLUMNS]
    if by:
        stats = parsed.groupBy(by).agg(*[c.alias(f"_fill_{n}") for c, n in
                                         zip(batch_statistics(parsed), filled_cols)])
        # One row per batch (a calendar day): small enough to send to every task.
        filled = parsed.join(F.broadcast(stats), by, "left").withColumns(
            {c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in filled_cols})
    else:
        stats = parsed.agg(F.struct(*batch_statistics(parsed)).alias("s")).scalar()
        filled = parsed.withColumns({c: F.coalesce(F.col(c), stats.getField(c)) for c in filled_cols})
    return fill_strings(filled).select(*keys[:-1], *CLEAN_COLUMNS)


def recrawl_changes(lake: DataFrame, column: str = "score") -> DataFrame:
    """Films whose re-crawls changed ``column``: one row per film and distinct
    value (markers as null), numbered by first crawl time, with first and last
    crawl time and number of crawls.

    Versions are aggregated first (partially, per task), so a film crawled
    millions of times contributes one row per distinct value; the window then
    orders only one film's versions.
    """
    from pyspark.sql import Window
    docs = null_sentinels(with_ids(lake), [column]).select(
        "id", F.col(column).alias("value"), F.col("metadata.time_craw").alias("t"))
    versions = docs.groupBy("id", "value").agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"),
        F.count(F.lit(1)).alias("crawls"))
    per_film = Window.partitionBy("id")
    ordered = Window.partitionBy("id").orderBy(F.col("first_seen").asc_nulls_first(),
                                               F.col("value").asc_nulls_first())
    return (versions.withColumn("_versions", F.count(F.lit(1)).over(per_film))
            .where(F.col("_versions") > 1)
            .select("id", F.row_number().over(ordered).cast("int").alias("version"),
                    F.col("value").alias(column), "first_seen", "last_seen", "crawls"))
