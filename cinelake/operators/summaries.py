"""Dashboard figures for any period from small daily summaries.

A day and language is one row: exact counts and sums, and two sketches that can be
merged: HyperLogLog for distinct films and KLL for score quantiles. Their size
does not depend on the number of documents, so a period costs as many rows as it
has days and languages.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import null_if_sentinel, parse_decimal

FILM_BITS = 14  # under 1 % error in distinct films, one standard deviation
SCORE_ITEMS = 800  # about 0.4 % error in rank
SUMMARY = ("language string, documents long, films binary, scores long, score_sum double, score_sketch binary, day date")


def daily_summaries(lake: DataFrame) -> DataFrame:
    """One row per lake day and language of documents with an id."""
    rows = lake.where("id is not null").select(
        F.col("ingest_date").alias("day"), "language", "id", parse_decimal(null_if_sentinel("score")).alias("score"))
    return rows.groupBy("day", "language").agg(
        F.count(F.lit(1)).alias("documents"), F.hll_sketch_agg("id", FILM_BITS).alias("films"), F.count("score").alias("scores"),
        F.sum("score").alias("score_sum"), F.kll_sketch_agg_double("score", SCORE_ITEMS).alias("score_sketch"))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(posixpath.join(folder, "daily"))


def add_days(lake: DataFrame, folder: str) -> None:
    """Add summaries of the lake's days that ``folder`` does not hold yet; the others stay as they are."""
    try:
        # One row per day: bounded by the calendar.
        known = [r.day for r in read_summaries(lake.sparkSession, folder).select("day").distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = []
    new = lake.where(~F.col("ingest_date").isin(known)) if known else lake
    daily_summaries(new).repartition("day").write.mode("append").partitionBy("day").parquet(posixpath.join(folder, "daily"))


def weeks_and_months(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day)`` of every calendar week and month that holds a row."""
    week, month = F.trunc("day", "week"), F.trunc("day", "month")
    both = F.explode(F.array(F.struct(week.alias("first_day"), F.date_add(week, 6).alias("last_day")),
                             F.struct(month.alias("first_day"), F.last_day("day").alias("last_day"))))
    return summaries.select("day").distinct().select(both.alias("p")).select("p.*").distinct()


def summarize_periods(summaries: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Per period (``first_day, last_day``, both included) and language: documents,
    distinct films, mean and median score, from the daily summaries alone."""
    periods = weeks_and_months(summaries) if periods is None else periods.select("first_day", "last_day").distinct()
    days = periods.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day", "language").agg(
        F.sum("documents").alias("documents"), F.hll_sketch_estimate(F.hll_union_agg("films")).alias("films"), F.sum("scores").alias("scores"),
        F.sum("score_sum").alias("score_sum"), F.kll_merge_agg_double("score_sketch", SCORE_ITEMS).alias("sketch"))
    scored = F.col("scores") > 0
    return merged.select("first_day", "last_day", "language", "documents", "films", F.when(scored, F.col("score_sum") / F.col("scores")).alias("mean_score"),
                         F.when(scored, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median_score"))
