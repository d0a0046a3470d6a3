"""The daily ETL: lake days cleaned, exported, loaded, audited and marked."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.clean import clean_catalog
from cinelake.plans.load import append_new_by_day, audit_days, current_user
from cinelake.schemas import MOVIE_COLUMNS
from cinelake.session import materialize
from cinelake.sources.csvfiles import write_csv

DAY = "ingest_date"


def run_etl_days(spark: SparkSession, lake: DataFrame, wh, days, out_dir: str,
                 user: str | None = None, on_new=None, single_csv: bool = False) -> DataFrame:
    """The daily ETL for several lake days in one distributed pass, with the
    result of running the days one by one in ascending order.

    Each day is its own batch: its documents are cleaned with that day's modes
    and means and exported as a headed CSV dataset under
    `export/ingest_date=<day>` (written by all tasks; ``single_csv`` gathers
    each day into one file, for small days only).
    New films load insert-only (first day wins), one audit row is appended per
    day, and a completion marker row per day is written last. ``on_new`` sees
    the parent rows (with their day) before the parent table is written.
    Returns the parent rows appended, with their day.
    """
    user = user or current_user()
    wanted = [F.lit(d).cast("date") for d in days]
    docs = lake.where(F.col(DAY).isin(wanted))
    run_date = dt.date.today()
    try:
        clean = materialize(clean_catalog(docs, by=DAY))
        write_csv(clean, posixpath.join(out_dir, "export"), single_file=single_csv, partition_by=DAY)
        wh.ensure_tables()
        parent, loaded = append_new_by_day(wh, clean, DAY, before_parent=on_new)
        # Every requested day is audited, also one without documents (0 new films).
        asked = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
        per_day = asked.join(loaded, DAY, "left").fillna(0, ["new_films"])
    except Exception:
        failed = spark.createDataFrame([(d, 0) for d in days], f"{DAY} date, new_films bigint")
        audit_days(wh, failed, "FAILED", user, run_date)
        raise
    audit_days(wh, per_day, "SUCCESS", user, run_date)
    marker = per_day.select(F.localtimestamp().alias("finished_at"),
                            F.col("new_films").cast("bigint").alias("records_processed"),
                            F.lit(user).alias("executed_by"), DAY)
    marker.write.mode("append").partitionBy(DAY).json(posixpath.join(out_dir, "markers"))
    return parent


def run_etl(spark: SparkSession, lake: DataFrame, wh, day, out_dir: str,
            user: str | None = None, on_new=None, single_csv: bool = False) -> DataFrame:
    """Clean the documents of ``day`` (mode and means over that day), export
    them as a headed CSV, load films not yet in the warehouse, append one audit
    row, and write the completion marker last. Returns the parent rows appended.
    A failure, also of the cleaning, is audited as FAILED with 0 and raised."""
    parent = run_etl_days(spark, lake, wh, [day], out_dir, user, on_new, single_csv)
    return parent.select(*MOVIE_COLUMNS)
