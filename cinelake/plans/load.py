"""Loading clean films into the warehouse: insert-only, safe to repeat.

Three tables are written without a transaction. The clean batch is
materialised first, and each table is anti-joined against its own keys just
before it is appended, so a run stopped between tables and started again ends
in the same state as one uninterrupted run, and a second run adds nothing.
"""

from __future__ import annotations

import datetime as dt
import getpass
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import model as M
from cinelake.session import materialize
from cinelake.sources.warehouse import AUDIT_TABLE, Warehouse


@dataclass
class LoadResult:
    new_movies: DataFrame   # materialised parent rows appended by this run
    new_films: int
    added: dict             # parent rows appended (children are not counted)


def current_user() -> str:
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


def new_rows_only(clean: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Clean films whose id is not among the loaded keys."""
    return clean.join(loaded_keys.select(F.col("movie_id").alias("id")), "id", "left_anti")


def append_new(wh: Warehouse, clean: DataFrame, before_parent=None) -> LoadResult:
    """Append new films to the parent table, then missing child rows.

    Children get the rows of every clean film whose id the child table lacks,
    which heals a run that stopped after the parent append.
    """
    clean = materialize(clean)
    new_films = materialize(new_rows_only(clean, wh.existing_keys("warehouse_movies")))
    parent = M.build_movie_info(new_films)
    n = new_films.count()
    added = {"warehouse_movies": 0}
    if before_parent is not None:
        before_parent(parent)
    if n:
        wh.append("warehouse_movies", parent)
        added["warehouse_movies"] = n
    for table, shape in (("warehouse_directors", M.build_director_info),
                         ("warehouse_genres", M.build_movie_genres)):
        # Reading a table while appending to it is safe: the scan's file list is
        # fixed when the job is planned and the append commits atomically.
        missing = shape(clean).join(wh.existing_keys(table), "movie_id", "left_anti")
        wh.append(table, missing)
    return LoadResult(parent, n, added)


def append_tables(wh: Warehouse, new_films: DataFrame) -> dict[str, tuple[int, int]]:
    """Append the parent rows of ``new_films``, then their director and genre rows.

    Nothing is written when there are no new films. Returns, per table, the
    rows appended and the rows it holds afterwards.
    """
    new_films = materialize(new_films)
    before = {t: wh.table(t).count() for t in ("warehouse_movies", "warehouse_directors", "warehouse_genres")}
    added = dict.fromkeys(before, 0)
    if not new_films.isEmpty():
        for table, shape in (("warehouse_movies", M.build_movie_info),
                             ("warehouse_directors", M.build_director_info),
                             ("warehouse_genres", M.build_movie_genres)):
            rows = materialize(shape(new_films))
            wh.append(table, rows)
            added[table] = rows.count()
    return {t: (added[t], before[t] + added[t]) for t in before}


def audit(wh: Warehouse, run_date, count: int, status: str, user: str) -> None:
    """Append one audit row: date, records processed, SUCCESS or FAILED, user."""
    wh.ensure_audit()
    row = wh.spark.createDataFrame(
        [(run_date, int(count), status, user)],
        "execution_date date, num_records_processed bigint, status string, executed_by string")
    wh.append(AUDIT_TABLE, row)


def incremental_load(wh: Warehouse, clean: DataFrame, run_date: dt.date | None = None,
                     user: str | None = None) -> LoadResult:
    """Insert-only load with one audit row per run; a failure is audited, then raised."""
    run_date = run_date or dt.date.today()
    user = user or current_user()
    try:
        wh.ensure_tables()
        result = append_new(wh, clean)
    except Exception:
        audit(wh, run_date, 0, "FAILED", user)
        raise
    audit(wh, run_date, result.new_films, "SUCCESS", user)
    return result


def write_marker(spark: SparkSession, path: str, records: int, user: str) -> DataFrame:
    """Write the completion manifest row (finish time, records, user) and return it."""
    marker = spark.range(1).select(
        F.localtimestamp().alias("finished_at"), F.lit(int(records)).cast("bigint").alias("records_processed"),
        F.lit(user).alias("executed_by"))
    marker.write.mode("append").json(path)
    return spark.read.schema("finished_at timestamp_ntz, records_processed bigint, executed_by string").json(path)


def first_day_rows(clean_days: DataFrame, loaded_keys: DataFrame, by: str, key: str = "id") -> DataFrame:
    """For every film not among ``loaded_keys``, its clean row of the earliest
    ``by`` group that holds it: the row a run of the groups in ascending order
    would have loaded first. A partial min per film before the shuffle."""
    fresh = clean_days.join(loaded_keys.select(F.col("movie_id").alias(key)), key, "left_anti")
    cols = [c for c in clean_days.columns if c not in (by, key)]
    first = fresh.groupBy(key).agg(F.min(F.struct(by, *cols)).alias("_f"))
    return first.select(F.col(f"_f.{by}").alias(by), key, *[F.col(f"_f.{c}").alias(c) for c in cols])


def append_new_by_day(wh: Warehouse, clean_days: DataFrame, by: str = "ingest_date",
                      before_parent=None) -> tuple[DataFrame, DataFrame]:
    """Load several days at once, with the result of loading them one by one in
    ascending order: a film is new on the first day it appears and is not yet
    in the warehouse; each child table gains a film's rows from the first day
    the film appears while the table lacks it.

    ``clean_days`` must be stable (materialised): it is read once per table.
    Returns (parent rows appended with their day, new films per day)."""
    new_films = materialize(first_day_rows(clean_days, wh.existing_keys("warehouse_movies"), by))
    parent = M.build_movie_info(new_films, keep=(by,))
    if before_parent is not None:
        before_parent(parent)
    if not new_films.isEmpty():
        wh.append("warehouse_movies", parent)
    for table, shape in (("warehouse_directors", M.build_director_info),
                         ("warehouse_genres", M.build_movie_genres)):
        wh.append(table, shape(first_day_rows(clean_days, wh.existing_keys(table), by)))
    per_day = clean_days.select(by).distinct().join(
        new_films.groupBy(by).agg(F.count(F.lit(1)).alias("new_films")), by, "left").fillna(0, ["new_films"])
    return parent, per_day


def audit_days(wh: Warehouse, per_day: DataFrame, status: str, user: str, run_date=None) -> None:
    """Append one audit row per loaded day (one row per day: bounded by the calendar)."""
    wh.ensure_audit()
    date_col = F.lit(run_date).cast("date") if run_date else F.current_date()
    rows = per_day.select(date_col.alias("execution_date"),
                          F.col("new_films").cast("bigint").alias("num_records_processed"),
                          F.lit(status).alias("status"), F.lit(user).alias("executed_by"))
    wh.append(AUDIT_TABLE, rows)
