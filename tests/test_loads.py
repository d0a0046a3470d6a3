"""Warehouse loads: insert-only, idempotent, healing after a stop between tables.

All film rows here are made up for the tests.
"""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from cinelake.operators import model as M
from cinelake.plans import load
from cinelake.plans.etl import run_etl
from cinelake.schemas import CLEAN_SCHEMA
from cinelake.session import new_run_folder
from cinelake.sources.warehouse import AUDIT_TABLE, Warehouse, copy_table_layout, replicate


def _wh(spark, label="t"):
    return Warehouse(spark, f"test_{label}_{uuid.uuid4().hex[:8]}",
                     location=new_run_folder(spark, f"wh-{label}") + "/db")


def _clean(spark, ids, genre="Action, Drama"):
    rows = [(i, f"Film {i}", 2000 + i, genre, 1.5, 60.0, f"Dir {i}", "Released", "English",
             1.0e6, 2.0e6, "https://x", "o") for i in ids]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_repeated_overlapping_loads(spark):
    wh = _wh(spark)
    counts = [load.incremental_load(wh, _clean(spark, ids), dt.date(2025, 5, 1), "u").new_films
              for ids in ([1, 2], [2, 3], [2, 3])]
    assert counts == [2, 1, 0]
    assert wh.table("warehouse_movies").count() == 3
    assert wh.table("warehouse_movies").select("movie_id").distinct().count() == 3
    assert wh.table("warehouse_genres").count() == 6
    audit = sorted(r.num_records_processed for r in wh.table(AUDIT_TABLE).collect())
    assert audit == [0, 1, 2]


def test_stop_between_tables_heals(spark):
    wh = _wh(spark, "heal")
    wh.ensure_tables()
    clean = _clean(spark, [1, 2, 3])
    # A run that stopped right after the parent append.
    wh.append("warehouse_movies", M.build_movie_info(clean))
    result = load.incremental_load(wh, clean, dt.date(2025, 5, 1), "u")
    assert result.new_films == 0
    assert wh.table("warehouse_directors").count() == 3
    assert wh.table("warehouse_genres").count() == 6
    again = load.incremental_load(wh, clean, dt.date(2025, 5, 2), "u")
    assert again.new_films == 0
    assert wh.table("warehouse_directors").count() == 3
    assert wh.table("warehouse_genres").count() == 6


def test_missing_table_means_no_keys(spark):
    wh = _wh(spark, "keys")
    assert wh.existing_keys().count() == 0


def test_repeated_genre_token_kept(spark):
    genres = M.build_movie_genres(_clean(spark, [7], genre="Drama, Drama,  Action "))
    assert sorted(r.genre for r in genres.collect()) == ["Action", "Drama", "Drama"]


def test_replicate_and_copy_layout(spark):
    src = _wh(spark, "src")
    load.incremental_load(src, _clean(spark, [1, 2]), dt.date(2025, 5, 1), "u")
    dst = _wh(spark, "dst")
    counts = replicate(src, dst)
    assert counts == {"warehouse_directors": 2, "warehouse_genres": 4, "warehouse_movies": 2}
    assert [f.name for f in dst.schema("warehouse_movies").fields] == [
        f.name for f in src.schema("warehouse_movies").fields]
    # A second refresh replaces rows instead of adding them.
    assert replicate(src, dst) == counts
    copy_table_layout(src, dst, "warehouse_movies")
    assert dst.table("warehouse_movies").count() == 2


def test_run_etl_day_scope_and_rerun(spark):
    wh = _wh(spark, "etl")
    rows = [
        ("/lake/movies/2025-05-01/batch_1/movie_1.json", dt.date(2025, 5, 1), 1, 1, "A(2001)",
         "01/01/2001 (US", "['Action']", "1h 30m", "50", "D", "Released", "English", "-", "-",
         "http://x", "o", (1, 1, "2025-05-01 10:00:00")),
        ("/lake/movies/2025-05-01/batch_1/movie_2.json", dt.date(2025, 5, 1), 1, 2, "B(2002)",
         "-", "[]", "NaN", "70", " -", "Released", "English", "$10.00", "-",
         "http://y", "o", (1, 2, "2025-05-01 10:00:05")),
        ("/lake/movies/2025-05-02/batch_1/movie_1.json", dt.date(2025, 5, 2), 1, 3, "C(2003)",
         "01/01/2003 (US", "['Drama']", "2h 0m", "90", "E", "Released", "French", "-", "-",
         "http://z", "o", (1, 1, "2025-05-02 10:00:00")),
    ]
    lake = spark.createDataFrame(rows, (
        "path string, ingest_date date, batch int, id bigint, name string, release_year string, "
        "genre string, runtime string, score string, director string, status string, language string, "
        "budget string, revenue string, image string, overview string, "
        "metadata struct<page:int,index:int,time_craw:string>"))
    out = new_run_folder(spark, "etl-test")
    first = run_etl(spark, lake, wh, dt.date(2025, 5, 1), out, "u").collect()
    assert sorted(r.movie_id for r in first) == [1, 2]
    b = [r for r in first if r.movie_id == 2][0]
    assert b.release_year == 2001 and b.runtime_h == 1.5 and b.budget == 10.0
    assert run_etl(spark, lake, wh, dt.date(2025, 5, 1), out, "u").count() == 0
    assert wh.table("warehouse_movies").count() == 2
    assert wh.table(AUDIT_TABLE).where(F.col("status") == "SUCCESS").count() == 2


def test_days_in_one_pass_equal_days_one_by_one(spark, sf001):
    from cinelake.plans.etl import run_etl_days
    from cinelake.session import read_table
    lake = read_table(spark, sf001, "lake_docs")
    days = [r[0] for r in lake.select("ingest_date").distinct().orderBy("ingest_date").limit(4).collect()]
    seeded = []
    for label in ("one", "many"):
        wh = _wh(spark, label)
        wh.ensure_tables()
        for t in ("warehouse_movies", "warehouse_directors", "warehouse_genres"):
            wh.append(t, read_table(spark, sf001, t))
        seeded.append(wh)
    one, many = seeded
    out = new_run_folder(spark, "days")
    for d in days:
        run_etl(spark, lake, one, d, out + "/one", "u")
    run_etl_days(spark, lake, many, days, out + "/many", "u")
    for t in ("warehouse_movies", "warehouse_directors", "warehouse_genres"):
        a = sorted(map(tuple, one.table(t).collect()), key=repr)
        b = sorted(map(tuple, many.table(t).collect()), key=repr)
        assert a == b, t
    counts_one = sorted(r.num_records_processed for r in one.table(AUDIT_TABLE).collect())
    counts_many = sorted(r.num_records_processed for r in many.table(AUDIT_TABLE).collect())
    assert counts_one == counts_many and len(counts_one) == len(days)


def test_bucketed_warehouse_joins_without_shuffle(spark):
    from cinelake.operators.search import join_catalog
    wh = Warehouse(spark, f"test_bucketed_{uuid.uuid4().hex[:8]}",
                   location=new_run_folder(spark, "wh-bucketed") + "/db", buckets=4)
    load.incremental_load(wh, _clean(spark, range(1, 40)), dt.date(2025, 5, 1), "u")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = join_catalog(wh.table("warehouse_movies"), wh.table("warehouse_genres"),
                          wh.table("warehouse_directors"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert df.count() == 39 * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_day_without_documents_is_audited(spark, sf001):
    from cinelake.plans.etl import run_etl_days
    from cinelake.session import read_table
    lake = read_table(spark, sf001, "lake_docs")
    wh = _wh(spark, "emptyday")
    empty_day = dt.date(1999, 1, 1)
    assert run_etl_days(spark, lake, wh, [empty_day], new_run_folder(spark, "empty-day"), "u").count() == 0
    rows = wh.table(AUDIT_TABLE).collect()
    assert [(r.num_records_processed, r.status) for r in rows] == [(0, "SUCCESS")]
