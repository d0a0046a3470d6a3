"""Plan shapes: pushed filters, pruned columns, no Python in the cleaning path,
partial aggregation before shuffles."""

from cinelake.plans import catalog, cleaning, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_reach_the_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(catalog.search_catalog(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(genre,Action)" in plan
    assert "EqualTo(language,English)" in plan
    assert "GreaterThanOrEqual(score,60.0)" in plan
    assert "LessThanOrEqual(runtime_h,2.5)" in plan


def test_cleaning_stays_in_the_jvm(spark, sf001):
    plan = _plan(cleaning.clean_catalog(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(cleaning.latest_per_key(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_latest_task_status_has_no_window(spark, sf001):
    plan = _plan(runs.latest_task_status(spark, sf001))
    assert "partial_max" in plan and "Window" not in plan


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(cleaning.extract_year(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<path:string,release_year:string>" in scan


def test_command_line_runs_a_job(spark, sf001):
    import os

    from cinelake.__main__ import main
    from cinelake.session import new_run_folder
    out = new_run_folder(spark, "cli") + "/bands"
    main(["catalog.score_bands", sf001, out])
    back = spark.read.parquet(out)
    assert back.columns == ["movie_id", "score", "band"]
    assert back.count() == spark.read.parquet(os.path.join(sf001, "warehouse_movies.parquet")).count()


def test_constraint_rules_on_built_rows(spark):
    from cinelake.operators.constraints import check_constraints
    lake = spark.createDataFrame([("/a.json", None), ("/b.json", 1)], "path string, id bigint")
    movies = spark.createDataFrame(
        [(1, "x" * 256, "s" * 51, "English"), (1, "ok", "Released", "l" * 51), (2, "ok", "Released", "English")],
        "movie_id bigint, name string, status string, language string")
    directors = spark.createDataFrame([(1, "d" * 101), (3, "orphan"), (None, "no key")],
                                      "movie_id bigint, director_name string")
    genres = spark.createDataFrame([(2, "Drama"), (2, "Drama"), (4, "g" * 101)], "movie_id bigint, genre string")
    got = sorted((r.rule, r.table_name, r.column_name or "", r.movie_id or 0, r.path or "", r.n)
                 for r in check_constraints(lake, movies, directors, genres).collect())
    assert got == sorted([
        ("null_key", "lake_docs", "", 0, "/a.json", 1),
        ("duplicate_key", "warehouse_movies", "", 1, "", 2),
        ("orphan", "warehouse_directors", "", 3, "", 1),
        ("orphan", "warehouse_directors", "", 0, "", 1),
        ("orphan", "warehouse_genres", "", 4, "", 1),
        ("too_long", "warehouse_movies", "name", 1, "", 1),
        ("too_long", "warehouse_movies", "status", 1, "", 1),
        ("too_long", "warehouse_movies", "language", 1, "", 1),
        ("too_long", "warehouse_directors", "director_name", 1, "", 1),
        ("too_long", "warehouse_genres", "genre", 4, "", 1),
    ])
