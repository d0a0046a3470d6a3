"""Profiling and run-status jobs compared with their reference SQL."""

import pytest

from cinelake.plans import notebook, notebook_sql, runs, runs_sql
from tests.compare import assert_matches_sql, duck_for

CASES = [
    (notebook.table_shape, notebook_sql.TABLE_SHAPE_SQL),
    (notebook.duplicate_rows, notebook_sql.DUPLICATE_ROWS_SQL),
    (notebook.column_info, notebook_sql.COLUMN_INFO_SQL),
    (notebook.missing_ratio, notebook_sql.MISSING_RATIO_SQL),
    (notebook.value_counts, notebook_sql.VALUE_COUNTS_SQL),
    (notebook.multi_value_counts, notebook_sql.MULTI_VALUE_COUNTS_SQL),
    (notebook.categorical_profile, notebook_sql.CATEGORICAL_PROFILE_SQL),
    (notebook.numeric_profile, notebook_sql.NUMERIC_PROFILE_SQL),
    (notebook.quality_profile, notebook_sql.QUALITY_PROFILE_SQL),
    (notebook.unify_sources, notebook_sql.UNIFY_SOURCES_SQL),
    (runs.latest_task_status, runs_sql.LATEST_TASK_STATUS_SQL),
    (runs.run_status, runs_sql.RUN_STATUS_SQL),
    (runs.duration_seconds, runs_sql.DURATION_SECONDS_SQL),
    (runs.format_timestamps, runs_sql.FORMAT_TIMESTAMPS_SQL),
    (runs.run_report, runs_sql.RUN_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), duck_for(base), sql)


def test_value_counts_order(spark, sf001):
    rows = notebook.value_counts(spark, sf001).collect()
    keys = [(r.column_name, -r.n, r.value) for r in rows]
    assert keys == sorted(keys)


def test_numeric_profile_quartiles(spark):
    from cinelake.operators.profile import numeric_profile
    df = spark.createDataFrame([(s,) for s in ["1", "2", "4", "10"]], "score string")
    for c in ["film_name", "released_year", "genre", "director", "runtime", "status",
              "language", "budget", "revenue"]:
        df = df.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    row = [r for r in numeric_profile(df).collect() if r.column_name == "score"][0]
    assert (row.q25, row.q50, row.q75) == (1.75, 3.0, 5.5)
    assert abs(row.std - 4.0311) < 1e-4
