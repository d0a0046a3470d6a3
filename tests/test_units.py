"""Small hand-built cases for the rules most easily got wrong. Rows are made up."""

from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators import clean as C
from cinelake.operators import search as S
from cinelake.operators.numbering import number_rows
from cinelake.plans.storage import batch_of


def test_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1.99,), (None,)], "h double")
    assert [r[0] for r in df.select(CF.round_half_even("h")).collect()] == [0, 2, 2, 2, None]


def test_lenient_runtime(spark):
    df = spark.createDataFrame([("45m",), ("2h",), ("1h 36m",), ("NaN",)], "r string")
    got = [r[0] for r in df.select(CF.parse_runtime("r", lenient=True)).collect()]
    assert got == [0.75, 2.0, 1.6, None]


def test_mode_prefers_smallest_year_on_ties(spark):
    years = [2020, 2020, 2019, 2019, None, None, None]
    df = spark.createDataFrame([(i, y) for i, y in enumerate(years)], "k int, y int")
    filled = {r.k: r.y for r in C.impute_mode(df, "y").collect()}
    assert [filled[i] for i in (4, 5, 6)] == [2019, 2019, 2019]


def test_mean_fill_and_all_null_column(spark):
    df = spark.createDataFrame([(60.0, None), (65.0, None), (None, None)], "a double, b double")
    rows = C.impute_mean(df, ["a", "b"]).collect()
    assert [r.a for r in rows] == [60.0, 65.0, 62.5]
    assert [r.b for r in rows] == [None, None, None]


def test_forty_one_rows_make_batches_of_20_20_1(spark):
    df = spark.range(41).withColumnRenamed("id", "k")
    got = number_rows(df, [F.col("k")], "n", partitions=4).select(batch_of(F.col("n")).alias("b"))
    counts = sorted((r.b, r["count"]) for r in got.groupBy("b").count().collect())
    assert counts == [(1, 20), (2, 20), (3, 1)]


def _catalog(spark):
    movies = spark.createDataFrame(
        [(1, "Three Genres", 2020, 1.5, 0.0, "Released", "English", 0.0, 0.0, "http://i", "o")],
        "movie_id bigint, name string, release_year int, runtime_h double, score double, status string, "
        "language string, budget double, revenue double, image string, overview string")
    genres = spark.createDataFrame([(1, "Action"), (1, "Drama"), (1, "Comedy")], "movie_id bigint, genre string")
    directors = spark.createDataFrame([(1, "D")], "movie_id bigint, director_name string")
    return movies, genres, directors


def test_zero_score_and_runtime_switch_filters_off(spark):
    rows = S.optional_filters(S.join_catalog(*_catalog(spark)), score=0, runtime=0, genre="", language=None)
    assert rows.count() == 3


def test_search_without_genre_gives_a_row_per_genre(spark):
    rows = S.search_catalog(*_catalog(spark), language="English").collect()
    assert [r.genre for r in rows] == ["Action", "Comedy", "Drama"]
    assert {r.image for r in rows} == {"https://i"} and {r.runtime_h for r in rows} == {2}


def test_batch_statistics_mode_ties_take_the_smallest_year(spark):
    years = [2020, 2020, 2019, 2019, None]
    df = spark.createDataFrame([(y, None, None, None, None) for y in years],
                               "release_year int, runtime_h double, score double, budget_usd double, "
                               "revenue_usd double")
    row = df.agg(*C.batch_statistics(df)).first()
    assert row.release_year == 2019 and row.score is None
