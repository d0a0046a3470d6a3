"""Cleaning and shaping jobs compared with their reference SQL, on the regular and odd tables."""

import pytest

from cinelake.plans import cleaning
from cinelake.plans import cleaning_sql as Q
from tests.compare import assert_matches_sql, duck_for

CASES = [
    (cleaning.null_sentinels, Q.NULL_SENTINELS_SQL),
    (cleaning.latest_per_key, Q.LATEST_PER_KEY_SQL),
    (cleaning.clean_catalog, Q.CLEAN_CATALOG_SQL),
    (cleaning.build_movie_info, Q.BUILD_MOVIE_INFO_SQL),
    (cleaning.build_director_info, Q.BUILD_DIRECTOR_INFO_SQL),
    (cleaning.build_movie_genres, Q.BUILD_MOVIE_GENRES_SQL),
    (cleaning.sql_over_view, Q.BUILD_MOVIE_INFO_SQL),
    (cleaning.fill_strings, Q.FILL_STRINGS_SQL),
    (cleaning.drop_metadata, Q.DROP_METADATA_SQL),
    (cleaning.drop_duplicate_rows, Q.DROP_DUPLICATE_ROWS_SQL),
    (cleaning.extract_year, Q.EXTRACT_YEAR_SQL),
    (cleaning.strip_title_year, Q.STRIP_TITLE_YEAR_SQL),
    (cleaning.strip_list_literal, Q.STRIP_LIST_LITERAL_SQL),
    (cleaning.parse_runtime, Q.PARSE_RUNTIME_SQL),
    (cleaning.parse_money, Q.PARSE_MONEY_SQL),
    (cleaning.lenient_cast, Q.LENIENT_CAST_SQL),
    (cleaning.default_zero, Q.DEFAULT_ZERO_SQL),
    (cleaning.impute_mean, Q.IMPUTE_MEAN_SQL),
    (cleaning.impute_mode, Q.IMPUTE_MODE_SQL),
    (cleaning.top_by_count, Q.TOP_BY_COUNT_SQL),
    (cleaning.split_to_rows, Q.SPLIT_TO_ROWS_SQL),
    (cleaning.recrawl_changes, Q.RECRAWL_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), duck_for(base), sql)


def test_preview_is_ordered_top_five(spark, sf001):
    assert_matches_sql(cleaning.preview(spark, sf001), duck_for(sf001), Q.PREVIEW_SQL, ordered=True)
