"""Search and analysis jobs over the warehouse tables compared with their reference SQL."""

import pytest

from cinelake.plans import catalog
from cinelake.plans import catalog_sql as Q
from tests.compare import assert_matches_sql, duck_for

CASES = [
    (catalog.join_catalog, Q.JOIN_CATALOG_SQL),
    (catalog.optional_filters, Q.OPTIONAL_FILTERS_SQL),
    (catalog.newest_first, Q.NEWEST_FIRST_SQL),
    (catalog.movie_detail, Q.MOVIE_DETAIL_SQL),
    (catalog.round_runtime, Q.ROUND_RUNTIME_SQL),
    (catalog.force_https, Q.FORCE_HTTPS_SQL),
    (catalog.normalize_year, Q.NORMALIZE_YEAR_SQL),
    (catalog.score_bands, Q.SCORE_BANDS_SQL),
    (catalog.genre_trends, Q.GENRE_TRENDS_SQL),
    (catalog.summary_tables, Q.SUMMARY_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_order_and_rows(spark, request, which):
    base = request.getfixturevalue(which)
    got = catalog.search_catalog(spark, base)
    assert_matches_sql(got, duck_for(base), Q.SEARCH_CATALOG_SQL, ordered=False)
    rows = got.collect()
    keys = [(-(r.release_year or 10**9), r.movie_id, r.genre) for r in rows]
    assert keys == sorted(keys)
