"""Read-only checks, numbering and event decoding against reference SQL."""

import pytest

from cinelake.plans import checks, checks_sql, ingest, notebook_sql, storage
from tests.compare import assert_matches_sql, duck_for

CASES = [
    (checks.check_constraints, checks_sql.CHECK_CONSTRAINTS_SQL),
    (checks.new_rows_only, checks_sql.NEW_ROWS_ONLY_SQL),
    (ingest.keep_fetched_pages, checks_sql.KEEP_FETCHED_PAGES_SQL),
    (storage.assign_batches, checks_sql.ASSIGN_BATCHES_SQL),
    (storage.json_codec, checks_sql.JSON_CODEC_SQL),
    (storage.consume_events, checks_sql.CONSUME_EVENTS_SQL),
    (storage.preprocess_notebook, notebook_sql.PREPROCESS_NOTEBOOK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), duck_for(base), sql)
