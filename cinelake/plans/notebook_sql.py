"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from cinelake.plans.cleaning_sql import decimal_sql, money_sql, runtime_sql

_NB = ["film_name", "released_year", "genre", "director", "runtime", "score", "status",
       "language", "budget", "revenue"]
_NB_LIST = ", ".join(_NB)
_LAKE = ["id", "name", "release_year", "genre", "runtime", "score", "director", "status",
         "language", "budget", "revenue", "image", "overview"]
_SENTINELS = "('[]', '-', ' -', 'NaN', 'N/A')"

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 10 AS n_columns FROM notebook_films"

DUPLICATE_ROWS_SQL = f"""
SELECT {_NB_LIST}, count(*) - 1 AS extra_copies FROM notebook_films
GROUP BY ALL HAVING count(*) > 1
"""

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count({c}) AS non_null FROM notebook_films" for i, c in enumerate(_NB))

MISSING_RATIO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, m AS missing, round(100.0 * m / n, 2) AS missing_pct, "
    f"round(100.0 * m / n, 2) > 50 AS over_half FROM (SELECT count(*) AS n, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_SENTINELS}) AS m FROM notebook_films)"
    for c in _NB)

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM notebook_films "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in _NB)

_TOKENS = """
SELECT 'genre' AS column_name,
       unnest(string_split(replace(replace(replace(genre, '[', ''), ']', ''), '''', ''), ', ')) AS token
FROM notebook_films WHERE genre IS NOT NULL
UNION ALL
SELECT 'language', unnest(string_split(language, '; ')) FROM notebook_films WHERE language IS NOT NULL
"""

MULTI_VALUE_COUNTS_SQL = f"SELECT column_name, token, count(*) AS n FROM ({_TOKENS}) GROUP BY ALL"

CATEGORICAL_PROFILE_SQL = f"""
WITH v AS (
  SELECT CASE column_name WHEN 'genre' THEN 'Genre' ELSE 'Language' END AS column_name,
         token AS value FROM ({_TOKENS})
  UNION ALL SELECT 'Status', status FROM notebook_films WHERE status IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, count(*) AS num_diff_vals, map_from_entries(list((value, n))) AS distribution
FROM c GROUP BY column_name
"""

_NUMS = f"""
SELECT 'runtime_h' AS column_name, {runtime_sql('runtime')} AS value FROM notebook_films
UNION ALL SELECT 'score', {decimal_sql('score')} FROM notebook_films
UNION ALL SELECT 'budget', {money_sql('budget')} FROM notebook_films
UNION ALL SELECT 'revenue', {money_sql('revenue')} FROM notebook_films
"""

NUMERIC_PROFILE_SQL = f"""
SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_NUMS}) GROUP BY column_name
"""

_NULLED = ", ".join(
    c if c == "id" else f"CASE WHEN {c} IN {_SENTINELS} THEN NULL ELSE {c} END AS {c}" for c in _LAKE)

QUALITY_PROFILE_SQL = f"""
WITH t AS (SELECT {_NULLED} FROM lake_docs),
tot AS (SELECT count(*) AS n FROM t),
dup AS (SELECT (SELECT n FROM tot) - count(*) AS d FROM (SELECT DISTINCT * FROM t))
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c == 'id' else 'string'}' AS data_type, "
    f"count({c}) AS non_null, count(*) - count({c}) AS missing, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS missing_pct, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 2) > 50 AS over_half, "
    f"count(DISTINCT {c}) AS distinct_values, (SELECT n FROM tot) AS total_rows, "
    f"(SELECT d FROM dup) AS duplicate_rows FROM t" for c in _LAKE)

UNIFY_SOURCES_SQL = """
SELECT 'lake' AS source, id, name, release_year, genre, runtime, score, director, status,
       language, budget, revenue, image, overview FROM lake_docs
UNION ALL
SELECT 'notebook', NULL, film_name, released_year, genre, runtime, score, director, status,
       language, budget, revenue, NULL, NULL FROM notebook_films
"""

_NB_NULLED = ", ".join(f"CASE WHEN {c} IN {_SENTINELS} THEN NULL ELSE {c} END AS {c}" for c in _NB)

PREPROCESS_NOTEBOOK_SQL = f"""
WITH n AS (SELECT {_NB_NULLED} FROM notebook_films)
SELECT film_name AS "Name", released_year AS "Released year", genre AS "Genre",
       director AS "Director", {runtime_sql('runtime')} AS "Runtime (h)",
       {decimal_sql('score')} AS "Score", status AS "Status", language AS "Language",
       {money_sql('budget')} AS "Budget ($)", {money_sql('revenue')} AS "Revenue ($)"
FROM n
"""
