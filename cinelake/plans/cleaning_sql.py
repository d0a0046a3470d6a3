"""Reference SQL (DuckDB dialect) stating what the cleaning jobs return.

Each constant is an independent statement of one job's result over the raw
tables registered as views under their own names; the tests compare the Spark
jobs with them.
"""

_SENTINEL_LIST = "('[]', '-', ' -', 'NaN', 'N/A')"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN {_SENTINEL_LIST} THEN NULL ELSE {col} END"


_TEXT = ["name", "release_year", "genre", "runtime", "score", "director", "status",
         "language", "budget", "revenue", "image", "overview"]
_NULLED_COLUMNS = ", ".join(f"{_nulled(c)} AS {c}" for c in _TEXT)

_YEAR = "TRY_CAST(regexp_extract({c}, '[0-9]{{4}}') AS INTEGER)"
_DECIMAL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"
_MONEY = _DECIMAL.format(c="replace(replace({c}, '$', ''), ',', '')")
_TOKENS = "string_split_regex(regexp_replace(replace(replace({c}, 'h', ''), 'm', ''), '^\\s+|\\s+$', '', 'g'), '\\s+')"
_RUNTIME = (
    "CASE WHEN len({t}) = 2 AND regexp_full_match({t}[1], '[+-]?[0-9]+') "
    "AND regexp_full_match({t}[2], '[+-]?[0-9]+') "
    "THEN CAST({t}[1] AS BIGINT) + round(CAST({t}[2] AS BIGINT) / 60.0, 2) END"
)


def runtime_sql(c: str) -> str:
    return _RUNTIME.format(t=_TOKENS.format(c=c))


def money_sql(c: str) -> str:
    return _MONEY.format(c=c)


def decimal_sql(c: str) -> str:
    return _DECIMAL.format(c=c)


def year_sql(c: str) -> str:
    return _YEAR.format(c=c)


NULL_SENTINELS_SQL = f"SELECT path, id, {_NULLED_COLUMNS} FROM lake_docs"

LATEST_PER_KEY_SQL = """
SELECT id, path, ingest_date, batch, name, release_year, genre, runtime, score, director,
       status, language, budget, revenue, image, overview, metadata
FROM lake_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY metadata.time_craw DESC NULLS LAST,
    metadata.page DESC NULLS LAST, metadata."index" DESC NULLS LAST, path DESC) = 1
"""

CLEAN_CATALOG_SQL = f"""
WITH batch AS ({LATEST_PER_KEY_SQL}),
nulled AS (SELECT id, {_NULLED_COLUMNS} FROM batch),
parsed AS (
  SELECT id, regexp_replace(name, '\\([0-9]{{4}}\\)$', '') AS name,
         {year_sql('release_year')} AS release_year,
         replace(replace(replace(genre, '[', ''), ']', ''), '''', '') AS genre,
         {runtime_sql('runtime')} AS runtime_h,
         {decimal_sql('score')} AS score,
         director, status, language,
         {money_sql('budget')} AS budget_usd,
         {money_sql('revenue')} AS revenue_usd,
         image, overview
  FROM nulled),
mode_year AS (
  SELECT release_year FROM parsed WHERE release_year IS NOT NULL
  GROUP BY release_year ORDER BY count(*) DESC, release_year LIMIT 1),
means AS (
  SELECT avg(runtime_h) AS r, avg(score) AS s, avg(budget_usd) AS b, avg(revenue_usd) AS v
  FROM parsed)
SELECT id, coalesce(name, 'N/A') AS name,
       coalesce(release_year, (SELECT release_year FROM mode_year)) AS release_year,
       coalesce(genre, 'N/A') AS genre,
       coalesce(runtime_h, (SELECT r FROM means)) AS runtime_h,
       coalesce(score, (SELECT s FROM means)) AS score,
       coalesce(director, 'N/A') AS director, coalesce(status, 'N/A') AS status,
       coalesce(language, 'N/A') AS language,
       coalesce(budget_usd, (SELECT b FROM means)) AS budget_usd,
       coalesce(revenue_usd, (SELECT v FROM means)) AS revenue_usd,
       coalesce(image, 'N/A') AS image, coalesce(overview, 'N/A') AS overview
FROM parsed
"""

BUILD_MOVIE_INFO_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT id AS movie_id, name, release_year, coalesce(runtime_h, 0) AS runtime_h,
       coalesce(score, 0) AS score, status, language, coalesce(budget_usd, 0) AS budget,
       coalesce(revenue_usd, 0) AS revenue, image, overview
FROM clean
"""

BUILD_DIRECTOR_INFO_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT id AS movie_id, director AS director_name FROM clean WHERE director IS NOT NULL
"""

BUILD_MOVIE_GENRES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT id AS movie_id, trim(unnest(string_split(genre, ','))) AS genre
FROM clean WHERE genre IS NOT NULL
"""

PREVIEW_SQL = f"WITH clean AS ({CLEAN_CATALOG_SQL}) SELECT * FROM clean ORDER BY id LIMIT 5"

FILL_STRINGS_SQL = f"""
WITH n AS ({NULL_SENTINELS_SQL})
SELECT path, id, coalesce(name, 'N/A') AS name, release_year, coalesce(genre, 'N/A') AS genre,
       runtime, score, coalesce(director, 'N/A') AS director, coalesce(status, 'N/A') AS status,
       coalesce(language, 'N/A') AS language, budget, revenue, coalesce(image, 'N/A') AS image,
       coalesce(overview, 'N/A') AS overview
FROM n
"""

DROP_METADATA_SQL = ("SELECT id, name, release_year, genre, runtime, score, director, status, "
                     "language, budget, revenue, image, overview FROM lake_docs")

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT id, {_NULLED_COLUMNS} FROM lake_docs"

EXTRACT_YEAR_SQL = f"SELECT path, {year_sql('release_year')} AS year FROM lake_docs"

STRIP_TITLE_YEAR_SQL = "SELECT path, regexp_replace(name, '\\([0-9]{4}\\)$', '') AS name FROM lake_docs"

STRIP_LIST_LITERAL_SQL = ("SELECT path, replace(replace(replace(genre, '[', ''), ']', ''), '''', '') "
                          "AS genre FROM lake_docs")

_LENIENT_RUNTIME = f"""
CASE WHEN {runtime_sql('runtime')} IS NOT NULL THEN {runtime_sql('runtime')}
     WHEN regexp_full_match(runtime, '\\s*[+-]?[0-9]+m\\s*')
       THEN round(CAST(regexp_extract(runtime, '([+-]?[0-9]+)m', 1) AS BIGINT) / 60.0, 2)
     WHEN regexp_full_match(runtime, '\\s*[+-]?[0-9]+h\\s*')
       THEN CAST(regexp_extract(runtime, '([+-]?[0-9]+)h', 1) AS DOUBLE) END
"""

PARSE_RUNTIME_SQL = (f"SELECT path, {runtime_sql('runtime')} AS runtime_h, {_LENIENT_RUNTIME} "
                     "AS runtime_h_lenient FROM lake_docs")

PARSE_MONEY_SQL = (f"SELECT path, {money_sql('budget')} AS budget_usd, "
                   f"{money_sql('revenue')} AS revenue_usd FROM lake_docs")

LENIENT_CAST_SQL = f"""
WITH n AS ({NULL_SENTINELS_SQL})
SELECT path, {decimal_sql('score')} AS score, {year_sql('release_year')} AS release_year,
       CAST({year_sql('release_year')} AS VARCHAR) AS year_text
FROM n
"""

_NUMBERS = f"""
WITH n AS ({NULL_SENTINELS_SQL} WHERE id IS NOT NULL)
SELECT path, {runtime_sql('runtime')} AS runtime_h, {decimal_sql('score')} AS score,
       {money_sql('budget')} AS budget_usd, {money_sql('revenue')} AS revenue_usd
FROM n
"""

DEFAULT_ZERO_SQL = f"""
WITH v AS ({_NUMBERS})
SELECT path, coalesce(runtime_h, 0.0) AS runtime_h, coalesce(score, 0.0) AS score,
       coalesce(budget_usd, 0.0) AS budget_usd, coalesce(revenue_usd, 0.0) AS revenue_usd
FROM v
"""

IMPUTE_MEAN_SQL = f"""
WITH v AS ({_NUMBERS})
SELECT path, coalesce(runtime_h, (SELECT avg(runtime_h) FROM v)) AS runtime_h,
       coalesce(score, (SELECT avg(score) FROM v)) AS score,
       coalesce(budget_usd, (SELECT avg(budget_usd) FROM v)) AS budget_usd,
       coalesce(revenue_usd, (SELECT avg(revenue_usd) FROM v)) AS revenue_usd
FROM v
"""

IMPUTE_MODE_SQL = f"""
WITH y AS (SELECT path, {year_sql('release_year')} AS year FROM lake_docs WHERE id IS NOT NULL),
m AS (SELECT year FROM y WHERE year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1)
SELECT path, coalesce(year, (SELECT year FROM m)) AS release_year FROM y
"""

TOP_BY_COUNT_SQL = f"""
WITH y AS (SELECT {year_sql('release_year')} AS year FROM lake_docs WHERE id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, year) AS INTEGER) AS rank, year,
       count(*) AS n
FROM y WHERE year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1
"""

SPLIT_TO_ROWS_SQL = """
WITH g AS (SELECT path, replace(replace(replace(genre, '[', ''), ']', ''), '''', '') AS genre
           FROM lake_docs WHERE genre IS NOT NULL),
p AS (SELECT path, string_split(genre, ',') AS parts FROM g),
q AS (SELECT path, parts, unnest(range(1, len(parts) + 1)) AS i FROM p)
SELECT path, CAST(i AS INTEGER) AS pos, trim(parts[i]) AS genre FROM q
"""

RECRAWL_CHANGES_SQL = """
WITH docs AS (
  SELECT id, CASE WHEN score IN ('[]', '-', ' -', 'NaN', 'N/A') THEN NULL ELSE score END AS value,
         metadata.time_craw AS t
  FROM lake_docs WHERE id IS NOT NULL),
v AS (SELECT id, value, min(t) AS first_seen, max(t) AS last_seen, count(*) AS crawls
      FROM docs GROUP BY id, value),
c AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM v)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY first_seen NULLS FIRST,
                                   value NULLS FIRST) AS INTEGER) AS version,
       value AS score, first_seen, last_seen, crawls
FROM c WHERE n > 1
"""
