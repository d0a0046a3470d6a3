"""Reference SQL (DuckDB dialect) for the warehouse search and analysis jobs."""

JOIN_CATALOG_SQL = """
SELECT m.movie_id, m.name, m.release_year, m.language, m.score, m.runtime_h, m.status,
       m.budget, m.revenue, m.image, m.overview, d.director_name, g.genre
FROM warehouse_movies m
JOIN warehouse_genres g ON g.movie_id = m.movie_id
JOIN warehouse_directors d ON d.movie_id = m.movie_id
"""

# The flagship search: Action, English, score at least 60, at most 2.5 hours.
SEARCH_CATALOG_SQL = f"""
SELECT movie_id, name, release_year, language, score,
       CAST(round_even(runtime_h, 0) AS INTEGER) AS runtime_h, status, budget, revenue,
       replace(image, 'http://', 'https://') AS image, overview, director_name, genre
FROM ({JOIN_CATALOG_SQL}) c
WHERE genre = 'Action' AND language = 'English' AND score >= 60 AND runtime_h <= 2.5
ORDER BY release_year DESC NULLS FIRST, movie_id NULLS LAST, genre NULLS LAST
"""

OPTIONAL_FILTERS_SQL = f"""
SELECT * FROM ({JOIN_CATALOG_SQL}) c
WHERE genre = 'Action' AND language = 'English' AND score >= 60 AND runtime_h <= 2.5
"""

NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY release_year DESC NULLS FIRST, movie_id NULLS LAST,
                          genre NULLS LAST, director_name NULLS LAST) AS pos, *
FROM ({JOIN_CATALOG_SQL}) c
"""

MOVIE_DETAIL_SQL = """
WITH k AS (SELECT min(movie_id) AS id FROM warehouse_movies),
g AS (SELECT list_sort(list(DISTINCT genre)) AS genres FROM warehouse_genres
      WHERE movie_id = (SELECT id FROM k) AND genre IS NOT NULL),
d AS (SELECT list_sort(list(DISTINCT director_name)) AS directors FROM warehouse_directors
      WHERE movie_id = (SELECT id FROM k) AND director_name IS NOT NULL)
SELECT movie_id, name, release_year, CAST(round_even(runtime_h, 0) AS INTEGER) AS runtime_h,
       score, status, language, budget, revenue, replace(image, 'http://', 'https://') AS image,
       overview, coalesce((SELECT genres FROM g), []) AS genres,
       coalesce((SELECT directors FROM d), []) AS directors
FROM warehouse_movies WHERE movie_id = (SELECT id FROM k)
"""

ROUND_RUNTIME_SQL = ("SELECT movie_id, CAST(round_even(runtime_h, 0) AS INTEGER) AS runtime_h "
                     "FROM warehouse_movies")

FORCE_HTTPS_SQL = "SELECT movie_id, replace(image, 'http://', 'https://') AS image FROM warehouse_movies"

NORMALIZE_YEAR_SQL = """
SELECT movie_id, CASE WHEN release_year BETWEEN 1000 AND 9999 THEN release_year END AS release_year
FROM warehouse_movies
"""

SCORE_BANDS_SQL = """
SELECT movie_id, score,
       CASE WHEN score IS NULL OR score = 0 THEN 'unrated' WHEN score < 50 THEN 'low'
            WHEN score < 70 THEN 'medium' ELSE 'high' END AS band
FROM warehouse_movies
"""

GENRE_TRENDS_SQL = """
WITH pairs AS (
  SELECT DISTINCT g.movie_id, g.genre, m.release_year
  FROM warehouse_genres g JOIN warehouse_movies m ON m.movie_id = g.movie_id
  WHERE m.release_year IS NOT NULL),
per_genre AS (SELECT release_year, genre, count(*) AS films FROM pairs GROUP BY ALL),
per_year AS (SELECT release_year, count(DISTINCT movie_id) AS n FROM pairs GROUP BY ALL)
SELECT p.release_year, p.genre, p.films, p.films / y.n AS share,
       CAST(rank() OVER (PARTITION BY p.release_year ORDER BY p.films DESC) AS INTEGER) AS rank
FROM per_genre p JOIN per_year y USING (release_year)
"""

SUMMARY_TABLES_SQL = """
SELECT 'language' AS dimension, language AS value, count(*) AS films, avg(score) AS mean_score,
       sum(budget) AS total_budget, sum(revenue) AS total_revenue
FROM warehouse_movies GROUP BY language
UNION ALL
SELECT 'status', status, count(*), avg(score), sum(budget), sum(revenue)
FROM warehouse_movies GROUP BY status
"""
