"""Reference SQL (DuckDB dialect) for the jobs of `cinelake.plans.insight`."""

# Every pair of films that share a feature, ranked.
SIMILAR_FILMS_SQL = """
WITH features AS (
  SELECT movie_id, 'language' AS kind, language AS value FROM warehouse_movies
  UNION SELECT movie_id, 'genre', genre FROM warehouse_genres
  UNION SELECT movie_id, 'director', director_name FROM warehouse_directors),
known AS (SELECT f.*, m.score FROM features f JOIN warehouse_movies m USING (movie_id) WHERE value IS NOT NULL AND value <> 'N/A'),
sizes AS (SELECT movie_id, count(*) AS n FROM known GROUP BY movie_id),
shared AS (
  SELECT a.movie_id, b.movie_id AS similar_id, b.score, count(*) AS n
  FROM known a JOIN known b ON a.kind = b.kind AND a.value = b.value AND a.movie_id <> b.movie_id
  GROUP BY ALL),
pairs AS (
  SELECT s.movie_id, similar_id, score, s.n / (a.n + b.n - s.n) AS similarity
  FROM shared s JOIN sizes a ON a.movie_id = s.movie_id JOIN sizes b ON b.movie_id = similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, score DESC NULLS LAST, similar_id) AS INT) AS rank,
       similar_id, similarity
FROM pairs QUALIFY rank <= 10
"""

# The latest delivery at or before each record, by an as-of join.
TRACE_EVENTS_SQL = """
WITH latest AS (SELECT run_id, arg_max(status, seq) AS status, arg_max(event_time, seq) AS delivered_at
                FROM task_events WHERE task_id = 'trigger_etl' GROUP BY run_id),
runs AS (SELECT delivered_at, max(run_id) AS run_id FROM latest WHERE status = 'success' GROUP BY delivered_at)
SELECT topic, "partition", "offset", "timestamp" AS record_ts, run_id, delivered_at
FROM control_events c ASOF LEFT JOIN runs r ON c."timestamp" >= r.delivered_at
"""

# Films by expected changes of their score since the last crawl.
PLAN_RECRAWL_SQL = r"""
WITH crawls AS (
  SELECT id, try_strptime(metadata.time_craw, '%Y-%m-%d %H:%M:%S') AS t, max(TRY_CAST(nullif(score, 'NaN') AS DOUBLE)) AS score
  FROM lake_docs WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
known AS (SELECT id, score <> lag(score) OVER (PARTITION BY id ORDER BY t) AS changed FROM crawls WHERE score IS NOT NULL),
changes AS (SELECT id, count(*) FILTER (changed) AS changes FROM known GROUP BY id),
films AS (
  SELECT id, max(t) AS last_crawl, epoch_us(max(t)) / 86400e6 - epoch_us(min(t)) / 86400e6 AS watched, coalesce(any_value(changes), 0) AS changes
  FROM crawls LEFT JOIN changes USING (id) GROUP BY id),
whole AS (SELECT max(last_crawl) AS now, sum(watched) / nullif(sum(changes), 0) AS rate FROM films)
SELECT id, last_crawl, changes, coalesce((epoch_us(now) - epoch_us(last_crawl)) / 86400e6 * (changes + 1) / (watched + rate), 0) AS expected_changes
FROM films, whole ORDER BY expected_changes DESC, last_crawl, id LIMIT 1000
"""

# The state after all updates.
MONITOR_RUNS_SQL = """
WITH latest AS (SELECT run_id, task_id, max(seq) AS seq, arg_max(status, seq) AS status, arg_max(event_time, seq) AS event_time FROM task_events GROUP BY ALL)
SELECT run_id, bool_and(status IN ('success', 'failed')) AS complete, bool_or(status = 'failed') AS failed,
       CASE WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_and(status = 'success') THEN 'success' ELSE 'running' END AS status,
       count(*) FILTER (status NOT IN ('success', 'failed')) AS open_tasks, arg_max(task_id, seq) AS last_task, arg_max(event_time, seq) AS last_update
FROM latest GROUP BY run_id
"""
