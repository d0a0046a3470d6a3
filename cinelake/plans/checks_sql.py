"""Reference SQL (DuckDB dialect) for the read-only checks and page filters."""

from cinelake.plans.cleaning_sql import CLEAN_CATALOG_SQL

CHECK_CONSTRAINTS_SQL = """
SELECT 'null_key' AS rule, 'lake_docs' AS table_name, NULL AS column_name, NULL AS movie_id,
       path, 1 AS n FROM lake_docs WHERE id IS NULL
UNION ALL
SELECT 'duplicate_key', 'warehouse_movies', NULL, movie_id, NULL, count(*) FROM warehouse_movies
GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', 'warehouse_directors', NULL, movie_id, NULL, count(*) FROM warehouse_directors d
WHERE NOT EXISTS (SELECT 1 FROM warehouse_movies m WHERE m.movie_id = d.movie_id) GROUP BY movie_id
UNION ALL
SELECT 'orphan', 'warehouse_genres', NULL, movie_id, NULL, count(*) FROM warehouse_genres g
WHERE NOT EXISTS (SELECT 1 FROM warehouse_movies m WHERE m.movie_id = g.movie_id) GROUP BY movie_id
UNION ALL
SELECT 'too_long', 'warehouse_movies', 'name', movie_id, NULL, count(*) FROM warehouse_movies
WHERE length(name) > 255 GROUP BY movie_id
UNION ALL
SELECT 'too_long', 'warehouse_movies', 'status', movie_id, NULL, count(*) FROM warehouse_movies
WHERE length(status) > 50 GROUP BY movie_id
UNION ALL
SELECT 'too_long', 'warehouse_movies', 'language', movie_id, NULL, count(*) FROM warehouse_movies
WHERE length(language) > 50 GROUP BY movie_id
UNION ALL
SELECT 'too_long', 'warehouse_directors', 'director_name', movie_id, NULL, count(*) FROM warehouse_directors
WHERE length(director_name) > 100 GROUP BY movie_id
UNION ALL
SELECT 'too_long', 'warehouse_genres', 'genre', movie_id, NULL, count(*) FROM warehouse_genres
WHERE length(genre) > 100 GROUP BY movie_id
"""

NEW_ROWS_ONLY_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL})
SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM warehouse_movies m WHERE m.movie_id = c.id)
"""

KEEP_FETCHED_PAGES_SQL = "SELECT * FROM web_pages WHERE status_code = 200"

ASSIGN_BATCHES_SQL = """
WITH n AS (
  SELECT path, row_number() OVER (ORDER BY metadata.time_craw NULLS LAST, metadata.page NULLS LAST,
                                   metadata."index" NULLS LAST, path) AS n
  FROM lake_docs WHERE id IS NOT NULL)
SELECT path, n, CAST((n - 1) // 20 + 1 AS INTEGER) AS batch FROM n
"""

_DECODED = """
SELECT topic, "partition", "offset", key, "timestamp" AS record_ts, try(decode(value)) AS v
FROM control_events
"""

_OBJECTS = f"""
SELECT * FROM ({_DECODED}) WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
"""


def _member(name: str) -> str:
    return f"""CASE WHEN v ->> '$.{name}' IS NOT NULL THEN '"{name}":' || to_json(v ->> '$.{name}') END"""


JSON_CODEC_SQL = f"""
SELECT topic, "partition", "offset", v ->> '$.status' AS status, v ->> '$.timestamp' AS timestamp,
       v ->> '$.source' AS source,
       '{{' || concat_ws(',', {_member('status')}, {_member('timestamp')}, {_member('source')}) || '}}' AS json
FROM ({_OBJECTS})
"""

CONSUME_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", try(decode(key)) AS key, v ->> '$.status' AS status,
       try_strptime(v ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') AS event_ts, v ->> '$.source' AS source,
       record_ts
FROM ({_OBJECTS}) WHERE topic = 'new_data'
"""
