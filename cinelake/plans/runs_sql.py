"""Reference SQL (DuckDB dialect) for the ingestion-run jobs."""

LATEST_TASK_STATUS_SQL = """
SELECT run_id, task_id, seq, status, event_time, start_time, end_time, error, details
FROM task_events
QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY seq DESC) = 1
"""

RUN_STATUS_SQL = f"""
WITH l AS ({LATEST_TASK_STATUS_SQL})
SELECT run_id,
       bool_and(coalesce(status IN ('success', 'failed'), false)) AS complete,
       bool_or(coalesce(status = 'failed', false)) AS failed,
       CASE WHEN bool_or(coalesce(status = 'failed', false)) THEN 'failed'
            WHEN NOT bool_and(coalesce(status IN ('success', 'failed'), false)) THEN 'running'
            ELSE 'success' END AS status
FROM l GROUP BY run_id
"""


def _text(us: str) -> str:
    cents = f"((abs({us}) + 5000) // 10000)"
    sign = f"CASE WHEN {us} < 0 AND {cents} > 0 THEN '-' ELSE '' END"
    return (f"CASE WHEN {us} IS NULL THEN 'N/A' ELSE {sign} || CAST({cents} // 100 AS VARCHAR) || '.' "
            f"|| lpad(CAST({cents} % 100 AS VARCHAR), 2, '0') || 's' END")


_US = "(epoch_us(end_time) - epoch_us(start_time))"

DURATION_SECONDS_SQL = f"""
SELECT seq, {_US} / 1000000.0 AS seconds, {_text(_US)} AS text FROM task_events
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT seq, strftime(event_time, '%Y-%m-%d') AS day, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS second,
       strftime(event_time, '%H:%M:%S') AS clock, strftime(event_time, '%Y%m%d%H%M%S') AS compact,
       strftime(event_time, '%Y%m%d_%H%M%S') AS marker
FROM task_events
"""

_TASK_US = "(epoch_us(t_end) - epoch_us(t_start))"

RUN_REPORT_SQL = f"""
WITH last AS ({LATEST_TASK_STATUS_SQL}),
first AS (
  SELECT run_id, task_id, coalesce(start_time, event_time) AS t_start FROM task_events
  QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY seq) = 1),
tasks AS (
  SELECT l.run_id, l.task_id, l.status, f.t_start,
         CASE WHEN l.status IN ('success', 'failed') THEN l.end_time END AS t_end, l.error
  FROM last l JOIN first f USING (run_id, task_id)),
runs AS (
  SELECT run_id, bool_or(coalesce(status = 'failed', false)) AS failed,
         bool_or(coalesce(status <> 'success', true)) AS unfinished,
         bool_or(t_end IS NULL) AS open, min(t_start) AS rs, max(t_end) AS re
  FROM tasks GROUP BY run_id)
SELECT t.run_id, t.task_id, upper(t.status) AS status, strftime(t.t_start, '%H:%M:%S') AS start_hms,
       coalesce(strftime(t.t_end, '%H:%M:%S'), '-') AS end_hms, {_text(_TASK_US)} AS duration,
       coalesce(t.error, '') AS error,
       CASE WHEN r.failed THEN 'FAILED' WHEN r.unfinished THEN 'RUNNING' ELSE 'SUCCESS' END AS run_status,
       CASE WHEN r.open THEN 0.0 ELSE (epoch_us(r.re) - epoch_us(r.rs)) / 1000000.0 END AS run_seconds
FROM tasks t JOIN runs r USING (run_id)
"""
