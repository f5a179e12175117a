"""Exact counterparts of the approximate analyses (DuckDB dialect), for the tests'
error bounds."""

EXACT_DISTINCT_TASKS_BY_CLASS_SQL = """
  SELECT scheduling_class, count(DISTINCT (job_id, task_index)) AS tasks
  FROM task_events GROUP BY scheduling_class
"""

EXACT_USER_EVENTS_SQL = """
  SELECT user_name, count(*) AS events, (SELECT count(*) FROM task_events) AS total
  FROM task_events WHERE user_name IS NOT NULL GROUP BY user_name
"""

USAGE_VALUES_BY_PRIORITY_SQL = """
  WITH p AS (SELECT job_id, task_index, max(priority) AS priority FROM task_events GROUP BY 1, 2)
  SELECT p.priority, u.cpu_rate FROM task_usage u JOIN p USING (job_id, task_index)
  WHERE u.cpu_rate IS NOT NULL
"""
