"""Reference SQL for the data-quality views (DuckDB dialect), used by the tests."""

SHARD_ROW_COUNTS_SQL = """
  SELECT 'job_events' AS table_name, shard, count(*) AS row_count FROM job_events GROUP BY shard
  UNION ALL
  SELECT 'task_events', shard, count(*) FROM task_events GROUP BY shard
  UNION ALL
  SELECT 'task_usage', shard, count(*) FROM task_usage GROUP BY shard
"""

TASK_EVENT_PRUNED_READ_SQL = """
  SELECT job_id, event_type, priority FROM task_events WHERE shard BETWEEN 0 AND 172
"""

EVENT_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM task_events"

LATE_ROW_AUDIT_SQL = """
  WITH r AS (
    SELECT 'job_events' AS table_name, shard, time AS t FROM job_events
    UNION ALL SELECT 'task_events', shard, time FROM task_events
    UNION ALL SELECT 'task_usage', shard, start_time FROM task_usage),
  k AS (SELECT * FROM r WHERE t <> 0 AND t <> 9223372036854775807)
  SELECT a.table_name, a.shard, count(*) AS row_count,
         count(*) FILTER (WHERE a.t < (SELECT max(b.t) FROM k b
                                      WHERE b.table_name = a.table_name AND b.shard < a.shard))
           AS late_rows
  FROM k a GROUP BY a.table_name, a.shard
"""

JOB_TASK_CONSISTENCY_SQL = """
  SELECT 'tasks_without_job' AS issue, job_id FROM
    (SELECT DISTINCT job_id FROM task_events EXCEPT SELECT DISTINCT job_id FROM job_events)
  UNION ALL
  SELECT 'job_without_tasks', job_id FROM
    (SELECT DISTINCT job_id FROM job_events EXCEPT SELECT DISTINCT job_id FROM task_events)
"""

CLASS_MISMATCH_TASKS_SQL = """
  SELECT DISTINCT t.job_id, t.task_index, t.scheduling_class FROM task_events t
  WHERE t.job_id IN (SELECT job_id FROM job_events)
    AND NOT EXISTS (SELECT 1 FROM job_events j
                    WHERE j.job_id = t.job_id AND j.scheduling_class = t.scheduling_class)
"""
