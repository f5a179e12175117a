"""Reference SQL for the usage analyses (DuckDB dialect), used by the tests."""

TASK_USAGE_TOTALS_SQL = """
  SELECT job_id, task_index, coalesce(sum(cpu_rate), 0.0) AS cpu_total,
         coalesce(sum(canonical_memory), 0.0) AS memory_total
  FROM task_usage GROUP BY job_id, task_index
"""

FAILED_TASKS_SQL = """
  SELECT DISTINCT job_id, task_index, event_type FROM task_events WHERE event_type IN (3, 5, 6)
"""

FAILED_TASK_USAGE_ROWS_SQL = f"""
  SELECT f.job_id, f.task_index, f.event_type, t.cpu_total, t.memory_total
  FROM ({TASK_USAGE_TOTALS_SQL}) t JOIN ({FAILED_TASKS_SQL}) f USING (job_id, task_index)
"""

# The reading the published figures used: one join row per failure type.
FAILED_TASK_RESOURCE_LOSS_AS_CODED_SQL = f"""
  SELECT coalesce(sum(cpu_total), 0.0) AS cpu_lost,
         coalesce(sum(memory_total), 0.0) AS memory_lost
  FROM ({FAILED_TASK_USAGE_ROWS_SQL})
"""

FAILED_TASK_RESOURCE_LOSS_SQL = """
  SELECT coalesce(sum(cpu_rate), 0.0) AS cpu_lost,
         coalesce(sum(canonical_memory), 0.0) AS memory_lost
  FROM task_usage u
  WHERE EXISTS (SELECT 1 FROM task_events e
                WHERE e.job_id = u.job_id AND e.task_index = u.task_index
                  AND e.event_type IN (3, 5, 6))
"""

TIME_WEIGHTED_TASK_USAGE_SQL = """
  SELECT job_id, task_index, count(*) AS windows,
         coalesce(sum((end_time - start_time) / 1e6), 0.0) AS observed_seconds,
         coalesce(sum(cpu_rate * ((end_time - start_time) / 1e6)), 0.0) AS cpu_seconds,
         coalesce(sum(canonical_memory * ((end_time - start_time) / 1e6)), 0.0)
           AS memory_seconds
  FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id, task_index
"""

FAILED_TASK_CPU_SECONDS_SQL = f"""
  SELECT f.event_type, count(*) AS tasks, coalesce(sum(t.cpu_seconds), 0.0) AS cpu_seconds,
         coalesce(sum(t.memory_seconds), 0.0) AS memory_seconds
  FROM ({TIME_WEIGHTED_TASK_USAGE_SQL}) t JOIN ({FAILED_TASKS_SQL}) f
    USING (job_id, task_index)
  GROUP BY f.event_type
"""

USAGE_AFTER_FAILURE_SQL = """
  WITH f AS (SELECT job_id, task_index, min(time) AS first_failure_time FROM task_events
             WHERE event_type IN (3, 5, 6) AND time <> 0 AND time <> 9223372036854775807
             GROUP BY job_id, task_index)
  SELECT job_id, task_index, first_failure_time, count(*) AS rows_after,
         coalesce(sum(cpu_rate), 0.0) AS cpu_after
  FROM task_usage u JOIN f USING (job_id, task_index)
  WHERE u.start_time >= f.first_failure_time
  GROUP BY job_id, task_index, first_failure_time
"""

REQUEST_VS_USAGE_BY_CLASS_SQL = """
  WITH r AS (SELECT job_id, task_index, max(cpu_request) AS cpu_req,
                    max(memory_request) AS mem_req
             FROM task_events GROUP BY job_id, task_index),
  u AS (SELECT job_id, task_index, avg(cpu_rate) AS cpu_used,
               avg(canonical_memory) AS mem_used
        FROM task_usage GROUP BY job_id, task_index),
  q AS (SELECT * FROM r JOIN u USING (job_id, task_index)
        WHERE cpu_req IS NOT NULL AND mem_req IS NOT NULL
          AND cpu_used IS NOT NULL AND mem_used IS NOT NULL),
  c AS (SELECT DISTINCT job_id, task_index, scheduling_class FROM task_events)
  SELECT scheduling_class, count(*) AS tasks, avg(cpu_req) AS avg_cpu_request,
         avg(cpu_used) AS avg_cpu_used, avg(mem_req) AS avg_memory_request,
         avg(mem_used) AS avg_memory_used
  FROM c JOIN q USING (job_id, task_index) GROUP BY scheduling_class
"""

USER_USAGE_SHARE_SQL = """
  WITH users AS (SELECT DISTINCT job_id, task_index, user_name FROM task_events),
  per_user AS (
    SELECT us.user_name, count(DISTINCT (u.job_id, u.task_index)) AS tasks,
           coalesce(sum(u.cpu_rate), 0.0) AS cpu_total
    FROM task_usage u JOIN users us
      ON u.job_id = us.job_id AND u.task_index = us.task_index
    GROUP BY us.user_name)
  SELECT user_name, tasks, cpu_total,
         CASE WHEN sum(cpu_total) OVER () = 0 THEN NULL
              ELSE 100 * cpu_total / sum(cpu_total) OVER () END AS share_pct
  FROM per_user
"""

TASK_USAGE_WITHOUT_EVENTS_SQL = """
  SELECT job_id, task_index, count(*) AS usage_rows, coalesce(sum(cpu_rate), 0.0) AS cpu_total
  FROM task_usage u
  WHERE NOT EXISTS (SELECT 1 FROM task_events e
                    WHERE e.job_id = u.job_id AND e.task_index = u.task_index)
  GROUP BY job_id, task_index
"""
