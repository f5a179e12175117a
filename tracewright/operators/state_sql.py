"""Reference SQL for the merged state tables (DuckDB dialect), over whole tables."""

MACHINE_STATE_MERGE_SQL = """
  SELECT machine_id,
         CASE arg_max(event_type, (time, event_type)) FILTER (WHERE event_type IN (0, 1))
           WHEN 0 THEN 'up' WHEN 1 THEN 'down' END AS state,
         arg_max(cpu_capacity, (time, cpu_capacity)) FILTER (WHERE cpu_capacity IS NOT NULL)
           AS cpu_capacity,
         arg_max(memory_capacity, (time, memory_capacity))
           FILTER (WHERE memory_capacity IS NOT NULL) AS memory_capacity,
         max(time) AS last_event_time
  FROM machine_events GROUP BY machine_id
"""

TASK_STATE_UPSERT_SQL = """
  WITH d AS (SELECT DISTINCT * FROM task_events)
  SELECT job_id, task_index,
         arg_max(event_type, (time, event_type)) AS last_event_type,
         max(time) AS last_time,
         arg_max(machine_id, (time, machine_id)) FILTER (WHERE machine_id IS NOT NULL)
           AS last_machine_id,
         count(*) AS events,
         arg_max(priority, (time, priority)) AS priority,
         arg_max(scheduling_class, (time, scheduling_class)) AS scheduling_class
  FROM d GROUP BY job_id, task_index
"""
