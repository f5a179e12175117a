"""Reference SQL for the time-weighted machine views (DuckDB dialect), used by the tests."""

MACHINE_DOWNTIME_SHARE_SQL = """
  WITH r AS (
    SELECT machine_id, least(greatest(time, 600000000), 2506200000000) AS t, event_type
    FROM machine_events WHERE time <> 9223372036854775807),
  s AS (
    SELECT machine_id, t,
           last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
             OVER (PARTITION BY machine_id ORDER BY t, event_type
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
           coalesce(lead(t) OVER (PARTITION BY machine_id ORDER BY t, event_type),
                    2506200000000) AS until
    FROM r),
  a AS (
    SELECT machine_id,
           coalesce(sum((until - t) / 1e6) FILTER (WHERE st = 0), 0.0) AS up_seconds,
           coalesce(sum((until - t) / 1e6) FILTER (WHERE st = 1), 0.0) AS down_seconds
    FROM s GROUP BY machine_id)
  SELECT machine_id, up_seconds, down_seconds,
         CASE WHEN up_seconds + down_seconds <> 0
              THEN 100 * down_seconds / (up_seconds + down_seconds) END AS downtime_pct
  FROM a
"""

CLUSTER_CAPACITY_TIMELINE_SQL = """
  WITH h AS (SELECT range::INTEGER AS hour, 600000000 + range * 3600000000 AS th FROM range(696)),
  e AS (SELECT * FROM machine_events WHERE time <> 9223372036854775807),
  m AS (SELECT DISTINCT machine_id FROM e),
  st AS (
    SELECT h.hour, m.machine_id,
      (SELECT arg_max(event_type, (time, event_type)) FROM e
        WHERE e.machine_id = m.machine_id AND e.event_type IN (0, 1) AND e.time <= h.th) AS last_ar,
      (SELECT arg_max(cpu_capacity, (time, cpu_capacity)) FROM e
        WHERE e.machine_id = m.machine_id AND e.cpu_capacity IS NOT NULL AND e.time <= h.th) AS cpu,
      (SELECT arg_max(memory_capacity, (time, memory_capacity)) FROM e
        WHERE e.machine_id = m.machine_id AND e.memory_capacity IS NOT NULL
          AND e.time <= h.th) AS mem
    FROM h, m)
  SELECT h.hour,
         (SELECT count(*) FROM st WHERE st.hour = h.hour AND last_ar = 0) AS machines_up,
         (SELECT coalesce(sum(cpu), 0.0) FROM st WHERE st.hour = h.hour AND last_ar = 0)
           AS cpu_capacity_up,
         (SELECT coalesce(sum(mem), 0.0) FROM st WHERE st.hour = h.hour AND last_ar = 0)
           AS memory_capacity_up
  FROM h
"""

MACHINE_CAPACITY_HISTORY_SQL = """
  WITH r AS (SELECT DISTINCT * FROM machine_events
             WHERE cpu_capacity IS NOT NULL AND time <> 9223372036854775807),
  o AS (
    SELECT *, lag(cpu_capacity) OVER w AS pc, lag(memory_capacity) OVER w AS pm,
           row_number() OVER w AS rn
    FROM r
    WINDOW w AS (PARTITION BY machine_id
                 ORDER BY time, event_type, cpu_capacity, memory_capacity NULLS FIRST)),
  s AS (SELECT * FROM o
        WHERE rn = 1 OR pc IS DISTINCT FROM cpu_capacity OR pm IS DISTINCT FROM memory_capacity)
  SELECT machine_id, time AS valid_from,
         lead(time) OVER (PARTITION BY machine_id
                          ORDER BY time, event_type, cpu_capacity,
                                   memory_capacity NULLS FIRST) AS valid_to,
         cpu_capacity, memory_capacity
  FROM s
"""

MACHINE_HOURLY_UTILIZATION_SQL = """
  WITH u AS (SELECT DISTINCT * FROM task_usage),
  h AS (SELECT range::INTEGER AS hour, 600000000 + range * 3600000000 AS h0 FROM range(696)),
  x AS (
    SELECT u.machine_id, h.hour, h.h0,
           u.cpu_rate * (least(u.end_time, h.h0 + 3600000000) - greatest(u.start_time, h.h0))
             / 1e6 AS c
    FROM u JOIN h ON u.start_time < h.h0 + 3600000000 AND u.end_time > h.h0
    WHERE u.cpu_rate IS NOT NULL AND u.end_time > u.start_time),
  a AS (SELECT machine_id, hour, h0, sum(c) / 3600 AS cpu_used FROM x GROUP BY 1, 2, 3),
  c AS (
    SELECT a.*,
           (SELECT arg_max(cpu_capacity, (time, cpu_capacity)) FROM machine_events e
            WHERE e.machine_id = a.machine_id AND e.cpu_capacity IS NOT NULL
              AND e.time <= a.h0) AS capacity
    FROM a)
  SELECT machine_id, hour, cpu_used, capacity,
         CASE WHEN capacity <> 0 THEN 100 * cpu_used / capacity END AS utilization_pct
  FROM c
"""

CLUSTER_ALLOCATION_TIMELINE_SQL = f"""
with capacity as ({CLUSTER_CAPACITY_TIMELINE_SQL}),
last as (select h.hour, job_id, task_index, arg_max(event_type, (time, event_type)) as state
         from capacity h join task_events e on e.event_type between 0 and 6 and time <= 600000000 + h.hour * 3600000000
         group by all),
tasks as (select job_id, task_index, coalesce(max(cpu_request), 0) as cpu, coalesce(max(memory_request), 0) as memory
          from task_events group by all),
sums as (select hour, count(*) filter (state = 1) as running, count(*) filter (state = 0) as pending,
           sum(cpu) filter (state = 1) as cpu, sum(memory) filter (state = 1) as memory
         from last join tasks using (job_id, task_index) group by hour)
select hour, coalesce(running, 0) as running_tasks, coalesce(pending, 0) as pending_tasks, coalesce(cpu, 0) as cpu_requested,
  coalesce(memory, 0) as memory_requested, 100 * coalesce(cpu, 0) / nullif(cpu_capacity_up, 0) as cpu_allocated_pct,
  100 * coalesce(memory, 0) / nullif(memory_capacity_up, 0) as memory_allocated_pct
from capacity left join sums using (hour)
"""
