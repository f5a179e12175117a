"""Reference SQL for the task and job life-cycle analyses (DuckDB dialect), used
by the tests to check the DataFrame code."""

_FINAL_OUTCOME = """
  WITH f AS (
    SELECT arg_max(scheduling_class, (time, event_type, scheduling_class)) AS scheduling_class,
           arg_max(event_type, (time, event_type, scheduling_class)) AS final_event_type
    FROM {table} GROUP BY {keys}),
  c AS (SELECT scheduling_class, final_event_type, count(*) AS {n} FROM f GROUP BY 1, 2)
  SELECT scheduling_class, final_event_type, {n},
         100 * {n} / sum({n}) OVER (PARTITION BY scheduling_class) AS share_pct
  FROM c
"""

TASK_FINAL_OUTCOME_BY_CLASS_SQL = _FINAL_OUTCOME.format(
    table="task_events", keys="job_id, task_index", n="tasks")

JOB_OUTCOME_BY_CLASS_SQL = _FINAL_OUTCOME.format(table="job_events", keys="job_id", n="jobs")

_CLEAN = """
  clean AS (SELECT DISTINCT * FROM task_events
            WHERE time <> 0 AND time <> 9223372036854775807)
"""

TASK_WAIT_TIME_BY_PRIORITY_SQL = f"""
  WITH {_CLEAN},
  s AS (SELECT * FROM clean WHERE event_type = 1),
  p AS (SELECT s.priority,
               (s.time - (SELECT max(u.time) FROM clean u
                          WHERE u.event_type = 0 AND u.job_id = s.job_id
                            AND u.task_index = s.task_index AND u.time <= s.time)) / 1e6 AS wait
        FROM s)
  SELECT priority, count(*) AS schedules, avg(wait) AS avg_wait_seconds,
         max(wait) AS max_wait_seconds
  FROM p WHERE wait IS NOT NULL GROUP BY priority
"""

TASK_RUNTIME_BY_OUTCOME_SQL = f"""
  WITH {_CLEAN},
  s AS (SELECT * FROM clean WHERE event_type = 1),
  p AS (SELECT s.time AS t0,
               (SELECT min((e.time, e.event_type)) FROM clean e
                WHERE e.event_type BETWEEN 2 AND 6 AND e.job_id = s.job_id
                  AND e.task_index = s.task_index AND e.time >= s.time) AS fin
        FROM s)
  SELECT fin[2] AS event_type, count(*) AS attempts,
         avg((fin[1] - t0) / 1e6) AS avg_runtime_seconds,
         max((fin[1] - t0) / 1e6) AS max_runtime_seconds
  FROM p WHERE fin IS NOT NULL GROUP BY 1
"""

TASK_RESCHEDULE_COUNTS_SQL = """
  WITH d AS (SELECT DISTINCT * FROM task_events),
  t AS (SELECT job_id, task_index, count(*) FILTER (WHERE event_type = 1) AS schedules
        FROM d GROUP BY 1, 2)
  SELECT schedules, count(*) AS tasks FROM t GROUP BY schedules
"""

TASK_RESUBMISSION_CHAINS_SQL = f"""
  WITH {_CLEAN},
  a AS (SELECT job_id, task_index, time,
               lead(time) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next_time,
               row_number() OVER (PARTITION BY job_id, task_index ORDER BY time) AS k
        FROM clean WHERE event_type = 1),
  l AS (SELECT a.*,
               CASE WHEN next_time IS NOT NULL AND EXISTS (
                   SELECT 1 FROM clean b
                   WHERE b.event_type IN (2, 3) AND b.job_id = a.job_id
                     AND b.task_index = a.task_index
                     AND b.time BETWEEN a.time AND a.next_time) THEN 1 ELSE 0 END AS link
        FROM a),
  g AS (SELECT *, k - sum(link) OVER (PARTITION BY job_id, task_index ORDER BY k
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS grp
        FROM l),
  r AS (SELECT job_id, task_index, coalesce(grp, 1) AS grp, count(*) AS chain
        FROM g GROUP BY 1, 2, 3)
  SELECT job_id, task_index, sum(chain)::BIGINT AS attempts, max(chain) AS longest_chain
  FROM r GROUP BY 1, 2
"""

TASK_COLOCATION_PER_JOB_SQL = """
  WITH p AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_events
             WHERE machine_id IS NOT NULL),
  m AS (SELECT job_id, machine_id, count(*) AS n FROM p GROUP BY 1, 2)
  SELECT j.job_id, j.tasks, j.machines, j.max_tasks_per_machine,
         (SELECT count(DISTINCT p.task_index) FROM p JOIN m USING (job_id, machine_id)
          WHERE p.job_id = j.job_id AND m.n > 1) AS colocated_tasks
  FROM (SELECT p.job_id, count(DISTINCT task_index) AS tasks,
               count(DISTINCT machine_id) AS machines,
               (SELECT max(n) FROM m WHERE m.job_id = p.job_id) AS max_tasks_per_machine
        FROM p GROUP BY p.job_id) j
"""
