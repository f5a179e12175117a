"""Reference SQL for machine attributes and placement constraints (DuckDB dialect).

The constraint queries check every (constraint, machine) pair by brute force,
which is fine for test tables and states the rules plainly."""

MACHINE_ATTRIBUTE_SNAPSHOT_SQL = """
  WITH r AS (
    SELECT *, row_number() OVER (
      PARTITION BY machine_id, attribute_name
      ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
    FROM machine_attributes)
  SELECT machine_id, attribute_name, attribute_value, time AS since_time
  FROM r WHERE rn = 1 AND attribute_deleted <> 1
"""

_SATISFIES = """
  m AS (SELECT DISTINCT machine_id FROM machine_events),
  snap AS (SELECT s.* FROM ({snapshot}) s WHERE s.machine_id IN (SELECT machine_id FROM m)),
  c AS (SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value
        FROM task_constraints),
  pairs AS (
    SELECT c.*, m.machine_id,
      EXISTS (SELECT 1 FROM snap s WHERE s.machine_id = m.machine_id
                AND s.attribute_name = c.attribute_name) AS present,
      (SELECT s.attribute_value FROM snap s WHERE s.machine_id = m.machine_id
         AND s.attribute_name = c.attribute_name) AS mv
    FROM c, m),
  ok AS (
    SELECT *, CASE comparison_operator
        WHEN 0 THEN present AND mv = attribute_value
        WHEN 1 THEN present AND TRY_CAST(mv AS DOUBLE) < TRY_CAST(attribute_value AS DOUBLE)
        WHEN 2 THEN present AND TRY_CAST(mv AS DOUBLE) > TRY_CAST(attribute_value AS DOUBLE)
        WHEN 3 THEN CASE WHEN attribute_value IS NULL THEN NOT present
                         ELSE NOT present OR mv IS DISTINCT FROM attribute_value END
      END AS sat
    FROM pairs)
""".format(snapshot=MACHINE_ATTRIBUTE_SNAPSHOT_SQL)

CONSTRAINT_MATCHING_MACHINES_SQL = f"""
  WITH {_SATISFIES}
  SELECT job_id, task_index, comparison_operator, attribute_name, attribute_value,
         count(*) FILTER (WHERE coalesce(sat, false)) AS machines
  FROM ok GROUP BY 1, 2, 3, 4, 5
"""

UNSATISFIABLE_CONSTRAINT_TASKS_SQL = f"""
  WITH {_SATISFIES},
  per_machine AS (
    SELECT job_id, task_index, machine_id, bool_and(coalesce(sat, false)) AS all_met
    FROM ok GROUP BY 1, 2, 3),
  per_task AS (SELECT job_id, task_index, bool_or(all_met) AS any_machine
               FROM per_machine GROUP BY 1, 2),
  n AS (SELECT job_id, task_index, count(*) AS constraints FROM c GROUP BY 1, 2)
  SELECT n.job_id, n.task_index, n.constraints
  FROM n LEFT JOIN per_task USING (job_id, task_index)
  WHERE NOT coalesce(any_machine, false)
"""
