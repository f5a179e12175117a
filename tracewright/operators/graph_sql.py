"""Reference SQL for the machine graph (DuckDB dialect): reachability by brute force."""

JOB_MACHINE_COMPONENTS_SQL = """
  WITH RECURSIVE e AS (SELECT DISTINCT job_id, machine_id FROM task_events
                       WHERE machine_id IS NOT NULL),
  mm AS (SELECT DISTINCT a.machine_id AS src, b.machine_id AS dst FROM e a JOIN e b USING (job_id)),
  reach(src, dst) AS (
    SELECT src, dst FROM mm
    UNION
    SELECT r.src, m.dst FROM reach r JOIN mm m ON r.dst = m.src)
  SELECT src AS machine_id, min(dst) AS component_id, count(*) AS component_size
  FROM reach GROUP BY src
"""
