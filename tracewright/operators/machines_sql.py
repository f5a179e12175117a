"""Reference SQL for the machine analyses, written independently of the
DataFrame code and used by the tests to check it (DuckDB dialect, over views
named after the tables)."""

_LIFECYCLE = """
  SELECT machine_id,
         count(*) FILTER (WHERE event_type = 1) AS removes,
         count(*) FILTER (WHERE event_type <> 1) AS adds,
         arg_min({cap}, (time, event_type, {cap})) AS capacity
  FROM machine_events
  WHERE event_type <> 2 AND {cap} IS NOT NULL
  GROUP BY machine_id
"""

MACHINE_LIFECYCLE_CPU_SQL = _LIFECYCLE.format(cap="cpu_capacity")
MACHINE_LIFECYCLE_MEMORY_SQL = _LIFECYCLE.format(cap="memory_capacity")

_TOTALS = """
  WITH lc AS ({lifecycle}),
  m AS (SELECT *, CASE WHEN adds = removes + 1 THEN removes ELSE removes - 1 END AS maint FROM lc)
  SELECT CAST(coalesce(sum(removes), 0) AS BIGINT) AS removals,
         CAST(coalesce(sum(adds), 0) AS BIGINT) AS additions,
         coalesce(sum(removes * capacity), 0.0) AS lost,
         coalesce(sum(adds * capacity), 0.0) AS added,
         CAST(coalesce(sum(maint) FILTER (WHERE maint > 0), 0) AS BIGINT) AS maintenances,
         coalesce(sum(maint * capacity) FILTER (WHERE maint > 0), 0.0) AS maint_lost
  FROM m
"""

CPU_LOSS_ALL_REMOVALS_SQL = f"""
  SELECT removals, additions, lost, added,
         CASE WHEN added = 0 THEN NULL ELSE 100 * lost / added END AS loss_pct
  FROM ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_CPU_SQL)})
"""

CPU_LOSS_MAINTENANCE_SQL = f"""
  SELECT maintenances, maint_lost AS lost,
         CASE WHEN added = 0 THEN NULL ELSE 100 * maint_lost / added END AS loss_pct
  FROM ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_CPU_SQL)})
"""

MEMORY_LOSS_MAINTENANCE_SQL = f"""
  SELECT maintenances, maint_lost AS lost,
         CASE WHEN added = 0 THEN NULL ELSE 100 * maint_lost / added END AS loss_pct
  FROM ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_MEMORY_SQL)})
"""

CPU_LOSS_FAILURES_SQL = f"""
  SELECT CASE WHEN added = 0 THEN NULL
              ELSE 100 * lost / added - 100 * maint_lost / added END AS loss_pct
  FROM ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_CPU_SQL)})
"""

MACHINE_REMOVAL_LOSS_REPORT_SQL = f"""
  SELECT CASE WHEN c.added = 0 THEN NULL ELSE 100 * c.lost / c.added END AS cpu_loss_all_pct,
         CASE WHEN c.added = 0 THEN NULL ELSE 100 * c.maint_lost / c.added END
           AS cpu_loss_maintenance_pct,
         CASE WHEN c.added = 0 THEN NULL
              ELSE 100 * c.lost / c.added - 100 * c.maint_lost / c.added END
           AS cpu_loss_failures_pct,
         CASE WHEN m.added = 0 THEN NULL ELSE 100 * m.maint_lost / m.added END
           AS memory_loss_maintenance_pct
  FROM ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_CPU_SQL)}) c,
       ({_TOTALS.format(lifecycle=MACHINE_LIFECYCLE_MEMORY_SQL)}) m
"""

MACHINE_CONFIGURATIONS_SQL = """
  SELECT DISTINCT machine_id, cpu_capacity, memory_capacity
  FROM machine_events WHERE cpu_capacity IS NOT NULL
"""

MACHINE_CPU_DISTRIBUTION_SQL = f"""
  WITH c AS ({MACHINE_CONFIGURATIONS_SQL})
  SELECT cpu_capacity, count(*) AS machines,
         100 * count(*) / (SELECT count(*) FROM c) AS share_pct
  FROM c GROUP BY cpu_capacity ORDER BY cpu_capacity
"""

MACHINE_MEMORY_DISTRIBUTION_SQL = f"""
  WITH c AS ({MACHINE_CONFIGURATIONS_SQL})
  SELECT memory_capacity, count(*) AS machines,
         100 * count(*) / (SELECT count(*) FROM c) AS share_pct
  FROM c GROUP BY memory_capacity ORDER BY memory_capacity
"""

MACHINE_CAPACITY_DISTRIBUTION_REPORT_SQL = f"""
  WITH c AS ({MACHINE_CONFIGURATIONS_SQL}),
  n AS (SELECT count(*) AS total FROM c)
  SELECT 'cpu' AS resource, cpu_capacity AS capacity, count(*) AS machines,
         100 * count(*) / any_value(n.total) AS share_pct
  FROM c, n GROUP BY cpu_capacity
  UNION ALL
  SELECT 'memory', memory_capacity, count(*), 100 * count(*) / any_value(n.total)
  FROM c, n GROUP BY memory_capacity
  ORDER BY resource, capacity
"""

MACHINE_FAILURE_RATE_BY_PLATFORM_SQL = """
  WITH p AS (SELECT DISTINCT machine_id, platform_id FROM machine_events
             WHERE platform_id IS NOT NULL),
  r AS (SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS removals
        FROM machine_events GROUP BY machine_id)
  SELECT platform_id, count(*) AS machines, CAST(sum(removals) AS BIGINT) AS removals,
         sum(removals) / count(*) AS removals_per_machine
  FROM p JOIN r USING (machine_id) GROUP BY platform_id
"""
