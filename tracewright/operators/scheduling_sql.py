"""Reference SQL for the scheduling analyses (DuckDB dialect), used by the tests."""

EVICTION_RATE_BY_PRIORITY_SQL = """
  SELECT priority, count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) AS events,
         100 * count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_pct
  FROM task_events GROUP BY priority ORDER BY priority
"""

EVICTION_RATE_EVICTED_ONLY_SQL = """
  SELECT * FROM (
    SELECT priority, count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) AS events,
           100 * count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_pct
    FROM task_events GROUP BY priority) WHERE evictions > 0 ORDER BY priority
"""

EVICTION_RATE_BY_PRIORITY_AND_CLASS_SQL = """
  SELECT priority, scheduling_class,
         count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) AS events,
         100 * count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_pct
  FROM task_events GROUP BY CUBE (priority, scheduling_class)
"""

EVICTION_RATE_PER_JOB_SQL = """
  SELECT job_id, max(priority) AS priority,
         count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) AS events,
         100 * count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_pct
  FROM task_events GROUP BY job_id
"""

PRIORITY_EVICTION_DAILY_SQL = """
  SELECT CAST(floor((time - 600000000) / 86400000000) AS INTEGER) AS day, priority,
         count(*) FILTER (WHERE event_type = 2) AS evictions, count(*) AS events,
         100 * count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_pct
  FROM task_events WHERE time <> 0 AND time <> 9223372036854775807
  GROUP BY 1, 2
"""

EVENTS_AT_PRIORITY_SQL = "SELECT * FROM task_events WHERE priority = 11"

_DISTRIBUTION = """
  WITH e AS (SELECT scheduling_class, count(*) AS entities
             FROM (SELECT DISTINCT scheduling_class, {cols} FROM {table}{where})
             GROUP BY scheduling_class)
  SELECT {source}scheduling_class, entities, CAST(sum(entities) OVER () AS BIGINT) AS total,
         100 * entities / sum(entities) OVER () AS share_pct
  FROM e
"""

TASK_CLASS_DISTRIBUTION_SQL = _DISTRIBUTION.format(
    cols="job_id, task_index", table="task_events", where="", source="") + " ORDER BY 1"
TASK_CLASS_DISTRIBUTION_AS_CODED_SQL = _DISTRIBUTION.format(
    cols="job_id", table="task_events", where="", source="") + " ORDER BY 1"
JOB_CLASS_DISTRIBUTION_SQL = _DISTRIBUTION.format(
    cols="job_id", table="job_events", where="", source="") + " ORDER BY 1"
SHARD_CLASS_DISTRIBUTION_SQL = (
    "SELECT * FROM (" + _DISTRIBUTION.format(cols="job_id", table="task_events",
                                             where=" WHERE shard = 190",
                                             source="'task' AS source, ")
    + ") UNION ALL SELECT * FROM ("
    + _DISTRIBUTION.format(cols="job_id", table="job_events", where=" WHERE shard = 0",
                           source="'job' AS source, ") + ")")

KILL_EVICT_EVENT_RATE_SQL = """
  SELECT scheduling_class, count(*) FILTER (WHERE event_type IN (2, 5)) AS hits,
         count(*) AS events,
         100 * count(*) FILTER (WHERE event_type IN (2, 5)) / count(*) AS rate_pct
  FROM task_events GROUP BY scheduling_class ORDER BY scheduling_class
"""

KILL_EVICT_EVENT_RATE_AS_CODED_SQL = """
  SELECT scheduling_class, hits, events, 100 * hits / (hits + events) AS rate_pct
  FROM (SELECT scheduling_class, count(*) FILTER (WHERE event_type IN (2, 5)) AS hits,
               count(*) AS events
        FROM task_events GROUP BY scheduling_class)
  ORDER BY scheduling_class
"""

# Written the long way round, as two distinct counts and a join, to check the
# single-pass rewrite.
KILL_EVICT_TASK_SHARE_SQL = """
  WITH hit AS (SELECT scheduling_class, count(*) AS hit_tasks FROM (
                 SELECT DISTINCT scheduling_class, job_id, task_index FROM task_events
                 WHERE event_type IN (2, 5)) GROUP BY scheduling_class),
  al AS (SELECT scheduling_class, count(*) AS tasks FROM (
           SELECT DISTINCT scheduling_class, job_id, task_index FROM task_events)
         GROUP BY scheduling_class)
  SELECT scheduling_class, hit_tasks, tasks, 100 * hit_tasks / tasks AS share_pct
  FROM hit JOIN al USING (scheduling_class) ORDER BY scheduling_class
"""

TOP_USERS_BY_EVICTIONS_SQL = """
  SELECT CAST(row_number() OVER (ORDER BY evictions DESC, user_name) AS INTEGER) AS rank_no,
         user_name, evictions
  FROM (SELECT user_name, count(*) AS evictions FROM task_events
        WHERE event_type = 2 AND user_name IS NOT NULL GROUP BY user_name)
  ORDER BY evictions DESC, user_name LIMIT 10
"""

TOP_JOBS_BY_TASK_COUNT_SQL = """
  SELECT CAST(row_number() OVER (ORDER BY tasks DESC, job_id) AS INTEGER) AS rank_no,
         job_id, tasks, events
  FROM (SELECT job_id, count(DISTINCT task_index) AS tasks, count(*) AS events
        FROM task_events GROUP BY job_id)
  ORDER BY tasks DESC, job_id LIMIT 10
"""
