"""DuckDB reference SQL for stragglers, failing machines and noisy neighbours. It pairs rows freely, unlike the jobs."""

JOB_STRAGGLER_REPORT_SQL = """
with rows as (select * from task_events where time not in (0, 9223372036854775807)),
finishes as (select job_id, task_index, max(time) as finish from rows where event_type = 4 group by all),
tasks as (select job_id, task_index, finish, finish - max(time) as runtime from finishes join rows using (job_id, task_index)
          where event_type = 1 and time <= finish group by job_id, task_index, finish),
medians as (select job_id, quantile_disc(runtime, 0.5) as median from tasks group by job_id)
select job_id, count(*) as tasks, count(*) filter (runtime > 1.5 * median) as stragglers, any_value(median) / 1e6 as median_seconds,
  max(runtime) / 1e6 as longest_seconds, (max(finish) - max(finish) filter (runtime <= 1.5 * median)) / 1e6 as delay_seconds
from tasks join medians using (job_id) group by job_id having stragglers > 0
"""

MACHINE_FAILURE_HOTSPOTS_SQL = """
with rows as (select * from task_events where time < 9223372036854775807),
starts as (select distinct job_id, task_index, machine_id, time from rows where event_type = 1 and machine_id is not null),
attempts as (select s.*, (select first(event_type order by e.time, event_type) from rows e
               where e.job_id = s.job_id and e.task_index = s.task_index and e.time > s.time
                 and event_type between 2 and 6) as outcome from starts s),
rated as (select *, outcome in (3, 5, 6) as failed, avg((outcome in (3, 5, 6))::int) over (partition by job_id) as rate
          from attempts where outcome is not null)
select machine_id, count(*) as attempts, count(distinct job_id) as jobs, count(*) filter (failed) as failures,
  sum(rate) as expected_failures, count(*) filter (failed) / nullif(sum(rate), 0) as failure_ratio
from rated group by machine_id
"""

NOISY_NEIGHBOUR_REPORT_SQL = """
with rows as (select *, row_number() over () as id from (select distinct * from task_usage where end_time > start_time)),
usual as (select job_id, avg(cycles_per_instruction) + 2 * stddev_pop(cycles_per_instruction) + 1e-9 as upto from rows group by job_id),
judged as (select r.id, r.job_id, any_value(r.cycles_per_instruction > upto) as slow,
             first(n.job_id order by n.cpu_rate desc, n.job_id) as neighbour
           from rows r join usual u on u.job_id = r.job_id
             join rows n on n.machine_id = r.machine_id and n.job_id <> r.job_id and n.cpu_rate is not null
               and n.start_time < r.end_time and n.end_time > r.start_time
           where r.cycles_per_instruction is not null group by all)
select neighbour as job_id, count(*) as neighbour_rows, count(*) filter (slow) as slow_rows,
  count(distinct job_id) filter (slow) as slow_jobs, 100 * avg(slow::int) as slow_pct,
  avg(slow::int) / (select nullif(avg(slow::int), 0) from judged) as lift
from judged group by neighbour
"""
