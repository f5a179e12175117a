"""One run that writes every analysis report for a period."""

from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators import efficiency, lifecycle, machines, scheduling, timeline, usage
from tracewright.plans.common import run_dest
from tracewright.sources import read_table, write_report

# The time column that places a row in a period, per table.
TABLES = {"machine_events": "time", "job_events": "time", "task_events": "time", "task_usage": "start_time"}
# Each report is a function of the tables that its parameters name.
REPORTS = [
    machines.machine_removal_loss_report, machines.machine_capacity_distribution_report,
    machines.machine_failure_rate_by_platform, timeline.machine_downtime_share, timeline.machine_capacity_history,
    timeline.machine_hourly_utilization,
    scheduling.eviction_rate_by_priority, scheduling.eviction_rate_by_priority_and_class,
    scheduling.eviction_rate_per_job, scheduling.priority_eviction_daily, scheduling.task_class_distribution,
    scheduling.job_class_distribution, scheduling.kill_evict_event_rate, scheduling.kill_evict_task_share,
    scheduling.top_users_by_evictions, scheduling.top_jobs_by_task_count,
    lifecycle.task_final_outcome_by_class, lifecycle.job_outcome_by_class, lifecycle.task_wait_time_by_priority,
    lifecycle.task_runtime_by_outcome, lifecycle.task_reschedule_counts, lifecycle.task_resubmission_chains,
    lifecycle.task_colocation_per_job,
    usage.failed_task_resource_loss, usage.failed_task_cpu_seconds, usage.usage_after_failure,
    usage.request_vs_usage_by_class, usage.user_usage_share, usage.task_usage_without_events,
    efficiency.machine_removal_downtime_loss, efficiency.job_runtime_by_class, efficiency.attempt_work_by_outcome,
    efficiency.event_transition_counts,
]


def cluster_report_bundle(spark: SparkSession, root: str, start: int = None, end: int = None,
                          dest: str = None) -> DataFrame:
    """Writes the reports for rows with time in [start, end) (all rows by default).

    Each report reads only the columns that it uses, and nothing is cached. It is written under
    ``dest/<report>``; the result lists each report with its row count and folder.
    """
    dest = dest or run_dest(spark, "bundle")
    tables = {}
    for name, time in TABLES.items():
        tables[name] = read_table(spark, root, name)
        if start is not None:
            tables[name] = tables[name].where(F.col(time) >= start)
        if end is not None:
            tables[name] = tables[name].where(F.col(time) < end)
    index = []
    for report in REPORTS:
        path = f"{dest}/{report.__name__}"
        write_report(report(**{name: tables[name] for name in signature(report).parameters if name in tables}), path)
        index.append((report.__name__, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, rows bigint, path string")
