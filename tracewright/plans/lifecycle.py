"""Jobs over task and job life cycles: outcomes, waits, run times and placement."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import lifecycle as ops
from tracewright.sources import read_table


def task_final_outcome_by_class(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events",
                    ["job_id", "task_index", "time", "event_type", "scheduling_class"])
    return ops.task_final_outcome_by_class(te)


def job_outcome_by_class(spark: SparkSession, root: str) -> DataFrame:
    je = read_table(spark, root, "job_events", ["job_id", "time", "event_type", "scheduling_class"])
    return ops.job_outcome_by_class(je)


def task_wait_time_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_wait_time_by_priority(read_table(spark, root, "task_events"))


def task_runtime_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_runtime_by_outcome(read_table(spark, root, "task_events"))


def task_reschedule_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_reschedule_counts(read_table(spark, root, "task_events"))


def task_resubmission_chains(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_resubmission_chains(read_table(spark, root, "task_events"))


def task_colocation_per_job(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", ["job_id", "task_index", "machine_id"])
    return ops.task_colocation_per_job(te)
