"""Jobs over machine events: removal losses and capacity distributions."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import machines as ops
from tracewright.plans.common import publish
from tracewright.sources import read_table


def _me(spark, root):
    return read_table(spark, root, "machine_events")


def machine_removal_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads all machine events and writes the one-row removal-loss report."""
    return publish(spark, "machine_removal_loss_report",
                   ops.machine_removal_loss_report(_me(spark, root)))


def machine_lifecycle_cpu(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_lifecycle(_me(spark, root), "cpu")


def machine_lifecycle_memory(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_lifecycle(_me(spark, root), "memory")


def cpu_loss_all_removals(spark: SparkSession, root: str) -> DataFrame:
    return ops.cpu_loss_all_removals(_me(spark, root))


def cpu_loss_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return ops.cpu_loss_maintenance(_me(spark, root))


def cpu_loss_failures(spark: SparkSession, root: str) -> DataFrame:
    return ops.cpu_loss_failures(_me(spark, root))


def memory_loss_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return ops.memory_loss_maintenance(_me(spark, root))


def machine_configurations(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_configurations(_me(spark, root))


def machine_cpu_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_cpu_distribution(_me(spark, root)).orderBy("cpu_capacity")


def machine_memory_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_memory_distribution(_me(spark, root)).orderBy("memory_capacity")


def machine_capacity_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads all machine events and writes both capacity distributions as one report."""
    return publish(spark, "machine_capacity_distribution_report",
                   ops.machine_capacity_distribution_report(_me(spark, root)),
                   sort_by=["resource", "capacity"])


def machine_failure_rate_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_failure_rate_by_platform(_me(spark, root))
