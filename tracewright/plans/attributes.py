"""Jobs over machine attributes and task placement constraints."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import attributes as ops
from tracewright.sources import read_table


def machine_attribute_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_attribute_snapshot(read_table(spark, root, "machine_attributes"))


def _inputs(spark, root):
    return (read_table(spark, root, "task_constraints"),
            read_table(spark, root, "machine_attributes"),
            read_table(spark, root, "machine_events", ["machine_id"]))


def constraint_matching_machines(spark: SparkSession, root: str) -> DataFrame:
    return ops.constraint_matching_machines(*_inputs(spark, root))


def unsatisfiable_constraint_tasks(spark: SparkSession, root: str) -> DataFrame:
    return ops.unsatisfiable_constraint_tasks(*_inputs(spark, root))
