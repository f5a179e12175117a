"""Exporting reports in a portable format and reading them back."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import scheduling
from tracewright.plans.common import run_dest
from tracewright.sources import read_report, read_table, write_report


def report_export(spark: SparkSession, root: str, dest: str = None,
                  fmt: str = "csv") -> DataFrame:
    """Writes the eviction report as CSV (with a header) to ``dest`` (a new folder
    by default) and returns the rows read back with the report's own schema,
    sorted by priority."""
    dest = dest or run_dest(spark, "export/eviction_rate_by_priority")
    report = scheduling.eviction_rate_by_priority(
        read_table(spark, root, "task_events", ["priority", "event_type"]))
    write_report(report.coalesce(1), dest, fmt=fmt, sort_by=["priority"])
    return read_report(spark, dest, schema=report.schema, fmt=fmt, sort_by=["priority"])
