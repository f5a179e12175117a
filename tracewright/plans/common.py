"""Helpers shared by the jobs."""

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources import output_root, read_report, write_report


def output_dest(spark: SparkSession, name: str) -> str:
    """Folder for one named output of a job under the session's output root."""
    return f"{output_root(spark)}/{name}"


def input_dest(spark: SparkSession, name: str, root: str) -> str:
    """Output folder of a job that keeps tables per input, distinct per input folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return output_dest(spark, f"{name}/{digest}")


def run_dest(spark: SparkSession, name: str) -> str:
    """A new folder for this run's output, so what earlier runs returned stays readable.

    Folders sort by time, and Spark marks a complete one with ``_SUCCESS``.
    """
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return output_dest(spark, f"{name}/{now}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, name: str, df: DataFrame, sort_by=None, dest=None,
            fmt: str = "parquet") -> DataFrame:
    """Writes a report to a folder of its own and returns it read back, sorted.

    A ``dest`` given by the caller is replaced instead.
    """
    dest = dest or run_dest(spark, f"reports/{name}")
    write_report(df, dest, fmt=fmt, sort_by=sort_by)
    return read_report(spark, dest, schema=df.schema if fmt != "parquet" else None,
                       fmt=fmt, sort_by=sort_by)
