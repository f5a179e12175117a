"""Small column builders used across the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewright.schema import HOUR, TIME_AFTER, TIME_BEFORE, WINDOW_START

DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator, denominator) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100) * _col(numerator), _col(denominator)).cast("double")


def count_where(predicate: Column) -> Column:
    """Number of rows of a group for which ``predicate`` holds, as a bigint (0 when none)."""
    return F.count(F.when(predicate, F.lit(1)))


def sum_or_zero(c) -> Column:
    """Double sum that skips nulls and yields 0.0 instead of null over no values."""
    return F.coalesce(F.sum(_col(c)).cast("double"), F.lit(0.0))


def share_of_total(counts: DataFrame, count_col: str, total_col: str = "total",
                   share_col: str = "share_pct", partition_by=()) -> DataFrame:
    """Adds the grand total of ``count_col`` and each row's percentage of it.

    ``counts`` must already be aggregated (one row per group). The total is a
    window over the (small) aggregated rows, optionally per ``partition_by``.
    """
    w = Window.partitionBy(*partition_by)
    return (counts
            .withColumn(total_col, F.sum(count_col).over(w))
            .withColumn(share_col, pct(count_col, total_col)))


def in_window(time_col="time") -> Column:
    """True for rows whose time is a real instant, not one of the before/after sentinels."""
    c = _col(time_col)
    return (c != F.lit(TIME_BEFORE)) & (c != F.lit(TIME_AFTER))


def event_hour(time_col="time") -> Column:
    """Hour of the trace window an instant falls in (0 = the first hour)."""
    return F.floor((_col(time_col) - F.lit(WINDOW_START)) / F.lit(HOUR)).cast("int")


def seconds(micros) -> Column:
    """Microseconds as seconds (double)."""
    return _col(micros) / F.lit(1_000_000.0)


def as_number(text) -> Column:
    """The value of a plain decimal or exponent number, null for any other text."""
    number = _col(text).try_cast("double")
    return F.when(F.regexp_like(_col(text), F.lit(DECIMAL)) & (F.abs(number) < F.lit(float("inf"))), number)
