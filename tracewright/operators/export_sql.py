"""Reference SQL for the exported report (DuckDB dialect)."""

from tracewright.operators.scheduling_sql import EVICTION_RATE_BY_PRIORITY_SQL

REPORT_EXPORT_SQL = EVICTION_RATE_BY_PRIORITY_SQL
