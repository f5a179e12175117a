"""Reference SQL for the raw-shard ingest (DuckDB dialect), used by the tests.

The per-table validation is spelled out from the table layouts: the field
count, the required fields and a numeric test per typed field.
"""

from pyspark.sql.types import DoubleType, IntegerType, LongType

from tracewright.schema import CSV_TABLES, REQUIRED_FIELDS

RAW_SHARD_LINE_COUNTS_SQL = r"""
  SELECT source_table, file_name, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines,
         max(line_number) AS max_line_number
  FROM shard_lines GROUP BY 1, 2
"""


def _reason_sql(table: str) -> str:
    fields = CSV_TABLES[table].fields
    names = [f.name for f in fields]
    missing = " OR ".join(f"v[{names.index(n) + 1}] IS NULL" for n in REQUIRED_FIELDS[table])
    checks = []
    for i, f in enumerate(fields, start=1):
        x = f"v[{i}]"
        if isinstance(f.dataType, IntegerType):
            ok = f"regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL"
        elif isinstance(f.dataType, LongType):
            ok = f"regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL"
        elif isinstance(f.dataType, DoubleType):
            ok = (f"regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
                  f" AND isfinite(TRY_CAST({x} AS DOUBLE))")
        else:
            continue
        checks.append(f"({x} IS NOT NULL AND NOT coalesce({ok}, false))")
    return (f"CASE WHEN len(v) <> {len(names)} THEN 'field_count' "
            f"WHEN {missing} THEN 'missing_required' "
            f"WHEN {' OR '.join(checks)} THEN 'bad_value' END")


_VALIDATED = r"""
  f AS (
    SELECT source_table, file_name, line_number, line,
           CAST(regexp_extract(file_name, 'part-([0-9]+)-of-[0-9]+[.]csv', 1) AS INTEGER) AS shard,
           file_name LIKE '%.gz' AS gz
    FROM shard_lines),
  pref AS (SELECT source_table, shard, bool_or(gz) AS any_gz FROM f GROUP BY 1, 2),
  k AS (SELECT f.* FROM f JOIN pref USING (source_table, shard)
        WHERE f.gz = pref.any_gz AND NOT regexp_full_match(line, '\s*')),
  p AS (SELECT k.*, list_transform(string_split(line, ','), lambda x:
                                   nullif(regexp_replace(x, '^\s+|\s+$', '', 'g'), '')) AS v
        FROM k),
  r AS (SELECT p.*, CASE source_table """ + "".join(
    f"WHEN '{t}' THEN {_reason_sql(t)} " for t in CSV_TABLES) + """
        ELSE 'field_count' END AS reason FROM p)
"""

INGEST_REJECTED_LINES_SQL = f"""
  WITH {_VALIDATED}
  SELECT source_table, file_name, line_number, line, reason FROM r WHERE reason IS NOT NULL
"""

TRACE_SHARD_INGEST_SQL = f"""
  WITH {_VALIDATED}
  SELECT source_table, shard, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM r GROUP BY 1, 2
"""
