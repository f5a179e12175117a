"""Compares a Spark result with the rows of a DuckDB query over the same Parquet tables."""

import math

import duckdb

TRACE_TABLES = ["machine_events", "machine_attributes", "job_events", "task_events",
                "task_usage", "task_constraints", "shard_lines"]


def duck(table_dir: str):
    con = duckdb.connect()
    for t in TRACE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(got, expected, rel_tol=1e-9) -> bool:
    got = sorted((tuple(r) for r in got), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
