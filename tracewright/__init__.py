"""Spark-native analytics for compute-cluster traces.

The package reads the event and usage tables of a cluster trace (machines,
jobs, tasks, task usage, machine attributes, task constraints) and answers
questions about capacity, scheduling, evictions, failures and resource use.

Layout:

* ``tracewright.schema``     table schemas and event codes
* ``tracewright.functions``  reusable column expressions (percentages, flags)
* ``tracewright.sources``    readers for Parquet and raw CSV shards, report sinks
* ``tracewright.operators``  analyses: DataFrame in, DataFrame out
* ``tracewright.plans``      runnable jobs: read tables, run an analysis, write
* ``tracewright.streaming``  the same analyses over shards that arrive as a stream

Every analysis is a lazy DataFrame expression; nothing collects to the
driver, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
