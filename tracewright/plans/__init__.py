"""Runnable jobs: each reads the trace tables under a root folder, runs one
analysis and returns (and where the job is a report, writes) its result.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs that
publish a report write it under :func:`tracewright.sources.output_root` and
return the rows read back from there.
"""
