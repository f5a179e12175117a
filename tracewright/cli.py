"""Run one trace job from the command line.

    python -m tracewright [JOB] [--root TABLES] [--out FOLDER] [--shards FIRST-LAST]

``--root`` names the folder holding the trace tables (``<name>.parquet``), or several with commas between.
Without a job or a root, the session settings ``spark.tracewright.job`` and
``spark.tracewright.root`` are used, so a job configured through
``spark-submit --conf`` runs with no arguments at all. ``--out`` sets the output
folder (default: under ``spark.checkpoint.dir``), ``--shards`` limits sharded tables.
The job's result is written as Parquet to a new folder under ``<out>/results/<JOB>``.
"""

import argparse

from pyspark.sql import SparkSession

from tracewright.plans import (approximate, attributes, bundle, efficiency, export, graph, hotspots, hygiene,
                               ingest, interruptions, learning, lifecycle, machines, refresh, scheduling,
                               sizing, state, timeline, usage)
from tracewright.plans.common import run_dest
from tracewright.sources.sinks import OUTPUT_CONF
from tracewright.sources.tables import SHARDS_CONF

JOB_CONF = "spark.tracewright.job"
ROOT_CONF = "spark.tracewright.root"
_MODULES = (machines, scheduling, usage, lifecycle, hygiene, timeline, attributes, ingest, state,
            graph, approximate, export, bundle, learning, efficiency, interruptions, sizing,
            hotspots, refresh)


def jobs() -> dict:
    """Every batch job by name: public functions of the job modules taking (spark, root)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None)
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "root")):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tracewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help=", ".join(sorted(jobs())))
    parser.add_argument("--root", help="folder of the trace tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--shards", help="range of shards, such as 0-99")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tracewright").getOrCreate()
    job = args.job or spark.conf.get(JOB_CONF, None)
    if job not in jobs():
        parser.error(f"name one of the jobs, or set {JOB_CONF}: {', '.join(sorted(jobs()))}")
    if args.shards:
        spark.conf.set(SHARDS_CONF, args.shards)
    if args.out:
        spark.conf.set(OUTPUT_CONF, args.out)
    root = args.root or spark.conf.get(ROOT_CONF, None)
    if not root:
        parser.error(f"give --root or set {ROOT_CONF}")
    jobs()[job](spark, root).write.parquet(run_dest(spark, f"results/{job}"))


if __name__ == "__main__":
    main()
