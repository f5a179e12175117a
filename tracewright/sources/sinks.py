"""Writing reports and reading them back.

Reports are written as Parquet (or another Spark format), never added to an
earlier result. The default output folder comes from the session:
``spark.tracewright.outputDir`` if set, otherwise a ``tracewright`` folder under
``spark.checkpoint.dir``, the location that a cluster's machines share.
"""

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources.stored import shared_folder

OUTPUT_CONF = "spark.tracewright.outputDir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, taken from the session configuration."""
    out = spark.conf.get(OUTPUT_CONF, None)
    return out.rstrip("/") if out else f"{shared_folder(spark)}/tracewright"


def write_report(df: DataFrame, dest: str, fmt: str = "parquet", sort_by=None,
                 partition_by=None) -> None:
    """Writes a report to ``dest``, replacing what was there.

    ``sort_by`` orders the rows in the files (a small report becomes one
    ordered file); big outputs should leave it unset.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(dest)


def read_report(spark: SparkSession, dest: str, schema=None, fmt: str = "parquet",
                sort_by=None) -> DataFrame:
    """Reads a report written by :func:`write_report`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(dest)
    if sort_by:
        df = df.orderBy(*sort_by)
    return df
