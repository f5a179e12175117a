"""Intermediate tables in the folder that a cluster's machines share.

A job that runs over its own earlier results (rounds of a graph algorithm, a
table read more than once) writes them here, so that a lost executor costs a
re-read and never a recomputation from the start.
"""

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets a temporary folder for
    its lifetime. On a cluster an unset folder is an error: a machine's own disk
    is out of reach for the others.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local") or \
                spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="tracewright-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, in whatever store the path names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates a folder, and those above it, unless it is there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def _write(df: DataFrame, **options) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stored/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path), path


def store(df: DataFrame, **options) -> DataFrame:
    """Writes ``df`` as a new Parquet table in the shared folder and reads it back.

    The table is removed when the session's JVM ends. ``options`` are those of Spark's writer.
    """
    return _write(df, **options)[0]


@contextmanager
def stored(df: DataFrame):
    """Like :func:`store`, for a block of code; the table is removed at its end."""
    table, path = _write(df)
    try:
        yield table
    finally:
        remove_own(df.sparkSession, path)
