"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cellprint.tables import shared_work_dir


def saved(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back, so that later jobs neither recompute it nor depend on the
    executors that made it. Spark reads thousands of rows of a file at once:
    ``rows_per_file`` limits them where a row holds megabytes (0: no limit).

    Spark deletes the shuffle files of finished jobs when the driver's JVM
    collects its garbage, which may be half an hour later. It is asked to do so
    here, so that work in many steps holds the disk space of one step only.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``saved``, for a table that only the steps inside the ``with`` block
    read: its folder, made here, is removed at the end of the block. Results
    that outlive the block must have been written by then."""
    spark = df.sparkSession
    path = shared_work_dir(spark, purpose)
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
