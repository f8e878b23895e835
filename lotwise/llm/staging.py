"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import new_run_dir


def stage_files(df: DataFrame, name: str) -> str:
    """The fresh shared folder to which ``df`` is written as Parquet."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    The result survives lost executors and is computed once, however often
    it is read.
    """
    return df.sparkSession.read.schema(df.schema).parquet(stage_files(df, name))


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stage_files` returned, once nothing reads it
    any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
