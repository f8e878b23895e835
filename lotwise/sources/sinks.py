"""Writing results: reports as JSON records, changed tables as Parquet.

Writes never replace an existing folder (``errorifexists``); a job that
changes tables writes a new snapshot next to the old one. Each write is
committed by Spark's file commit protocol, so a retried task or a lost
executor does not leave partial rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.model import SECRET_COLUMNS


class SecretColumnError(ValueError):
    """A report about to be written carries a secret column."""


def _no_secrets(df: DataFrame) -> None:
    leaked = [c for c in df.columns if c.lower() in SECRET_COLUMNS]
    if leaked:
        raise SecretColumnError(f"refusing to write secret columns {leaked}")


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as JSON records, one object per row, NULL fields kept
    as null. Part files follow the DataFrame's partition order, so a sorted
    report stays sorted across files."""
    _no_secrets(df)
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by ``write_report`` back in its written order."""
    df = spark.read.schema(schema).json(path)
    names = df.columns
    return (
        df.withColumn("_file", F.input_file_name())
        .withColumn("_block", F.input_file_block_start())
        .withColumn("_row", F.monotonically_increasing_id())
        .orderBy("_file", "_block", "_row")
        .select(*names)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table snapshot to a new folder."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a table and hand back a DataFrame over the written files, which
    cuts the lineage: later steps read the snapshot instead of recomputing
    the plan that made it."""
    write_table(df, path, fmt)
    return spark.read.schema(df.schema).format(fmt).load(path)


def write_result(df: DataFrame, path: str, format: str = "json") -> None:
    """Write a result to a new folder: JSON records for reports (NULL
    fields kept, secrets refused), or any table format such as Parquet for
    changed tables."""
    if format == "json":
        write_report(df, path)
    else:
        write_table(df, path, format)
