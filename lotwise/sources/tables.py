"""Loading the stored tables and the raw request logs under their declared
schemas.

The file's own schema is compared with the declared one before any data is
read: a missing column or a different type stops the job with an error that
names the table. Extra columns are ignored. Rows are never altered here;
faults are left to the quality jobs.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.model import REQUEST_SCHEMAS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's file does not carry the declared columns and types."""


@dataclass(frozen=True)
class Tables:
    """The eight stored dealership tables as DataFrames."""

    zip_codes: DataFrame
    addresses: DataFrame
    user_accounts: DataFrame
    stores: DataFrame
    vehicles: DataFrame
    vehicle_features: DataFrame
    vehicle_feature_map: DataFrame
    purchases: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        return dataclasses.replace(self, **changes)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in dataclasses.fields(self)]


@dataclass(frozen=True)
class RequestLogs:
    """The four raw form-post logs as all-text DataFrames."""

    account_requests: DataFrame
    vehicle_submissions: DataFrame
    removal_requests: DataFrame
    search_requests: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in dataclasses.fields(self)]


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is present with the
    declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, name: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table under its declared schema after checking the file's."""
    try:
        found = spark.read.format(fmt).load(path).schema
    except Exception as exc:
        raise SchemaMismatch(f"table {name}: cannot read {path}: {exc}") from exc
    check_schema(name, found, schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> Tables:
    """Read the eight stored tables from ``source/<table>.<fmt>``."""
    return Tables(
        **{
            name: read_declared(spark, table_path(source, name, fmt), name, schema, fmt)
            for name, schema in TABLE_SCHEMAS.items()
        }
    )


def load_request_logs(spark: SparkSession, source: str, fmt: str = "parquet") -> RequestLogs:
    """Read the four form-post logs, every form field as text exactly as
    posted."""
    return RequestLogs(
        **{
            name: read_declared(spark, table_path(source, name, fmt), name, schema, fmt)
            for name, schema in REQUEST_SCHEMAS.items()
        }
    )


def load_tables_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    num_partitions: int = 64,
) -> Tables:
    """Read the eight tables from a database, each split into
    ``num_partitions`` range reads on its first key column."""
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        key = schema.fieldNames()[0]
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {name}) b", properties=properties)
            .first()
        )
        reader_opts = dict(properties)
        if isinstance(schema[key].dataType, T.LongType) and bounds and bounds["lo"] is not None:
            df = spark.read.jdbc(
                url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions, properties=reader_opts,
            )
        else:
            df = spark.read.jdbc(url, name, properties=reader_opts)
        check_schema(name, df.schema, schema)
        frames[name] = df.select(*[F.col(c) for c in schema.fieldNames()])
    return Tables(**frames)


def row_counts(frames: list[tuple[str, DataFrame]], name_col: str = "table_name") -> DataFrame:
    """One row per frame with its row count (0 for an empty frame), all
    counted in one job."""
    spark = frames[0][1].sparkSession
    parts = [df.select(F.lit(name).alias(name_col)) for name, df in frames]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy(name_col).agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame(
        [(i, n) for i, (n, _) in enumerate(frames)], f"_pos int, {name_col} string"
    )
    return (
        names.join(counts, name_col, "left")
        .select(name_col, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )
