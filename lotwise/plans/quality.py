"""Data-quality jobs over the stored tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import changes, quality
from lotwise.session import new_run_dir
from lotwise.sources.sinks import write_and_read
from lotwise.sources.tables import load_request_logs, load_tables, row_counts


def check_required(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_required(load_tables(spark, source))


def check_types(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_types(load_tables(spark, source))


def check_enums(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_enums(load_tables(spark, source))


def check_ranges(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_ranges(load_tables(spark, source))


def check_password_policy(spark: SparkSession, source: str, case_sensitive: bool = True) -> DataFrame:
    return quality.check_password_policy(load_tables(spark, source), case_sensitive)


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_unique_keys(load_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_foreign_keys(load_tables(spark, source))


def check_manager_store_links(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_manager_store_links(load_tables(spark, source))


def data_quality_audit(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Run every check and write the violation list as a Parquet table;
    returns the written list."""
    out_dir = out_dir or new_run_dir(spark, "data_quality_audit")
    audit = quality.data_quality_audit(load_tables(spark, source))
    return write_and_read(spark, audit, f"{out_dir}/violations")


def screen_vehicle_submissions(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    logs = load_request_logs(spark, source)
    return changes.screen_vehicle_submissions(logs.vehicle_submissions, t.stores)


def screen_account_requests(spark: SparkSession, source: str) -> DataFrame:
    return changes.screen_account_requests(load_request_logs(spark, source).account_requests)


def quarantine_invalid_rows(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Split every stored table into clean and quarantined rows and report
    the counts per table.

    The audit is written first, so the split reads it instead of
    recomputing it. Clean rows go to ``clean/<table>.parquet`` with the
    table's own columns, the others to ``quarantine/<table>.parquet`` with
    the rules they break. The counts come from the written files.
    """
    out_dir = out_dir or new_run_dir(spark, "quarantine_invalid_rows")
    t = load_tables(spark, source)
    audit = write_and_read(spark, quality.data_quality_audit(t), f"{out_dir}/violations")
    counts = []
    for table, (clean, rejected) in quality.split_quarantine(t, audit).items():
        clean = write_and_read(spark, clean, f"{out_dir}/clean/{table}.parquet")
        rejected = write_and_read(spark, rejected, f"{out_dir}/quarantine/{table}.parquet")
        one, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
        counts.append(clean.agg(one.alias("clean"), none.alias("rejected")).select(F.lit(table).alias("table_name"), "*"))
        counts.append(rejected.agg(none.alias("clean"), one.alias("rejected")).select(F.lit(table).alias("table_name"), "*"))
    return (
        quality.union_all(counts)
        .groupBy("table_name")
        .agg(F.sum("clean").alias("clean_rows"), F.sum("rejected").alias("quarantined_rows"))
    )


def load_tables_report(spark: SparkSession, source: str) -> DataFrame:
    """Load the eight stored tables under their declared schemas and count
    the rows read, repeats included."""
    return row_counts(load_tables(spark, source).items())


def load_request_batches(spark: SparkSession, source: str) -> DataFrame:
    """Load the four form-post logs as text and count the rows read."""
    return row_counts(load_request_logs(spark, source).items())
