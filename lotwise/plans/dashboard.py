"""Dashboard jobs: SQL views over the tables, and the six dashboard results
from one snapshot written as JSON folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import inventory, sales
from lotwise.operators.joins import sized_join
from lotwise.plans.reports import REPORT_DAY
from lotwise.session import new_run_dir, shared_root
from lotwise.sources.sinks import write_report
from lotwise.sources.tables import load_tables, row_counts
from lotwise.sources.views import register_views as _register


def register_views(spark: SparkSession, source: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Register the eleven SQL views and count the rows each returns, read
    through SQL."""
    views = _register(load_tables(spark, source), as_of)
    frames = [(name, spark.sql(f"SELECT * FROM {name}")) for name in views]
    return row_counts(frames, name_col="view_name")


DASHBOARD_REPORTS = (
    "available_inventory_by_body_type",
    "monthly_sales_by_body_type",
    "high_performing_stores",
    "available_vehicles",
    "recent_transactions",
    "store_zips",
)


def dashboard_results(spark: SparkSession, source: str, as_of: dt.date | str = REPORT_DAY) -> dict[str, DataFrame]:
    """The six dashboard results, all planned over one load of the tables. The
    small sets that decide which cars are listed are computed here, once."""
    t = load_tables(spark, source)
    shared_root(spark)  # sets the checkpoint folder where none is set
    cars = inventory.available_cars(t, at_once=True)
    return {
        "available_inventory_by_body_type": inventory.available_inventory_by_body_type(t, cars),
        "monthly_sales_by_body_type": sales.monthly_sales_by_body_type(t, as_of),
        "high_performing_stores": sales.high_performing_stores(t),
        "available_vehicles": inventory.available_vehicles(t, cars=cars, join=sized_join),
        "recent_transactions": sales.recent_transactions(t),
        "store_zips": inventory.store_zips(t),
    }


def refresh_dashboard(
    spark: SparkSession, source: str, out_dir: str | None = None, as_of: dt.date | str = REPORT_DAY
) -> DataFrame:
    """Write each dashboard result as JSON records to ``out_dir/<report>``
    and count the rows written (read back from the folders)."""
    out = out_dir or new_run_dir(spark, "refresh_dashboard")
    frames = []
    for name, df in dashboard_results(spark, source, as_of).items():
        path = f"{out}/{name}"
        write_report(df, path)
        frames.append((name, spark.read.schema(df.schema).json(path)))
    return row_counts(frames, name_col="report_name").withColumnRenamed("row_count", "rows_written")
