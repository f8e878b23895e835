"""Report jobs: read the stored tables from a folder and return one report.

Each job takes ``(spark, source)``, where ``source`` holds one
``<table>.parquet`` per stored table, and returns a lazy DataFrame; the
caller decides whether to show, collect or write it. Parameters default to
the dashboard's standing settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import accounts, alerts, exports, inventory, sales, search, similar, spelling, transfers, trends
from lotwise.session import shared_root
from lotwise.sources.tables import load_request_logs, load_tables

# The day the dashboard reports on; the monthly report covers its calendar
# month.
REPORT_DAY = dt.date(2026, 6, 15)
# The flagship store's ZIP, the most used ZIP filter on the dashboard.
FEATURED_ZIP = " 30501 "
# A standing faceted search: SUVs from 2018 on, $20,000-$45,000, with "ar"
# in the make or model. A year_to of 0 sets no upper year.
FEATURED_SEARCH = dict(
    text=" AR ", body="SUV", min_price=20000, max_price=45000, year_from=2018, year_to=0
)


def store_profile(spark: SparkSession, source: str) -> DataFrame:
    return inventory.store_profile(load_tables(spark, source))


def vehicle_availability(spark: SparkSession, source: str) -> DataFrame:
    return inventory.vehicle_availability(load_tables(spark, source))


def standardize_vehicle_enums(spark: SparkSession, source: str) -> DataFrame:
    return inventory.standardize_vehicle_enums(load_tables(spark, source).vehicles)


def available_inventory_by_body_type(spark: SparkSession, source: str) -> DataFrame:
    return inventory.available_inventory_by_body_type(load_tables(spark, source))


def monthly_sales_by_body_type(
    spark: SparkSession, source: str, as_of: dt.date | str = REPORT_DAY
) -> DataFrame:
    return sales.monthly_sales_by_body_type(load_tables(spark, source), as_of)


def high_performing_stores(
    spark: SparkSession, source: str, threshold: int = sales.HIGH_PERFORMANCE_THRESHOLD
) -> DataFrame:
    return sales.high_performing_stores(load_tables(spark, source), threshold)


def store_month_sales_counts(spark: SparkSession, source: str) -> DataFrame:
    return sales.store_month_sales_counts(load_tables(spark, source))


def monthly_sales_all_months(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_sales_all_months(load_tables(spark, source))


def store_inventory_balance(spark: SparkSession, source: str) -> DataFrame:
    return inventory.store_inventory_balance(load_tables(spark, source))


def available_vehicles(spark: SparkSession, source: str) -> DataFrame:
    return inventory.available_vehicles(load_tables(spark, source))


def available_vehicles_in_zip(spark: SparkSession, source: str, zip_code: str = FEATURED_ZIP) -> DataFrame:
    return inventory.available_vehicles(load_tables(spark, source), zip_code)


def search_vehicles(spark: SparkSession, source: str, **params) -> DataFrame:
    listing = inventory.available_vehicles(load_tables(spark, source))
    return search.search_vehicles(listing, **{**FEATURED_SEARCH, **params})


def admin_vehicle_list(spark: SparkSession, source: str) -> DataFrame:
    return inventory.admin_vehicle_list(load_tables(spark, source))


def recent_transactions(spark: SparkSession, source: str, limit: int = sales.RECENT_SALES_LIMIT) -> DataFrame:
    return sales.recent_transactions(load_tables(spark, source), limit)


def recent_transactions_by_store(
    spark: SparkSession, source: str, limit: int = sales.RECENT_SALES_LIMIT
) -> DataFrame:
    return sales.recent_transactions_by_store(load_tables(spark, source), limit)


def store_zips(spark: SparkSession, source: str) -> DataFrame:
    return inventory.store_zips(load_tables(spark, source))


def store_list(spark: SparkSession, source: str) -> DataFrame:
    return inventory.store_list(load_tables(spark, source))


def vehicle_listing_export(spark: SparkSession, source: str) -> DataFrame:
    return exports.vehicle_listing_export(inventory.available_vehicles(load_tables(spark, source)))


def transaction_export(spark: SparkSession, source: str) -> DataFrame:
    return exports.transaction_export(sales.sale_details(load_tables(spark, source)))


def store_performance_export(spark: SparkSession, source: str) -> DataFrame:
    return exports.store_performance_export(sales.high_performing_stores(load_tables(spark, source)))


def search_listing_export(
    spark: SparkSession, source: str, zip_code: str = FEATURED_ZIP.strip(), **params
) -> DataFrame:
    """Search one ZIP's listing and format the hits, in one plan."""
    listing = inventory.available_vehicles(load_tables(spark, source), zip_code)
    found = search.search_vehicles(listing, **{**FEATURED_SEARCH, **params})
    return exports.vehicle_listing_export(found)


def search_match_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the unsold cars each logged dashboard search finds."""
    shared_root(spark)
    listing = inventory.available_listing(load_tables(spark, source))
    return search.search_match_counts(
        listing, load_request_logs(spark, source).search_requests, stage=lambda df: df.checkpoint()
    )


# The last day of the data that the standing trend reports cover.
TREND_DAY = dt.date(2026, 6, 30)


def store_month_sales_revenue(spark: SparkSession, source: str) -> DataFrame:
    return trends.store_month_sales_revenue(load_tables(spark, source))


def stale_inventory(spark: SparkSession, source: str, as_of: dt.date = TREND_DAY) -> DataFrame:
    return trends.stale_inventory(load_tables(spark, source), as_of)


def late_sales_report(spark: SparkSession, source: str, max_days: int = 7) -> DataFrame:
    return trends.late_sales_report(load_tables(spark, source), max_days)


def buyer_purchase_history(spark: SparkSession, source: str) -> DataFrame:
    return trends.buyer_purchase_history(load_tables(spark, source))


def feature_popularity(spark: SparkSession, source: str) -> DataFrame:
    return trends.feature_popularity(load_tables(spark, source))


def store_stock_movements(spark: SparkSession, source: str, last_month: dt.date = TREND_DAY) -> DataFrame:
    return trends.store_stock_movements(load_tables(spark, source), last_month)


def model_turnover(spark: SparkSession, source: str) -> DataFrame:
    return trends.model_turnover(load_tables(spark, source))


def time_to_sell_curves(spark: SparkSession, source: str, as_of: dt.date = TREND_DAY) -> DataFrame:
    return trends.time_to_sell_curves(load_tables(spark, source), as_of)


def saved_search_alerts(spark: SparkSession, source: str, day: dt.date = TREND_DAY, limit: int = 10) -> DataFrame:
    """The cars newly listed on ``day`` that each logged search meets."""
    listing = alerts.new_listings(load_tables(spark, source), day)
    return alerts.saved_search_alerts(listing, load_request_logs(spark, source).search_requests, limit)


def search_spelling_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """The nearest brand or model for searched texts that no unsold car has."""
    shared_root(spark)
    listing = inventory.available_listing(load_tables(spark, source))
    return spelling.search_spelling_suggestions(listing, load_request_logs(spark, source).search_requests)


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    return accounts.linked_accounts(load_tables(spark, source).user_accounts)


def similar_available_cars(spark: SparkSession, source: str, limit: int = 5) -> DataFrame:
    """The closest available cars to every sold one."""
    shared_root(spark)
    return similar.similar_available_cars(load_tables(spark, source), limit)


def store_transfer_suggestions(spark: SparkSession, source: str, as_of: dt.date = TREND_DAY) -> DataFrame:
    """Unsold cars and the store in which their model sells much faster."""
    return transfers.store_transfer_suggestions(load_tables(spark, source), as_of)
