"""Sales reports: the month's sales, store-months over all history, the
high-performing store-months and the latest sales.

A sale is one distinct trans_id of purchases: the raw feed carries exact
copies, which a map-side de-duplication folds away before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import full_name
from lotwise.operators.joins import salted_join
from lotwise.operators.inventory import PROFILE_COLUMNS, canonical_body_style, store_profile
from lotwise.sources.tables import Tables

HIGH_PERFORMANCE_THRESHOLD = 30
RECENT_SALES_LIMIT = 75

RECENT_COLUMNS = (
    "trans_id", "sale_price", "purchase_date", "buyer_name", "buyer_email", "vehicle_id",
    "brand", "model", "year", "body_style", "store_name",
)


def distinct_sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """One row per trans_id with the requested purchases columns. Rows that
    share a trans_id are exact copies, so any one of them stands for all."""
    cols = ["trans_id", *[c for c in columns if c != "trans_id"]]
    return purchases.select(*cols).dropDuplicates(["trans_id"])


def month_bounds(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First day of the calendar month of ``as_of`` and of the next month."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt


def sales_with_store(t: Tables, sales: DataFrame, *vehicle_columns: str) -> DataFrame:
    """Sales joined to their car and the car's existing store."""
    cars = t.vehicles.select("vehicle_id", "store_id", *vehicle_columns)
    return salted_join(sales.join(cars, "vehicle_id"), t.stores.select("store_id"), "store_id", "trans_id", "left_semi")


def monthly_sales_by_body_type(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Cars sold in the calendar month of ``as_of`` (default today) per store
    and body style, with the store header. The whole month counts, days
    after ``as_of`` included. The month is a date range, so the filter
    reaches the Parquet scan."""
    first, nxt = month_bounds(as_of or dt.date.today())
    # Copies of a trans_id are exact, so filtering before de-duplication is
    # the same and lets the date range reach the Parquet scan.
    in_month = t.purchases.where(
        (F.col("purchase_date") >= F.lit(first)) & (F.col("purchase_date") < F.lit(nxt))
    )
    sales = distinct_sales(in_month, "vehicle_id", "purchase_date")
    counts = (
        sales.join(t.vehicles.select("vehicle_id", "store_id", "body_style"), "vehicle_id")
        .select("store_id", canonical_body_style().alias("body_style"))
        .groupBy("store_id", "body_style")
        .agg(F.count(F.lit(1)).alias("cars_sold_this_month"))
    )
    return counts.join(store_profile(t), "store_id").select(
        *PROFILE_COLUMNS, "body_style", "cars_sold_this_month"
    )


def _dated_sales(t: Tables) -> DataFrame:
    return distinct_sales(t.purchases.where(F.col("purchase_date").isNotNull()), "vehicle_id", "purchase_date")


def store_month_sales_counts(t: Tables) -> DataFrame:
    """Sales per store and calendar month over all history."""
    return (
        sales_with_store(t, _dated_sales(t))
        .groupBy(
            "store_id",
            F.year("purchase_date").alias("sale_year"),
            F.month("purchase_date").alias("sale_month"),
        )
        .agg(F.count(F.lit(1)).alias("total_cars_sold"))
    )


def monthly_sales_all_months(t: Tables) -> DataFrame:
    """Sales per store, body style and calendar month over all history."""
    return (
        sales_with_store(t, _dated_sales(t), "body_style")
        .groupBy(
            "store_id",
            canonical_body_style().alias("body_style"),
            F.year("purchase_date").alias("sale_year"),
            F.month("purchase_date").alias("sale_month"),
        )
        .agg(F.count(F.lit(1)).alias("cars_sold"))
    )


def high_performing_stores(t: Tables, threshold: int = HIGH_PERFORMANCE_THRESHOLD) -> DataFrame:
    """Store-months with strictly more than ``threshold`` sales, with the
    store header."""
    months = store_month_sales_counts(t).where(F.col("total_cars_sold") > F.lit(threshold))
    return months.join(store_profile(t), "store_id").select(
        *PROFILE_COLUMNS, "sale_year", "sale_month", "total_cars_sold"
    )


def sale_details(t: Tables) -> DataFrame:
    """Every sale with an existing buyer, car and store, with the columns of
    the sales ledger (and store_id)."""
    sales = distinct_sales(t.purchases, "buyer_id", "vehicle_id", "sale_price", "purchase_date")
    buyers = t.user_accounts.select(
        F.col("user_id").alias("buyer_id"),
        full_name("first_name", "last_name").alias("buyer_name"),
        F.col("email").alias("buyer_email"),
    )
    cars = t.vehicles.select("vehicle_id", "brand", "model", "year", "body_style", "store_id")
    stores = t.stores.select("store_id", "store_name")
    with_car = sales.join(buyers, "buyer_id").join(cars, "vehicle_id")
    return salted_join(with_car, stores, "store_id", "trans_id").select("store_id", *RECENT_COLUMNS)


def newest_first() -> list[Column]:
    return [F.col("purchase_date").desc_nulls_last(), F.col("trans_id").desc()]


def recent_transactions(t: Tables, limit: int = RECENT_SALES_LIMIT) -> DataFrame:
    """The ``limit`` latest sales, newest purchase date first, ties broken
    by the higher trans_id.

    Only keys and dates are joined and ranked, as a per-partition top-k and a
    merge; names and car details are attached to the few rows that remain.
    """
    cars = salted_join(
        t.vehicles.select("vehicle_id", "store_id"), t.stores.select("store_id"), "store_id", "vehicle_id", "left_semi"
    )
    latest = (
        distinct_sales(t.purchases, "buyer_id", "vehicle_id", "purchase_date")
        .join(t.user_accounts.select(F.col("user_id").alias("buyer_id")), "buyer_id", "left_semi")
        .join(cars, "vehicle_id", "left_semi")
        .orderBy(*newest_first())
        .limit(limit)
        .select("trans_id", "buyer_id", "vehicle_id")
    )
    top = F.broadcast(latest)
    few = t.replace(
        purchases=t.purchases.join(top.select("trans_id"), "trans_id", "left_semi"),
        user_accounts=t.user_accounts.join(top.select(F.col("buyer_id").alias("user_id")), "user_id", "left_semi"),
        vehicles=t.vehicles.join(top.select("vehicle_id"), "vehicle_id", "left_semi"),
    )
    return sale_details(few).orderBy(*newest_first()).limit(limit).select(*RECENT_COLUMNS)


def recent_transactions_by_store(t: Tables, limit: int = RECENT_SALES_LIMIT) -> DataFrame:
    """Each store's ``limit`` latest sales.

    The rank filter lets Spark cut every map partition down to its own top
    ``limit`` per store before the shuffle, so even a store holding a large
    share of the sales sends at most ``limit`` rows per partition.
    """
    w = Window.partitionBy("store_id").orderBy(*newest_first())
    return (
        sale_details(t)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.lit(limit))
        .select("store_id", *RECENT_COLUMNS)
    )
