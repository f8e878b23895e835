"""Display feeds: the catalogue of unsold cars, the sales ledger and the
store-performance list as plain text columns, ready for a web page or a
partner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.display import (
    DASH,
    DOT,
    money_text,
    month_label,
    non_empty_joined,
    or_dash,
    powertrain_text,
    us_date_text,
)
from lotwise.functions.text import trim_space

LISTING_EXPORT_COLUMNS = (
    "vehicle_id", "title", "details", "year", "price_text", "condition_text", "powertrain",
    "store_name", "store_address",
)


def vehicle_listing_export(listing: DataFrame) -> DataFrame:
    """Catalogue text for each listing row, in the listing's order."""
    title = trim_space(
        F.concat(F.coalesce("brand", F.lit("")), F.lit(" "), F.coalesce("model", F.lit("")))
    )
    return listing.select(
        "vehicle_id",
        F.when(title == F.lit(""), F.concat(F.lit("ID "), F.col("vehicle_id").cast("string")))
        .otherwise(title)
        .alias("title"),
        F.concat(
            F.coalesce(F.col("mileage").cast("string"), F.lit("")),
            F.lit(" mi · ext "),
            or_dash(F.col("exterior_color")),
        ).alias("details"),
        "year",
        money_text("price").alias("price_text"),
        or_dash(non_empty_joined(DOT, F.col("vehicle_condition"), F.col("body_style"))).alias(
            "condition_text"
        ),
        powertrain_text("fuel_type", "transmission", "drivetrain", "mpg", "range_miles").alias(
            "powertrain"
        ),
        "store_name",
        "store_address",
    )


def transaction_export(sales: DataFrame) -> DataFrame:
    """Ledger text for each sale row (as produced by ``sale_details``)."""
    year_text = F.when(F.col("year") != F.lit(0), F.col("year").cast("string"))
    return sales.select(
        "trans_id",
        us_date_text("purchase_date").alias("date_text"),
        or_dash(F.col("buyer_name")).alias("buyer_name"),
        F.coalesce("buyer_email", F.lit("")).alias("buyer_email"),
        or_dash(non_empty_joined(" ", F.col("brand"), F.col("model"), year_text)).alias("vehicle_text"),
        F.coalesce("body_style", F.lit("")).alias("body_style"),
        "store_name",
        money_text("sale_price").alias("price_text"),
    )


def store_performance_export(report: DataFrame) -> DataFrame:
    """The high-performing store-months with a 'June 2026' month label."""
    return report.select(
        "store_id",
        "store_name",
        "store_address",
        "manager_name",
        F.coalesce(month_label("sale_year", "sale_month"), F.lit(DASH)).alias("month_label"),
        "total_cars_sold",
    )
