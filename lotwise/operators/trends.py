"""Reports for managers: takings, slow sellers, feed delays, repeat buyers,
popular features, stock over time and the turnover of each model.

An accepted sale is one that the sales ingest inserts: valid, and the first
valid one of its car. Ranks and medians are taken from exact row numbers over
range partitions, so a store, buyer or model with very many rows is never
gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import folded, full_name
from lotwise.operators.changes import attach_features, ingest_purchases
from lotwise.operators.ids import rank_within
from lotwise.operators.inventory import available_cars, sold_vehicle_ids
from lotwise.operators.joins import salted_join
from lotwise.operators.sales import distinct_sales, sales_with_store
from lotwise.sources.tables import Tables


def utc_date(stamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86_400).cast("int"))


def accepted_sales(t: Tables) -> DataFrame:
    return ingest_purchases(t.purchases, t.user_accounts, t.vehicles).sales


def _year_month(day: str) -> list[Column]:
    return [F.year(day).alias("sale_year"), F.month(day).alias("sale_month")]


def store_month_sales_revenue(t: Tables) -> DataFrame:
    """Number, total and average price of the accepted sales per store and
    month."""
    sales = accepted_sales(t).select("trans_id", "vehicle_id", "purchase_date", "sale_price")
    total = F.sum("sale_price").cast("decimal(20,2)")
    return (
        sales_with_store(t, sales)
        .groupBy("store_id", *_year_month("purchase_date"))
        .agg(F.count(F.lit(1)).alias("valid_sales"), total.alias("total_sales"))
        .withColumn("average_price", F.col("total_sales").cast("double") / F.col("valid_sales"))
    )


def stale_inventory(t: Tables, as_of: dt.date) -> DataFrame:
    """Unsold cars of each store with their days on the lot, ranked by how
    long they have been listed."""
    listed = utc_date("created_stamp")
    cars = available_cars(t).where(listed <= F.lit(as_of)).select(
        "store_id", "vehicle_id", "brand", "model", "year", "price", "created_stamp",
        F.date_diff(F.lit(as_of), listed).alias("days_on_lot"),
    )
    known = salted_join(cars, t.stores.select("store_id", "store_name"), "store_id", "vehicle_id")
    return rank_within(known, "store_id", ["created_stamp", "vehicle_id"], "age_rank").select(
        "store_id", "store_name", "age_rank", "vehicle_id", "brand", "model", "year", "price", "days_on_lot"
    )


def late_sales_report(t: Tables, max_days: int = 7) -> DataFrame:
    """Per store and month, the sales that reached the feed more than
    ``max_days`` days after the purchase, and the longest delay."""
    dated = t.purchases.where(F.col("purchase_date").isNotNull())
    delay = F.date_diff(utc_date("created_stamp"), "purchase_date")
    return (
        sales_with_store(t, distinct_sales(dated, "vehicle_id", "purchase_date", "created_stamp"))
        .withColumn("delay", delay)
        .groupBy("store_id", *_year_month("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("total_sales"),
            F.count_if(F.col("delay") > max_days).alias("late_sales"),
            F.max("delay").alias("longest_delay_days"),
        )
    )


def buyer_purchase_history(t: Tables) -> DataFrame:
    """Accepted sales of every buyer, numbered by date."""
    buyers = t.user_accounts.select(
        F.col("user_id").alias("buyer_id"), full_name("first_name", "last_name").alias("buyer_name"), "user_role"
    )
    numbered = rank_within(
        accepted_sales(t).select("buyer_id", "trans_id", "vehicle_id", "purchase_date", "sale_price"),
        "buyer_id",
        ["purchase_date", "trans_id"],
        "purchase_number",
    )
    return numbered.join(buyers, "buyer_id").select(
        "buyer_id", "buyer_name", "user_role", "purchase_number", "trans_id", "vehicle_id", "purchase_date", "sale_price"
    )


def feature_popularity(t: Tables) -> DataFrame:
    """Available and sold cars that carry each feature. Features whose names
    differ in case or accents only are one."""
    named = t.vehicle_features.withColumn("_name", folded("feature_name"))
    groups = named.groupBy("_name").agg(F.min(F.struct("feature_id", "feature_name")).alias("_first"))
    ids = named.join(groups, "_name").select("feature_id", F.col("_first.feature_id").alias("group_id"))
    carried = (
        attach_features(t.vehicle_feature_map, t.vehicle_features, t.vehicles)
        .vehicle_feature_map.join(F.broadcast(ids), "feature_id")
        .select("group_id", "vehicle_id")
        .distinct()
        .join(sold_vehicle_ids(t.purchases).withColumn("_sold", F.lit(True)), "vehicle_id", "left")
        .groupBy("group_id")
        .agg(F.count_if(F.col("_sold").isNull()).alias("available_cars"), F.count("_sold").alias("sold_cars"))
    )
    return groups.select("_first.*").join(carried, F.col("feature_id") == F.col("group_id"), "left").select(
        "feature_id",
        "feature_name",
        F.coalesce("available_cars", F.lit(0)).alias("available_cars"),
        F.coalesce("sold_cars", F.lit(0)).alias("sold_cars"),
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def store_stock_movements(t: Tables, last_month: dt.date) -> DataFrame:
    """Each store's stock month by month up to the month of ``last_month``:
    cars at the start, listed, sold and at the end."""
    last = last_month.year * 12 + last_month.month - 1
    sold = accepted_sales(t).select("vehicle_id", _month_number(F.col("purchase_date")).alias("_sold"))
    cars = t.vehicles.select("vehicle_id", "store_id", _month_number(utc_date("created_stamp")).alias("_in"))
    cars = salted_join(cars, t.stores.select("store_id"), "store_id", "vehicle_id", "left_semi")
    moves = (
        cars.join(sold, "vehicle_id", "left")
        .select(
            "store_id",
            F.explode(
                F.array(
                    F.struct(F.col("_in").alias("month"), F.lit(1).alias("listed"), F.lit(0).alias("sold")),
                    # A sale dated before the listing leaves in the month of the listing.
                    F.struct(
                        F.when(F.col("_sold").isNotNull(), F.greatest("_in", "_sold")).alias("month"),
                        F.lit(0).alias("listed"),
                        F.lit(1).alias("sold"),
                    ),
                )
            ).alias("m"),
        )
        .where(F.col("m.month") <= last)
        .groupBy("store_id", "m.month")
        .agg(F.sum("m.listed").alias("listed_cars"), F.sum("m.sold").alias("sold_cars"))
    )
    months = moves.groupBy("store_id").agg(F.explode(F.sequence(F.min("month"), F.lit(last))).alias("month"))
    # One row per store and month from here on.
    so_far = Window.partitionBy("store_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    listed, left = (F.coalesce(c, F.lit(0)) for c in ("listed_cars", "sold_cars"))
    return (
        months.join(moves, ["store_id", "month"], "left")
        .select("store_id", "month", listed.alias("listed_cars"), left.alias("sold_cars"))
        .withColumn("closing_cars", F.sum(F.col("listed_cars") - F.col("sold_cars")).over(so_far))
        .select(
            "store_id",
            F.floor(F.col("month") / 12).cast("int").alias("stock_year"),
            (F.col("month") % 12 + 1).cast("int").alias("stock_month"),
            (F.col("closing_cars") - F.col("listed_cars") + F.col("sold_cars")).alias("opening_cars"),
            "listed_cars",
            "sold_cars",
            "closing_cars",
        )
    )


def medians(df: DataFrame, group: str, value: str, tie: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group; the mean of the middle two for
    an even number of values."""
    ranked = rank_within(df.where(F.col(value).isNotNull()), group, [value, tie], "_rank", "_n")
    middle = (F.col("_rank") * 2 >= F.col("_n")) & (F.col("_rank") * 2 <= F.col("_n") + 2)
    return ranked.where(middle).groupBy(group).agg(F.avg(value).alias(name))


def car_models(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Brands and models as on their first car (``_first``), and the cars with
    the id of that car (``group_id``)."""
    named = t.vehicles.where("brand is not null and model is not null").withColumns(
        {"_brand": folded("brand"), "_model": folded("model")}
    )
    models = named.groupBy("_brand", "_model").agg(F.min(F.struct("vehicle_id", "brand", "model")).alias("_first"))
    cars = named.join(models, ["_brand", "_model"]).select(
        "vehicle_id", "store_id", "price", "created_stamp", F.col("_first.vehicle_id").alias("group_id")
    )
    return models, cars


def days_to_sell() -> Column:
    """Days from a car's listing to its sale; 0 for a sale dated earlier."""
    return F.greatest(F.date_diff("purchase_date", utc_date("created_stamp")), F.lit(0)).cast("double")


def model_turnover(t: Tables) -> DataFrame:
    """Per brand and model with a sale: cars sold, how fast, how far below the
    asking price, and how many are left."""
    models, cars = car_models(t)
    sales = accepted_sales(t).select("vehicle_id", "purchase_date", "sale_price").join(cars, "vehicle_id").select(
        "group_id",
        "vehicle_id",
        days_to_sell().alias("days"),
        F.when(F.col("price") > 0, ((F.col("price") - F.col("sale_price")).cast("double") / F.col("price").cast("double"))).alias("discount"),
    )
    sold = sales.groupBy("group_id").agg(F.count(F.lit(1)).alias("cars_sold"))
    left = (
        cars.join(sold_vehicle_ids(t.purchases), "vehicle_id", "left_anti")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("available_cars"))
    )
    return (
        models.select(F.col("_first.vehicle_id").alias("group_id"), "_first.brand", "_first.model")
        .join(sold, "group_id")
        .join(medians(sales, "group_id", "days", "vehicle_id", "median_days_to_sell"), "group_id", "left")
        .join(medians(sales, "group_id", "discount", "vehicle_id", "median_discount"), "group_id", "left")
        .join(left, "group_id", "left")
        .select(
            "brand", "model", "cars_sold", "median_days_to_sell", "median_discount",
            F.coalesce("available_cars", F.lit(0)).alias("available_cars"),
        )
    )


def time_to_sell_curves(t: Tables, as_of: dt.date) -> DataFrame:
    """Per brand and model, the share of cars still unsold after n days (the
    Kaplan-Meier estimate): a car without a sale up to ``as_of`` counts as at
    risk for the days it has been listed, and then as gone unsold."""
    models, cars = car_models(t)
    listed = utc_date("created_stamp")
    sales = accepted_sales(t).where(F.col("purchase_date") <= F.lit(as_of)).select("vehicle_id", "purchase_date")
    lasted = F.greatest(F.date_diff(F.coalesce("purchase_date", F.lit(as_of)), listed), F.lit(0))
    by_days = (
        cars.where(listed <= F.lit(as_of))
        .join(sales, "vehicle_id", "left")
        .groupBy("group_id", lasted.alias("days"))
        .agg(F.count(F.lit(1)).alias("cars"), F.count("purchase_date").alias("sold"))
    )
    # One row per model and number of days from here on.
    later = Window.partitionBy("group_id").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("group_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_days.withColumn("at_risk", F.sum("cars").over(later))
        .where("sold > 0")
        .withColumn("unsold_share", F.product(F.lit(1.0) - F.col("sold") / F.col("at_risk")).over(so_far))
        .join(models.select(F.col("_first.vehicle_id").alias("group_id"), "_first.brand", "_first.model"), "group_id")
        .select("brand", "model", "days", "at_risk", "sold", "unsold_share")
    )
