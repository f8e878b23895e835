"""Sale prices learned from past sales.

The logarithm of a sale price is read as an overall mean plus an effect of the
car's year, of its brand and of its model. Effects are averages of what the
earlier ones leave open, drawn towards zero when few sales support them, so a
car with an unknown or odd value simply lacks that effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ids import rank_within
from lotwise.operators.inventory import sold_vehicle_ids
from lotwise.operators.joins import salted_join
from lotwise.operators.trends import accepted_sales
from lotwise.sources.tables import Tables

EFFECTS = ("year", "brand", "model")
# Sales that pull an effect as strongly towards zero as one sale away from it.
CAUTION = 3


def _value(effect: str) -> Column:
    return F.lower(F.trim(F.col(effect).cast("string")))


def learn_prices(t: Tables, before: dt.date) -> DataFrame:
    """The price effects (``effect``, ``value``, ``log_price``) learned from
    the accepted sales before a day. The overall mean has effect 'all'."""
    cars = t.vehicles.select("vehicle_id", *[_value(e).alias(e) for e in EFFECTS])
    sales = accepted_sales(t).where(F.col("purchase_date") < F.lit(before))
    rest = sales.join(cars, "vehicle_id").select(*EFFECTS, F.log("sale_price").alias("rest"))
    mean = rest.agg(F.avg("rest")).first()[0] or 0.0
    learned = t.vehicles.sparkSession.createDataFrame([("all", "", mean)], "effect string, value string, log_price double")
    rest = rest.withColumn("rest", F.col("rest") - mean)
    for effect in EFFECTS:
        sizes = rest.where(F.col(effect).isNotNull()).groupBy(effect).agg(
            (F.sum("rest") / (F.count(F.lit(1)) + CAUTION)).alias("log_price")
        )
        learned = learned.unionByName(sizes.select(F.lit(effect).alias("effect"), F.col(effect).alias("value"), "log_price"))
        rest = rest.join(sizes, effect, "left").select(
            *EFFECTS, (F.col("rest") - F.coalesce("log_price", F.lit(0.0))).alias("rest")
        )
    return learned


def estimate_prices(vehicles: DataFrame, learned: DataFrame) -> DataFrame:
    """``vehicle_id`` and ``estimated_price`` of every car."""
    mean = learned.where("effect = 'all'").first().log_price
    cars = vehicles.select("vehicle_id", *[_value(e).alias(e) for e in EFFECTS])
    for effect in EFFECTS:
        sizes = learned.where(F.col("effect") == effect).select(F.col("value").alias(effect), F.col("log_price").alias(f"_{effect}"))
        cars = cars.join(sizes, effect, "left")
    log_price = sum((F.coalesce(f"_{e}", F.lit(0.0)) for e in EFFECTS), F.lit(mean))
    return cars.select("vehicle_id", F.exp(log_price).alias("estimated_price"))


def price_change_candidates(t: Tables, learned: DataFrame, min_gap: float) -> DataFrame:
    """Unsold cars whose asking price lies at least ``min_gap`` (a share of the
    estimated sale price) above or below the estimate, ranked in their store by
    the size of the gap."""
    unsold = t.vehicles.where("price is not null").join(sold_vehicle_ids(t.purchases), "vehicle_id", "left_anti")
    gap = (F.col("price").cast("double") - F.col("estimated_price")) / F.col("estimated_price")
    far = (
        salted_join(unsold, t.stores.select("store_id"), "store_id", "vehicle_id", "left_semi")
        .join(estimate_prices(t.vehicles, learned), "vehicle_id")
        .withColumn("price_gap", gap)
        .where(F.abs("price_gap") >= min_gap)
        .select("store_id", "vehicle_id", "brand", "model", "year", "price", "estimated_price", "price_gap")
    )
    ranked = rank_within(far, "store_id", [F.abs("price_gap").desc(), "vehicle_id"], "gap_rank")
    return ranked.select("store_id", "gap_rank", *far.columns[1:])
