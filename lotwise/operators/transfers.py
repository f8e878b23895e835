"""Cars that would sell faster in another store."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ids import rank_within
from lotwise.operators.inventory import sold_vehicle_ids
from lotwise.operators.joins import salted_join
from lotwise.operators.trends import accepted_sales, car_models, days_to_sell, medians
from lotwise.session import shared_root
from lotwise.sources.tables import Tables

# Days up to the report's day whose sales tell how many cars a store can take.
ROOM_DAYS = 90


def _send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each car to the fastest store with room left. Every model's rows
    come together: first its stores (``room`` above 0), fastest first, then its
    cars in their order."""
    model, stores = None, deque()
    for batch in batches:
        sent = []
        for row in batch.itertuples(index=False):
            if row.group_id != model:
                model, stores = row.group_id, deque()
            if row.room:
                stores.append([row.speed, row.store_id, row.room])
            elif stores and stores[0][0] < row.speed / 2:
                speed, store, room = stores[0]
                sent.append((row.vehicle_id, row.store_id, store, row.speed, speed))
                stores[0][2] -= 1
                if room == 1:
                    stores.popleft()
        yield pd.DataFrame(sent, columns=["vehicle_id", "from_store_id", "to_store_id", "from_median_days", "to_median_days"])


def store_transfer_suggestions(t: Tables, as_of: dt.date, min_sales: int = 3) -> DataFrame:
    """Unsold cars with a store that sells their model more than twice as fast.

    A store's speed is the median days to sell of its sales of the model, of
    which it needs ``min_sales``. It takes as many cars as it sold in the last
    90 days. Cars choose in the order of their listing.
    """
    shared_root(t.purchases.sparkSession)
    _, cars = car_models(t)
    cars = salted_join(cars, t.stores.select("store_id"), "store_id", "vehicle_id", "left_semi")
    place = F.struct("group_id", "store_id").alias("place")
    sales = accepted_sales(t).select("vehicle_id", "purchase_date").join(cars, "vehicle_id").select(
        place, "vehicle_id", "purchase_date", days_to_sell().alias("days")
    ).checkpoint()  # counted and ranked below
    recent = (F.col("purchase_date") > F.lit(as_of - dt.timedelta(days=ROOM_DAYS))) & (F.col("purchase_date") <= F.lit(as_of))
    stores = (
        sales.groupBy("place")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("room"))
        .where(F.col("n") >= min_sales)
        .join(medians(sales, "place", "days", "vehicle_id", "speed"), "place")
        .select("place.*", "speed", "room")
        .checkpoint()
    )
    takers = stores.where("room > 0")
    models = takers.groupBy("group_id").agg(F.min("speed").alias("fastest"), F.sum("room").alias("total_room"))
    waiting = (
        cars.join(sold_vehicle_ids(t.purchases), "vehicle_id", "left_anti")
        .join(stores.drop("room"), ["group_id", "store_id"])
        .join(models, "group_id")
        .where("fastest < speed / 2")
        .select(place, "vehicle_id", "created_stamp", "speed", "total_room")
    )
    # Cars of one store and model accept the same stores, so once one of them
    # stays, all later ones do. Those behind the model's total room never move,
    # and the one task that serves a model need not see them.
    first = rank_within(waiting, "place", ["created_stamp", "vehicle_id"], "turn").where("turn <= total_room")
    queue = first.select("place.*", "vehicle_id", "created_stamp", "speed", F.lit(0).cast("long").alias("room")).unionByName(
        takers.withColumns({"vehicle_id": F.lit(0).cast("long"), "created_stamp": F.lit(None).cast("timestamp")})
    )
    is_store = F.col("room") > 0
    ordered = queue.repartition("group_id").sortWithinPartitions(
        "group_id", is_store.desc(), "created_stamp", F.when(is_store, F.col("speed")), F.when(is_store, F.col("store_id")), "vehicle_id"
    )
    sent = ordered.drop("created_stamp").mapInPandas(
        _send, "vehicle_id long, from_store_id long, to_store_id long, from_median_days double, to_median_days double"
    )
    return t.vehicles.select("vehicle_id", "brand", "model").join(sent, "vehicle_id")
