"""The most similar cars still available, for shoppers who came too late.

Cars are points: price, year and mileage, each worth a fixed number of cents.
The points of a body style are cut into blocks of a few thousand cars. A sold
car is first compared with its own block; what it finds there bounds how far
away a closer car can be, and only blocks within that distance are looked at as
well. The result is exact. Sold cars that are the same point are looked up
once, and a block that many of them need is copied for each few thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import folded
from lotwise.operators.inventory import available_listing, sold_vehicle_ids
from lotwise.operators.joins import salted_join
from lotwise.sources.tables import Tables

CENTS = {"price": 100, "year": 200_000, "mileage": 10}
POINT = ["style", "price", "year", "mileage"]
BLOCK_CARS = 4_000
# Cars of a block that are compared at once.
CORNER_CARS = 100
# Cars, about, whose places decide where blocks are cut.
SAMPLED_CARS = 200_000
ANYWHERE = 1 << 62

# A block's number, or a cut: dimension, first value above it, both sides.
Blocks = int | tuple[int, int, "Blocks", "Blocks"]


def cut_blocks(points: np.ndarray, cars: float, block_cars: int, number: int = 1) -> Blocks:
    """Halve a space that holds about ``cars`` cars, spread like ``points``."""
    if cars <= block_cars or len(points) < 2 or not np.ptp(points, axis=0).any():
        return number
    dim = int(np.argmax(points.std(axis=0)))
    values = points[:, dim]
    middle = int(np.median(values))
    if middle <= values.min():
        middle = int(values[values > values.min()].min())
    low = values < middle
    below, above = (cut_blocks(points[side], cars * side.mean(), block_cars, 2 * number + i) for i, side in enumerate((low, ~low)))
    return dim, middle, below, above


def blocks_within(blocks: Blocks, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Each block with the points that lie no further from it than their
    radius. With radius 0 that is the block they are in."""
    left = [(blocks, np.arange(len(points)), np.zeros(points.shape, np.int64))]
    while left:
        part, rows, away = left.pop()
        if isinstance(part, int):
            yield rows, part
            continue
        dim, middle, below, above = part
        values = points[rows, dim]
        for side, gap in ((below, values - middle + 1), (above, middle - values)):
            gaps = away.copy()
            gaps[:, dim] = np.maximum(gaps[:, dim], gap)
            near = gaps.sum(axis=1) <= radius[rows]
            if near.any():
                left.append((side, rows[near], gaps[near]))


def _points(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table.column(c).to_numpy() for c in CENTS], axis=1)


def in_blocks(df: DataFrame, styles: dict[str, Blocks]) -> DataFrame:
    """A row of ``df`` for each ``block`` within its ``radius``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, radius = _points(batch), batch.column("radius").to_numpy()
            names = batch.column("style").dictionary_encode()
            rows, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i, style in enumerate(names.dictionary.to_pylist()):
                own = np.flatnonzero(names.indices.to_numpy() == i)
                for found, number in blocks_within(styles.get(style, 1), points[own], radius[own]):
                    rows.append(own[found])
                    numbers.append(np.full(len(found), number))
            yield batch.take(pa.array(np.concatenate(rows))).append_column("block", pa.array(np.concatenate(numbers), pa.int64()))

    types = ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
    return df.mapInArrow(run, f"{types}, block long")


def closest_places(places: np.ndarray, points: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the ``limit`` closest places, ties going to the lower one:
    their numbers, and distances that rise (``ANYWHERE`` where there are fewer).

    The places are cut into corners of about a hundred. A point is compared with
    its own corner, then with those that can still hold a closer place."""
    corners = cut_blocks(places, len(places), CORNER_CARS)
    members = {number: np.sort(rows) for rows, number in blocks_within(corners, places, np.zeros(len(places), np.int64))}
    found = np.full((len(points), limit), len(places))
    distances = np.full((len(points), limit), ANYWHERE)
    own = np.zeros(len(points), np.int64)

    def compare(rows: np.ndarray, number: int) -> None:
        near = members.get(number, np.empty(0, np.int64))
        step = max(1, 1_000_000 // max(1, len(near)))
        for first in range(0, len(rows) if len(near) else 0, step):
            some = rows[first : first + step]
            away = sum(np.abs(points[some, d, None] - places[None, near, d]) for d in range(points.shape[1]))
            closer = away.min(axis=1) <= distances[some, -1]
            some, away = some[closer], away[closer]
            order = np.argsort(away, axis=1, kind="stable")[:, :limit]
            cars = np.concatenate([found[some], near[order]], axis=1)
            away = np.concatenate([distances[some], np.take_along_axis(away, order, axis=1)], axis=1)
            best = np.lexsort((cars, away), axis=1)[:, :limit]
            found[some] = np.take_along_axis(cars, best, axis=1)
            distances[some] = np.take_along_axis(away, best, axis=1)

    for rows, number in blocks_within(corners, points, np.zeros(len(points), np.int64)):
        own[rows] = number
        compare(rows, number)
    # The distances shrink while the other corners are looked at.
    for rows, number in blocks_within(corners, points, distances[:, -1]):
        compare(rows[own[rows] != number], number)
    return found, distances


def _closest(limit: int):
    def run(asked: pa.Table, cars: pa.Table) -> pa.Table:
        """The ``limit`` closest cars of a block for each point."""
        cars = cars.sort_by("vehicle_id")
        found, distances = closest_places(_points(cars), _points(asked), limit)
        rows, places = np.nonzero(distances < ANYWHERE)
        near = asked.select(POINT).take(pa.array(rows))
        near = near.append_column("similar_vehicle_id", cars.column("vehicle_id").take(pa.array(found[rows, places])))
        return near.append_column("distance", pa.array(distances[rows, places], pa.int64()))

    return run


def _compare(asked: DataFrame, cars: DataFrame, limit: int, block_cars: int) -> DataFrame:
    """The closest cars of the ``block`` in each row of ``asked``."""
    key = ["style", "block"]
    parts = asked.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_cars).alias("parts"))
    asked = asked.join(parts, key).withColumn("part", F.pmod(F.xxhash64(*POINT), "parts")).drop("parts")
    copies = cars.join(parts, key).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    kinds = "style string, price long, year long, mileage long, similar_vehicle_id long, distance long"
    return asked.groupBy(*key, "part").cogroup(copies.groupBy(*key, "part")).applyInArrow(_closest(limit), kinds)


def similar_available_cars(t: Tables, limit: int = 5, block_cars: int = BLOCK_CARS) -> DataFrame:
    """For every sold car the ``limit`` closest available cars of its body
    style: ``vehicle_id``, ``similar_rank``, ``similar_vehicle_id`` and
    ``distance`` in dollars. Cars without a price, year, mileage or body style
    take no part."""
    spelled = t.vehicles.select("body_style").where("body_style is not null").distinct()
    styles = spelled.join(
        spelled.groupBy(folded("body_style").alias("same")).agg(F.min("body_style").alias("style")), folded("body_style") == F.col("same")
    ).select("body_style", "style")

    def placed(cars: DataFrame) -> DataFrame:
        cents = [(F.col(c).cast("decimal(20,2)") * n).cast("long").alias(c) for c, n in CENTS.items()]
        known = cars.where("price is not null and year is not null and mileage is not null")
        return salted_join(known, styles, "body_style", "vehicle_id").select(F.col("vehicle_id").cast("long"), "style", *cents, F.lit(0).cast("long").alias("radius"))

    # Of cars that are the same point, only the first few can be among the closest.
    first = F.row_number().over(Window.partitionBy(POINT).orderBy("vehicle_id"))
    cars = placed(available_listing(t)).withColumn("n", first).where(F.col("n") <= limit).drop("n").checkpoint()
    sold = placed(t.vehicles.join(sold_vehicle_ids(t.purchases), "vehicle_id", "left_semi")).checkpoint()

    sizes = {r.style: r["count"] for r in cars.groupBy("style").count().where(F.col("count") > block_cars).collect()}
    one_in = sum(sizes.values()) // SAMPLED_CARS + 1
    sample = cars.where(F.pmod(F.xxhash64("vehicle_id"), F.lit(one_in)) == 0).select(POINT).toArrow()
    names, points = np.array(sample.column("style").to_pylist(), object), _points(sample)
    blocks = {style: cut_blocks(points[names == style], n, block_cars) for style, n in sizes.items()}

    cars = in_blocks(cars, blocks).checkpoint()
    asked = in_blocks(sold.select(*POINT, "radius").distinct(), blocks).checkpoint()
    near = _compare(asked, cars, limit, block_cars).checkpoint()
    reach = near.groupBy(POINT).agg(F.when(F.count(F.lit(1)) >= limit, F.max("distance")).alias("reach"))
    further = asked.withColumnRenamed("block", "own").drop("radius").join(reach, POINT, "left")
    further = in_blocks(further.withColumn("radius", F.coalesce("reach", F.lit(ANYWHERE))), blocks).where("block != own")
    closest = Window.partitionBy(POINT).orderBy("distance", "similar_vehicle_id")
    best = (
        near.unionByName(_compare(further, cars, limit, block_cars))
        .withColumn("similar_rank", F.row_number().over(closest).cast("long"))
        .where(F.col("similar_rank") <= limit)
    )
    dollars = (F.col("distance").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return sold.join(best, POINT).select("vehicle_id", "similar_rank", "similar_vehicle_id", dollars.alias("distance"))
