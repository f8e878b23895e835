"""The closest available cars equal those found by comparing every pair. All
cars are made up for the test."""

import random
from decimal import Decimal

import numpy as np
import pytest

from lotwise.operators.similar import blocks_within, closest_places, cut_blocks, similar_available_cars

from .tables import car, make_tables, sale, store_world


@pytest.mark.parametrize("block_cars", [3, 40, 4000])
def test_closest_cars(spark, block_cars):
    """With many ties, equal cars, odd values and a style with few cars."""
    r = random.Random(21)
    cars = [
        car(
            i, store_id=r.choice([1, 2, 9]), body_style=r.choice(["SUV", "suv", "Sedan", "SUV", None] + ["Coupé", "coupe"] * (i % 20 == 0)),
            price=r.choice([None, Decimal("0.00"), Decimal("20000.10"), Decimal(r.randint(1, 60000))]),
            year=r.choice([None, 0, 2018, 2019, 2020]), mileage=r.choice([0, 15, r.randint(0, 90000)]),
        )
        for i in range(400)
    ]
    sales = [sale(j, r.randint(0, 210)) for j in range(200)]
    t = make_tables(spark, vehicles=cars, purchases=sales, **store_world((None, None)))
    sold = {s["vehicle_id"] for s in sales}
    style = lambda c: c["body_style"] and c["body_style"].lower().replace("é", "e")
    known = [c for c in cars if None not in (c["price"], c["year"], c["mileage"], c["body_style"])]
    away = lambda a, b: abs(a["price"] - b["price"]) + 2000 * abs(a["year"] - b["year"]) + Decimal("0.10") * abs(a["mileage"] - b["mileage"])
    expected = set()
    for a in known:
        if a["vehicle_id"] in sold:
            near = sorted((away(a, b), b["vehicle_id"]) for b in known if b["vehicle_id"] not in sold and b["store_id"] < 9 and style(a) == style(b))
            expected |= {(a["vehicle_id"], i, b, d) for i, (d, b) in enumerate(near[:5], 1)}
    got = [tuple(x) for x in similar_available_cars(t, block_cars=block_cars).collect()]
    assert len(got) == len(expected) > 300 and set(got) == expected


def test_no_cars(spark):
    assert similar_available_cars(make_tables(spark)).count() == 0


def test_every_point_is_in_one_block():
    points = np.random.default_rng(1).integers(0, 50, (2000, 3))
    blocks = cut_blocks(points, len(points), 20)
    found = [rows for rows, _ in blocks_within(blocks, points, np.zeros(len(points), np.int64))]
    assert len(found) > 100 and max(map(len, found)) <= 20
    assert sorted(np.concatenate(found)) == list(range(len(points)))


def test_closest_places_equal_a_comparison_of_all():
    rng = np.random.default_rng(5)
    places, points = (np.stack([rng.integers(0, n, size) for n in (30, 5, 40)], axis=1) for size in (3_000, 400))
    found, distances = closest_places(places, points, 5)
    away = np.abs(points[:, None] - places[None]).sum(axis=2)
    order = np.argsort(away, axis=1, kind="stable")[:, :5]
    assert (found == order).all() and (distances == np.take_along_axis(away, order, axis=1)).all()
