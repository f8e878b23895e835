"""Transfer and repricing suggestions equal plain versions that take one car
after the other."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from lotwise.operators import pricing, transfers
from lotwise.operators.transfers import store_transfer_suggestions

from .tables import STAMP, car, make_tables, sale, store_world

LAST_DAY = dt.date(2026, 6, 30)


def _world(rng, cars):
    """Cars of two models in six stores (one of them unknown), half of them
    sold; each store has its own speed."""
    vehicles, purchases = [], []
    for i in range(1, cars + 1):
        store = rng.choice([1, 1, 1, 2, 3, 4, 5, 9])
        listed = STAMP + dt.timedelta(days=rng.randint(0, 60))
        brand, model = rng.choice([("Arvena", "Koda S"), ("ARVENA", "koda s"), ("Vantis", "Bora"), (None, "Bora")])
        price = rng.choice([None, Decimal("0.00"), Decimal(rng.randint(9000, 40000))])
        vehicles.append(car(i, store, brand=brand, model=model, created_stamp=listed, price=price))
        if rng.random() < 0.5:
            day = listed.date() + dt.timedelta(days=rng.randint(-2, 12) * store * store)
            purchases.append(sale(i, i, day=day, price=Decimal(rng.randint(15000, 25000))))
    return vehicles, purchases


def _transfers(vehicles, purchases):
    sold = {p["vehicle_id"]: p["purchase_date"] for p in purchases}
    models = defaultdict(list)
    for v in vehicles:
        if v["brand"] and v["store_id"] <= 5:
            models[v["brand"].lower(), v["model"].lower()].append(v)
    found = set()
    for own in models.values():
        days, room = defaultdict(list), defaultdict(int)
        for v in own:
            if day := sold.get(v["vehicle_id"]):
                days[v["store_id"]].append(max((day - v["created_stamp"].date()).days, 0))
                room[v["store_id"]] += dt.date(2026, 4, 2) <= day <= LAST_DAY
        speed = {s: float(median(d)) for s, d in days.items() if len(d) >= 3}
        for v in sorted(own, key=lambda v: (v["created_stamp"], v["vehicle_id"])):
            here = v["store_id"]
            free = [(speed[s], s) for s in speed if room[s]]
            if v["vehicle_id"] in sold or here not in speed or not free or min(free)[0] >= speed[here] / 2:
                continue
            fast, there = min(free)
            room[there] -= 1
            found.add((v["vehicle_id"], v["brand"], v["model"], here, there, speed[here], fast))
    return found


def test_transfers(spark):
    moved = 0
    for seed in (1, 2):
        vehicles, purchases = _world(random.Random(seed), 500)
        t = make_tables(spark, **store_world((None,) * 5), vehicles=vehicles, purchases=purchases)
        rows = store_transfer_suggestions(t, LAST_DAY).collect()
        expected = _transfers(vehicles, purchases)
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
        moved += len(rows)
    assert moved > 20
    assert store_transfer_suggestions(make_tables(spark), LAST_DAY).count() == 0


def test_price_change_candidates(spark):
    vehicles, purchases = _world(random.Random(4), 120)
    t = make_tables(spark, **store_world((None,) * 5), vehicles=vehicles, purchases=purchases)
    learned = pricing.learn_prices(t, LAST_DAY).cache()
    estimates = {r.vehicle_id: r.estimated_price for r in pricing.estimate_prices(t.vehicles, learned).collect()}
    sold = {p["vehicle_id"] for p in purchases}
    far = defaultdict(list)
    for v in vehicles:
        i = v["vehicle_id"]
        if i not in sold and v["store_id"] <= 5 and v["price"] is not None:
            gap = (float(v["price"]) - estimates[i]) / estimates[i]
            if abs(gap) >= 0.25:
                far[v["store_id"]].append((-abs(gap), i, gap))
    expected = {(s, n, i, gap) for s, cars in far.items() for n, (_, i, gap) in enumerate(sorted(cars), 1)}
    rows = pricing.price_change_candidates(t, learned, 0.25).collect()
    assert {(r.store_id, r.gap_rank, r.vehicle_id, r.price_gap) for r in rows} == expected and len(rows) == len(expected) > 20
    assert any(r.price == 0 and r.price_gap == -1 for r in rows)


def test_accepted_sales_are_saved_before_they_are_ranked(spark, monkeypatch):
    ranked = []

    def watched(sales, *names, medians=transfers.medians):
        ranked.append(sales._jdf.queryExecution().optimizedPlan().toString())
        return medians(sales, *names)

    monkeypatch.setattr(transfers, "medians", watched)
    t = make_tables(spark, vehicles=[car(1), car(2)], purchases=[sale(1, 1)], **store_world())
    assert store_transfer_suggestions(t, LAST_DAY).isEmpty()
    assert len(ranked) == 1 and "Join" not in ranked[0]
