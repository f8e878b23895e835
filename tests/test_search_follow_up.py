"""Alerts for standing searches, spelling suggestions and linked accounts equal
plain versions that compare every pair. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators import alerts
from lotwise.operators.accounts import linked_accounts
from lotwise.operators.alerts import _read_through, saved_search_alerts
from lotwise.operators.components import connected_components
from lotwise.operators.spelling import search_spelling_suggestions

from .tables import make_tables
from .test_search_counts import BODIES, BOUNDS, BRANDS, LISTING_SCHEMA, MODELS, SEARCH_SCHEMA, TEXTS, ZIPS, brute

DAY = dt.datetime(2026, 6, 30)


def _cars(rng, n):
    price = lambda: rng.choice([None, 0, 15000.5, 20000, rng.randint(1, 60000)])
    rows = [
        (i, rng.choice(BRANDS), rng.choice(MODELS), rng.choice([None, 0, 2018, 2019, 2020, 2021]), price(), rng.choice(BODIES), rng.choice(ZIPS))
        for i in range(n)
    ]
    return [(*r[:4], None if r[4] is None else Decimal(str(r[4])), *r[5:]) for r in rows]


@pytest.mark.parametrize("seed, n, short", [(1, 60, 1000), (1, 60, 0), (2, 50, 8), (3, 1, 0), (4, 0, 8)])
def test_alerts(spark, monkeypatch, seed, n, short):
    """Also when some or all lists of cars count as long."""
    monkeypatch.setattr(alerts, "SHORT", short)
    rng = random.Random(seed)
    cars = _cars(rng, n)
    stamps = [DAY + dt.timedelta(minutes=rng.randint(0, 20)) for _ in cars]
    asked_at = lambda: rng.choice([DAY - dt.timedelta(days=3), DAY + dt.timedelta(minutes=rng.randint(0, 21))])
    searches = [
        (j, rng.choice([None, "", " 30501 ", "92501"]), rng.choice(TEXTS), rng.choice([None, "", "SUV", "sedan"]),
         *[rng.choice(BOUNDS) for _ in range(4)], asked_at())
        for j in range(80)
    ] + [(90 + j, None, None, None, None, None, None, None, asked_at()) for j in range(4)]
    expected = set()
    for s in searches:
        met = sorted(((at, car[0]) for car, at in zip(cars, stamps) if at > s[-1] and brute([car], s)), reverse=True)
        expected |= {(s[0], i, vehicle, len(met)) for i, (_, vehicle) in enumerate(met[:3], 1)}
    listing = spark.createDataFrame([(*c, at) for c, at in zip(cars, stamps)], LISTING_SCHEMA + ", created_stamp timestamp")
    got = saved_search_alerts(listing, spark.createDataFrame(searches, SEARCH_SCHEMA), limit=3)
    assert got.columns == ["search_seq", "alert_rank", "vehicle_id", "new_matches"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_suggestions(spark):
    rng = random.Random(5)
    brands, models = ["Arvena", "ÉLAN", " vantis", None, "", "Bo"], ["Koda S", "Bora 6", "Mesa GT", None, "100% Pure", "A-1"]
    cars = [(i, rng.choice(brands), rng.choice(models), None, None, "SUV", "30501") for i in range(40)]
    names = Counter()
    for _, b, m, *_ in cars:
        own = {b, m, f"{b} {m}" if b is not None and m is not None else None} - {None}
        names.update({x.strip().lower() for x in own} - {""})

    def spoilt():
        text = list(rng.choice(sorted(names)))
        for _ in range(rng.randint(1, 7)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", "é", " ", "ko"])
        return "".join(text)

    texts = [spoilt() for _ in range(300)] + [None, "", "  ", "koda s", " KODA s ", "zz", "q", "x" * 200, "Élam", "vntis", "vntis"]
    log = [(j, None, t, None, None, None, None, None, None) for j, t in enumerate(texts)]
    hays = [f"{b or ''} {m or ''}".lower() for _, b, m, *_ in cars]
    expected = {}
    for text, n in Counter((t or "").strip().lower() for t in texts).items():
        if text and not any(text in hay for hay in hays):
            edits, _, name = min((_edits(text, name), -k, name) for name, k in names.items())
            expected[text] = (n, name, edits) if edits <= len(text) // 3 else (n, None, None)
    got = search_spelling_suggestions(spark.createDataFrame(cars, LISTING_SCHEMA), spark.createDataFrame(log, SEARCH_SCHEMA))
    assert {r.searched_text: (r.searches, r.suggestion, r.edits) for r in got.collect()} == expected
    assert sum(v[1] is not None for v in expected.values()) > 50


def test_linked_accounts(spark):
    rng = random.Random(6)
    user = lambda i: dict(
        user_id=i * 7, user_role="Buyer", password="x",
        first_name=rng.choice(["Bea", "béa ", "Al", ""]), last_name=rng.choice(["Lee", "LEE", "Ng", "Om"]),
        email=rng.choice([f"u{i}@x.test", f"u{i}@x.test", f"U{rng.randint(0, 12)}@x.test ", " "]),
        phone=rng.choice([None, "000-000-0000", f"555-{rng.randint(0, 6)}", ""]),
        address_id=rng.choice([None, 1, rng.randint(2, 12)]),
    )
    users = [user(i) for i in range(130)]
    fold = lambda s: (s or "").strip().lower().replace("é", "e")
    person = {u["user_id"]: u["user_id"] for u in users}

    def linked(a, b):
        name = all(fold(a[k]) and fold(a[k]) == fold(b[k]) for k in ("first_name", "last_name"))
        phone = fold(a["phone"]) not in ("", "000-000-0000") and fold(a["phone"]) == fold(b["phone"])
        address = a["address_id"] not in (None, 1) and a["address_id"] == b["address_id"]
        return (fold(a["email"]) and fold(a["email"]) == fold(b["email"])) or (name and (phone or address))

    links = [(a["user_id"], b["user_id"]) for a in users for b in users if linked(a, b)]
    for _ in users:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    sizes = Counter(person.values())
    got = linked_accounts(make_tables(spark, user_accounts=users).user_accounts).collect()
    assert {r.user_id: (r.person_id, r.accounts) for r in got} == {i: (p, sizes[p]) for i, p in person.items()}
    assert len(got) == len(users) and max(sizes.values()) > 3
    assert linked_accounts(make_tables(spark).user_accounts).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("select 100L, 101L"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_only_the_newest_cars_of_a_search_become_rows(spark, capsys):
    asked = spark.createDataFrame([(1, "", None, None, None, None, None)], "search_seq long, zip string, lo int, hi int, ylo int, yhi int, requested_at int")
    filed = spark.createDataFrame([(i, "", i, 1, 1) for i in range(50)], "vehicle_id long, zip string, s int, p int, y int")
    alerts = _read_through(asked, filed, ["zip"], 3)
    assert [(r.vehicle_id, r.alert_rank, r.new_matches) for r in alerts.orderBy("alert_rank").collect()] == [(49, 1, 50), (48, 2, 50), (47, 3, 50)]
    alerts.explain()
    assert "posexplode(slice(met" in capsys.readouterr().out
