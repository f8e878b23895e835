"""Report semantics on small built tables: address forms, month bounds,
thresholds, top-k ties, ZIP de-duplication and collated sorting."""

import datetime as dt
from decimal import Decimal

from lotwise.operators import inventory, sales
from lotwise.operators.search import search_vehicles

from .tables import car, make_tables, sale, store_world


def test_address_forms(spark):
    world = store_world(apartments=(None, "", "5"))
    t = make_tables(spark, vehicles=[car(1, 1), car(2, 2), car(3, 3)], **world)
    header = {r.store_id: r.store_address for r in inventory.store_profile(t).collect()}
    assert header == {
        1: "100 Main St  Gainesville GA 30501",
        2: "100 Main St # Gainesville GA 30501",
        3: "100 Main St #5 Gainesville GA 30501",
    }
    listing = {r.vehicle_id: r.store_address for r in inventory.available_vehicles(t).collect()}
    assert listing == {
        1: "100 Main St  Gainesville GA 30501",
        2: "100 Main St  Gainesville GA 30501",
        3: "100 Main St #5 Gainesville GA 30501",
    }


def test_month_covers_whole_calendar_month(spark):
    world = store_world()
    cars = [car(i) for i in range(1, 4)]
    sold = [
        sale(1, 1, day=dt.date(2026, 6, 28)),   # after as_of, same month
        sale(2, 2, day=dt.date(2025, 6, 10)),   # same month a year earlier
        sale(3, 3, day=None),                   # no date: no month
    ]
    t = make_tables(spark, vehicles=cars, purchases=sold, **world)
    rows = sales.monthly_sales_by_body_type(t, "2026-06-15").collect()
    assert [(r.store_id, r.body_style, r.cars_sold_this_month) for r in rows] == [(1, "SUV", 1)]


def test_threshold_is_strict_and_copies_count_once(spark):
    world = store_world(apartments=(None, None))
    cars = [car(i, 1) for i in range(1, 32)] + [car(100 + i, 2) for i in range(1, 31)]
    sold = [sale(i, i, day=dt.date(2026, 3, 1)) for i in range(1, 32)]
    sold += [sale(100 + i, 100 + i, day=dt.date(2026, 3, 2)) for i in range(1, 31)]
    sold += [sale(1, 1, day=dt.date(2026, 3, 1))]  # an exact copy
    t = make_tables(spark, vehicles=cars, purchases=sold, **world)
    rows = sales.high_performing_stores(t, 30).collect()
    assert [(r.store_id, r.sale_year, r.sale_month, r.total_cars_sold) for r in rows] == [(1, 2026, 3, 31)]


def test_recent_sales_tie_at_the_cut(spark):
    world = store_world()
    cars = [car(i) for i in range(1, 81)]
    sold = [sale(i, i, day=dt.date(2026, 1, 1) + dt.timedelta(days=i)) for i in range(1, 75)]
    # Six sales share the oldest kept date; only the higher trans_ids stay.
    sold += [sale(i, i, day=dt.date(2025, 12, 1)) for i in range(75, 81)]
    sold += [sale(200, 80, day=None)]
    t = make_tables(spark, vehicles=cars, purchases=sold, **world)
    rows = sales.recent_transactions(t, 75).collect()
    assert len(rows) == 75
    assert rows[0].trans_id == 74
    assert rows[-1].trans_id == 80
    assert {r.trans_id for r in rows[-1:]} == {80}
    by_store = sales.recent_transactions_by_store(t, 75).collect()
    assert sorted(r.trans_id for r in by_store) == sorted(r.trans_id for r in rows)


def test_store_zips_one_row_per_zip_and_stores_without_cars(spark):
    world = store_world(apartments=(None, None))
    t = make_tables(spark, **world)
    assert [tuple(r) for r in inventory.store_zips(t).collect()] == [("30501", "Gainesville", "GA")]
    assert [r.store_id for r in inventory.store_list(t).collect()] == [1, 2]
    assert inventory.available_inventory_by_body_type(t).count() == 0


def test_listing_sorts_ignoring_case(spark):
    world = store_world()
    cars = [car(1, brand="BMW"), car(2, brand="audi"), car(3, brand="Bentley"), car(4, brand=None)]
    t = make_tables(spark, vehicles=cars, **world)
    assert [r.brand for r in inventory.available_vehicles(t).collect()] == [None, "audi", "Bentley", "BMW"]


def test_search_filters(spark):
    world = store_world()
    cars = [
        car(1, brand="Arvena", model="100% Pure", price=None, year=None),
        car(2, brand="Kestrel", model="Bora", price=Decimal("30000.00"), year=2019),
        car(3, brand=None, model="Lumora X", body_style="suv"),
    ]
    t = make_tables(spark, vehicles=cars, **world)
    listing = inventory.available_vehicles(t)
    ids = lambda df: [r.vehicle_id for r in df.collect()]
    assert ids(search_vehicles(listing, text="%")) == [1]
    assert ids(search_vehicles(listing, text=" 100% PURE ")) == [1]
    assert ids(search_vehicles(listing, text="lumora")) == [3]
    assert ids(search_vehicles(listing, body="SUV")) == [1, 2]
    assert ids(search_vehicles(listing, min_price=40000, max_price=30000)) == []
    assert ids(search_vehicles(listing, max_price=0)) == [3, 1, 2]
    assert ids(search_vehicles(listing, min_price="abc", year_from="2019.0")) == [3, 2]
    assert ids(search_vehicles(listing, max_price=1)) == [1]
