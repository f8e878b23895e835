"""Display text, JSON report round trips, view registration, schema checks
and plan shape."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.functions.display import money_text, month_label, powertrain_text, us_date_text
from lotwise.operators.search import parse_bound
from lotwise.functions.numbers import leading_integer, number_value, rounded_integer, search_bound
from lotwise.functions.passwords import password_ok
from lotwise.operators import exports, inventory, joins, sales
from lotwise.plans import dashboard, reports
from lotwise.sources.sinks import SecretColumnError, read_report, write_report
from lotwise.sources.tables import SchemaMismatch, load_tables
from lotwise.sources.views import register_views

from .tables import car, make_tables, sale, store_world


def test_money_date_and_month_text(spark):
    df = spark.createDataFrame(
        [(Decimal("25999.00"), dt.date(2026, 6, 5), 2025, 12), (Decimal("-100.00"), None, 2026, 6),
         (Decimal("1234.5"), dt.date(2026, 11, 30), 2024, 1), (None, None, 2024, 1)],
        "m decimal(10,2), d date, y int, mo int",
    )
    got = [tuple(r) for r in df.select(money_text("m"), us_date_text("d"), month_label("y", "mo")).collect()]
    assert got == [
        ("$25,999.00", "6/5/2026", "December 2025"),
        ("-$100.00", "—", "June 2026"),
        ("$1,234.50", "11/30/2026", "January 2024"),
        ("—", "—", "January 2024"),
    ]


def test_powertrain_text(spark):
    df = spark.createDataFrame(
        [("EV", "automatic", "AWD", None, 300), ("gas", "", "FWD", 30, None), ("", "", "", None, None),
         ("", None, "", 40, 20)],
        "f string, t string, d string, mpg int, r int",
    )
    got = [r[0] for r in df.select(powertrain_text("f", "t", "d", "mpg", "r")).collect()]
    assert got == ["EV · automatic · AWD\nRange 300 mi", "gas · FWD\nMPG 30", "—", "MPG 40\nRange 20 mi"]


def test_number_parsing(spark):
    df = spark.createDataFrame(
        [("12e3",), (" 2021 ",), ("$25,999",), ("0x1F",), ("",), (None,), ("-100",), ("123abc",), (" 7",), ("e3",), ("0",)],
        "s string",
    )
    got = [tuple(r) for r in df.select(number_value("s"), leading_integer("s"), search_bound("s")).collect()]
    as_float = [(None if a is None else float(a), b, None if c is None else float(c)) for a, b, c in got]
    assert as_float == [
        (12000.0, 12, 12000.0), (2021.0, 2021, 2021.0), (None, None, None), (None, 0, None), (None, None, None),
        (None, None, None), (-100.0, -100, -100.0), (None, 123, None), (7.0, 7, 7.0), (None, None, None), (0.0, 0, None),
    ]


def test_numbers_of_any_length_keep_their_side(spark):
    texts = ["1e33", "1e-7", "-1e99999999999", "2100.4999999", "2100." + "4" + "9" * 40, "1" + "0" * 200 + "e-199"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    value = number_value("x")
    got = {
        r.x: (r.high, r.low, r.whole)
        for r in df.select("x", (value > 10**8).alias("high"), (value > 0).alias("low"), rounded_integer(value).alias("whole")).collect()
    }
    assert got["1e33"][:2] == (True, True)
    assert got["1e-7"][:2] == (False, True)
    assert got["-1e99999999999"][:2] == (False, False)
    assert [int(got[x][2]) for x in texts[3:]] == [2100, 2100, 10]
    assert [parse_bound(x) for x in texts] == [r[0] for r in df.select(search_bound("x")).collect()]


def test_password_policy(spark):
    # Made-up passwords.
    df = spark.createDataFrame([("Admin123!",), ("admin123!",), ("Admin1234",), ("Ab1!",), ("ÀBCdef1x",)], "p string")
    strict = [r[0] for r in df.select(password_ok("p")).collect()]
    lenient = [r[0] for r in df.select(password_ok("p", case_sensitive=False)).collect()]
    assert strict == [True, False, False, False, True]
    assert lenient == [True, True, False, False, True]


def test_catalogue_and_ledger_text(spark):
    world = store_world()
    cars = [car(1, brand=None, model=None, mileage=None, exterior_color="", mpg=31), car(2, exterior_color="Red", year=0)]
    t = make_tables(spark, vehicles=cars, **world)
    feed = {r.vehicle_id: r for r in exports.vehicle_listing_export(inventory.available_vehicles(t)).collect()}
    assert feed[1].title == "ID 1" and feed[1].details == " mi · ext —"
    assert feed[2].title == "Arvena Koda S" and feed[2].details == "1000 mi · ext Red"
    assert feed[2].price_text == "$20,000.00" and feed[2].condition_text == "clean title · SUV"
    assert feed[1].powertrain == "gas · automatic · AWD\nMPG 31"


def test_json_report_round_trip_keeps_order_and_nulls(spark):
    world = store_world()
    cars = [car(i, brand=("Zed" if i % 2 else "alpha"), exterior_color=None) for i in range(1, 40)]
    t = make_tables(spark, vehicles=cars, **world)
    listing = inventory.available_vehicles(t).repartition(4).orderBy("vehicle_id")
    out = os.path.join(tempfile.mkdtemp(prefix="lotwise-json-"), "listing")
    write_report(listing, out)
    back = read_report(spark, out, listing.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in listing.collect()]
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".json"))
    assert '"exterior_color":null' in text
    with pytest.raises(SecretColumnError):
        write_report(t.user_accounts, out + "-users")


def test_views_hide_passwords(spark, sf0001):
    views = register_views(load_tables(spark, sf0001), "2026-06-15")
    assert len(views) == 11
    assert "password" not in spark.sql("SELECT * FROM user_accounts").columns
    n = spark.sql("SELECT count(*) FROM available_inventory_by_body_type").first()[0]
    assert n == reports.available_inventory_by_body_type(spark, sf0001).count()


def test_schema_mismatch_names_the_table(spark, sf0001):
    root = tempfile.mkdtemp(prefix="lotwise-bad-")
    for name in os.listdir(sf0001):
        src = os.path.join(sf0001, name)
        df = spark.read.parquet(src)
        if name == "stores.parquet":
            df = df.withColumn("store_id", F.col("store_id").cast("string"))
        if name == "zip_codes.parquet":
            df = df.drop("state")
        df.write.parquet(os.path.join(root, name))
    with pytest.raises(SchemaMismatch, match="zip_codes"):
        load_tables(spark, root)


def test_dashboard_refresh_writes_six_reports(spark, sf0001):
    out = tempfile.mkdtemp(prefix="lotwise-dash-")
    counts = {r.report_name: r.rows_written for r in dashboard.refresh_dashboard(spark, sf0001, out + "/run").collect()}
    assert set(counts) == set(dashboard.DASHBOARD_REPORTS)
    assert counts["recent_transactions"] == 75
    assert counts["available_vehicles"] == reports.available_vehicles(spark, sf0001).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_listing_moves_the_cars_only_to_sort_them(spark, sf0001, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no table counts as small by its files
    try:
        listing = dashboard.dashboard_results(spark, sf0001)["available_vehicles"]
        plan = _plan(listing)
        assert plan.count("Exchange rangepartitioning") == 1
        assert "Exchange hashpartitioning" not in plan
        want = [tuple(r) for r in reports.available_vehicles(spark, sf0001).collect()]
        assert [tuple(r) for r in listing.collect()] == want
        # With more stores and sold cars than are sent whole, the rows stay the same.
        monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
        monkeypatch.setattr(inventory, "SMALL_SET_ROWS", 0)
        listing = dashboard.dashboard_results(spark, sf0001)["available_vehicles"]
        assert "Broadcast" not in _plan(listing)
        assert [tuple(r) for r in listing.collect()] == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_sold_ids_in_blocks_find_the_same_cars(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 127, 128, 2**40, 2**63 - 1]
    cars = [car(i) for i in [*ids, 63, None]]
    for sold in ([], ids[::2], ids[1::2], [*ids, *ids]):
        t = make_tables(spark, vehicles=cars, purchases=[sale(n, i) for n, i in enumerate([*sold, None])])
        found, want = (
            sorted(str(r.vehicle_id) for r in inventory.available_cars(t, at_once=now).collect()) for now in (True, False)
        )
        assert found == want


def test_plans_push_dates_and_avoid_python_and_cartesian(spark, sf0001):
    t = load_tables(spark, sf0001)
    month = sales.monthly_sales_by_body_type(t, "2026-06-15")
    text = _plan(month)
    assert "PushedFilters: [IsNotNull(purchase_date), GreaterThanOrEqual(purchase_date,2026-06-01)" in text
    for df in (month, inventory.available_vehicles(t), sales.recent_transactions_by_store(t)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in _plan(sales.recent_transactions_by_store(t))
