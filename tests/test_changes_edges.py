"""Batch change semantics on small built inputs, and a row-by-row Python
re-statement of the add-car checks compared on the sf0.01 form log. All
names, emails and passwords are made up for the tests."""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from lotwise.model import VEHICLE_ENUMS
from lotwise.operators import changes, quality
from lotwise.operators.ids import assign_ids
from lotwise.sources.tables import load_request_logs, load_tables

from .tables import car, make_logs, make_tables, sale, store_world


def outcome(df, key="request_seq", value="status"):
    return {r[key]: r[value] for r in df.collect()}


def test_registration_precedence_and_ids(spark):
    world = store_world()
    t = make_tables(spark, **world)
    posts = [
        dict(request_seq=1, kind="register", first_name="Ana", last_name="One", email="ana@example.test", password="weak"),
        dict(request_seq=2, kind="register", first_name="Ana", last_name="One", email="ANA@example.test", password="Str0ng!pw"),
        dict(request_seq=3, kind="register", first_name="Ana", last_name="One", email="ána@example.test", password="weak"),
        dict(request_seq=4, kind="register", first_name="", last_name="X", email="x@example.test", password="Str0ng!pw"),
        dict(request_seq=5, kind="register", first_name="Bo", last_name="B", email="BEA@example.test", password="Str0ng!pw"),
        dict(request_seq=6, kind="register", first_name="C" * 51, last_name="C", email="c@example.test", password="Str0ng!pw"),
        dict(request_seq=7, kind="register", first_name=" ", last_name="D", email="d@example.test", password="Str0ng!pw"),
        dict(request_seq=8, kind="login", email="ana@example.test", password="Str0ng!pw"),
    ]
    logs = make_logs(spark, account_requests=posts)
    result = changes.register_buyers(t.user_accounts, logs.account_requests)
    got = {r.request_seq: (r.status, r.user_id) for r in result.outcomes.collect()}
    assert got == {
        1: ("weak_password", None),
        2: ("inserted", 11),
        3: ("duplicate_email", None),
        4: ("missing_fields", None),
        5: ("duplicate_email", None),
        6: ("invalid", None),
        7: ("inserted", 12),
    }
    new = {r.user_id: r for r in result.new_accounts.collect()}
    assert new[11].phone == "000-000-0000" and new[11].address_id == 1 and new[11].user_role == "Buyer"
    assert new[11].store_id is None and new[11].created_stamp is not None
    assert "password" not in result.outcomes.columns


def test_login_matching(spark):
    world = store_world()
    t = make_tables(spark, **world)
    posts = [
        dict(request_seq=1, kind="login", email="BÉA@example.test", password="Buyer#123"),
        dict(request_seq=2, kind="login", email="bea@example.test", password="buyer#123"),
        dict(request_seq=3, kind="login", email="bea@example.test ", password="Buyer#123"),
        dict(request_seq=4, kind="login", email="", password="x"),
        dict(request_seq=5, kind="register", email="bea@example.test", password="Buyer#123"),
    ]
    rows = {r.request_seq: r for r in changes.match_accounts(t.user_accounts, make_logs(spark, account_requests=posts).account_requests).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1].status, rows[1].user_id, rows[1].name, rows[1].user_role) == ("matched", 10, "Bea Buyer", "Buyer")
    assert rows[2].status == "no_match" and rows[3].status == "no_match"
    assert rows[4].status == "missing_fields" and rows[4].user_id is None


def test_add_vehicle_conversions(spark):
    world = store_world()
    t = make_tables(spark, vehicles=[car(7)], **world)
    base = dict(brand="Arvena", model="Koda", year="2020", mileage="100", price="25000",
                vehicle_condition="clean title", body_style="SUV", fuel_type="gas", drivetrain="AWD",
                transmission="automatic", store_id="1")
    subs = [
        dict(submission_seq=1, **{**base, "price": "0"}),
        dict(submission_seq=2, **{**base, "mileage": "", "mpg": "", "body_style": "suv"}),
        dict(submission_seq=3, **{**base, "year": "abc"}),
        dict(submission_seq=4, **{**base, "year": " 2019.6 ", "price": "12e3", "store_id": "0.6", "exterior_color": ""}),
        dict(submission_seq=5, **{**base, "brand": None}),
        dict(submission_seq=6, **{**base, "seating_capacity": "16"}),
        dict(submission_seq=7, **{**base, "body_style": "crossover"}),
        dict(submission_seq=8, **{**base, "store_id": "9"}),
    ]
    logs = make_logs(spark, vehicle_submissions=subs)
    result = changes.add_vehicles(t.vehicles, t.stores, logs.vehicle_submissions)
    got = {r.submission_seq: (r.status, r.vehicle_id) for r in result.outcomes.collect()}
    assert got == {
        1: ("invalid", None), 2: ("inserted", 8), 3: ("invalid", None), 4: ("inserted", 9),
        5: ("missing_fields", None), 6: ("invalid", None), 7: ("invalid", None), 8: ("invalid", None),
    }
    new = {r.vehicle_id: r for r in result.new_vehicles.collect()}
    assert new[8].mileage == 0 and new[8].mpg is None and new[8].body_style == "SUV"
    assert new[9].year == 2020 and new[9].price == Decimal("12000.00") and new[9].store_id == 1
    assert new[9].exterior_color is None
    screened = {(r.submission_seq, r.rule, r.column_name) for r in changes.screen_vehicle_submissions(logs.vehicle_submissions, t.stores).collect()}
    assert screened == {
        (1, "range", "price"), (3, "not_a_number", "year"), (5, "required", "brand"),
        (6, "range", "seating_capacity"), (7, "enum", "body_style"), (8, "orphan", "store_id"),
    }


def test_delete_requests(spark):
    world = store_world()
    t = make_tables(
        spark,
        vehicles=[car(1), car(33), car(34)],
        purchases=[sale(1, 1)],
        vehicle_feature_map=[dict(feature_id=1, vehicle_id=33), dict(feature_id=2, vehicle_id=33), dict(feature_id=1, vehicle_id=34)],
        **world,
    )
    reqs = [
        dict(removal_seq=1, vehicle_ref="1"), dict(removal_seq=2, vehicle_ref="33"),
        dict(removal_seq=3, vehicle_ref=" 33abc"), dict(removal_seq=4, vehicle_ref="999"),
        dict(removal_seq=5, vehicle_ref="0"), dict(removal_seq=6, vehicle_ref="x"),
        dict(removal_seq=7, vehicle_ref=None), dict(removal_seq=8, vehicle_ref="-3"),
        dict(removal_seq=9, vehicle_ref="34e3"), dict(removal_seq=10, vehicle_ref=""),
    ]
    logs = make_logs(spark, removal_requests=reqs)
    result = changes.delete_unsold_vehicles(t.vehicles, t.purchases, t.vehicle_feature_map, logs.removal_requests)
    got = {r.removal_seq: (r.vehicle_id, r.status) for r in result.outcomes.collect()}
    assert got == {
        1: (1, "already_sold"), 2: (33, "deleted"), 3: (33, "not_found"), 4: (999, "not_found"),
        5: (None, "invalid_id"), 6: (None, "invalid_id"), 7: (None, "invalid_id"), 8: (-3, "not_found"),
        9: (34, "deleted"), 10: (None, "invalid_id"),
    }
    assert sorted(r.vehicle_id for r in result.vehicles.collect()) == [1]
    assert result.vehicle_feature_map.count() == 0


def test_ingest_rejected_rows_do_not_claim(spark):
    world = store_world()
    t = make_tables(
        spark,
        vehicles=[car(1), car(2)],
        purchases=[
            sale(1, 1, price=Decimal("0.00")), sale(2, 1), sale(3, 1), sale(3, 1),
            sale(4, 2, buyer_id=999), sale(5, 2, day=None), sale(6, 3),
        ],
        **world,
    )
    result = changes.ingest_purchases(t.purchases, t.user_accounts, t.vehicles)
    got = outcome(result.outcomes, "trans_id")
    assert got == {1: "invalid", 2: "inserted", 3: "already_sold", 4: "invalid", 5: "invalid", 6: "invalid"}
    assert [r.trans_id for r in result.sales.collect()] == [2]


def test_feature_bridge_and_store_links(spark):
    world = store_world(apartments=(None, None))
    t = make_tables(
        spark,
        vehicles=[car(1)],
        vehicle_features=[dict(feature_id=1, feature_name="Sunroof")],
        vehicle_feature_map=[
            dict(feature_id=1, vehicle_id=1, created_stamp=dt.datetime(2026, 1, 2)),
            dict(feature_id=1, vehicle_id=1, created_stamp=dt.datetime(2026, 1, 1)),
            dict(feature_id=99, vehicle_id=1), dict(feature_id=1, vehicle_id=0),
        ],
        **world,
    )
    result = changes.attach_features(t.vehicle_feature_map, t.vehicle_features, t.vehicles)
    got = {(r.feature_id, r.vehicle_id): (r.status, r.copies) for r in result.outcomes.collect()}
    assert got == {(1, 1): ("inserted", 2), (99, 1): ("invalid", 1), (1, 0): ("invalid", 1)}
    bridge = result.vehicle_feature_map.collect()
    assert [(r.feature_id, r.vehicle_id, r.created_stamp) for r in bridge] == [(1, 1, dt.datetime(2026, 1, 1))]


def test_assign_user_stores(spark):
    world = store_world(apartments=(None, None, None))
    world["stores"][2]["manager_id"] = 1     # user 1 manages stores 1 and 3
    world["stores"].append(dict(store_id=4, store_name="Ghost", address_id=1, manager_id=77))
    world["user_accounts"][1]["store_id"] = None
    t = make_tables(spark, **world)
    result = changes.assign_user_stores(t.user_accounts, t.stores)
    got = {r.store_id: (r.user_id, r.status, r.previous_store_id, r.new_store_id) for r in result.outcomes.collect()}
    assert got == {1: (1, "updated", 1, 3), 2: (2, "updated", None, 2), 3: (1, "updated", 1, 3), 4: (77, "not_found", None, None)}
    users = {r.user_id: r.store_id for r in result.user_accounts.collect()}
    assert users[1] == 3 and users[2] == 2 and users[10] is None


def test_assign_ids_is_dense_and_ordered(spark):
    seqs = [5, 3, 1000, 7, 2, 999999, 11, 12, 13, 40]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(5)
    got = {r.seq: r.id for r in assign_ids(df, "seq", "id", 100).collect()}
    assert got == {s: 100 + i for i, s in enumerate(sorted(seqs))}


def test_quality_checks_on_faults(spark):
    world = store_world()
    world["user_accounts"].append(dict(user_id=11, first_name="Ed", last_name="E", email="BEA@example.test",
                                       password="nocapital1!", user_role="buyer", store_id=42))
    t = make_tables(
        spark,
        vehicles=[car(1, year=1899), car(2, year=2100, seating_capacity=0), car(3, year=None, mileage=-1, store_id=9)],
        **world,
    )
    audit = {tuple(r) for r in quality.data_quality_audit(t).collect()}
    assert ("vehicles", "1", "range", "year") in audit
    assert ("vehicles", "2", "range", "seating_capacity") in audit
    assert ("vehicles", "2", "range", "year") not in audit
    assert ("vehicles", "3", "required", "year") in audit
    assert ("vehicles", "3", "range", "mileage") in audit
    assert ("vehicles", "3", "orphan", "store_id") in audit
    assert ("user_accounts", "11", "weak_password", "password") in audit
    assert ("user_accounts", "11", "duplicate_key", "email") in audit
    assert ("user_accounts", "10", "duplicate_key", "email") in audit
    assert ("user_accounts", "11", "orphan", "store_id") in audit
    assert not any(r[0] == "user_accounts" and r[2] == "enum" for r in audit)
    lenient = quality.check_password_policy(t, case_sensitive=False).collect()
    assert lenient == []


def test_key_checks_do_not_merge_their_join_partitions(spark):
    """Merged partitions of keys take far more memory than their size tells."""
    t = make_tables(spark)
    keys = spark.range(5000)
    t = t.replace(
        vehicles=keys.select(F.col("id").alias("vehicle_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in t.vehicles.schema.fields[1:]]),
        purchases=keys.select(
            F.col("id").alias("trans_id"), F.lit(None).cast("bigint").alias("buyer_id"), (F.col("id") % 4000 + 2000).alias("vehicle_id"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in t.purchases.schema.fields[3:]],
        ),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Beside those, the audit finds 11 values missing in each car and 3 in each sale.
        for check, found in (
            (quality.check_foreign_keys, 1000), (quality.check_unique_keys, 2000), (quality.data_quality_audit, 73_000)
        ):
            result = check(t)
            assert len(result.collect()) == found
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "REPARTITION_BY_NUM" in plan.split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_tables_give_empty_results(spark):
    t = make_tables(spark)
    assert quality.data_quality_audit(t).count() == 0
    assert quality.data_quality_audit(t).columns == ["table_name", "row_key", "rule", "column_name"]


# A row-by-row re-statement of the add-car rules, used as a brute-force check.
_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_SPACE = re.compile(r"^[\s﻿]+|[\s﻿]+$")


def _value(raw):
    text = _SPACE.sub("", raw)
    if not _NUM.match(text):
        return None, False
    try:
        return Decimal(text), True
    except InvalidOperation:
        return None, False


def _whole(d):
    return d.quantize(Decimal(1), rounding=ROUND_HALF_UP)


def _fold(s):
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).casefold()


def brute_status(row, stores):
    required = ("brand", "model", "year", "price", "vehicle_condition", "body_style", "fuel_type",
                "drivetrain", "transmission", "store_id")
    if any(row[c] in (None, "") for c in required) or row["mileage"] is None:
        return "missing_fields"
    bad = False
    for c in ("year", "mileage", "price", "store_id", "seating_capacity", "mpg", "range_miles"):
        raw = row[c]
        if raw in (None, ""):
            continue
        v, ok = _value(raw)
        if not ok:
            bad = True
            continue
        if c == "price":
            cents = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            bad |= not (0 < cents < 10**8)
        elif c == "store_id":
            bad |= int(_whole(v)) not in stores
        else:
            w = _whole(v)
            low, high = {"year": (1900, 2100), "mileage": (0, 2**31 - 1), "seating_capacity": (1, 15)}.get(c, (-(2**31), 2**31 - 1))
            bad |= not (low <= w <= high)
    for c, n in (("brand", 50), ("model", 50), ("exterior_color", 30), ("interior_color", 30)):
        bad |= row[c] is not None and len(row[c]) > n
    for c, values in VEHICLE_ENUMS.items():
        bad |= _fold(row[c]) not in {_fold(v) for v in values}
    return "invalid" if bad else "inserted"


def test_add_vehicles_matches_row_by_row_rules(spark, sf001):
    t = load_tables(spark, sf001)
    subs = load_request_logs(spark, sf001).vehicle_submissions
    stores = {r.store_id for r in t.stores.collect()}
    expected = {r.submission_seq: brute_status(r.asDict(), stores) for r in subs.collect()}
    result = changes.add_vehicles(t.vehicles, t.stores, subs)
    got = outcome(result.outcomes, "submission_seq")
    assert got == expected
    start = t.vehicles.agg(F.max("vehicle_id")).first()[0]
    inserted = sorted((r.submission_seq, r.vehicle_id) for r in result.outcomes.collect() if r.status == "inserted")
    assert [v for _, v in inserted] == list(range(start + 1, start + 1 + len(inserted)))
    screened = {r.submission_seq for r in changes.screen_vehicle_submissions(subs, t.stores).collect()}
    assert screened == {s for s, status in got.items() if status != "inserted"}
    assert math.isclose(len(inserted), sum(1 for v in expected.values() if v == "inserted"))


def test_keyed_store_update_last_valid_row_wins(spark):
    world = store_world(apartments=(None, None))
    t = make_tables(spark, **world)
    batch = spark.createDataFrame(
        [(1, 10, 1), (2, 10, 99), (3, 10, 2), (4, 77, 1), (5, 2, None)], "_seq long, user_id long, store_id long"
    )
    result = changes.update_user_stores(t.user_accounts, t.stores, batch)
    got = {r._seq: (r.status, r.new_store_id) for r in result.outcomes.collect()}
    assert got == {1: ("updated", 2), 2: ("invalid", 2), 3: ("updated", 2), 4: ("not_found", None), 5: ("updated", None)}
    users = {r.user_id: r.store_id for r in result.user_accounts.collect()}
    assert users[10] == 2 and users[2] is None and users[1] == 1


def test_apply_defaults_fills_missing_columns(spark):
    df = spark.createDataFrame([(5, "Sunroof")], "feature_id long, feature_name string")
    now = dt.datetime(2026, 2, 3, 4, 5, 6)
    row = changes.apply_defaults(df, "vehicle_features", now).collect()[0]
    assert tuple(row) == (5, "Sunroof", now)
    cars = changes.apply_defaults(spark.createDataFrame([(1,)], "vehicle_id long"), "vehicles", now)
    assert cars.columns[-1] == "created_stamp" and cars.collect()[0].brand is None


def test_append_sales_respects_existing_sales(spark):
    world = store_world()
    t = make_tables(spark, vehicles=[car(1), car(2)], purchases=[sale(1, 1)], **world)
    batch = make_tables(spark, purchases=[sale(5, 1), sale(6, 2), sale(7, 2)]).purchases
    result = changes.append_sales(t.purchases, t.user_accounts, t.vehicles, batch)
    assert outcome(result.outcomes, "trans_id") == {5: "already_sold", 6: "inserted", 7: "already_sold"}
    assert sorted(r.trans_id for r in result.sales.collect()) == [1, 6]


def test_sales_ingest_looks_up_buyers_and_cars_once(spark):
    t = make_tables(
        spark, vehicles=[car(1), car(2)], **store_world(),
        purchases=[sale(1, 1, price=None), sale(3, 1), sale(2, 1), sale(4, 2), sale(4, 2), sale(5, 9), sale(6, 2, buyer_id=99)],
    )
    result = changes.ingest_purchases(t.purchases, t.user_accounts, t.vehicles)
    assert sorted(r.trans_id for r in result.sales.collect()) == [2, 4]
    # One task holds the memory of all joins by car, so none is planned twice.
    assert result.sales._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
