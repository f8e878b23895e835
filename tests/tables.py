"""Small hand-built tables for edge-case tests. Every person, email and
password here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotwise.model import REQUEST_SCHEMAS, TABLE_SCHEMAS
from lotwise.sources.tables import RequestLogs, Tables

STAMP = dt.datetime(2026, 1, 1, 12, 0, 0)


def _rows(schema, rows):
    names = schema.fieldNames()
    out = []
    for r in rows:
        full = {n: None for n in names}
        if "created_stamp" in full:
            full["created_stamp"] = STAMP
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return out


def make_tables(spark, **rows) -> Tables:
    """Tables with the given rows (dicts; missing columns are NULL)."""
    frames = {
        name: spark.createDataFrame(_rows(schema, rows.get(name, [])), schema)
        for name, schema in TABLE_SCHEMAS.items()
    }
    return Tables(**frames)


def make_logs(spark, **rows) -> RequestLogs:
    frames = {
        name: spark.createDataFrame(_rows(schema, rows.get(name, [])), schema)
        for name, schema in REQUEST_SCHEMAS.items()
    }
    return RequestLogs(**frames)


def car(vehicle_id, store_id=1, **kw):
    base = dict(
        vehicle_id=vehicle_id, brand="Arvena", model="Koda S", year=2020, mileage=1000,
        price=Decimal("20000.00"), vehicle_condition="clean title", body_style="SUV",
        fuel_type="gas", drivetrain="AWD", transmission="automatic", store_id=store_id,
    )
    base.update(kw)
    return base


def sale(trans_id, vehicle_id, buyer_id=10, day=dt.date(2026, 6, 10), price=Decimal("19000.00"), **kw):
    base = dict(trans_id=trans_id, buyer_id=buyer_id, vehicle_id=vehicle_id, sale_price=price, purchase_date=day)
    base.update(kw)
    return base


def store_world(apartments=(None,)):
    """Stores 1..n (one per apartment value) with address, ZIP and manager."""
    zips = [dict(zip_code="30501", city="Gainesville", state="GA"), dict(zip_code="92501", city="Riverside", state="CA")]
    addresses, users, stores = [], [], []
    for i, apt in enumerate(apartments, start=1):
        addresses.append(dict(address_id=i, street_no="100", street_name="Main St", apartment_no=apt, zip_code="30501"))
        users.append(dict(user_id=i, first_name="Mana", last_name=f"Ger{i}", email=f"m{i}@example.test",
                          password="Secret#1", user_role="Manager", store_id=i))
        stores.append(dict(store_id=i, store_name=f"Store {i}", address_id=i, manager_id=i))
    users.append(dict(user_id=10, first_name="Bea", last_name="Buyer", email="bea@example.test",
                      password="Buyer#123", user_role="Buyer"))
    return dict(zip_codes=zips, addresses=addresses, user_accounts=users, stores=stores)
