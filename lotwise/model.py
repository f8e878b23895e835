"""Declared schemas and integrity rules of the dealership tables.

Everything a job needs to know about the stored tables lives here as data:
column types, which columns are required, length limits, enum lists, range
rules, keys and references. The jobs read these lists instead of repeating
the rules inline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eight stored tables, in load order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "zip_codes": _schema(
        ("zip_code", STR), ("city", STR), ("state", STR), ("created_stamp", TS)
    ),
    "addresses": _schema(
        ("address_id", LONG), ("street_no", STR), ("street_name", STR),
        ("apartment_no", STR), ("zip_code", STR), ("created_stamp", TS),
    ),
    "user_accounts": _schema(
        ("user_id", LONG), ("first_name", STR), ("last_name", STR), ("phone", STR),
        ("email", STR), ("password", STR), ("address_id", LONG), ("user_role", STR),
        ("store_id", LONG), ("created_stamp", TS),
    ),
    "stores": _schema(
        ("store_id", LONG), ("store_name", STR), ("address_id", LONG),
        ("manager_id", LONG), ("created_stamp", TS),
    ),
    "vehicles": _schema(
        ("vehicle_id", LONG), ("brand", STR), ("model", STR), ("year", INT),
        ("mileage", INT), ("price", MONEY), ("exterior_color", STR),
        ("interior_color", STR), ("seating_capacity", INT), ("vehicle_condition", STR),
        ("body_style", STR), ("fuel_type", STR), ("drivetrain", STR),
        ("transmission", STR), ("mpg", INT), ("range_miles", INT), ("store_id", LONG),
        ("created_stamp", TS),
    ),
    "vehicle_features": _schema(
        ("feature_id", LONG), ("feature_name", STR), ("created_stamp", TS)
    ),
    "vehicle_feature_map": _schema(
        ("feature_id", LONG), ("vehicle_id", LONG), ("created_stamp", TS)
    ),
    "purchases": _schema(
        ("trans_id", LONG), ("buyer_id", LONG), ("vehicle_id", LONG),
        ("sale_price", MONEY), ("purchase_date", DATE), ("created_stamp", TS),
    ),
}

# The four raw form-post logs: a sequence number, the form fields as typed
# text, and the arrival time.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "account_requests": _schema(
        ("request_seq", LONG), ("kind", STR), ("first_name", STR), ("last_name", STR),
        ("email", STR), ("password", STR), ("requested_at", TS),
    ),
    "vehicle_submissions": _schema(
        ("submission_seq", LONG), ("brand", STR), ("model", STR), ("year", STR),
        ("mileage", STR), ("price", STR), ("vehicle_condition", STR), ("body_style", STR),
        ("fuel_type", STR), ("drivetrain", STR), ("transmission", STR), ("store_id", STR),
        ("exterior_color", STR), ("interior_color", STR), ("seating_capacity", STR),
        ("mpg", STR), ("range_miles", STR), ("submitted_at", TS),
    ),
    "removal_requests": _schema(
        ("removal_seq", LONG), ("vehicle_ref", STR), ("requested_at", TS)
    ),
    "search_requests": _schema(
        ("search_seq", LONG), ("zip_code", STR), ("text", STR), ("body_style", STR),
        ("min_price", STR), ("max_price", STR), ("year_from", STR), ("year_to", STR),
        ("requested_at", TS),
    ),
}

# Columns declared NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "zip_codes": ("zip_code", "city", "state"),
    "addresses": ("address_id", "street_no", "street_name", "zip_code"),
    "user_accounts": ("user_id", "first_name", "last_name", "email", "password", "user_role"),
    "stores": ("store_id", "store_name", "address_id", "manager_id"),
    "vehicles": (
        "vehicle_id", "brand", "model", "year", "mileage", "price", "vehicle_condition",
        "body_style", "fuel_type", "drivetrain", "transmission", "store_id",
    ),
    "vehicle_features": ("feature_id", "feature_name"),
    "vehicle_feature_map": ("feature_id", "vehicle_id"),
    "purchases": ("trans_id", "buyer_id", "vehicle_id", "sale_price", "purchase_date"),
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "zip_codes": {"zip_code": 20, "city": 50, "state": 50},
    "addresses": {"street_no": 20, "street_name": 100, "apartment_no": 20, "zip_code": 20},
    "user_accounts": {
        "first_name": 50, "last_name": 50, "phone": 20, "email": 100, "password": 255,
    },
    "stores": {"store_name": 100},
    "vehicles": {"brand": 50, "model": 50, "exterior_color": 30, "interior_color": 30},
    "vehicle_features": {"feature_name": 50},
}

# Declared enum values, in declaration order.
USER_ROLES = ("Buyer", "Seller", "Manager", "Admin")
VEHICLE_CONDITIONS = ("certified pre-owned", "no accidents", "clean title", "one owner")
BODY_STYLES = ("sedan", "SUV", "truck", "van", "coupe", "hatchback")
FUEL_TYPES = ("EV", "PHEV", "hybrid", "gas", "diesel", "hydrogen")
DRIVETRAINS = ("4WD", "AWD", "FWD", "RWD")
TRANSMISSIONS = ("automatic", "CVT", "manual")

VEHICLE_ENUMS: dict[str, tuple[str, ...]] = {
    "vehicle_condition": VEHICLE_CONDITIONS,
    "body_style": BODY_STYLES,
    "fuel_type": FUEL_TYPES,
    "drivetrain": DRIVETRAINS,
    "transmission": TRANSMISSIONS,
}

ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "user_accounts": {"user_role": USER_ROLES},
    "vehicles": VEHICLE_ENUMS,
}


@dataclass(frozen=True)
class RangeRule:
    """An inclusive numeric range; ``None`` leaves a side open, and
    ``low_exclusive`` turns the lower bound into a strict one."""

    column: str
    low: float | None = None
    high: float | None = None
    low_exclusive: bool = False


# Declared CHECK rules on numbers. NULL passes every one of them.
RANGES: dict[str, tuple[RangeRule, ...]] = {
    "vehicles": (
        RangeRule("year", 1900, 2100),
        RangeRule("mileage", 0, None),
        RangeRule("price", 0, None, low_exclusive=True),
        RangeRule("seating_capacity", 1, 15),
    ),
    "purchases": (RangeRule("sale_price", 0, None, low_exclusive=True),),
}

# Primary and unique keys. A tuple of several columns is a composite key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "zip_codes": (("zip_code",),),
    "addresses": (("address_id",),),
    "user_accounts": (("user_id",), ("email",)),
    "stores": (("store_id",),),
    "vehicles": (("vehicle_id",),),
    "vehicle_features": (("feature_id",), ("feature_name",)),
    "vehicle_feature_map": (("feature_id", "vehicle_id"),),
    "purchases": (("trans_id",), ("vehicle_id",)),
}


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


# The ten declared references.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("addresses", "zip_code", "zip_codes", "zip_code"),
    ForeignKey("user_accounts", "address_id", "addresses", "address_id"),
    ForeignKey("user_accounts", "store_id", "stores", "store_id"),
    ForeignKey("stores", "address_id", "addresses", "address_id"),
    ForeignKey("stores", "manager_id", "user_accounts", "user_id"),
    ForeignKey("vehicles", "store_id", "stores", "store_id"),
    ForeignKey("vehicle_feature_map", "feature_id", "vehicle_features", "feature_id"),
    ForeignKey("vehicle_feature_map", "vehicle_id", "vehicles", "vehicle_id"),
    ForeignKey("purchases", "buyer_id", "user_accounts", "user_id"),
    ForeignKey("purchases", "vehicle_id", "vehicles", "vehicle_id"),
)

# Defaults given to a buyer created by the registration form.
NEW_BUYER_PHONE = "000-000-0000"
NEW_BUYER_ADDRESS_ID = 1
NEW_BUYER_ROLE = "Buyer"

# Columns never shown in a report, outcome, violation row or view.
SECRET_COLUMNS = ("password",)
