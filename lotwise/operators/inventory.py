"""Inventory: which cars are sold, the store header, the unsold-car listing
and the per-store inventory counts.

A car is available when no purchases row names it, whatever that row's date
or validity. That test is a left anti join against the distinct sold ids;
taking the distinct ids first lets map-side aggregation collapse repeated
sales before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import address_line, declared_spelling, folded, full_name
from lotwise.operators.joins import SMALL_SET_ROWS, computed, id_blocks, salted_join, without_ids
from lotwise.model import BODY_STYLES, VEHICLE_ENUMS
from lotwise.sources.tables import Tables

LISTING_COLUMNS = (
    "vehicle_id", "brand", "model", "year", "mileage", "exterior_color", "interior_color",
    "seating_capacity", "price", "vehicle_condition", "body_style", "fuel_type", "drivetrain",
    "transmission", "mpg", "range_miles", "store_name", "store_address", "store_zip",
)

PROFILE_COLUMNS = ("store_id", "store_name", "store_address", "manager_name")


def sold_vehicle_ids(purchases: DataFrame) -> DataFrame:
    """Distinct vehicle ids named by any purchases row."""
    return purchases.select("vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()


def available_cars(t: Tables, at_once: bool = False) -> DataFrame:
    """vehicles rows that no purchases row names.

    With ``at_once`` the set of sold ids is computed here, for a job that reads
    the cars more than once. Unless that set is large, the cars are then
    filtered as they are read, without a shuffle of all their columns.
    """
    if at_once:
        sold, _ = computed(id_blocks(t.purchases, "vehicle_id"), SMALL_SET_ROWS)
        return without_ids(t.vehicles, "vehicle_id", sold)
    return t.vehicles.join(sold_vehicle_ids(t.purchases), "vehicle_id", "left_anti")


def canonical_body_style(c: str = "body_style"):
    """The declared body-style spelling, else the stored value."""
    return declared_spelling(c, BODY_STYLES)


def store_profile(t: Tables) -> DataFrame:
    """One row per store that has an address, a ZIP row and a manager
    account: store_id, store_name, store_address (report form) and
    manager_name."""
    stores = t.stores.select("store_id", "store_name", "address_id", "manager_id")
    addresses = t.addresses.select("address_id", "street_no", "street_name", "apartment_no", "zip_code")
    zips = t.zip_codes.select("zip_code", "city", "state")
    # Few accounts manage a store; the others are left out before any shuffle.
    managers = t.user_accounts.select(
        F.col("user_id").alias("manager_id"), "first_name", "last_name"
    ).join(t.stores.select("manager_id"), "manager_id", "left_semi")
    return (
        stores.join(addresses, "address_id")
        .join(zips, "zip_code")
        .join(managers, "manager_id")
        .select(
            "store_id",
            "store_name",
            address_line(
                "street_no", "street_name", "apartment_no", "city", "state", "zip_code",
                empty_apartment_mark=True,
            ).alias("store_address"),
            full_name("first_name", "last_name").alias("manager_name"),
        )
    )


def store_locations(t: Tables) -> DataFrame:
    """Stores with address and ZIP row: store_id, store_name, store_address
    (listing form) and store_zip."""
    stores = t.stores.select("store_id", "store_name", "address_id")
    addresses = t.addresses.select("address_id", "street_no", "street_name", "apartment_no", "zip_code")
    zips = t.zip_codes.select("zip_code", "city", "state")
    return (
        stores.join(addresses, "address_id")
        .join(zips, "zip_code")
        .select(
            "store_id",
            "store_name",
            address_line(
                "street_no", "street_name", "apartment_no", "city", "state", "zip_code",
                empty_apartment_mark=False,
            ).alias("store_address"),
            F.col("zip_code").alias("store_zip"),
        )
    )


def available_inventory_by_body_type(t: Tables, cars: DataFrame | None = None) -> DataFrame:
    """Unsold cars per store and body style, with the store header. ``cars``
    are the available cars, if the caller has them.

    Counts are taken on the car table alone (partial counts absorb a store
    that holds a large share of the cars) and only the small result is
    joined to the store header.
    """
    counts = (
        (available_cars(t) if cars is None else cars)
        .select("store_id", canonical_body_style().alias("body_style"))
        .groupBy("store_id", "body_style")
        .agg(F.count(F.lit(1)).alias("available_vehicles"))
    )
    return counts.join(store_profile(t), "store_id").select(
        *PROFILE_COLUMNS, "body_style", "available_vehicles"
    )


def listing_order(df: DataFrame) -> DataFrame:
    """Sort by store name, brand and model ignoring case and accents, then by
    vehicle id; NULLs first."""
    return df.orderBy(
        folded("store_name").asc_nulls_first(),
        folded("brand").asc_nulls_first(),
        folded("model").asc_nulls_first(),
        F.col("vehicle_id").asc_nulls_first(),
    )


def available_listing(
    t: Tables,
    zip_code: str | None = None,
    cars: DataFrame | None = None,
    join: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Unsold cars with store name, address and ZIP, unsorted; an optional
    store ZIP (trimmed; blank means any) narrows it. ``cars`` are the available
    cars, if the caller has them; ``join`` joins them to their stores."""
    locations = store_locations(t)
    if zip_code is not None and zip_code.strip():
        locations = locations.where(F.col("store_zip") == F.lit(zip_code.strip()))
    cars = (available_cars(t) if cars is None else cars).drop("created_stamp")
    return join(cars, locations, "store_id", "vehicle_id").select(*LISTING_COLUMNS)


def available_vehicles(
    t: Tables,
    zip_code: str | None = None,
    cars: DataFrame | None = None,
    join: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """The sorted unsold-car listing, optionally for one store ZIP; ``cars``
    and ``join`` as for ``available_listing``."""
    return listing_order(available_listing(t, zip_code, cars, join))


def admin_vehicle_list(t: Tables) -> DataFrame:
    """Short sorted list of unsold cars with their store name; only the
    store row is needed, not its address."""
    stores = t.stores.select("store_id", "store_name")
    cars = available_cars(t).select(
        "vehicle_id", "brand", "model", "year", "price", "body_style", "fuel_type", "store_id"
    )
    return listing_order(
        salted_join(cars, stores, "store_id", "vehicle_id").select(
            "vehicle_id", "brand", "model", "year", "price", "body_style", "fuel_type", "store_name"
        )
    )


def vehicle_availability(t: Tables) -> DataFrame:
    """Every car marked sold or available, with its lowest trans_id and the
    number of distinct trans_ids that name it."""
    sales = (
        t.purchases.select("vehicle_id", "trans_id")
        .where(F.col("vehicle_id").isNotNull())
        .distinct()
        .groupBy("vehicle_id")
        .agg(
            F.min("trans_id").alias("first_trans_id"),
            F.count("trans_id").alias("sale_count"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return t.vehicles.select("vehicle_id", "store_id").join(sales, "vehicle_id", "left").select(
        "vehicle_id",
        "store_id",
        F.col("_rows").isNotNull().alias("is_sold"),
        "first_trans_id",
        F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
    )


def store_inventory_balance(t: Tables) -> DataFrame:
    """Per store: all its cars, the available ones and the sold ones."""
    sold = sold_vehicle_ids(t.purchases).withColumn("_sold", F.lit(1))
    per_store = (
        t.vehicles.select("vehicle_id", "store_id")
        .join(sold, "vehicle_id", "left")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("total_cars"), F.count("_sold").alias("sold_cars"))
    )
    return (
        t.stores.select("store_id")
        .join(per_store, "store_id", "left")
        .select(
            "store_id",
            F.coalesce("total_cars", F.lit(0)).alias("total_cars"),
            (F.coalesce("total_cars", F.lit(0)) - F.coalesce("sold_cars", F.lit(0))).alias("available_cars"),
            F.coalesce("sold_cars", F.lit(0)).alias("sold_cars"),
        )
    )


def standardize_vehicle_enums(vehicles: DataFrame) -> DataFrame:
    """Each car's five enum values in their declared spelling where they
    match one ignoring case and accents, and whether all five did."""
    cols = []
    matched = []
    for name, values in VEHICLE_ENUMS.items():
        cols.append(declared_spelling(name, values).alias(name))
        matched.append(F.coalesce(folded(name).isin(list(values)), F.lit(False)))
    all_declared = matched[0]
    for m in matched[1:]:
        all_declared = all_declared & m
    return vehicles.select("vehicle_id", *cols, all_declared.alias("all_declared"))


def store_zips(t: Tables) -> DataFrame:
    """Distinct ZIP, city and state of the stores' addresses, by ZIP."""
    return (
        t.stores.select("address_id")
        .join(t.addresses.select("address_id", "zip_code"), "address_id")
        .join(t.zip_codes.select("zip_code", "city", "state"), "zip_code")
        .select("zip_code", "city", "state")
        .distinct()
        .orderBy("zip_code", "city", "state")
    )


def store_list(t: Tables) -> DataFrame:
    """All store ids and names, by name ignoring case and accents, then id."""
    return t.stores.select("store_id", "store_name").orderBy(
        folded("store_name").asc_nulls_first(), F.col("store_id").asc_nulls_first()
    )
