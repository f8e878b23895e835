"""Change jobs: apply a batch, write the changed tables and the outcomes to
a new snapshot folder, and return the outcomes read back from it.

Every job writes under ``out_dir`` (by default a fresh folder under the
cluster's shared ``spark.checkpoint.dir``) and never touches its input.
The outcome plans are deterministic, so a rerun after a stop writes the
same tables again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import declared_spelling
from lotwise.model import VEHICLE_ENUMS
from lotwise.operators import changes, differences, inventory, loadable, pricing
from lotwise.session import new_run_dir, shared_root
from lotwise.sources.sinks import write_and_read, write_table
from lotwise.sources.tables import Tables, load_request_logs, load_tables, row_counts


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


def checkpointed(spark: SparkSession):
    """A stage hook that cuts lineage with a reliable checkpoint in the
    cluster's shared checkpoint folder."""
    shared_root(spark)
    return lambda df: df.checkpoint(eager=True)


def match_accounts(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return changes.match_accounts(t.user_accounts, load_request_logs(spark, source).account_requests)


def ingest_purchases(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Build the sales table from the raw feed; write sales, quarantine and
    outcomes."""
    out = _out(spark, out_dir, "ingest_purchases")
    t = load_tables(spark, source)
    result = changes.ingest_purchases(t.purchases, t.user_accounts, t.vehicles, checkpointed(spark))
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.sales, f"{out}/sales.parquet")
    write_table(result.rejected, f"{out}/quarantine/purchases.parquet")
    return outcomes


def register_buyers(
    spark: SparkSession, source: str, out_dir: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    out = _out(spark, out_dir, "register_buyers")
    t = load_tables(spark, source)
    result = changes.register_buyers(
        t.user_accounts, load_request_logs(spark, source).account_requests, now, checkpointed(spark)
    )
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.user_accounts, f"{out}/user_accounts.parquet")
    return outcomes


def add_vehicles(
    spark: SparkSession, source: str, out_dir: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    out = _out(spark, out_dir, "add_vehicles")
    t = load_tables(spark, source)
    result = changes.add_vehicles(
        t.vehicles, t.stores, load_request_logs(spark, source).vehicle_submissions, now, checkpointed(spark)
    )
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.vehicles, f"{out}/vehicles.parquet")
    write_table(result.rejected, f"{out}/quarantine/vehicle_submissions.parquet")
    return outcomes


def attach_features(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "attach_features")
    t = load_tables(spark, source)
    result = changes.attach_features(t.vehicle_feature_map, t.vehicle_features, t.vehicles, checkpointed(spark))
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.vehicle_feature_map, f"{out}/vehicle_feature_map.parquet")
    write_table(outcomes.where("status <> 'inserted'"), f"{out}/quarantine/vehicle_feature_map.parquet")
    return outcomes


def assign_user_stores(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "assign_user_stores")
    t = load_tables(spark, source)
    result = changes.assign_user_stores(t.user_accounts, t.stores)
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.user_accounts, f"{out}/user_accounts.parquet")
    return outcomes


def delete_unsold_vehicles(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "delete_unsold_vehicles")
    t = load_tables(spark, source)
    result = changes.delete_unsold_vehicles(
        t.vehicles, t.purchases, t.vehicle_feature_map, load_request_logs(spark, source).removal_requests,
        checkpointed(spark),
    )
    outcomes = write_and_read(spark, result.outcomes, f"{out}/outcomes")
    write_table(result.vehicles, f"{out}/vehicles.parquet")
    write_table(result.vehicle_feature_map, f"{out}/vehicle_feature_map.parquet")
    return outcomes


def apply_changes_to(
    spark: SparkSession, t: Tables, logs, out: str, now: dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Apply the day's batches in order -- registrations, new cars, the
    sales feed, the feature feed, then deletions -- each on the tables the
    earlier steps wrote, with the accepted sales standing in for purchases.
    Returns the four written tables."""
    stage = checkpointed(spark)
    reg = changes.register_buyers(t.user_accounts, logs.account_requests, now, stage)
    write_table(reg.outcomes, f"{out}/outcomes/register_buyers")
    users = write_and_read(spark, reg.user_accounts, f"{out}/user_accounts.parquet")

    added = changes.add_vehicles(t.vehicles, t.stores, logs.vehicle_submissions, now, stage)
    write_table(added.outcomes, f"{out}/outcomes/add_vehicles")
    cars = write_and_read(spark, added.vehicles, f"{out}/stage/vehicles_added")

    ingested = changes.ingest_purchases(t.purchases, users, cars, stage)
    write_table(ingested.outcomes, f"{out}/outcomes/ingest_purchases")
    sales = write_and_read(spark, ingested.sales, f"{out}/sales.parquet")

    attached = changes.attach_features(t.vehicle_feature_map, t.vehicle_features, cars, stage)
    write_table(attached.outcomes, f"{out}/outcomes/attach_features")
    bridge = write_and_read(spark, attached.vehicle_feature_map, f"{out}/stage/bridge")

    deleted = changes.delete_unsold_vehicles(cars, sales, bridge, logs.removal_requests, stage)
    write_table(deleted.outcomes, f"{out}/outcomes/delete_unsold_vehicles")
    final_cars = write_and_read(spark, deleted.vehicles, f"{out}/vehicles.parquet")
    final_bridge = write_and_read(spark, deleted.vehicle_feature_map, f"{out}/vehicle_feature_map.parquet")
    return {
        "user_accounts": users,
        "vehicles": final_cars,
        "sales": sales,
        "vehicle_feature_map": final_bridge,
    }


def apply_change_batches(
    spark: SparkSession, source: str, out_dir: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Apply one day's change batches and write the new snapshot; returns
    the row count of each written table."""
    out = _out(spark, out_dir, "apply_change_batches")
    written = apply_changes_to(spark, load_tables(spark, source), load_request_logs(spark, source), out, now)
    return row_counts(list(written.items()))


def inventory_after_changes(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The available-inventory report after the add-car and delete batches;
    the changed car table is written to a scratch snapshot first, so the
    report reads it instead of re-running both batches."""
    out = _out(spark, out_dir, "inventory_after_changes")
    t = load_tables(spark, source)
    logs = load_request_logs(spark, source)
    stage = checkpointed(spark)
    added = changes.add_vehicles(t.vehicles, t.stores, logs.vehicle_submissions, stage=stage)
    cars = write_and_read(spark, added.vehicles, f"{out}/stage/vehicles_added")
    deleted = changes.delete_unsold_vehicles(cars, t.purchases, t.vehicle_feature_map, logs.removal_requests, stage)
    final_cars = write_and_read(spark, deleted.vehicles, f"{out}/vehicles.parquet")
    return inventory.available_inventory_by_body_type(t.replace(vehicles=final_cars))


def loadable_snapshot(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Write the part of the tables that a database with all declared
    constraints accepts, and the removed rows with their reason."""
    out = _out(spark, out_dir, "loadable_snapshot")
    kept, removed = loadable.loadable(load_tables(spark, source), checkpointed(spark))
    for name, df in kept.items():
        write_table(df, f"{out}/{name}.parquet")
    return write_and_read(spark, removed, f"{out}/removed")


# Sales from this day on are left to judge the estimates by.
LEARN_BEFORE = dt.date(2026, 4, 1)


def estimate_car_prices(
    spark: SparkSession, source: str, out_dir: str | None = None, before: dt.date = LEARN_BEFORE
) -> DataFrame:
    """Estimate a sale price for every car; what was learned is written to
    ``price_effects``, for pricing new listings with ``estimate_prices``."""
    out = _out(spark, out_dir, "estimate_car_prices")
    t = load_tables(spark, source)
    learned = write_and_read(spark, pricing.learn_prices(t, before), f"{out}/price_effects")
    return pricing.estimate_prices(t.vehicles, learned)


def price_change_candidates(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    min_gap: float = 0.25,
    before: dt.date = LEARN_BEFORE,
) -> DataFrame:
    """Unsold cars to reprice: those asked for far more or less than similar
    cars sold for."""
    out = _out(spark, out_dir, "price_change_candidates")
    t = load_tables(spark, source)
    learned = write_and_read(spark, pricing.learn_prices(t, before), f"{out}/price_effects")
    return pricing.price_change_candidates(t, learned, min_gap)


def snapshot_differences(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Which accounts and cars a day's batches add, remove or change, for copies
    of the tables that must follow. After the batches, managers get their stores
    and enum values their declared spelling."""
    out = _out(spark, out_dir, "snapshot_differences")
    t = load_tables(spark, source)
    written = apply_changes_to(spark, t, load_request_logs(spark, source), out)
    users = changes.assign_user_stores(written["user_accounts"], t.stores).user_accounts
    cars = written["vehicles"].withColumns({c: declared_spelling(c, values) for c, values in VEHICLE_ENUMS.items()})
    after = {
        "user_accounts": write_and_read(spark, users, f"{out}/assigned/user_accounts.parquet"),
        "vehicles": write_and_read(spark, cars, f"{out}/spelt/vehicles.parquet"),
    }
    accounts, vehicles = (
        differences.differing_rows(getattr(t, name), rows).select(F.lit(name).alias("table_name"), "*")
        for name, rows in after.items()
    )
    return accounts.unionByName(vehicles)
