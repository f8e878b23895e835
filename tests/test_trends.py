"""Price estimates, the loadable snapshot and the inventory after changes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotwise.operators import changes, inventory, loadable, pricing, quality, trends
from lotwise.plans import changes as jobs
from lotwise.sources.sinks import SecretColumnError, write_result
from lotwise.sources.tables import load_request_logs, load_tables

from .tables import car, make_tables, sale, store_world


def test_price_estimates_hold_on_later_sales(spark, sf001):
    t = load_tables(spark, sf001)
    priced = jobs.estimate_car_prices(spark, sf001).cache()
    assert priced.count() == t.vehicles.count()
    assert priced.where("estimated_price is null or estimated_price <= 0").isEmpty()
    later = trends.accepted_sales(t).where(F.col("purchase_date") >= F.lit(jobs.LEARN_BEFORE)).join(priced, "vehicle_id")
    error = F.abs(F.col("estimated_price") - F.col("sale_price")) / F.col("sale_price")
    assert later.agg(F.median(error)).first()[0] <= 0.15


def test_price_estimates_without_sales_or_values(spark):
    t = make_tables(spark, vehicles=[car(1, brand=None, model=None, year=None), car(2)], **store_world())
    learned = pricing.learn_prices(t, jobs.LEARN_BEFORE)
    assert [r.estimated_price for r in pricing.estimate_prices(t.vehicles, learned).collect()] == [1.0, 1.0]


def test_loadable_snapshot_breaks_no_rule(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lotwise-loadable-"), "snapshot")
    removed = jobs.loadable_snapshot(spark, sf0001, out)
    kept = load_tables(spark, out)
    assert quality.data_quality_audit(kept).isEmpty()
    assert removed.count() == removed.select("table_name", "row_key").distinct().count()
    before = {n: df.select(quality.table_row_key(n)).distinct().count() for n, df in load_tables(spark, sf0001).items()}
    gone = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert {n: df.count() + gone.get(n, 0) for n, df in kept.items()} == before


def test_inventory_after_changes(spark, sf0001):
    t, logs = load_tables(spark, sf0001), load_request_logs(spark, sf0001)
    added = changes.add_vehicles(t.vehicles, t.stores, logs.vehicle_submissions)
    deleted = changes.delete_unsold_vehicles(added.vehicles, t.purchases, t.vehicle_feature_map, logs.removal_requests)
    gone = {r.vehicle_id for r in deleted.outcomes.where("status = 'deleted'").collect()}
    sold = {r.vehicle_id for r in t.purchases.select("vehicle_id").collect()}
    stores = {r.store_id for r in inventory.store_profile(t).collect()}
    expected = sum(
        r.vehicle_id not in gone | sold and r.store_id in stores for r in added.vehicles.select("vehicle_id", "store_id").collect()
    )
    report = jobs.inventory_after_changes(spark, sf0001)
    assert report.agg(F.sum("available_vehicles")).first()[0] == expected


def test_ranks_of_equal_days_follow_the_sale_number(spark):
    t = make_tables(spark, vehicles=[car(1), car(2), car(3)], purchases=[sale(9, 1), sale(7, 2), sale(8, 3, price=None)], **store_world())
    got = {r.trans_id: r.purchase_number for r in trends.buyer_purchase_history(t).collect()}
    assert got == {7: 1, 9: 2}


def test_results_are_written_as_records_or_tables(spark):
    out = tempfile.mkdtemp(prefix="lotwise-result-")
    df = spark.createDataFrame([(1, None), (2, "b")], "id long, name string")
    write_result(df, f"{out}/report")
    write_result(df, f"{out}/table", "parquet")
    assert spark.read.schema(df.schema).json(f"{out}/report").count() == spark.read.parquet(f"{out}/table").count() == 2
    with pytest.raises(SecretColumnError):
        write_result(df.withColumnRenamed("name", "password"), f"{out}/secret")


def test_loadable_rows_are_shuffled_once(spark):
    pairs = [dict(feature_id=1, vehicle_id=1), dict(feature_id=2, vehicle_id=1), dict(feature_id=1, vehicle_id=2)]
    t = make_tables(
        spark, vehicles=[car(1), car(2, year=1800), car(3, store_id=9)], vehicle_feature_map=pairs,
        vehicle_features=[dict(feature_id=1, feature_name="Sunroof")], **store_world(),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, _ = loadable.loadable(t, jobs.checkpointed(spark))
        for rows, keys in ((kept.vehicles, [(1,)]), (kept.vehicle_feature_map, [(1, 1)])):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            # The table's rows, and the keys of the removed ones.
            assert plan.count("Exchange hashpartitioning") == 2
            assert [tuple(r)[: len(keys[0])] for r in rows.collect()] == keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
