"""Laws that tie the jobs together, checked on the sf0.001 tables, and a
property test of key assignment."""

import os
import tempfile

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.operators import changes, inventory, sales
from lotwise.operators.ids import assign_ids
from lotwise.plans import changes as change_jobs
from lotwise.plans import quality as quality_jobs
from lotwise.sources.tables import load_request_logs, load_tables


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_assign_ids_matches_sorted_order(spark, seqs, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    got = {r.seq: r.id for r in assign_ids(df, "seq", "id", 7).collect()}
    assert got == {s: 7 + i for i, s in enumerate(sorted(seqs))}


def test_balance_and_inventory_laws(spark, sf0001):
    t = load_tables(spark, sf0001)
    balance = {r.store_id: r for r in inventory.store_inventory_balance(t).collect()}
    assert all(r.available_cars + r.sold_cars == r.total_cars for r in balance.values())
    by_store = {}
    for r in inventory.available_inventory_by_body_type(t).collect():
        by_store[r.store_id] = by_store.get(r.store_id, 0) + r.available_vehicles
    assert all(balance[s].available_cars == n for s, n in by_store.items())
    unsold = {r.vehicle_id for r in inventory.vehicle_availability(t).collect() if not r.is_sold}
    assert unsold == {r.vehicle_id for r in inventory.available_cars(t).select("vehicle_id").collect()}
    months = sales.store_month_sales_counts(t).where(F.col("total_cars_sold") > 30)
    high = sales.high_performing_stores(t)
    profiled = months.join(inventory.store_profile(t).select("store_id"), "store_id", "left_semi")
    assert sorted(map(tuple, profiled.collect())) == sorted(
        map(tuple, high.select("store_id", "sale_year", "sale_month", "total_cars_sold").collect()))
    overall = {r.trans_id for r in sales.recent_transactions(t).collect()}
    assert overall <= {r.trans_id for r in sales.recent_transactions_by_store(t).collect()}


def test_quarantine_counts_add_up(spark, sf0001):
    counts = {r.table_name: r for r in quality_jobs.quarantine_invalid_rows(
        spark, sf0001, tempfile.mkdtemp(prefix="lotwise-q-") + "/run").collect()}
    con = duckdb.connect()
    for table, r in counts.items():
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{os.path.join(sf0001, table + '.parquet')}')").fetchall()[0][0]
        assert r.clean_rows + r.quarantined_rows == distinct, table
    assert len(counts) == 8


def test_change_batches_snapshot_counts(spark, sf0001):
    out = tempfile.mkdtemp(prefix="lotwise-day-") + "/run"
    written = {r.table_name: r.row_count for r in change_jobs.apply_change_batches(spark, sf0001, out).collect()}
    t = load_tables(spark, sf0001)
    logs = load_request_logs(spark, sf0001)
    reg = spark.read.parquet(f"{out}/outcomes/register_buyers")
    add = spark.read.parquet(f"{out}/outcomes/add_vehicles")
    ing = spark.read.parquet(f"{out}/outcomes/ingest_purchases")
    dele = spark.read.parquet(f"{out}/outcomes/delete_unsold_vehicles")
    assert reg.count() == logs.account_requests.where("kind = 'register'").count()
    assert written["user_accounts"] == t.user_accounts.count() + reg.where("status = 'inserted'").count()
    assert written["vehicles"] == (
        t.vehicles.count() + add.where("status = 'inserted'").count() - dele.where("status = 'deleted'").count())
    assert written["sales"] == ing.where("status = 'inserted'").count()
    snapshot_sales = spark.read.parquet(f"{out}/sales.parquet")
    assert snapshot_sales.select("vehicle_id").distinct().count() == written["sales"]
    assert set(written) == {"user_accounts", "vehicles", "sales", "vehicle_feature_map"}
    # A car added today can be deleted today.
    added_ids = add.where("status = 'inserted'").select("vehicle_id")
    expected = changes.delete_unsold_vehicles(
        spark.read.parquet(f"{out}/stage/vehicles_added"), snapshot_sales,
        spark.read.parquet(f"{out}/stage/bridge"), logs.removal_requests).outcomes
    assert sorted(map(tuple, dele.collect())) == sorted(map(tuple, expected.collect()))
    assert added_ids.count() > 0
