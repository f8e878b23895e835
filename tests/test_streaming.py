"""Streaming jobs equal their batch jobs once the whole feed has arrived,
also when the feed lands in several files and the job is stopped and
restarted part-way."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotwise.operators import changes, inventory, sales
from lotwise.sources.tables import load_request_logs, load_tables
from lotwise.streaming import jobs
from lotwise.streaming.common import BatchLedger

TABLES = (
    "zip_codes", "addresses", "user_accounts", "stores", "vehicles", "vehicle_features",
    "vehicle_feature_map", "purchases", "account_requests", "vehicle_submissions",
    "removal_requests", "search_requests",
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def stop_at_write(monkeypatch, job, when):
    """Run a job that stops just before or just after it records its first
    micro-batch, as when the driver is lost there."""
    save = BatchLedger._save

    def failing(self, *args):
        if when == "after":
            save(self, *args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(BatchLedger, "_save", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            job()


FORM_FEEDS = {
    "account_requests": "request_seq",
    "vehicle_submissions": "submission_seq",
    "removal_requests": "removal_seq",
}


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    return build_landing(spark, sf0001, FORM_FEEDS)


@pytest.fixture(scope="module")
def sales_feed(spark, sf0001):
    return build_landing(spark, sf0001, {"purchases": "trans_id"})


@pytest.fixture(scope="module")
def two_feeds(spark, sf0001):
    return build_landing(spark, sf0001, {"purchases": "trans_id", "vehicles": "vehicle_id"})


def build_landing(spark, sf0001, order):
    """A copy of the sf0.001 tables whose feeds arrive as four files each,
    in arrival order; only the first two files of each feed have landed."""
    root = tempfile.mkdtemp(prefix="lotwise-landing-")
    parts = {}
    for t in TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
        if t in order:
            key = order[t]
            bounds = df.approxQuantile(key, [0.25, 0.5, 0.75], 0.0)
            chunks = []
            lo = None
            for b in bounds + [None]:
                cond = F.lit(True)
                if lo is not None:
                    cond = cond & (F.col(key) > lo)
                if b is not None:
                    cond = cond & (F.col(key) <= b)
                chunks.append(df.where(cond))
                lo = b
            parts[t] = chunks
            for i, chunk in enumerate(chunks[:2]):
                chunk.coalesce(1).write.parquet(os.path.join(root, "_parts", t, f"p{i}"))
            os.makedirs(os.path.join(root, f"{t}.parquet"))
            for i in range(2):
                _move_part(root, t, i)
        else:
            df.write.parquet(os.path.join(root, f"{t}.parquet"))
    full = tempfile.mkdtemp(prefix="lotwise-full-")
    for t in TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(os.path.join(full, f"{t}.parquet"))

    def land_rest():
        for t, chunks in parts.items():
            for i, chunk in enumerate(chunks[2:], start=2):
                chunk.coalesce(1).write.parquet(os.path.join(root, "_parts", t, f"p{i}"))
                _move_part(root, t, i)

    return root, full, land_rest


def _move_part(root, table, i):
    src_dir = os.path.join(root, "_parts", table, f"p{i}")
    for name in sorted(os.listdir(src_dir)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src_dir, name), os.path.join(root, f"{table}.parquet", f"part-{i:03d}-{name}"))


def test_live_inventory_with_cars_and_sales_streaming(spark, two_feeds, monkeypatch):
    root, full, land_rest = two_feeds
    out = tempfile.mkdtemp(prefix="lotwise-inventory-")
    stop_at_write(monkeypatch, lambda: jobs.stream_available_inventory(spark, root, out, 1), "after")
    jobs.stream_available_inventory(spark, root, out, 1)  # the first restart succeeds
    land_rest()
    final = jobs.stream_available_inventory(spark, root, out, 1)
    t = load_tables(spark, full)
    assert rows(final, "store_id", "body_style", "available_vehicles") == rows(
        inventory.available_inventory_by_body_type(t), "store_id", "body_style", "available_vehicles")


def test_sales_streams_resume_and_match_batch(spark, sales_feed, monkeypatch):
    root, full, land_rest = sales_feed
    out = {name: tempfile.mkdtemp(prefix=f"lotwise-{name}-") for name in ("ingest", "monthly", "high")}
    run = {
        "ingest": lambda: jobs.stream_purchase_ingest(spark, root, out["ingest"], 1),
        "monthly": lambda: jobs.stream_monthly_sales_counts(spark, root, out["monthly"], 1),
        "high": lambda: jobs.stream_high_performing_stores(spark, root, out["high"], 1),
    }
    for job in run.values():
        stop_at_write(monkeypatch, job, "after")
        job()  # first restart: half of the feed
    land_rest()
    final = {name: job() for name, job in run.items()}  # restart: the rest
    t = load_tables(spark, full)
    assert rows(final["ingest"], "trans_id", "vehicle_id", "status") == rows(
        changes.ingest_purchases(t.purchases, t.user_accounts, t.vehicles).outcomes, "trans_id", "vehicle_id", "status")
    assert rows(final["monthly"], "store_id", "body_style", "sale_year", "sale_month", "cars_sold") == rows(
        sales.monthly_sales_all_months(t), "store_id", "body_style", "sale_year", "sale_month", "cars_sold")
    assert rows(final["high"], "store_id", "sale_year", "sale_month", "total_cars_sold") == rows(
        sales.high_performing_stores(t), "store_id", "sale_year", "sale_month", "total_cars_sold")
    sold = jobs.stream_sales_table(spark, out["ingest"])
    assert sold.count() == sold.select("vehicle_id").distinct().count()
    again = jobs.stream_purchase_ingest(spark, root, out["ingest"], 1)
    assert again.count() == final["ingest"].count()


def test_form_streams_resume_and_match_batch(spark, landing, monkeypatch):
    root, full, land_rest = landing
    out = {name: tempfile.mkdtemp(prefix=f"lotwise-{name}-") for name in ("match", "register", "add", "delete")}
    run = {
        "match": lambda: jobs.stream_match_accounts(spark, root, out["match"], 1),
        "register": lambda: jobs.stream_register_buyers(spark, root, out["register"], 1),
        "add": lambda: jobs.stream_add_vehicles(spark, root, out["add"], 1),
        "delete": lambda: jobs.stream_delete_unsold_vehicles(spark, root, out["delete"], 1),
    }
    for name, job in run.items():
        if name != "match":
            stop_at_write(monkeypatch, job, "before")
            stop_at_write(monkeypatch, job, "after")
        job()  # first full run: half of every feed
    land_rest()
    final = {name: job() for name, job in run.items()}  # restart: the rest

    t = load_tables(spark, full)
    logs = load_request_logs(spark, full)
    assert rows(final["match"], "request_seq", "status", "user_id") == rows(
        changes.match_accounts(t.user_accounts, logs.account_requests), "request_seq", "status", "user_id")
    assert rows(final["register"], "request_seq", "status", "user_id") == rows(
        changes.register_buyers(t.user_accounts, logs.account_requests).outcomes, "request_seq", "status", "user_id")
    assert rows(final["add"], "submission_seq", "status", "vehicle_id") == rows(
        changes.add_vehicles(t.vehicles, t.stores, logs.vehicle_submissions).outcomes,
        "submission_seq", "status", "vehicle_id")
    assert rows(final["delete"], "removal_seq", "vehicle_id", "status") == rows(
        changes.delete_unsold_vehicles(t.vehicles, t.purchases, t.vehicle_feature_map, logs.removal_requests).outcomes,
        "removal_seq", "vehicle_id", "status")
    snapshots = sorted(n for n in os.listdir(out["register"]) if n.startswith("snapshot-"))
    accounts = spark.read.parquet(os.path.join(out["register"], snapshots[-1], "user_accounts.parquet"))
    assert rows(accounts, "user_id", "email") == rows(
        changes.register_buyers(t.user_accounts, logs.account_requests).user_accounts, "user_id", "email")


def test_ledger_merges_its_batches(spark):
    ledger = BatchLedger(spark, tempfile.mkdtemp(prefix="lotwise-ledger-"), spark.range(0).schema, merge_every=3)
    for i in range(7):
        ledger.write(i, spark.range(i, i + 1))
        ledger.write(i, spark.range(100, 101))  # a replay adds nothing
    assert rows(ledger.read(), "id") == [(i,) for i in range(7)]
    assert rows(ledger.read(before=4), "id") == [(i,) for i in range(4)]
    assert len(ledger._parts()[1]) <= 3
