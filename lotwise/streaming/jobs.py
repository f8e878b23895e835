"""Streaming versions of the ingest, count, inventory and form-post jobs.

Each job reads its feed as a file stream, keeps its progress in a
checkpoint under ``out_dir`` and, once everything that has arrived is
processed, returns the job's current result read back from what it wrote.
Running the job again with the same ``out_dir`` resumes where it stopped.
After the whole feed has arrived the results equal the batch jobs'.

Counts use Spark's own streaming state (de-duplication by trans_id and a
grouped count in update mode, with no watermark, so late rows always
count). Jobs whose outcome depends on earlier accepted rows (a car sells
once, an email is claimed once, ids continue in order, a car is deleted
once) apply each micro-batch with the batch job against the tables as they
stand after the earlier micro-batches, and record the batch in a ledger
that a replay never writes twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.model import REQUEST_SCHEMAS, TABLE_SCHEMAS
from lotwise.operators import bursts, changes, inventory
from lotwise.functions.numbers import leading_integer
from lotwise.functions.text import folded
from lotwise.operators.ids import next_id
from lotwise.operators.inventory import PROFILE_COLUMNS, canonical_body_style, store_profile
from lotwise.operators.joins import salted_join
from lotwise.session import new_run_dir, shared_root
from lotwise.sources.sinks import write_table
from lotwise.sources.tables import load_tables
from lotwise.streaming.common import (
    BatchLedger,
    consume,
    foreach_batch_into,
    latest_per_key,
    read_stream,
    run_until_caught_up,
)
from lotwise.operators.sales import HIGH_PERFORMANCE_THRESHOLD


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


def _stage(spark: SparkSession):
    """Cut lineage inside a micro-batch with a reliable checkpoint, so the
    outputs written from one batch do not recompute it."""
    shared_root(spark)
    return lambda df: df.checkpoint(eager=True)


def _only(df: DataFrame, keys: DataFrame, key: str | Column, name: str) -> DataFrame:
    """Rows of a lookup table that the micro-batch asks for: the batch is the
    small side, so the table is filtered where it is read."""
    wanted = keys.select(F.col(name).alias("_wanted")).where("_wanted is not null").distinct()
    key = F.col(key) if isinstance(key, str) else key
    return df.join(wanted, key == F.col("_wanted"), "left_semi")


def _start(stream: DataFrame, out: str, handler, mode: str = "append"):
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# --------------------------------------------------------------------------
# Sales feed


_OUTCOME_SCHEMA = T.StructType(
    list(TABLE_SCHEMAS["purchases"].fields) + [T.StructField("status", T.StringType())]
)


def stream_purchase_ingest(
    spark: SparkSession, source: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate the sales feed as it arrives. Streaming de-duplication on
    trans_id drops exact copies across micro-batches; each micro-batch runs
    the batch validation and turns an insert of a car that an earlier
    micro-batch sold into already_sold. The ledger holds every outcome with its purchases
    columns; its inserted rows are the sales table."""
    out = _out(spark, out_dir, "stream_purchase_ingest")
    t = load_tables(spark, source)
    ledger = BatchLedger(spark, f"{out}/outcomes", _OUTCOME_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.has(batch_id):
            consume(batch)
            return
        batch = batch.checkpoint()
        sold = ledger.read(batch_id).where(F.col("status") == "inserted").select("vehicle_id")
        result = changes.ingest_purchases(
            batch,
            _only(t.user_accounts, batch, "user_id", "buyer_id"),
            _only(t.vehicles, batch, "vehicle_id", "vehicle_id"),
            _stage(spark),
            _only(sold, batch, "vehicle_id", "vehicle_id"),
        )
        ledger.write(batch_id, result.sales.withColumn("status", F.lit("inserted")).unionByName(result.rejected))

    # Exact copies are dropped by the stream's own de-duplication state, so
    # a copy arriving in a later micro-batch never reaches the handler.
    feed = read_stream(spark, source, "purchases", TABLE_SCHEMAS["purchases"], max_files_per_trigger)
    run_until_caught_up(_start(feed.dropDuplicates(["trans_id"]), out, handle))
    return ledger.read().select("trans_id", "vehicle_id", "status")


def stream_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted sales written so far by ``stream_purchase_ingest``."""
    ledger = BatchLedger(spark, f"{out_dir}/outcomes", _OUTCOME_SCHEMA)
    return ledger.read().where(F.col("status") == "inserted").drop("status")


def _sale_counts_stream(spark: SparkSession, source: str, t, by_body: bool, max_files: int | None) -> DataFrame:
    feed = read_stream(spark, source, "purchases", TABLE_SCHEMAS["purchases"], max_files)
    cars = t.vehicles.select("vehicle_id", "store_id", canonical_body_style().alias("body_style"))
    sales = (
        feed.select("trans_id", "vehicle_id", "purchase_date")
        .dropDuplicates(["trans_id"])
        .where(F.col("purchase_date").isNotNull())
        .join(cars, "vehicle_id")
    )
    # Streams run without adaptive execution, which would split a hot store.
    sales = salted_join(sales, t.stores.select("store_id"), "store_id", "trans_id", "left_semi")
    keys = ["store_id"] + (["body_style"] if by_body else [])
    return sales.groupBy(
        *keys,
        F.year("purchase_date").alias("sale_year"),
        F.month("purchase_date").alias("sale_month"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _counts_ledger_schema(by_body: bool) -> T.StructType:
    fields = [T.StructField("store_id", T.LongType())]
    if by_body:
        fields.append(T.StructField("body_style", T.StringType()))
    fields += [
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("sale_month", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
    return T.StructType(fields)


def _current_counts(spark: SparkSession, source: str, out: str, by_body: bool, max_files: int | None) -> DataFrame:
    t = load_tables(spark, source)
    keys = ["store_id"] + (["body_style"] if by_body else []) + ["sale_year", "sale_month"]
    newest = lambda df: latest_per_key(df, keys)
    ledger = BatchLedger(spark, f"{out}/counts", _counts_ledger_schema(by_body), newest)
    stream = _sale_counts_stream(spark, source, t, by_body, max_files)
    run_until_caught_up(_start(stream, out, foreach_batch_into(ledger), mode="update"))
    return newest(ledger.read())


def stream_monthly_sales_counts(
    spark: SparkSession, source: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales per store, body style and month, kept current as sales arrive;
    the counts table is a changelog of the updated groups per micro-batch."""
    out = _out(spark, out_dir, "stream_monthly_sales_counts")
    counts = _current_counts(spark, source, out, True, max_files_per_trigger)
    return counts.select(
        "store_id", "body_style", "sale_year", "sale_month", F.col("n").alias("cars_sold")
    )


def stream_high_performing_stores(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: int = HIGH_PERFORMANCE_THRESHOLD,
) -> DataFrame:
    """Store-months past ``threshold`` sales, from store-month counts kept
    current as sales arrive (late rows count in their own month)."""
    out = _out(spark, out_dir, "stream_high_performing_stores")
    counts = _current_counts(spark, source, out, False, max_files_per_trigger)
    t = load_tables(spark, source)
    return (
        counts.where(F.col("n") > F.lit(threshold))
        .join(store_profile(t), "store_id")
        .select(*PROFILE_COLUMNS, "sale_year", "sale_month", F.col("n").alias("total_cars_sold"))
    )


# --------------------------------------------------------------------------
# Inventory from two feeds


_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("has_car", T.IntegerType()),
        T.StructField("sold", T.IntegerType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("body_style", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_available_inventory(
    spark: SparkSession, source: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unsold cars per store and body style while cars and sales both
    stream in, in any relative order.

    Both feeds become events keyed by vehicle_id, and a streaming grouped
    aggregation keeps, per car, whether its row has arrived, whether any
    sale has, and its store and body style. Update mode emits the cars that
    changed in each micro-batch into a changelog; the report counts the
    latest state of every car that has arrived and is not sold.
    """
    out = _out(spark, out_dir, "stream_available_inventory")
    t = load_tables(spark, source)
    cars = read_stream(spark, source, "vehicles", TABLE_SCHEMAS["vehicles"], max_files_per_trigger).select(
        "vehicle_id",
        F.lit(1).alias("is_car"),
        F.lit(0).alias("is_sale"),
        "store_id",
        canonical_body_style().alias("body_style"),
    )
    sales = read_stream(spark, source, "purchases", TABLE_SCHEMAS["purchases"], max_files_per_trigger).select(
        "vehicle_id",
        F.lit(0).alias("is_car"),
        F.lit(1).alias("is_sale"),
        F.lit(None).cast("bigint").alias("store_id"),
        F.lit(None).cast("string").alias("body_style"),
    )
    per_car = (
        cars.unionByName(sales)
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.max("is_car").alias("has_car"),
            F.max("is_sale").alias("sold"),
            F.max("store_id").alias("store_id"),
            F.max("body_style").alias("body_style"),
        )
    )
    newest = lambda df: latest_per_key(df, ["vehicle_id"])
    ledger = BatchLedger(spark, f"{out}/cars", _STATUS_SCHEMA, newest)
    run_until_caught_up(_start(per_car, out, foreach_batch_into(ledger), mode="update"))
    current = newest(ledger.read()).where(
        (F.col("has_car") == 1) & (F.col("sold") == 0)
    )
    counts = current.groupBy("store_id", "body_style").agg(F.count(F.lit(1)).alias("available_vehicles"))
    return counts.join(store_profile(t), "store_id").select(*PROFILE_COLUMNS, "body_style", "available_vehicles")


# --------------------------------------------------------------------------
# Form posts


def stream_match_accounts(
    spark: SparkSession, source: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer login attempts as they arrive; a stateless stream-static join
    written by the exactly-once file sink."""
    out = _out(spark, out_dir, "stream_match_accounts")
    t = load_tables(spark, source)
    posts = read_stream(spark, source, "account_requests", REQUEST_SCHEMAS["account_requests"], max_files_per_trigger)
    answers = changes.match_accounts(t.user_accounts, posts)
    query = (
        answers.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .option("path", f"{out}/answers")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema(answers.schema).parquet(f"{out}/answers")


def login_bursts(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    max_gap: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Failed logins for one email that follow each other within ``max_gap``.
    Each micro-batch is reduced to its bursts, and the ledger joins them, so late
    logins count and the result does not depend on the order of arrival."""
    out = _out(spark, out_dir, "login_bursts")
    t = load_tables(spark, source)
    posts = read_stream(spark, source, "account_requests", REQUEST_SCHEMAS["account_requests"], max_files_per_trigger)
    join = lambda found: bursts.join_bursts(found, max_gap)
    ledger = BatchLedger(spark, f"{out}/bursts", T.StructType.fromDDL(bursts.BURST_SCHEMA), merge=join)
    run_until_caught_up(
        _start(bursts.failed_logins(t.user_accounts, posts), out, lambda batch, batch_id: ledger.write(batch_id, join(batch)))
    )
    return join(ledger.read())


_REG_OUTCOME = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("row", TABLE_SCHEMAS["user_accounts"]),
    ]
)


def _inserted(ledger: BatchLedger, before: int | None = None) -> DataFrame:
    """The table rows that the recorded batches inserted."""
    return ledger.read(before).where(F.col("status") == "inserted").select("row.*")


def _with_rows(outcomes: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Outcomes with the row each one inserted, so that one write records
    both."""
    inserted = rows.select(F.col(key), F.struct(*rows.columns).alias("row"))
    return outcomes.join(inserted, key, "left")


def _snapshot(out: str) -> str:
    return f"{out}/snapshot-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"


def stream_register_buyers(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Apply registration posts as they arrive. Each micro-batch runs the
    batch registration against the starting accounts plus those inserted by
    earlier micro-batches, so an email is claimed once and ids continue in
    request_seq order. The account table with the new buyers is written at
    the end."""
    out = _out(spark, out_dir, "stream_register_buyers")
    start = load_tables(spark, source).user_accounts
    first_id = next_id(start, "user_id")
    ledger = BatchLedger(spark, f"{out}/outcomes", _REG_OUTCOME)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.has(batch_id):
            return
        added = _inserted(ledger, batch_id)
        emails = batch.select(folded("email").alias("email"))
        accounts = _only(start.unionByName(added), emails, folded("email"), "email")
        result = changes.register_buyers(
            accounts, batch, now, _stage(spark), max(first_id, next_id(added, "user_id"))
        )
        ledger.write(batch_id, _with_rows(result.outcomes, result.new_accounts, "user_id"))

    posts = read_stream(spark, source, "account_requests", REQUEST_SCHEMAS["account_requests"], max_files_per_trigger)
    run_until_caught_up(_start(posts.where(F.col("kind") == "register"), out, handle))
    write_table(start.unionByName(_inserted(ledger)), f"{_snapshot(out)}/user_accounts.parquet")
    return ledger.read().drop("row")


_ADD_OUTCOME = T.StructType(
    [
        T.StructField("submission_seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("row", TABLE_SCHEMAS["vehicles"]),
    ]
)


def stream_add_vehicles(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Apply add-car posts as they arrive; ids continue from the largest id
    among the starting cars and those inserted so far. The car table with the
    new cars is written at the end."""
    out = _out(spark, out_dir, "stream_add_vehicles")
    t = load_tables(spark, source)
    first_id = next_id(t.vehicles, "vehicle_id")
    ledger = BatchLedger(spark, f"{out}/outcomes", _ADD_OUTCOME)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.has(batch_id):
            return
        added = _inserted(ledger, batch_id)
        result = changes.add_vehicles(
            added, t.stores, batch, now, _stage(spark), max(first_id, next_id(added, "vehicle_id"))
        )
        ledger.write(batch_id, _with_rows(result.outcomes, result.new_vehicles, "vehicle_id"))

    posts = read_stream(
        spark, source, "vehicle_submissions", REQUEST_SCHEMAS["vehicle_submissions"], max_files_per_trigger
    )
    run_until_caught_up(_start(posts, out, handle))
    write_table(t.vehicles.unionByName(_inserted(ledger)), f"{_snapshot(out)}/vehicles.parquet")
    return ledger.read().drop("row")


_DEL_OUTCOME = T.StructType(
    [
        T.StructField("removal_seq", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def stream_delete_unsold_vehicles(
    spark: SparkSession, source: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply delete requests as they arrive, against the starting tables
    minus the cars deleted by earlier micro-batches (so a repeat is
    not_found). The final car and feature tables are written at the end."""
    out = _out(spark, out_dir, "stream_delete_unsold_vehicles")
    t = load_tables(spark, source)
    outcomes = BatchLedger(spark, f"{out}/outcomes", _DEL_OUTCOME)

    def deleted_ids(before: int | None = None) -> DataFrame:
        return outcomes.read(before).where(F.col("status") == "deleted").select("vehicle_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outcomes.has(batch_id):
            return
        asked = batch.select(leading_integer("vehicle_ref").alias("vehicle_id"))
        gone = _only(deleted_ids(batch_id), asked, "vehicle_id", "vehicle_id")
        result = changes.delete_unsold_vehicles(
            _only(t.vehicles, asked, "vehicle_id", "vehicle_id").join(gone, "vehicle_id", "left_anti"),
            _only(t.purchases, asked, "vehicle_id", "vehicle_id"),
            t.vehicle_feature_map,
            batch,
            _stage(spark),
        )
        outcomes.write(batch_id, result.outcomes)

    posts = read_stream(spark, source, "removal_requests", REQUEST_SCHEMAS["removal_requests"], max_files_per_trigger)
    run_until_caught_up(_start(posts, out, handle))
    gone = deleted_ids()
    snap = _snapshot(out)
    write_table(t.vehicles.join(gone, "vehicle_id", "left_anti"), f"{snap}/vehicles.parquet")
    write_table(t.vehicle_feature_map.join(gone, "vehicle_id", "left_anti"), f"{snap}/vehicle_feature_map.parquet")
    return outcomes.read()
