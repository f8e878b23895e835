"""Batch table changes with a per-row outcome.

Each job applies a whole batch of form posts or feed rows at once and
returns the changed table(s) plus one outcome per input row. The results
equal applying the rows one at a time in arrival order: the first *valid*
row for a key wins (found with the ``min`` of the arrival numbers of valid
rows), and a rejected row does not claim its key. Nothing is updated in
place: new tables are new DataFrames, written by the caller to a new place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import (
    INT_MAX,
    INT_MIN,
    is_number_text,
    leading_integer,
    number_value,
    rounded_integer,
)
from lotwise.functions.passwords import password_ok
from lotwise.functions.text import blank_to_null, declared_spelling, folded, full_name, is_blank, trim_space
from lotwise.model import (
    MAX_LENGTH,
    NEW_BUYER_ADDRESS_ID,
    NEW_BUYER_PHONE,
    NEW_BUYER_ROLE,
    TABLE_SCHEMAS,
    VEHICLE_ENUMS,
)
from lotwise.operators.ids import assign_ids, next_id
from lotwise.operators.joins import salted_join
from lotwise.operators.inventory import sold_vehicle_ids


Stage = Callable[[DataFrame], DataFrame] | None


def _staged(df: DataFrame, stage: Stage) -> DataFrame:
    """Materialise an intermediate result that several outputs share, when
    the caller supplies a way to (for example ``DataFrame.checkpoint``)."""
    return stage(df) if stage is not None else df


def _now(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _flag(df: DataFrame, key: str, name: str, source_key: str | Column | None = None) -> DataFrame:
    """Distinct key values of a lookup table with a TRUE marker column."""
    k = F.col(source_key) if isinstance(source_key, str) else (source_key if source_key is not None else F.col(key))
    return df.select(k.alias(key)).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def apply_defaults(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Shape new rows as rows of ``table``: columns the rows do not carry
    become typed NULLs, ``created_stamp`` is filled with ``now`` (default:
    the current time) where missing, and columns come in table order."""
    schema = TABLE_SCHEMAS[table]
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            if f.name == "created_stamp":
                c = F.coalesce(c.cast(f.dataType), _now(now))
            cols.append(c.cast(f.dataType).alias(f.name))
        elif f.name == "created_stamp":
            cols.append(_now(now).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# --------------------------------------------------------------------------
# Accounts


def login_attempts(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == F.lit("login"))


def registrations(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == F.lit("register"))


def match_accounts(users: DataFrame, requests: DataFrame, *keep: str) -> DataFrame:
    """Each login attempt's outcome and matched account, with the columns of the
    attempt named in ``keep``.

    An account matches when its email equals the sent one ignoring case and
    accents and its password equals the sent one exactly; the lowest
    matching user_id wins. Accounts are read once and reduced to one row per
    (email key, password), so the join never multiplies attempts. Attempts
    with a missing field are not joined at all.
    """
    account = F.struct("user_id", full_name("first_name", "last_name").alias("name"), "user_role")
    accounts = (
        users.where(F.col("email").isNotNull() & F.col("password").isNotNull())
        .groupBy(folded("email").alias("_key"), F.col("password").alias("_pw"))
        .agg(F.min(account).alias("_account"))
    )
    missing = is_blank("email") | is_blank("password")
    # Without a key of its own, every incomplete attempt would meet the others
    # in one task.
    own = F.concat(F.lit("\0"), F.col("request_seq").cast("string"))
    logins = login_attempts(requests).select(
        "request_seq",
        *[F.col(c).alias(f"_kept_{c}") for c in keep],
        missing.alias("_missing"),
        folded(F.when(missing, own).otherwise(F.col("email"))).alias("_sent_key"),
        F.when(missing, own).otherwise(F.col("password")).alias("_sent_pw"),
    )
    return logins.join(
        accounts, (F.col("_sent_key") == F.col("_key")) & (F.col("_sent_pw") == F.col("_pw")), "left"
    ).select(
        "request_seq",
        F.when(F.col("_missing"), F.lit("missing_fields"))
        .when(F.col("_account").isNull(), F.lit("no_match"))
        .otherwise(F.lit("matched"))
        .alias("status"),
        "_account.user_id",
        "_account.name",
        "_account.user_role",
        *[F.col(f"_kept_{c}").alias(c) for c in keep],
    )


def _registration_checks(reg: DataFrame) -> DataFrame:
    lim = MAX_LENGTH["user_accounts"]
    missing = is_blank("first_name") | is_blank("last_name") | is_blank("email") | is_blank("password")
    too_long = (
        (F.char_length("first_name") > lim["first_name"])
        | (F.char_length("last_name") > lim["last_name"])
        | (F.char_length("email") > lim["email"])
        | (F.char_length("password") > lim["password"])
    )
    weak = ~F.coalesce(password_ok("password"), F.lit(False))
    return (
        reg.withColumn("_missing", missing)
        .withColumn("_too_long", F.coalesce(too_long, F.lit(False)))
        .withColumn("_weak", weak)
    )


def screen_account_requests(requests: DataFrame) -> DataFrame:
    """Every failed field check of each registration post."""
    lim = MAX_LENGTH["user_accounts"]
    fields = ("first_name", "last_name", "email", "password")
    checks = [F.when(is_blank(c), F.struct(F.lit("required").alias("rule"), F.lit(c).alias("column_name"))) for c in fields]
    checks += [
        F.when(F.char_length(c) > lim[c], F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
        for c in fields
    ]
    checks.append(
        F.when(
            ~is_blank("password") & ~password_ok("password"),
            F.struct(F.lit("weak_password").alias("rule"), F.lit("password").alias("column_name")),
        )
    )
    return (
        registrations(requests)
        .select("request_seq", F.explode(F.array_compact(F.array(*checks))).alias("_f"))
        .select("request_seq", "_f.rule", "_f.column_name")
        .distinct()
    )


@dataclass(frozen=True)
class Registered:
    user_accounts: DataFrame
    outcomes: DataFrame
    new_accounts: DataFrame


def register_buyers(
    users: DataFrame,
    requests: DataFrame,
    now: dt.datetime | None = None,
    stage: Stage = None,
    first_id: int | None = None,
) -> Registered:
    """Add buyer accounts for new emails; one outcome per registration.
    New ids start at ``first_id`` (default: after the largest in ``users``).

    Status, first that applies: missing_fields, duplicate_email (the email,
    ignoring case and accents, belongs to an account or to an earlier post
    inserted here), invalid (over-long field), weak_password, inserted.
    """
    reg = _registration_checks(
        registrations(requests).select("request_seq", "first_name", "last_name", "email", "password")
    ).withColumn("_key", folded("email"))
    acceptable = ~F.col("_missing") & ~F.col("_too_long") & ~F.col("_weak")
    existing = _flag(users, "_key", "_exists", folded("email"))
    first_ok = reg.where(acceptable).groupBy("_key").agg(F.min("request_seq").alias("_first_ok"))
    staged = reg.join(existing, "_key", "left").join(first_ok, "_key", "left")
    status = (
        F.when(F.col("_missing"), F.lit("missing_fields"))
        .when(F.col("_exists"), F.lit("duplicate_email"))
        .when(F.col("_first_ok") < F.col("request_seq"), F.lit("duplicate_email"))
        .when(F.col("_too_long"), F.lit("invalid"))
        .when(F.col("_weak"), F.lit("weak_password"))
        .otherwise(F.lit("inserted"))
    )
    # Only numbers and outcomes are materialised: a password must not stay
    # behind in an intermediate file.
    staged = _staged(staged.select("request_seq", status.alias("status")), stage)
    start = next_id(users, "user_id") if first_id is None else first_id
    ids = assign_ids(staged.where(F.col("status") == "inserted").select("request_seq"), "request_seq", "user_id", start)
    inserted = registrations(requests).join(ids, "request_seq")
    new_accounts = apply_defaults(
        inserted.select(
            "user_id", "first_name", "last_name",
            F.lit(NEW_BUYER_PHONE).alias("phone"), "email", "password",
            F.lit(NEW_BUYER_ADDRESS_ID).cast("bigint").alias("address_id"),
            F.lit(NEW_BUYER_ROLE).alias("user_role"),
        ),
        "user_accounts",
        now,
    )
    outcomes = staged.join(ids, "request_seq", "left")
    return Registered(users.unionByName(new_accounts), outcomes, new_accounts)


# --------------------------------------------------------------------------
# Cars


_REQUIRED_SUBMISSION = (
    "brand", "model", "year", "price", "vehicle_condition", "body_style", "fuel_type",
    "drivetrain", "transmission", "store_id",
)
_OPTIONAL_NUMBERS = ("seating_capacity", "mpg", "range_miles")


def _fail(cond: Column, rule: str, column: str) -> tuple[Column, str, str]:
    return cond, rule, column


def parse_submissions(subs: DataFrame, stores: DataFrame) -> DataFrame:
    """Add-car posts with every field converted and every failed check
    listed in ``_failures`` (an array of (rule, column_name)).

    Numbers are decimal literals after trimming; whole-number columns round
    half away from zero, prices to cents. Checks other than 'required' skip
    NULL and '' values; a mileage of '' or white space reads as 0. Each field is converted
    once in a first projection, and the checks read the converted columns.
    """
    numeric = ("year", "mileage", "price", "store_id", *_OPTIONAL_NUMBERS)
    converted = subs.select(
        "*",
        *[is_number_text(c).alias(f"_isnum_{c}") for c in numeric],
        (trim_space("mileage") == "").alias("_no_mileage"),
        *[rounded_integer(number_value(c)).alias(f"_whole_{c}") for c in numeric],
        F.round(number_value("price"), 2).alias("_cents_price"),
    )
    converted = converted.withColumn("_store_v", F.col("_whole_store_id").try_cast("bigint"))
    known = _flag(stores, "_store_v", "_store_ok", "store_id")
    staged = salted_join(converted, known, "_store_v", "submission_seq", "left")

    def whole(c: str) -> Column:
        return F.col(f"_whole_{c}")

    def isnum(c: str) -> Column:
        return F.col(f"_isnum_{c}")

    def int_fits(c: str, low: int = INT_MIN, high: int = INT_MAX) -> Column:
        return whole(c).isNotNull() & (whole(c) >= F.lit(low)) & (whole(c) <= F.lit(high))

    def present(c: str) -> Column:
        return ~is_blank(c)

    cents = F.col("_cents_price")
    failures = [_fail(is_blank(c), "required", c) for c in _REQUIRED_SUBMISSION]
    failures.append(_fail(F.col("mileage").isNull(), "required", "mileage"))
    for c in numeric:
        typed = ~F.col("_no_mileage") if c == "mileage" else present(c)
        failures.append(_fail(typed & ~isnum(c), "not_a_number", c))
    lim = MAX_LENGTH["vehicles"]
    for c in ("brand", "model", "exterior_color", "interior_color"):
        failures.append(_fail(F.char_length(c) > lim[c], "too_long", c))
    for c, values in VEHICLE_ENUMS.items():
        failures.append(_fail(present(c) & ~folded(c).isin(list(values)), "enum", c))
    failures += [
        _fail(present("year") & isnum("year") & ~int_fits("year", 1900, 2100), "range", "year"),
        _fail(present("mileage") & isnum("mileage") & ~int_fits("mileage", 0), "range", "mileage"),
        _fail(
            present("seating_capacity") & isnum("seating_capacity") & ~int_fits("seating_capacity", 1, 15),
            "range",
            "seating_capacity",
        ),
        _fail(present("mpg") & isnum("mpg") & ~int_fits("mpg"), "range", "mpg"),
        _fail(present("range_miles") & isnum("range_miles") & ~int_fits("range_miles"), "range", "range_miles"),
        _fail(
            present("price") & isnum("price") & ~(cents.isNotNull() & (cents > 0) & (cents < F.lit(10**8))),
            "range",
            "price",
        ),
        _fail(present("store_id") & isnum("store_id") & F.col("_store_ok").isNull(), "orphan", "store_id"),
    ]
    # Each check becomes its own boolean column first; the failure list is
    # then assembled from those columns, which keeps every generated method
    # small enough for whole-stage code generation.
    flagged = staged.select(
        "*", *[F.coalesce(cond, F.lit(False)).alias(f"_chk{i}") for i, (cond, _, _) in enumerate(failures)]
    )
    listed = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_chk{i}"), F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
                for i, (_, rule, column) in enumerate(failures)
            ]
        )
    )
    return flagged.select(
        *subs.columns,
        "_store_v",
        listed.alias("_failures"),
        whole("year").try_cast("int").alias("_year_v"),
        F.when(F.col("_no_mileage"), F.lit(0)).otherwise(whole("mileage").try_cast("int")).alias("_mileage_v"),
        cents.try_cast("decimal(10,2)").alias("_price_v"),
        *[whole(c).try_cast("int").alias(f"_{c}_v") for c in _OPTIONAL_NUMBERS],
    )


def screen_vehicle_submissions(subs: DataFrame, stores: DataFrame) -> DataFrame:
    """Every failed check of each add-car post."""
    return (
        parse_submissions(subs, stores)
        .select("submission_seq", F.explode("_failures").alias("_f"))
        .select("submission_seq", "_f.rule", "_f.column_name")
        .distinct()
    )


@dataclass(frozen=True)
class AddedVehicles:
    vehicles: DataFrame
    outcomes: DataFrame
    new_vehicles: DataFrame
    rejected: DataFrame


def add_vehicles(
    vehicles: DataFrame,
    stores: DataFrame,
    subs: DataFrame,
    now: dt.datetime | None = None,
    stage: Stage = None,
    first_id: int | None = None,
) -> AddedVehicles:
    """Check and convert add-car posts; insert the valid ones with new ids.

    Status: missing_fields, else invalid (any other failed check), else
    inserted. New cars take the declared enum spellings, and blank optional
    fields become NULL. New ids start at ``first_id`` (default: after the
    largest in ``vehicles``).
    """
    parsed = parse_submissions(subs, stores)
    status = (
        F.when(F.exists("_failures", lambda f: f["rule"] == "required"), F.lit("missing_fields"))
        .when(F.size("_failures") > 0, F.lit("invalid"))
        .otherwise(F.lit("inserted"))
    )
    staged = _staged(parsed.withColumn("status", status), stage)
    accepted = staged.where(F.col("status") == "inserted")
    inserted = assign_ids(
        accepted.select(
            "submission_seq", "brand", "model", "_year_v", "_mileage_v", "_price_v",
            "exterior_color", "interior_color", "_seating_capacity_v", "vehicle_condition",
            "body_style", "fuel_type", "drivetrain", "transmission", "_mpg_v", "_range_miles_v", "_store_v",
        ),
        "submission_seq",
        "vehicle_id",
        next_id(vehicles, "vehicle_id") if first_id is None else first_id,
    )
    new_vehicles = apply_defaults(
        inserted.select(
            "vehicle_id", "brand", "model",
            F.col("_year_v").alias("year"), F.col("_mileage_v").alias("mileage"),
            F.col("_price_v").alias("price"),
            blank_to_null("exterior_color").alias("exterior_color"),
            blank_to_null("interior_color").alias("interior_color"),
            F.col("_seating_capacity_v").alias("seating_capacity"),
            *[declared_spelling(c, v).alias(c) for c, v in VEHICLE_ENUMS.items()],
            F.col("_mpg_v").alias("mpg"), F.col("_range_miles_v").alias("range_miles"),
            F.col("_store_v").alias("store_id"),
        ),
        "vehicles",
        now,
    )
    outcomes = staged.select("submission_seq", "status").join(
        inserted.select("submission_seq", "vehicle_id"), "submission_seq", "left"
    )
    rejected = staged.where(F.col("status") != "inserted").select(
        *subs.columns, "status", F.col("_failures").alias("failures")
    )
    return AddedVehicles(vehicles.unionByName(new_vehicles), outcomes, new_vehicles, rejected)


@dataclass(frozen=True)
class DeletedVehicles:
    vehicles: DataFrame
    vehicle_feature_map: DataFrame
    outcomes: DataFrame


def delete_unsold_vehicles(
    vehicles: DataFrame,
    purchases: DataFrame,
    feature_map: DataFrame,
    removals: DataFrame,
    stage: Stage = None,
) -> DeletedVehicles:
    """Remove unsold cars and their feature rows; refuse sold or unknown ones.

    The id is the leading integer of the request text. Status, first that
    applies: invalid_id (no digits, zero or NULL), already_sold, not_found
    (no such car, or an earlier request here deleted it), deleted.
    """
    digits = F.regexp_extract(F.coalesce("vehicle_ref", F.lit("")), r"(?U)^\s*[+-]?([0-9]+)", 1)
    req = removals.select(
        "removal_seq",
        leading_integer("vehicle_ref").alias("vehicle_id"),
        (digits == F.lit("")).alias("_no_digits"),
    )
    invalid = F.col("_no_digits") | (F.col("vehicle_id") == F.lit(0))
    staged = (
        req.withColumn("_invalid", invalid)
        .join(_flag(sold_vehicle_ids(purchases), "vehicle_id", "_sold"), "vehicle_id", "left")
        .join(_flag(vehicles, "vehicle_id", "_exists"), "vehicle_id", "left")
    )
    staged = _staged(staged, stage)
    deletable = ~F.col("_invalid") & F.col("_sold").isNull() & F.col("_exists").isNotNull()
    first_del = staged.where(deletable).groupBy("vehicle_id").agg(F.min("removal_seq").alias("_first"))
    staged = staged.join(first_del, "vehicle_id", "left")
    status = (
        F.when(F.col("_invalid"), F.lit("invalid_id"))
        .when(F.col("_sold"), F.lit("already_sold"))
        .when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("_first") < F.col("removal_seq"), F.lit("not_found"))
        .otherwise(F.lit("deleted"))
    )
    outcomes = staged.select(
        "removal_seq",
        F.when(~F.col("_invalid"), F.col("vehicle_id")).alias("vehicle_id"),
        status.alias("status"),
    )
    deleted = first_del.select("vehicle_id")
    return DeletedVehicles(
        vehicles.join(deleted, "vehicle_id", "left_anti"),
        feature_map.join(deleted, "vehicle_id", "left_anti"),
        outcomes,
    )


# --------------------------------------------------------------------------
# Sales and features


@dataclass(frozen=True)
class IngestedSales:
    sales: DataFrame
    outcomes: DataFrame
    rejected: DataFrame


def ingest_purchases(
    purchases: DataFrame,
    users: DataFrame,
    vehicles: DataFrame,
    stage: Stage = None,
    sold: DataFrame | None = None,
) -> IngestedSales:
    """Validate the raw sales feed in trans_id order; sell each car once.

    Exact copies are one row. Status: invalid (NULL or non-positive price,
    NULL date, unknown buyer or car), already_sold (a lower trans_id for the
    same car was inserted, or the car is in the existing sales table
    ``sold``), inserted. Rejected rows do not claim the car.
    """
    rows = purchases.dropDuplicates(["trans_id"])
    staged = rows.join(_flag(users, "buyer_id", "_buyer", "user_id"), "buyer_id", "left").join(
        _flag(vehicles, "vehicle_id", "_car"), "vehicle_id", "left"
    )
    invalid = (
        F.col("sale_price").isNull()
        | F.col("purchase_date").isNull()
        | (F.col("sale_price") <= F.lit(0))
        | F.col("_buyer").isNull()
        | F.col("_car").isNull()
    )
    staged = staged.withColumn("_invalid", invalid)
    if sold is not None:
        staged = staged.join(_flag(sold, "vehicle_id", "_claimed"), "vehicle_id", "left")
    else:
        staged = staged.withColumn("_claimed", F.lit(None).cast("boolean"))
    # The rows already lie together by car, so their first valid sale needs no
    # second copy of the joins above.
    first_ok = F.min(F.when(~F.col("_invalid"), F.col("trans_id"))).over(Window.partitionBy("vehicle_id"))
    staged = _staged(
        staged.withColumn("_first", first_ok).withColumn(
            "status",
            F.when(F.col("_invalid"), F.lit("invalid"))
            .when(F.col("_claimed"), F.lit("already_sold"))
            .when(F.col("_first") < F.col("trans_id"), F.lit("already_sold"))
            .otherwise(F.lit("inserted")),
        ),
        stage,
    )
    cols = purchases.columns
    return IngestedSales(
        staged.where(F.col("status") == "inserted").select(*cols),
        staged.select("trans_id", "vehicle_id", "status"),
        staged.where(F.col("status") != "inserted").select(*cols, "status"),
    )


@dataclass(frozen=True)
class AttachedFeatures:
    vehicle_feature_map: DataFrame
    outcomes: DataFrame


def attach_features(
    feature_map: DataFrame, features: DataFrame, vehicles: DataFrame, stage: Stage = None
) -> AttachedFeatures:
    """One bridge row per distinct valid (feature, car) pair, stamped with
    its earliest arrival; pairs with a missing end are invalid."""
    pairs = feature_map.groupBy("feature_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("created_stamp").alias("first_stamp")
    )
    staged = pairs.join(_flag(features, "feature_id", "_feature"), "feature_id", "left").join(
        _flag(vehicles, "vehicle_id", "_car"), "vehicle_id", "left"
    )
    status = F.when(F.col("_feature").isNull() | F.col("_car").isNull(), F.lit("invalid")).otherwise(
        F.lit("inserted")
    )
    outcomes = _staged(
        staged.select("feature_id", "vehicle_id", status.alias("status"), "copies", "first_stamp"), stage
    )
    bridge = outcomes.where(F.col("status") == "inserted").select(
        "feature_id", "vehicle_id", F.col("first_stamp").alias("created_stamp")
    )
    return AttachedFeatures(bridge, outcomes)


@dataclass(frozen=True)
class AssignedStores:
    user_accounts: DataFrame
    outcomes: DataFrame


def update_user_stores(users: DataFrame, stores: DataFrame, batch: DataFrame, seq_col: str = "_seq") -> AssignedStores:
    """Keyed update of user_accounts.store_id from a batch of
    (user_id, store_id) rows; the last valid row per user (by ``seq_col``)
    wins.

    Status per batch row: not_found (no such user), invalid (a non-NULL
    store_id that names no store), updated. Outcomes carry the user's
    store_id before the update and the winning one.
    """
    current = users.groupBy("user_id").agg(
        F.min("store_id").alias("previous_store_id"), F.lit(True).alias("_found")
    )
    known = _flag(stores, "store_id", "_store_ok")
    staged = (
        batch.select(seq_col, "user_id", "store_id")
        .join(current, "user_id", "left")
        .join(known, "store_id", "left")
        .withColumn(
            "status",
            F.when(F.col("_found").isNull(), F.lit("not_found"))
            .when(F.col("store_id").isNotNull() & F.col("_store_ok").isNull(), F.lit("invalid"))
            .otherwise(F.lit("updated")),
        )
    )
    winners = (
        staged.where(F.col("status") == "updated")
        .groupBy("user_id")
        .agg(F.max_by("store_id", seq_col).alias("new_store_id"), F.lit(True).alias("_won"))
    )
    outcomes = staged.join(winners.drop("_won"), "user_id", "left").select(
        seq_col, "user_id", "store_id", "status", "previous_store_id",
        F.when(F.col("status") == "not_found", F.lit(None).cast("bigint")).otherwise(F.col("new_store_id")).alias(
            "new_store_id"
        ),
    )
    updated = (
        users.join(winners, "user_id", "left")
        .withColumn("store_id", F.when(F.col("_won"), F.col("new_store_id")).otherwise(F.col("store_id")))
        .select(*users.columns)
    )
    return AssignedStores(updated, outcomes)


def assign_user_stores(users: DataFrame, stores: DataFrame) -> AssignedStores:
    """Close the manager-store cycle: the update batch is one row per store,
    (manager_id, store_id) in store_id order, so when one user manages
    several stores the highest store_id wins."""
    batch = stores.select(F.col("store_id").alias("_seq"), F.col("manager_id").alias("user_id"), "store_id")
    result = update_user_stores(users, stores, batch)
    outcomes = result.outcomes.select("store_id", "user_id", "status", "previous_store_id", "new_store_id")
    return AssignedStores(result.user_accounts, outcomes)


def append_sales(
    sales: DataFrame, users: DataFrame, vehicles: DataFrame, batch: DataFrame, stage: Stage = None
) -> IngestedSales:
    """Append a batch of new sales rows to an existing sales table: the
    batch is validated like the raw feed, and a car already in ``sales`` is
    already_sold. The returned ``sales`` is the old table plus the
    accepted rows."""
    result = ingest_purchases(batch, users, vehicles, stage, sold=sales)
    return IngestedSales(sales.unionByName(result.sales), result.outcomes, result.rejected)
