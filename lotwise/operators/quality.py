"""Data-quality checks for the stored tables.

Parquet tables cannot declare NOT NULL, CHECK or key constraints, so the
declared rules in ``lotwise.model`` are checked as jobs. Every check returns
one row per violation, ``(table_name, row_key, rule, column_name)``, where
row_key is the row's first column as text (for the feature bridge,
``feature_id:vehicle_id``). Each check scans each table once: all the rules
of one table become one array of failing column names, which is exploded.
Passwords never leave the checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.passwords import password_ok
from lotwise.functions.text import folded, row_key
from lotwise.operators.joins import salted_join, spread
from lotwise.model import (
    ENUMS,
    FOREIGN_KEYS,
    MAX_LENGTH,
    RANGES,
    REQUIRED,
    TABLE_SCHEMAS,
    UNIQUE_KEYS,
    RangeRule,
)
from lotwise.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name")
VIOLATION_SCHEMA = "table_name string, row_key string, rule string, column_name string"

# Parent tables small enough to copy once per salt in reference checks.
SALTED_PARENTS = ("stores", "zip_codes", "vehicle_features")

# Rules that make a row unfit to load; a shared key alone does not.
QUARANTINE_RULES = ("required", "too_long", "enum", "range", "weak_password", "orphan")


def key_columns(table: str) -> tuple[str, ...]:
    """The columns that make up a row's key text."""
    if table == "vehicle_feature_map":
        return ("feature_id", "vehicle_id")
    return (TABLE_SCHEMAS[table].fieldNames()[0],)


def table_row_key(table: str) -> Column:
    return row_key(*key_columns(table))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def _explode_rules(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (row, failed rule, column) for one table, from a single
    scan: every check is one element of an array that is then exploded."""
    failing = F.array_compact(
        F.array(
            *[
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")),
                )
                for rule, col, cond in checks
            ]
        )
    )
    return (
        df.select(table_row_key(table).alias("row_key"), failing.alias("_f"))
        .where(F.size("_f") > 0)
        .select(F.lit(table).alias("table_name"), "row_key", F.explode("_f").alias("_v"))
        .select("table_name", "row_key", "_v.rule", "_v.column_name")
    )


def enum_violation(c: str, values: tuple[str, ...]) -> Column:
    """A non-NULL value matching no declared value ignoring case and accents."""
    return F.col(c).isNotNull() & ~folded(c).isin(list(values))


def range_violation(rule: RangeRule) -> Column:
    """The rule is broken; NULL passes."""
    c = F.col(rule.column)
    ok = F.lit(True)
    if rule.low is not None:
        ok = ok & ((c > F.lit(rule.low)) if rule.low_exclusive else (c >= F.lit(rule.low)))
    if rule.high is not None:
        ok = ok & (c <= F.lit(rule.high))
    return ~F.coalesce(ok, F.lit(True))


ROW_RULES = ("required", "too_long", "enum", "range", "weak_password")


def _row_checks(table: str, rules: tuple[str, ...], case_sensitive: bool) -> list[tuple[str, str, Column]]:
    """The declared rules that one row can break on its own."""
    checks: list[tuple[str, str, Column]] = []
    if "required" in rules:
        checks += [("required", c, F.col(c).isNull()) for c in REQUIRED.get(table, ())]
    if "too_long" in rules:
        checks += [("too_long", c, F.char_length(c) > F.lit(n)) for c, n in MAX_LENGTH.get(table, {}).items()]
    if "enum" in rules:
        checks += [("enum", c, enum_violation(c, v)) for c, v in ENUMS.get(table, {}).items()]
    if "range" in rules:
        checks += [("range", r.column, range_violation(r)) for r in RANGES.get(table, ())]
    if "weak_password" in rules and table == "user_accounts":
        checks.append(
            ("weak_password", "password", F.col("password").isNotNull() & ~password_ok("password", case_sensitive))
        )
    return checks


def row_rule_violations(t: Tables, rules: tuple[str, ...] = ROW_RULES, case_sensitive: bool = True) -> DataFrame:
    """Violations of the rules a row can break on its own, scanning each
    table once for all of them."""
    parts = []
    for table, df in t.items():
        checks = _row_checks(table, rules, case_sensitive)
        if checks:
            parts.append(_explode_rules(df, table, checks))
    if not parts:
        return empty_violations(t.stores.sparkSession)
    return union_all(parts).distinct()


def check_required(t: Tables) -> DataFrame:
    """NULLs in columns declared NOT NULL ('' passes)."""
    return row_rule_violations(t, ("required",))


def check_types(t: Tables) -> DataFrame:
    """Text longer than its declared length, in characters."""
    return row_rule_violations(t, ("too_long",))


def check_enums(t: Tables) -> DataFrame:
    """Values outside the declared role, condition, body, fuel, drivetrain
    and transmission lists."""
    return row_rule_violations(t, ("enum",))


def check_ranges(t: Tables) -> DataFrame:
    """Years, mileage, prices, seats and sale prices outside their ranges."""
    return row_rule_violations(t, ("range",))


def check_password_policy(t: Tables, case_sensitive: bool = True) -> DataFrame:
    """Accounts whose stored password breaks the policy; NULL passwords are
    left to check_required."""
    return row_rule_violations(t, ("weak_password",), case_sensitive)


def _key_value(df: DataFrame, c: str) -> Column:
    """A key column as compared for uniqueness: text ignores case and
    accents."""
    if isinstance(df.schema[c].dataType, T.StringType):
        return folded(c)
    return F.col(c)


def check_unique_keys(t: Tables) -> DataFrame:
    """Rows whose primary or unique key value occurs in two or more rows.

    Repeated key values are found with a grouped count and the rows carrying
    them with a semi join. Rows travel as their key columns; the key becomes text
    for those found only.
    """
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        df = getattr(t, table)
        for key in keys:
            names = [f"_k{i}" for i in range(len(key))]
            keyed = df.select(
                *key_columns(table),
                *[_key_value(df, c).alias(n) for c, n in zip(key, names)],
            ).where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
            repeated = (
                spread(keyed.select(*names), *names)
                .groupBy(*names)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .drop("_n")
            )
            parts.append(
                keyed.join(repeated, names, "left_semi").select(
                    F.lit(table).alias("table_name"),
                    table_row_key(table).alias("row_key"),
                    F.lit("duplicate_key").alias("rule"),
                    F.lit(",".join(key)).alias("column_name"),
                )
            )
    return union_all(parts).distinct()


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose reference names no parent row; NULL references pass."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = getattr(t, fk.table)
        parent = getattr(t, fk.parent)
        text = isinstance(child.schema[fk.column].dataType, T.StringType)
        child_key = folded(fk.column) if text else F.col(fk.column)
        parent_key = folded(fk.parent_column) if text else F.col(fk.parent_column)
        keys = parent.select(parent_key.alias("_ref")).where(F.col("_ref").isNotNull())
        children = child.where(F.col(fk.column).isNotNull()).select(*key_columns(fk.table), child_key.alias("_ref"))
        # Small parents (stores, ZIPs, features) are salted so a hot key is
        # spread over tasks; copying large parents per salt would cost more
        # than it saves.
        if fk.parent in SALTED_PARENTS:
            orphans = salted_join(children, keys.distinct(), "_ref", table_row_key(fk.table), "left_anti")
        else:
            orphans = children.join(spread(keys, "_ref"), "_ref", "left_anti")
        parts.append(
            orphans
            .select(
                F.lit(fk.table).alias("table_name"),
                table_row_key(fk.table).alias("row_key"),
                F.lit("orphan").alias("rule"),
                F.lit(fk.column).alias("column_name"),
            )
        )
    return union_all(parts).distinct()


def data_quality_audit(t: Tables) -> DataFrame:
    """All checks in one violation list, each row once: the row-local rules
    in one scan per table, then the key and reference checks."""
    return union_all([row_rule_violations(t), check_unique_keys(t), check_foreign_keys(t)]).distinct()


def check_manager_store_links(t: Tables) -> DataFrame:
    """Stores whose manager account is missing or does not point back."""
    managers = t.user_accounts.select(
        F.col("user_id").alias("manager_id"),
        F.col("store_id").alias("manager_store_id"),
        F.lit(True).alias("_found"),
    )
    problem = (
        F.when(F.col("_found").isNull(), F.lit("manager_missing"))
        .when(F.col("manager_store_id").isNull(), F.lit("store_unset"))
        .when(F.col("manager_store_id") != F.col("store_id"), F.lit("store_differs"))
    )
    return (
        t.stores.select("store_id", "manager_id")
        .join(managers, "manager_id", "left")
        .select("store_id", "manager_id", "manager_store_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def mark_quarantine(t: Tables, audit: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per table, its distinct rows with ``rules``: the sorted
    'rule:column' list of the audit's findings for the row's key (rules
    other than duplicate_key), NULL for a clean row.
    """
    audit = data_quality_audit(t) if audit is None else audit
    bad = audit.where(F.col("rule").isin(list(QUARANTINE_RULES)))
    out = {}
    for table, df in t.items():
        rows = df.distinct().withColumn("_row_key", table_row_key(table))
        flagged = (
            bad.where(F.col("table_name") == F.lit(table))
            .groupBy("row_key")
            .agg(F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("rules"))
        )
        out[table] = rows.join(flagged, rows["_row_key"].eqNullSafe(flagged["row_key"]), "left").drop(
            "_row_key", "row_key"
        )
    return out


def split_quarantine(t: Tables, audit: DataFrame | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, (clean rows, quarantined rows with their rules)."""
    return {
        table: (marked.where(F.col("rules").isNull()).drop("rules"), marked.where(F.col("rules").isNotNull()))
        for table, marked in mark_quarantine(t, audit).items()
    }
