"""The largest part of the stored tables that breaks no declared rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.text import folded
from lotwise.model import FOREIGN_KEYS, ForeignKey
from lotwise.operators.joins import salted_join
from lotwise.operators.quality import SALTED_PARENTS, key_columns, row_rule_violations, table_row_key, union_all
from lotwise.sources.tables import Tables

# Text that must be unique beside the key itself.
UNIQUE_TEXT = {"zip_codes": "zip_code", "user_accounts": "email", "vehicle_features": "feature_name"}
# Parents come before their children; stores and accounts refer to each other.
REFERENCE_ORDER = (("addresses",), ("user_accounts", "stores"), ("vehicles",), ("vehicle_feature_map", "purchases"))


def _one_row_per_key(t: Tables) -> Tables:
    pairs = t.vehicle_feature_map.groupBy("feature_id", "vehicle_id").agg(F.min("created_stamp").alias("created_stamp"))
    single = {name: df.dropDuplicates([key_columns(name)[0]]) for name, df in t.items() if name != "vehicle_feature_map"}
    return t.replace(vehicle_feature_map=pairs, **single)


def loadable(t: Tables, stage: Callable[[DataFrame], DataFrame]) -> tuple[Tables, DataFrame]:
    """The reduced tables, and the removed rows as ``table_name``, ``row_key``
    and ``reason`` ('rule', 'duplicate' or 'orphan').

    Only keys and references are carried through the steps and materialised
    with ``stage``; the tables themselves are filtered once, at the end.
    """
    t = _one_row_per_key(t)
    refs: dict[str, list[ForeignKey]] = {name: [k for k in FOREIGN_KEYS if k.table == name] for name, _ in t.items()}
    rows: dict[str, DataFrame] = {}
    removed: list[DataFrame] = []

    def remove(table: str, bad: DataFrame, reason: str) -> None:
        removed.append(bad.select(F.lit(table).alias("table_name"), "row_key", F.lit(reason).alias("reason")))
        rows[table] = stage(rows[table].join(bad.select("row_key"), "row_key", "left_anti"))

    broken = stage(row_rule_violations(t).select("table_name", "row_key").distinct())
    for table, df in t.items():
        columns = {*key_columns(table), *(k.column for k in refs[table]), *filter(None, [UNIQUE_TEXT.get(table)])}
        rows[table] = df.select(table_row_key(table).alias("row_key"), *sorted(columns))
        remove(table, broken.where(F.col("table_name") == table), "rule")
    for table, column in UNIQUE_TEXT.items():
        remove(table, stage(_later_copies(rows[table], folded(column), key_columns(table)[0])), "duplicate")

    def orphans(table: str) -> DataFrame:
        return stage(union_all([_orphans(rows[table], rows[k.parent], k) for k in refs[table]]).distinct())

    for tables in REFERENCE_ORDER:
        while True:
            found = False
            for table in tables:
                bad = orphans(table)
                if not bad.isEmpty():
                    remove(table, bad, "orphan")
                    found = True
            if not found or len(tables) == 1:
                break
    remove("purchases", stage(_later_copies(rows["purchases"], F.col("vehicle_id"), "trans_id")), "duplicate")
    gone = stage(union_all(removed))
    kept = {name: df.join(_keys(gone, name, df), [*key_columns(name)], "left_anti").select(*df.columns) for name, df in t.items()}
    return t.replace(**kept), gone


def _keys(gone: DataFrame, table: str, df: DataFrame) -> DataFrame:
    """The removed rows' keys with the types of ``df``, whose rows are dealt by
    them already: whole rows need not be dealt again by the key's text."""
    names = key_columns(table)
    texts = [F.split_part("row_key", F.lit(":"), F.lit(i + 1)) for i in range(len(names))] if len(names) > 1 else [F.col("row_key")]
    return gone.where(F.col("table_name") == table).select(*[x.try_cast(df.schema[c].dataType).alias(c) for c, x in zip(names, texts)])


def _later_copies(rows: DataFrame, value, key: str) -> DataFrame:
    """Rows whose value a row with a lower key has too."""
    valued = rows.select("row_key", F.col(key).alias("_id"), value.alias("_value")).where("_value is not null")
    first = valued.groupBy("_value").agg(F.min("_id").alias("_first"))
    return valued.join(first, "_value").where("_id > _first").select("row_key")


def _orphans(children: DataFrame, parents: DataFrame, key: ForeignKey) -> DataFrame:
    text = isinstance(children.schema[key.column].dataType, T.StringType)
    compared = folded if text else F.col
    known = parents.select(compared(key.parent_column).alias("_ref")).distinct()
    asked = children.where(F.col(key.column).isNotNull()).select("row_key", compared(key.column).alias("_ref"))
    if key.parent in SALTED_PARENTS:
        return salted_join(asked, known, "_ref", "row_key", "left_anti").select("row_key")
    return asked.join(known, "_ref", "left_anti").select("row_key")
