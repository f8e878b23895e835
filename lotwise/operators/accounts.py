"""Accounts that probably belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import blank_to_null, folded, trim_space
from lotwise.operators.components import connected_components

# What every registration gets until the buyer fills it in.
PLACEHOLDER_PHONE = "000-000-0000"
PLACEHOLDER_ADDRESS = 1


def _same(column: str) -> Column:
    """Text for comparison: without outer white space, case and accents."""
    return folded(blank_to_null(trim_space(column)))


def _links(users: DataFrame, **values: Column) -> DataFrame:
    """Each account (``a``) with the first one (``b``) that has equal values,
    none of them NULL. A value shared by n accounts makes n links, not n^2."""
    keyed = users.select("user_id", *[v.alias(k) for k, v in values.items()]).dropna()
    first = keyed.groupBy(*values).agg(F.min("user_id").alias("b"), F.max("user_id").alias("_last")).where("b < _last")
    return keyed.join(first, list(values)).select(F.col("user_id").alias("a"), "b")


def linked_accounts(users: DataFrame) -> DataFrame:
    """Every account with ``person_id``, the first of the person's accounts, and
    their number. Accounts are linked by an equal email, or by an equal name
    with an equal phone or address; chains of links make one person."""
    name = {"first": _same("first_name"), "last": _same("last_name")}
    phone = F.when(trim_space("phone") != PLACEHOLDER_PHONE, _same("phone"))
    address = F.when(F.col("address_id") != PLACEHOLDER_ADDRESS, F.col("address_id"))
    links = [_links(users, email=_same("email")), _links(users, **name, phone=phone), _links(users, **name, address=address)]
    people = connected_components(reduce(DataFrame.unionByName, links))
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    found = people.join(sizes, "component").withColumnRenamed("node", "user_id")
    return users.select("user_id").join(found, "user_id", "left").select(
        "user_id",
        F.coalesce("component", "user_id").alias("person_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("accounts"),
    )
