"""Joins of a large table to a dimension on a key that can be hot.

One store can hold a large share of all cars, so a shuffle join of cars to
stores on store_id would send that store's cars to one task. Salting splits
the hot key: each fact row gets a salt from a hash of its own unique key
(deterministic, so a retried task sees the same salt), and each dimension
row is repeated once per salt. Every fact row still meets exactly the
dimension rows it would meet without salting. When the dimension is small,
Spark broadcasts the repeated copy and no shuffle happens at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16

# The most rows that are sent whole to every executor: of a table with short
# texts, and of a set of numbers. Either takes about 100 MB there.
SMALL_TABLE_ROWS = 500_000
SMALL_SET_ROWS = 2_000_000


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    row_id: str | Column,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the key split into ``salts`` parts.

    ``row_id`` identifies a fact row (for example its primary key); it only
    spreads rows over the salts. ``how`` is one of inner, left, left_semi
    and left_anti, the join types that keep fact rows apart.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support {how!r}")
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(rid), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def sized_join(fact: DataFrame, dim: DataFrame, key: str, row_id: str | Column) -> DataFrame:
    """``salted_join`` for jobs that run at once: ``dim`` is computed here, and
    unless it is large, ``fact`` is joined to it without a shuffle."""
    dim, small = computed(dim, SMALL_TABLE_ROWS)
    return fact.join(dim, key) if small else salted_join(fact, dim, key, row_id)


def computed(df: DataFrame, small_rows: int) -> tuple[DataFrame, bool]:
    """``df`` saved as a checkpoint, and whether it has at most ``small_rows``
    rows; if so, it is marked for broadcast.

    Spark plans a join by the size of the tables that its sides are made from,
    and has shuffled the large side by the time it knows that the other is small.
    """
    saved = df.checkpoint()
    small = saved.count() <= small_rows
    return (F.broadcast(saved) if small else saved), small


def _block_and_bit(key: str) -> tuple[Column, Column]:
    number = F.col(key)
    one = F.lit(1).cast("long")
    return F.shiftright(number, 6), F.call_function("shiftleft", one, number.bitwiseAND(F.lit(63)).cast("int"))


def id_blocks(ids: DataFrame, key: str) -> DataFrame:
    """The set of ids (long) in column ``key``, NULLs left out: one row per
    block of 64 neighbouring numbers, with a bit for each member.

    Ids given in sequence fill their blocks, so the set is much smaller than a
    list of them; scattered ids take a row each, as in a list.
    """
    block, bit = _block_and_bit(key)
    return ids.where(F.col(key).isNotNull()).groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_members"))


def without_ids(df: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the set made by ``id_blocks``."""
    block, bit = _block_and_bit(key)
    member = F.coalesce(F.col("_members").bitwiseAND(bit) != 0, F.lit(False))
    return df.withColumn("_block", block).join(blocks, "_block", "left").where(~member).select(*df.columns)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as the session's shuffles have.

    Adaptive execution merges shuffle partitions by their compressed size. Keys
    compress to a small part of the memory that sorting or counting them takes,
    so merged partitions of many keys can need more than a task has. What is
    joined to the result by the same keys is dealt alike, and none is merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
