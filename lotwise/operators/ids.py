"""Exact row numbers over data of any size.

A global ``row_number`` would pull every row into one task, and one per group
a whole group. Instead the rows are sorted in range partitions, as many as the
cluster's shuffles have, and saved; each partition's rows are counted, and a
running total over those few counts gives each partition's first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.joins import salted_join
from lotwise.session import shared_root

# monotonically_increasing_id is the partition's number followed by 33 bits
# for the row's place in it.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[str | Column], number: str, start: int = 0) -> DataFrame:
    """Add ``number`` = start, start + 1, ... in the given order, which must
    leave no ties."""
    shared_root(df.sparkSession)
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_place", _ROW_BITS))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = placed.groupBy("_part").count().select(
        "_part", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) + F.lit(int(start)).cast("bigint")).alias("_first")
    )
    place = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(number, (F.col("_first") + place).cast("bigint"))
        .drop("_part", "_place", "_first")
    )


def rank_within(df: DataFrame, group: str, order: list[str | Column], rank: str, size: str | None = None) -> DataFrame:
    """Add ``rank`` = 1, 2, ... inside each (non-NULL) ``group`` in the given
    order, which must leave no ties, and the group's number of rows as
    ``size``. A group may be larger than a task."""
    numbered = number_rows(df, [group, *order], "_number")
    groups = numbered.groupBy(group).agg(F.min("_number").alias("_least"), F.count(F.lit(1)).alias(size or "_size"))
    ranked = salted_join(numbered, groups, group, "_number").withColumn(rank, F.col("_number") - F.col("_least") + 1)
    return ranked.drop("_number", "_least", *([] if size else ["_size"]))


def assign_ids(df: DataFrame, seq_col: str, id_col: str, start: int) -> DataFrame:
    """New keys for accepted rows: start, start + 1, ... in ``seq_col`` order.
    ``seq_col`` must be unique and non-NULL."""
    return number_rows(df, [seq_col], id_col, start)


def next_id(df: DataFrame, key: str) -> int:
    """The largest ``key`` + 1 (1 for an empty table), one aggregate."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]) + 1
