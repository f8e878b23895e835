"""Rows that differ between two snapshots of a table.

Both snapshots are dealt by key once. Columns that often change travel with their
values, all others as one digest a row: a day's changes touch few columns, so most
of a row never leaves the task that read it. A few rows, compared first, tell which
columns those are. Rows in which any other column changed are compared value by
value afterwards, so the result does not depend on that choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import shared_root

# Of so many keys, about one is compared first.
BLOCK_KEYS = 256
# Keys that may be sent to every task.
FEW_KEYS = 100_000


def _digest(columns: list[str]) -> Column:
    # A NULL leaves a hash as it was, so each column also tells whether it is one.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)])


def _compared(before: DataFrame, after: DataFrame, whole: list[str]) -> DataFrame:
    """Per key that differs: ``key``, ``change``, ``changed`` (which of the columns
    in ``whole`` differ) and ``others`` (whether any other column does)."""
    key = before.columns[0]
    rest = [c for c in before.columns[1:] if c not in whole]
    old, new = (
        rows.select(F.col(key).alias(f"{side}_key"), F.struct(*whole, (_digest(rest) if rest else F.lit(0)).alias("_rest")).alias(side))
        for rows, side in ((before, "old"), (after, "new"))
    )
    differs = lambda c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, F.col("old_key") == F.col("new_key"), "full")
        .select(
            F.coalesce("old_key", "new_key").alias("key"),
            change.alias("change"),
            F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(differs(c), F.lit(c)) for c in whole])).alias("changed"),
            differs("_rest").alias("others"),
        )
        .where("change <> 'changed' or size(changed) > 0 or others")
    )


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key that differs: ``row_key`` (as text), ``change`` ('added',
    'removed' or 'changed') and ``changed_columns``, which is NULL unless the row
    changed. No values are shown.

    The first column is the key: a whole number, unique in each snapshot. Both
    snapshots have the same columns. Two NULLs are equal, and text compares
    exactly.
    """
    shared_root(before.sparkSession)
    key, *values = before.columns
    before, after = (rows.select(*before.columns).where(F.col(key).isNotNull()) for rows in (before, after))
    first = [rows.where(F.pmod(F.xxhash64(key), F.lit(BLOCK_KEYS)) == 0) for rows in (before, after)]
    seen = _compared(*first, values).where("change = 'changed'").select(F.explode("changed").alias("c")).distinct().collect()
    often = [c for c in values if c in {r.c for r in seen}]

    found = _compared(before, after, often).checkpoint()
    unclear = (F.col("change") == "changed") & F.col("others")
    left = found.where(unclear).select(F.col("key").alias(key))
    n = left.count()
    if n:
        left = F.broadcast(left) if n <= FEW_KEYS else left
        again = _compared(*[rows.join(left, key, "left_semi") for rows in (before, after)], values)
        again = again.where(F.size(F.array_except("changed", F.array(F.lit(key), *map(F.lit, often)))) > 0)
        found = found.where(~unclear).unionByName(again)
    return found.select(
        F.col("key").cast("string").alias("row_key"),
        "change",
        F.when(F.col("change") == "changed", F.concat_ws(",", "changed")).alias("changed_columns"),
    )
