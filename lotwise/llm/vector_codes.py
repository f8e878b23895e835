"""Vectors as short codes by product quantisation.

Vectors are turned into whole numbers and cut into equal parts. Each part
position has a codebook, and a vector's code names the nearest entry for each
of its parts. The codebooks start from the first vectors and are improved in
rounds of assigning every part and averaging (Lloyd's algorithm). All distances
are whole numbers, so results do not depend on how the rows are spread.

A round does not compare every part with every entry. Each part carries its
few closest entries, a lower bound of the distance to each of them and one
outer bound for all other entries (adaptive bounds after Drake and Hamerly).
The bounds shrink by as much as the entries move. Only where they cannot rule
out another entry, ties included, are whole distances computed: to the close
entries, or to all if the outer bound fails too. How many entries are carried
follows from how many were needed in the round before.

The rows with their bounds are written to the shared folder after each round,
and read again in the next one. Only codebooks pass through the driver.

Defined results for odd rows: vectors that are NULL, hold a NULL or a number
that is not finite, or differ in length from the first vector are left out;
rows with equal ids are ordered by their vectors; an empty table gives an
empty result. A component of ten thousand or more stops the job, as its
distances would no longer be exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.staging import discard, stage, stage_files

SCALE = 1024
# Close entries that each part carries at first.
CLOSE = 12
# The share of the parts for which the close entries shall be enough.
ENOUGH = 0.98
ROWS = 4096
STATE = "vector array<int>, near array<short>, low array<float>, slot int, total array<long>"


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each entry."""
    largest = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
    if 4 * x.shape[1] * float(largest) ** 2 >= 2**53:
        raise ValueError("vector components are too large for exact distances")
    a, b = x.astype(float), book.astype(float)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def _down(bounds: np.ndarray) -> np.ndarray:
    """Lower bounds in few bytes, never above the given ones."""
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def nearest(x: np.ndarray, book: np.ndarray, close: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``close`` nearest entries of each row, nearest first, ties by lower
    number; and the bounds: one for each entry after the first, then the outer."""
    n = len(book)
    ranked = distances(x, book) * n + np.arange(n)
    if close < n:
        ranked = np.partition(ranked, close, axis=1)[:, : close + 1]
    ranked.sort(axis=1)
    bounds = np.sqrt(ranked // n)
    if close >= n:
        bounds = np.column_stack([bounds, np.full(len(x), np.inf)])
    return (ranked % n)[:, :close], _down(bounds[:, 1:])


def settle(x: np.ndarray, book: np.ndarray, near: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Bring the close entries and their bounds up to date, in place, so that
    the first entry is the nearest. Returns how many bounds failed."""
    own = np.sqrt(((x - book[near[:, 0]]) ** 2).sum(1))
    failed = (low <= own[:, None]).sum(1)
    beyond = low[:, -1] <= own
    some = np.flatnonzero((failed > 0) & ~beyond)
    if len(some):
        square = ((x[some, None, :] - book[near[some]]) ** 2).sum(2)
        ranked = np.sort(square * len(book) + near[some], axis=1)
        near[some] = ranked % len(book)
        low[some, :-1] = _down(np.sqrt(ranked[:, 1:] // len(book)))
    if beyond.any():
        near[beyond], low[beyond] = nearest(x[beyond], book, near.shape[1])
    return np.where(beyond, near.shape[1], failed)


def _fewer(near: np.ndarray, low: np.ndarray, close: int) -> tuple[np.ndarray, np.ndarray]:
    """Carry only the first ``close`` entries; the outer bound covers the rest."""
    if close >= near.shape[1]:
        return near, low
    return near[:, :close], np.column_stack([low[:, : close - 1], low[:, close - 1 :].min(1)])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def _assigned(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray | None, close: int):
    """The batch's vectors by part, and for each part the close entries, their
    bounds and how many bounds failed."""
    parts, _, width = books.shape
    x = _matrix(batch.column("vector"), len(batch)).reshape(len(batch), parts, width).astype(np.int64)
    found = []
    if moved is not None:
        near = _matrix(batch.column("near"), len(batch)).reshape(len(batch), parts, -1).astype(np.int64)
        low = _matrix(batch.column("low"), len(batch)).reshape(len(batch), parts, -1)
    for part, book in enumerate(books):
        if moved is None:
            found.append((*nearest(x[:, part], book, close), np.zeros(len(batch), np.int64)))
            continue
        entries, bounds = _fewer(near[:, part], low[:, part], close)
        entries = entries.copy()
        shift = np.column_stack([moved[part][entries[:, 1:]], np.full(len(batch), moved[part].max())])
        bounds = _down(bounds - shift)
        failed = settle(x[:, part], book, entries, bounds)
        found.append((entries, bounds, failed))
    return x, found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _round(books: np.ndarray, moved: np.ndarray | None, close: int, others: int):
    """One round in one task: the rows with new bounds, then what the task adds
    to the entries: for each ``slot`` (part and entry) the sum of its parts and
    their number. The last slot counts the parts by failed bounds."""
    parts, n, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, n, width + 1), np.int64)
        needed = np.zeros(CLOSE + 1, np.int64)
        schema = None
        for batch in _parts(batches):
            x, found = _assigned(batch, books, moved, close)
            for part, (entries, _, failed) in enumerate(found):
                code = entries[:, 0]
                for k in range(width):
                    total[part, :, k] += np.bincount(code, x[:, part, k], n).astype(np.int64)
                total[part, :, width] += np.bincount(code, minlength=n)
                needed += np.bincount(failed, minlength=CLOSE + 1)
            columns = [
                *batch.columns[:others],
                batch.column("vector"),
                _lists(np.column_stack([f[0] for f in found]), pa.int16()),
                _lists(np.column_stack([f[1] for f in found]), pa.float32()),
                pa.nulls(len(batch), pa.int32()),
                pa.nulls(len(batch), pa.list_(pa.int64())),
            ]
            names = [*batch.schema.names[:others], "vector", "near", "low", "slot", "total"]
            made = pa.RecordBatch.from_arrays(columns, names=names)
            schema = made.schema
            yield made
        if schema:
            used = np.flatnonzero(total[:, :, width].ravel())
            added = [*total.reshape(parts * n, width + 1)[used].tolist(), needed.tolist()]
            slots = [*used.tolist(), parts * n]
            blank = [pa.nulls(len(slots), field.type) for field in schema][:-2]
            yield pa.RecordBatch.from_arrays([*blank, pa.array(slots, pa.int32()), pa.array(added, pa.list_(pa.int64()))], schema=schema)

    return run


def _last(books: np.ndarray, moved: np.ndarray, close: int, others: int):
    """The last assignment in one task: codes and errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            x, found = _assigned(batch, books, moved, close)
            codes = np.column_stack([entries[:, 0] for entries, _, _ in found])
            error = sum(((x[:, part] - book[codes[:, part]]) ** 2).sum(1) for part, book in enumerate(books))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:others], _lists(codes, pa.int32()), pa.array(error)],
                names=[*batch.schema.names[:others], "codes", "error"],
            )

    return run


def _added(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What all tasks of a round add to the entries, and the failed bounds."""
    parts, n, width = books.shape
    sums = (
        state.where("slot is not null")
        .select("slot", F.posexplode("total").alias("k", "x"))
        .groupBy("slot", "k")
        .agg(F.sum("x").alias("x"))
        .toArrow()
    )
    slot, k, x = (c.to_numpy() for c in sums.columns)
    total, needed = np.zeros((parts * n, width + 1), np.int64), np.zeros(CLOSE + 1, np.int64)
    entry = slot < parts * n
    total[slot[entry], k[entry]] = x[entry]
    needed[k[~entry]] = x[~entry]
    return total.reshape(parts, n, width + 1), needed


def compress(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """The usable rows without the vector but with ``codes`` (an entry for each
    part) and ``error`` (squared distance to the coded vector, in units of
    1/1024); and the codebooks, by part, entry and position."""
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c.lower() not in {column.lower(), "vector", "near", "low", "slot", "total", "codes", "error"}]
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.where(usable(F.col(column))).select(*others, whole.alias("vector"))
    first = [r["vector"] for r in rows.orderBy(key, "vector").limit(entries).select("vector").collect()]
    first = [v for v in first if len(v) == len(first[0])]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(others)])
    if not first:
        return rows.limit(0).select(*others, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    state, path, moved, close = rows.where(F.size("vector") == len(first[0])), None, None, min(CLOSE, len(first))
    for _ in range(rounds):
        written = stage_files(state.mapInArrow(_round(books, moved, close, len(others)), f"{kept}, {STATE}"), "vector-bounds")
        if path:
            discard(spark, path)
        path = written
        state = spark.read.parquet(path)
        total, needed = _added(state, books)
        count = total[:, :, -1:]
        better = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
        # Rounded up, so that the bounds never shrink by too little.
        moved = np.nextafter(np.sqrt(((better - books) ** 2).sum(2)), np.inf)
        if needed[1:].any():
            enough = int(np.searchsorted(np.cumsum(needed), ENOUGH * needed.sum())) + 1
            close = max(2, min(close, enough))
        books = better
        state = state.where("slot is null").drop("slot", "total")
    coded = stage(state.mapInArrow(_last(books, moved, close, len(others)), f"{kept}, codes array<int>, error long"), "vector-codes")
    if path:
        discard(spark, path)
    return coded, books


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with ``<group>_error``, the errors summed over all rows of an
    equal ``group``; NULLs make up one group."""
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(f"{group}_error"))
    return coded.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
