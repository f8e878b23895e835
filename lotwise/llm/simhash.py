"""Near-duplicate documents by SimHash and covering hash tables.

A document's fingerprint has 64 bits: bit i is 1 when it is set in more than
half of the XXH64 hashes (seed 42) of its word shingles. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and links are
followed through other documents.

Candidates come from bit masks built so that *every* pair within the radius
agrees on all bits of at least one mask: each bit position gets a non-zero
vector of radius + 1 bits, and there is one mask for each non-zero vector v,
holding the positions whose vector has odd overlap with v. The vectors of at
most ``radius`` differing positions cannot span the whole space, so some v is
orthogonal to all of them, and its mask avoids them. No link is lost.

Only distinct fingerprints are compared. A bucket that is still too large is
split by masks over the bits that it leaves free, which keep the guarantee;
three levels leave at most 8 free bits, so no bucket outgrows a task and none
is capped. Each bucket returns a spanning forest of its links, not all pairs.

Defined results for odd rows: texts without words have fingerprint 0 and are
linked like any other; a text with fewer words than a shingle is one shingle;
a NULL id is never a component's id unless the component has no other, and
such a document is never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.components import connected_components
from lotwise.llm.staging import stage

SEED = 42
BITS = 64
PIECE_BYTES = 1 << 20
# Distinct fingerprints that one task compares with each other.
BUCKET = 4096
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as an unsigned number."""
    data = (text or "").encode().lower()  # bytes.lower() changes A-Z only
    counts, total, words, at = np.zeros(BITS, np.int64), 0, [], 0
    while at < len(data):
        # Long texts go piece by piece, cut at white space; the last words of
        # a piece begin the shingles that reach into the next.
        cut = SPACE.search(data, at + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        words = words[max(0, len(words) - shingle + 1) :] + data[at:end].split()
        at = end + 1
        short = at >= len(data) and not total and 0 < len(words) < shingle
        n = 1 if short else len(words) - shingle + 1
        if n < 1:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()]
        ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n
        )
        for i in range(0, n, 8192):
            part = hashes[i : i + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += n
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions of which at least one avoids any
    ``radius`` of them."""
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << p for i, p in enumerate(positions) if ((1 + i % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _finer(masks: list[int], radius: int) -> list[tuple[int, int]]:
    """Each mask with the masks that split its buckets."""
    return [
        (m, m | more)
        for m in masks
        for more in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)
    ]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same values as all pairs within the radius do."""
    group, links = np.arange(len(values)), []
    for i in range(len(values) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= radius)
        for j in near[group[near] != group[i]].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((values[i], values[j]))
    return links


def _links_in_buckets(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets arrive sorted; the last one of a batch may go on in the next."""
        rest = np.empty((0, 3), np.int64)
        for rows in _with_end(batches):
            if rows is not None:
                rest = np.concatenate([rest, np.column_stack([rows.column(i).to_numpy() for i in range(3)])])
            edges = np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(axis=1)) + 1
            bounds = [0, *edges.tolist(), *([len(rest)] if rows is None else [])]
            links = [
                link
                for a, b in zip(bounds, bounds[1:])
                if b - a > 1
                for link in spanning_links(rest[a:b, 2].view(np.uint64), radius)
            ]
            rest = rest[bounds[-1] :]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_signed(fingerprint(t.as_py(), shingle)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within the radius
    of each other."""
    spark = values.sparkSession
    masks = covering_masks(list(range(BITS)), radius)
    rows = values.select(F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"), "bits")
    buckets = None
    while True:
        rows = rows.select("mask", F.col("mask").bitwiseAND(F.col("bits")).alias("key"), "bits")
        large = stage(rows.groupBy("mask", "key").count().where(F.col("count") > BUCKET).drop("count"), "large-buckets")
        done = large.isEmpty()
        small = rows if done else rows.join(large, ["mask", "key"], "left_anti")
        buckets = small if buckets is None else buckets.unionByName(small)
        if done:
            break
        pairs = _finer(masks, radius)
        masks = sorted({finer for _, finer in pairs})
        # A few thousand masks at most, whatever the input.
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m, f in pairs], "mask long, finer long")
        rows = (
            rows.join(large, ["mask", "key"], "left_semi")
            .join(F.broadcast(table), "mask")
            .select(F.col("finer").alias("mask"), "bits")
            .distinct()
        )
    return (
        buckets.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(_links_in_buckets(radius), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``, the
    smallest id that its links reach (its own included)."""
    marked = stage(fingerprints(docs, shingle), "simhash-fingerprints")
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    found = connected_components(near_links(values.select("bits"), radius))
    grouped = values.join(found.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_bits = grouped.join(named, "component").select("bits", "component_id")
    return marked.join(of_bits, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id."""
    dropped = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
