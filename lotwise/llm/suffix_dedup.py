"""Removal of byte strings that earlier documents already have.

Every string of ``WIDTH`` bytes that also starts in a document with a smaller
id is removed, wherever it stands. Equal strings are found with suffix arrays
by bucket-pointer refinement, spread over the cluster in three steps:

1. Each string of ``WIDTH`` bytes is filed under one of its 10-byte pieces,
   the one with the smallest hash. Equal strings choose the same piece, and
   neighbouring strings mostly do, so they travel together as one fragment.
   Of equal fragments only those of the smallest id travel on; the others are
   already known to be removed. A passage that very many documents share thus
   leaves each task once. In a run of one character or of a short pattern the
   same fragment follows itself again and again; it travels once, with a count.
   Pieces that stand in very many places are chosen only where a string has no
   other, so that text around a common phrase or line is spread over the parts.
2. All fragments with the same piece meet in one part. Most stand alone after
   a look at the bytes beside the piece and are dropped. The suffixes of the
   rest are put into buckets by their first 8 bytes; buckets are refined by
   the bucket of the suffix some bytes later, each round reusing the refined
   buckets, until ``WIDTH`` bytes are told apart.
3. The removed runs go back to their documents.

The number of parts grows with the text, so the memory of a task does not.

Defined results for odd rows: a NULL text counts as empty; a NULL id is larger
than any other; rows that repeat an id are alternatives of one document, which
lose the runs found in any of them.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH, PIECE = 50, 10
SPAN = WIDTH - PIECE + 1  # places of the piece in a string
BESIDE = SPAN // 2  # a string holds as many bytes before or after its piece
PART_BYTES = 4_000_000
TEXT_AT_ONCE = 1_000_000
SEND_BYTES = 28_000_000
TAKE_BYTES = 1_000_000
RUN_BITS = 8  # for a run's length; longer runs are given in parts
# Common pieces are looked for in a share of the text. Results do not depend on it.
SAMPLED, SLICE_CHARS = 32, 2_000
COMMON_PLACES = PART_BYTES // 1_000
MOST_COMMON = 1 << 20
NO_ID = np.iinfo(np.int64).max
MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Fragments(NamedTuple):
    """Pieces of documents: their bytes in a row, and an entry for each."""

    text: np.ndarray
    length: np.ndarray
    piece: np.ndarray  # where the shared piece starts
    doc: np.ndarray
    start: np.ndarray  # place in the document
    times: np.ndarray  # how often it follows itself, each time one string further

    def pick(self, chosen: np.ndarray) -> Fragments:
        begins = np.cumsum(self.length, dtype=np.int64) - self.length
        text = taken(self.text, begins[chosen], self.length[chosen])
        return Fragments(text, *(column[chosen] for column in self[1:]))


def joined(some: Iterable[Fragments]) -> Fragments:
    return Fragments(*map(np.concatenate, zip(*some)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in the given ranges, one range after the other."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def taken(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes in the given ranges, gathered a few at a time: the places
    take eight times the memory of the bytes."""
    ends = np.cumsum(lengths, dtype=np.int64)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    first = done = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + TAKE_BYTES, "right")))
        out[done : ends[last - 1]] = text[ranges(starts[first:last], lengths[first:last])]
        first, done = last, ends[last - 1]
    return out


def next_eight(text: np.ndarray) -> np.ndarray:
    """For each place the 8 bytes from there on, as one number."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)]).tobytes()
    out = np.empty((len(text) + 7) // 8 * 8, np.uint64)
    for i in range(8):
        out[i::8] = np.frombuffer(padded, "<u8", len(out) // 8, i)
    return out[: len(text)]


def mix(eight: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    """One hash of the bytes at several places."""
    mixed = np.zeros(len(places[0]), np.uint64)
    for place in places:
        mixed = (mixed ^ eight[place]) * MIX_1
        mixed ^= mixed >> np.uint64(29)
    return mixed


def content_hash(eight: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of most bytes of each fragment; equal fragments have the same."""
    return mix(eight, [*(begins + i for i in range(0, 41, 8)), *(ends - i for i in (32, 24, 16, 8))])


def piece_hashes(eight: np.ndarray) -> np.ndarray:
    """A hash of 31 bits for the piece that starts at each place."""
    later = np.append(eight[8:], np.zeros(8, np.uint64)) & np.uint64((1 << 8 * (PIECE - 8)) - 1)
    return (eight * MIX_1 ^ (later * MIX_2 >> np.uint64(7))) * MIX_1 >> np.uint64(33)


class Common:
    """The hashes of common pieces."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.low = np.zeros(1 << 22 if len(hashes) else 1, bool)
        self.low[hashes & np.uint64(len(self.low) - 1)] = True

    def last(self, hashed: np.ndarray) -> np.ndarray:
        """The hashes, with those of common pieces above all others."""
        if len(self.hashes):
            maybe = np.flatnonzero(self.low[hashed & np.uint64(len(self.low) - 1)])
            hashed[maybe[np.isin(hashed[maybe], self.hashes)]] |= np.uint64(1 << 31)
        return hashed


NONE_COMMON = Common(np.empty(0, np.uint64))


def follows_itself(text: np.ndarray, at: np.ndarray, length: np.ndarray, piece: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether each fragment equals the one before it and begins where that
    one's last string did, plus one. ``content`` hashes their bytes."""
    strings = length - WIDTH + 1
    same = np.zeros(len(at), bool)
    same[1:] = (np.diff(at) == strings[:-1]) & (np.diff(length) == 0) & (np.diff(piece - at) == 0) & (content[1:] == content[:-1])
    for step in np.unique(strings[same]):
        these = np.flatnonzero(same & (strings == step))
        differing = np.append(0, np.cumsum(text[step:] != text[:-step]))
        before = at[these] - step
        same[these] = differing[before + length[these]] == differing[before]
    return same


def cut(
    text: np.ndarray, lengths: np.ndarray, ids: np.ndarray, offsets: np.ndarray, common: Common = NONE_COMMON
) -> tuple[Fragments, np.ndarray, np.ndarray]:
    """The fragments of stretches of documents, the hash of each one's piece,
    and a hash of its bytes. ``offsets`` are the stretches' places in their
    documents."""
    ends = np.cumsum(lengths, dtype=np.int64)
    begins = ends - lengths
    long = lengths >= WIDTH
    if not long.any():
        empty = np.empty(0, np.int64)
        return Fragments(text[:0], *[empty] * 5), *[empty.astype(np.uint64)] * 2
    eight = next_eight(text)
    hashed = common.last(piece_hashes(eight))
    least = hashed << np.uint64(32) | np.arange(len(text), dtype=np.uint64)
    reach = 1
    while reach < SPAN:
        step = min(reach, SPAN - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # Strings start where WIDTH bytes of the document are left.
    edge = np.zeros(len(text) + 1, np.int8)
    edge[begins[long]] += 1
    edge[ends[long] - WIDTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edge[:-1], dtype=np.int8))
    piece = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = np.append(first[1:], len(starts)) - 1
    at, piece = starts[first], piece[first]
    length = starts[last] + WIDTH - at
    content = content_hash(eight, at, at + length)
    heads = np.flatnonzero(~follows_itself(text, at, length, piece, content))
    times = np.diff(heads, append=len(at)).astype(np.int32)
    at, piece, length, content = at[heads], piece[heads], length[heads], content[heads]
    doc = np.searchsorted(ends, at, "right")
    found = Fragments(taken(text, at, length), length, piece - at, ids[doc], at - begins[doc] + offsets[doc], times)
    return found, hashed[piece], content


def first_copies(found: Fragments, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which fragments have no equal with a smaller id, and which have one.
    ``mixed`` hashes their bytes and only suggests equals."""
    begins = np.cumsum(found.length, dtype=np.int64) - found.length
    order = np.lexsort((found.doc, mixed))
    group = np.cumsum(np.diff(mixed[order], prepend=mixed[order[:1]]) != 0)
    head = order[np.searchsorted(group, group)]
    copy = (found.doc[order] > found.doc[head]) & (found.length[order] == found.length[head])
    copies, heads = order[copy], head[copy]
    if len(copies):
        size = found.length[copies]
        same = taken(found.text, begins[copies], size) == taken(found.text, begins[heads], size)
        copies = copies[np.logical_and.reduceat(same, np.cumsum(found.length[copies]) - found.length[copies])]
    fresh = np.ones(len(found.doc), bool)
    fresh[copies] = False
    return np.flatnonzero(fresh), copies


def not_alone(found: Fragments) -> np.ndarray:
    """Fragments that share, with one of another document, the piece and the
    bytes on one side of it. Every string of ``WIDTH`` bytes has one of the two
    sides."""
    begins = np.cumsum(found.length, dtype=np.int64) - found.length
    eight, at = next_eight(found.text), begins + found.piece
    shared = np.zeros(len(at), bool)
    for side, fits in (
        (at, found.piece + PIECE + BESIDE <= found.length),
        (at - BESIDE, found.piece >= BESIDE),
    ):
        these = np.flatnonzero(fits)
        mixed = mix(eight, [side[these] + i for i in (*range(0, PIECE + BESIDE - 8, 8), PIECE + BESIDE - 8)])
        order = np.argsort(mixed)
        heads = np.flatnonzero(np.diff(mixed[order], prepend=~mixed[order[:1]]) != 0)
        if len(heads):
            doc = found.doc[these[order]]
            several = np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads)
            shared[these[order[np.repeat(several, np.diff(heads, append=len(order)))]]] = True
    return np.flatnonzero(shared)


def buckets(text: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix a bucket number; two suffixes with ``depth`` bytes left
    have the same number exactly when these bytes are equal.

    A bucket's number is the place of its first suffix in the sorted order.
    """
    first = next_eight(text)
    order = np.argsort(first)
    begins = np.diff(first[order], prepend=~first[order[:1]]) != 0
    heads = np.flatnonzero(begins)
    bucket = np.empty(len(text) + depth, np.int64)
    bucket[len(text) :] = -1
    bucket[order] = np.repeat(heads, np.diff(heads, append=len(order)))
    known = 8
    while known < depth:
        step = min(known, depth - known)
        # Only buckets with more than one suffix are refined.
        old = bucket[order]
        new_bucket = np.diff(old, prepend=-1) != 0
        alone = new_bucket & np.append(new_bucket[1:], True)
        order, old = order[~alone], old[~alone]
        later = bucket[order + step]
        sub = np.argsort(old * len(bucket) + later)  # later is at least -1, old at most len - 1
        order, old, later = order[sub], old[sub], later[sub]
        heads = np.flatnonzero((np.diff(old, prepend=-1) != 0) | (np.diff(later, prepend=-2) != 0))
        of_old = np.searchsorted(old, old[heads])
        sizes = np.diff(heads, append=len(order))
        bucket[order] = np.repeat(old[heads] + heads - of_old, sizes)
        known += step
    return bucket[: len(text)]


Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # id, start and end of each


def further(found: Fragments, chosen: np.ndarray) -> np.ndarray:
    """How far the last repetition of each given fragment lies behind the first.
    A run in a fragment is longer than one step, so with its repetitions it is
    one long run."""
    return (found.times[chosen] - 1) * (found.length[chosen].astype(np.int64) - WIDTH + 1)


def whole(found: Fragments, chosen: np.ndarray) -> Runs:
    """The given fragments as runs."""
    start = found.start[chosen]
    return found.doc[chosen], start, start + found.length[chosen] + further(found, chosen)


def repeated(found: Fragments) -> Iterator[Runs]:
    """Runs of strings that a smaller id has as well. Equal fragments are
    settled first; only what overlaps in part is left to the suffixes."""
    ends = np.cumsum(found.length, dtype=np.int64)
    fresh, copies = first_copies(found, content_hash(next_eight(found.text), ends - found.length, ends))
    yield whole(found, copies)
    found = found.pick(fresh)
    found = found.pick(not_alone(found))
    if len(found.doc):
        yield _repeated_strings(found)


def _repeated_strings(found: Fragments) -> Runs:
    begins = np.cumsum(found.length, dtype=np.int64) - found.length
    strings = found.length.astype(np.int64) - WIDTH + 1
    places = ranges(begins, strings)
    bucket = buckets(found.text, WIDTH)[places]
    owner = np.repeat(np.arange(len(found.doc)), strings)
    doc = found.doc[owner]
    order = np.argsort(bucket)
    heads = np.flatnonzero(np.diff(bucket[order], prepend=-1) != 0)
    least = np.minimum.reduceat(doc[order], heads)
    removed = np.empty(len(doc), bool)
    removed[order] = doc[order] > np.repeat(least, np.diff(heads, append=len(order)))
    hit = np.flatnonzero(removed)
    first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    own = owner[hit[first]]
    shift = found.start[own] - begins[own]
    return found.doc[own], places[hit[first]] + shift, places[hit[last]] + shift + WIDTH + further(found, own)


def planes(numbers: np.ndarray) -> np.ndarray:
    """All first bytes, then all second ones and so on, which packs well."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)


def from_planes(packed: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(packed.T).view("<i8").ravel()


def _send(some: list[tuple[Fragments, np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """One compressed row per part, and the runs that are already known."""
    fragments, hashes, contents = zip(*some)
    found, hashed = joined(fragments), np.concatenate(hashes)
    fresh, copies = first_copies(found, np.concatenate(contents))
    known = whole(found, copies)
    part = (hashed[fresh] * MIX_2 >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    heads = np.flatnonzero(np.diff(part[order], prepend=-1) != 0)
    ordered = found.pick(fresh[order])
    ends = np.append(0, np.cumsum(ordered.length))
    pack = zstandard.ZstdCompressor(3).compress
    rows = [(int(copies[0]) % parts, pack(pickle.dumps((None, known), 5)))] if len(copies) else []
    for a, b in zip(heads, np.append(heads[1:], len(order))):
        doc = ordered.doc[a:b]
        content = (
            ordered.text[ends[a] : ends[b]],
            ordered.length[a:b].astype(np.uint8),
            ordered.piece[a:b].astype(np.uint8),
            planes(np.diff(doc, prepend=0)),
            planes(ordered.start[a:b]),
            ordered.times[a:b],
        )
        rows.append((int(part[order[a]]), pack(pickle.dumps((content, None), 5))))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "content"]
    )


def _fragments(parts: int, common_hashes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Common(common_hashes)
        some, stretches, size, sending = [], [], 0, 0
        for stretch in _stretches(batches):
            if stretch:
                stretches.append(stretch)
                size += len(stretch[2])
            if stretches and (size > TEXT_AT_ONCE or not stretch):
                ids, offsets, texts = zip(*stretches)
                lengths = np.array([len(t) for t in texts])
                some.append(cut(np.frombuffer(b"".join(texts), np.uint8), lengths, np.array(ids), np.array(offsets), common))
                sending += len(some[-1][0].text)
                stretches, size = [], 0
            if some and (sending > SEND_BYTES or not stretch):
                yield _send(some, parts)
                some, sending = [], 0

    return run


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes] | None]:
    """Id, place and bytes of parts of documents, which overlap so that every
    string lies in one; then an end mark."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            for at in range(0, max(1, len(data) - WIDTH + 1), TEXT_AT_ONCE):
                yield NO_ID if doc_id is None else doc_id, at, data[at : at + TEXT_AT_ONCE + WIDTH - 1]
    yield None


def in_parts(runs: Runs) -> Runs:
    """Runs that are too long for ``RUN_BITS`` as several that touch."""
    doc, start, end = runs
    most = (1 << RUN_BITS) - 1
    parts = -(-(end - start) // most)
    if (parts <= 1).all():
        return runs
    number = ranges(np.zeros(len(parts), np.int64), parts)
    start = np.repeat(start, parts) + number * most
    return np.repeat(doc, parts), start, np.minimum(start + most, np.repeat(end, parts))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a part stand together, parts one after the other."""
    some: list[Fragments] = []
    current = None

    def result(runs: Runs) -> pa.RecordBatch:
        doc, start, end = in_parts(runs)
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start << RUN_BITS | end - start, pa.int64())], names=["doc_id", "run"])

    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != current and some:
                yield from map(result, repeated(joined(some)))
                some = []
            current = part
            sent, known = pickle.loads(unpack(content.as_py()))
            if known:
                yield result(known)
            else:
                text, length, piece, doc, start, times = sent
                doc, start = np.cumsum(from_planes(doc)), from_planes(start)
                some.append(Fragments(text, length.astype(np.int64), piece.astype(np.int64), doc, start, times))
    if some:
        yield from map(result, repeated(joined(some)))


def _piece_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many places have each piece. Pieces with fewer than three in a task
    are left out: no common piece is that rare in millions of places."""

    def counted(some: list[np.ndarray]) -> pa.RecordBatch:
        pieces, places = np.unique(np.concatenate(some), return_counts=True)
        often = places > 2
        return pa.RecordBatch.from_arrays([pa.array(pieces[often].astype(np.int64)), pa.array(places[often])], names=["piece", "places"])

    some: list[np.ndarray] = []
    for batch in batches:
        for first in range(0, len(batch), 256):
            text = "".join(batch.column(0)[first : first + 256].to_pylist()).encode()
            some.append(piece_hashes(next_eight(np.frombuffer(text, np.uint8))).astype(np.uint32))
            if sum(map(len, some)) > SEND_BYTES // 4:
                yield counted(some)
                some = []
    if some:
        yield counted(some)


def common_pieces(docs: DataFrame, least: int = COMMON_PLACES, sampled: int = SAMPLED) -> np.ndarray:
    """The hashes of pieces that stand in about ``least`` places or more, at most
    ``MOST_COMMON``. One slice is read of each stretch of text that is
    ``sampled`` times as long."""
    stretch = sampled * SLICE_CHARS
    place = F.col("stretch") * stretch + F.pmod(F.xxhash64("doc_id", "stretch"), F.lit(sampled)) * SLICE_CHARS
    slices = (
        docs.select("doc_id", "text", F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / stretch).cast("int"))).alias("stretch"))
        .where(place < F.length("text"))
        .select(F.substring("text", (place + 1).cast("int"), F.lit(SLICE_CHARS)).alias("text"))
    )
    found = (
        slices.mapInArrow(_piece_places, "piece long, places long")
        .groupBy("piece")
        .agg(F.sum("places").alias("places"))
        .where(F.col("places") * sampled >= least)
        .orderBy(F.desc("places"), "piece")
        .limit(MOST_COMMON)
    )
    return found.select("piece").toArrow().column(0).to_numpy().astype(np.uint64)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` of the runs to remove: the first byte, then
    ``RUN_BITS`` bits for the length. Runs of one document may overlap. A NULL
    id is given as the largest number."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 4 * size // PART_BYTES + 1  # fragments overlap: about four times the text
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_fragments(parts, common_pieces(docs)), "part long, content binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_runs, "doc_id long, run long")
    )


def without(text: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The text without the given runs, and the number of maximal runs."""
    parts, at, spans = [], 0, 0
    reached = -1
    for start, end in sorted(zip(starts, ends)):
        start, end = min(start, len(text)), min(end, len(text))
        if start > reached and start < end:
            spans += 1
            parts.append(text[at:start])
        reached = at = max(reached, end)
    return b"".join([*parts, text[max(at, 0) :]]), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the bytes that stay)."""
    runs = repeated_runs(docs).groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list("run").alias("runs"))

    @F.arrow_udf("binary")
    def packed(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(3).compress
        for texts in arrays:
            yield pa.array([pack((t.as_py() or "").encode()) for t in texts], pa.binary())

    @F.arrow_udf("struct<n_bytes: long, n_spans: long, kept: binary>")
    def cleaned(texts: pa.Array, runs: pa.Array) -> pa.Array:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for text, found in zip(texts, runs):
            found, text = found.as_py() or [], unpack(text.as_py())
            starts = [r >> RUN_BITS for r in found]
            kept, spans = without(text, starts, [a + r % (1 << RUN_BITS) for a, r in zip(starts, found)])
            rows.append((len(text), spans, kept))
        columns = zip(("n_bytes", "n_spans", "kept"), (pa.int64(), pa.int64(), pa.binary()), zip(*rows))
        return pa.StructArray.from_arrays(*zip(*[(pa.array(values, kind), name) for name, kind, values in columns]))

    # The texts travel compressed.
    return (
        docs.select("doc_id", packed("text").alias("text"))
        .join(runs, F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("run_id"), "left")
        .select("doc_id", cleaned("text", "runs").alias("c"))
        .select("doc_id", "c.n_bytes", (F.col("c.n_bytes") - F.octet_length("c.kept")).alias("n_removed"), "c.n_spans", "c.kept")
    )
