"""How the sources of a language differ in their use of words.

The share of every frequent term is compared between sources, and between a
source and its language. Two passes over the texts count the terms:

1. The first finds the frequent terms of each language exactly. They are dealt
   over shards, and each shard gets a minimal perfect hash: a function that
   sends its terms to the places 0, 1, 2... without gaps or collisions.
2. The second adds up counts in dense arrays, one for each source and shard,
   with the hashes telling the place. A hash gives every word some place, so
   the term stored there is compared before its count rises.

The hashes are sent to all tasks as long as they stay below a fixed size, and
from then on only arrays travel, never words. The words of a larger vocabulary
are added up by source and meet the hash of their shard in the task that holds
it. Either way the second pass reads each text once, and tasks hand on what
they have counted whenever it reaches a fixed size.

Terms are runs of ASCII letters and other non-ASCII characters, with A-Z
lower-cased. Shares are in billionths with one added to every count, and all
arithmetic is in whole numbers. Defined results for odd rows: a NULL text,
language or source counts as empty; repeated rows count each by itself; a
language without frequent terms has no differences (0) between its sources; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.slices import slices
from lotwise.llm.staging import stage
from lotwise.operators.joins import salted_join

SHARD_TERMS = 1024
# Bytes of hashes that are sent to every task.
SENT_BYTES = 64_000_000
# Distinct words, words, and places of terms that a task holds before it hands
# them on.
HELD_WORDS = 400_000
HELD_TEXT = 2_000_000
HELD_PLACES = 16_000_000
BILLION = 1_000_000_000
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Shifts of a bucket that are tried at once.
TRIED = 128
MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time."""
    for part in slices((text or "").encode()):
        yield part.translate(LETTERS).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


# ---------------------------------------------------------------- hashing


def _modulo(h: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (h % np.asarray(size, np.uint64)).astype(np.int64)


def _places(h: np.ndarray, shift: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The place of each hash after its bucket's shift."""
    mixed = (h ^ (shift.astype(np.uint64) * MIX)) * np.uint64(0xD6E8FEB86659FD93)
    return _modulo(mixed ^ (mixed >> np.uint64(32)), size)


def _buckets(h: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return _modulo(h >> np.uint64(40), size // 3 + 1)


def _shards(h: np.ndarray, count: int) -> np.ndarray:
    return _modulo(h & np.uint64(0xFFFFFF), count)


def perfect_hash(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A minimal perfect hash of different words: the shift of each bucket, and
    the words by place. Full buckets are placed first, while there is room."""
    h, size = hashes(words), len(words)
    shifts = np.zeros(size // 3 + 1, np.int64)
    free = np.ones(size, bool)
    stored: list[bytes] = [b""] * size
    bucket = _buckets(h, size)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if size else []
    for group in sorted(groups, key=len, reverse=True):
        first, fits = 0, np.zeros(0, bool)
        while not fits.any():
            tried = np.arange(first, first + TRIED)
            places = _places(h[group][None, :], tried[:, None], size)
            apart = (np.diff(np.sort(places, axis=1), axis=1) > 0).all(1)
            fits, first = free[places].all(1) & apart, first + TRIED
        place = places[fits.argmax()]
        shifts[bucket[group[0]]] = tried[fits.argmax()]
        free[place] = False
        for i, at in zip(group, place):
            stored[at] = words[i]
    return shifts, stored


class Vocabulary:
    """The perfect hashes of one language in flat arrays: a shard's terms, and
    the shifts of its buckets, follow those of the shard before."""

    def __init__(self, shards: pa.Table) -> None:
        self.count = shards.column("shards")[0].as_py()
        self.held = shards.column("shard").to_numpy()
        shifts, terms = (shards.column(c).combine_chunks() for c in ("shifts", "terms"))
        self.shifts, self.terms = shifts.flatten().to_numpy(), terms.flatten()
        self.size, self.first, self.first_shift = (np.zeros(self.count, np.int64) for _ in range(3))
        self.size[self.held] = terms.value_lengths().to_numpy()
        self.first[self.held] = np.diff(terms.offsets.to_numpy(), prepend=0)[:-1].cumsum()
        self.first_shift[self.held] = np.diff(shifts.offsets.to_numpy(), prepend=0)[:-1].cumsum()

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among all terms; -1 if it is none of them."""
        h = hashes(words)
        shard = _shards(h, self.count)
        known = np.flatnonzero(self.size[shard])
        h, shard = h[known], shard[known]
        size = self.size[shard]
        place = self.first[shard] + _places(h, self.shifts[self.first_shift[shard] + _buckets(h, size)], size)
        same = pc.equal(self.terms.take(pa.array(place)), pa.array(words, pa.binary()).take(pa.array(known)))
        found = np.full(len(words), -1)
        found[known] = np.where(same.to_numpy(zero_copy_only=False), place, -1)
        return found

    def by_shard(self, counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The shards in which something was counted, with their counts."""
        for shard in self.held:
            part = counts[self.first[shard] : self.first[shard] + self.size[shard]]
            if part.any():
                yield int(shard), part.astype(np.int64).tobytes()


def _vocabularies(shards: pa.Table) -> dict[str, Vocabulary]:
    langs = pc.unique(shards.column("lang"))
    return {lang.as_py(): Vocabulary(shards.filter(pc.equal(shards.column("lang"), lang))) for lang in langs}


# ---------------------------------------------------------------- first pass


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term occurs, by language."""
    held: dict[str, Counter] = defaultdict(Counter)

    def made() -> Iterator[pa.RecordBatch]:
        for lang, seen in held.items():
            words = list(seen)
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary())]
            columns += [pa.array(hashes(words).astype(np.int64)), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "h", "docs"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held[lang].update(set().union(*terms(text.as_py())))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from made()
    yield from made()


def frequent_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """``lang``, ``term`` (UTF-8 bytes) and its hash ``h`` for the terms in at
    least ``least`` documents of the language."""
    counted = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term binary, h long, docs long")
    return counted.groupBy("lang", "term", "h").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")


def hashed_shards(frequent: DataFrame) -> DataFrame:
    """The perfect hash of each shard: ``lang``, ``shards`` (their number in the
    language), ``vocabulary`` (its terms), ``shard``, ``shifts``, ``terms``."""
    frequent = stage(frequent, "frequent-terms")
    sizes = frequent.groupBy("lang").agg(F.count("term").alias("vocabulary"))

    def build(table: pa.Table) -> pa.Table:
        shifts, stored = perfect_hash(table.column("term").to_pylist())
        fixed = table.slice(0, 1).select(["lang", "shards", "vocabulary", "shard"])
        return fixed.append_column("shifts", pa.array([shifts], pa.list_(pa.int64()))).append_column(
            "terms", pa.array([stored], pa.list_(pa.binary()))
        )

    return (
        salted_join(frequent, sizes, "lang", "h")
        .withColumn("shards", F.expr(f"vocabulary div {SHARD_TERMS} + 1"))
        .withColumn("shard", F.expr("(h & 16777215) % shards"))
        .groupBy("lang", "shard")
        .applyInArrow(build, "lang string, shards long, vocabulary long, shard long, shifts array<long>, terms array<binary>")
    )


# ---------------------------------------------------------------- second pass


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict]]:
    """The words of a task's texts, some texts at a time: the number of each
    different word by language, and arrays of these numbers by source."""
    numbers: dict[str, defaultdict] = defaultdict(lambda: defaultdict(count().__next__))
    found: dict[tuple[str, str], list[np.ndarray]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            for some in terms(text.as_py()):
                found[lang, source].append(np.fromiter(map(numbers[lang].__getitem__, some), np.int32, len(some)))
                size += len(some)
            if size > HELD_TEXT or sum(map(len, numbers.values())) > HELD_WORDS:
                yield numbers, found
                numbers.clear()
                found.clear()
                size = 0
    yield numbers, found


def _recount(shards: pa.Table):
    """Count the frequent terms in one task, in dense arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabularies(shards)
        # The places of the terms that each source uses. Its dense array is made
        # when they are handed on, so there is only one at a time.
        held: dict[tuple[str, str], list[np.ndarray]] = defaultdict(list)

        def made() -> Iterator[pa.RecordBatch]:
            kinds = [pa.string(), pa.string(), pa.int64(), pa.binary()]
            while held:
                (lang, source), places = held.popitem()
                slots = np.bincount(np.concatenate(places), minlength=len(known[lang].terms))
                columns = list(zip(*((lang, source, *part) for part in known[lang].by_shard(slots)))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "shard", "counts"]
                )

        size = 0
        for numbers, found in _numbered(batches):
            place = {lang: known[lang].find(list(words)) for lang, words in numbers.items() if lang in known}
            for (lang, source), parts in found.items():
                if lang in known:
                    at = place[lang][np.concatenate(parts)]
                    held[lang, source].append(at[at >= 0].astype(np.int32))
                    size += len(at)
            if size > HELD_PLACES:
                yield from made()
                size = 0
        yield from made()

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's sources use each word."""
    for numbers, found in _numbered(batches):
        for (lang, source), parts in found.items():
            times = np.bincount(np.concatenate(parts), minlength=len(numbers[lang]))
            words = [word for word, n in zip(numbers[lang], times) if n]
            columns = [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string())]
            columns += [pa.array(words, pa.binary()), pa.array(hashes(words).astype(np.int64)), pa.array(times[times > 0])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "h", "n"])


def _fill(words: pa.Table, shard: pa.Table) -> pa.Table:
    """The dense arrays of one shard, from the words that its sources use."""
    rows = []
    if len(words) and len(shard):
        terms = Vocabulary(shard.rename_columns([c.removeprefix("stored_") for c in shard.column_names]))
        at, n = terms.find(words.column("term").to_pylist()), words.column("n").to_numpy()
        sources = words.column("source").to_numpy()
        for source in set(sources[at >= 0]):
            mine = (sources == source) & (at >= 0)
            counts = np.zeros(len(terms.terms), np.int64)
            counts[at[mine]] = n[mine]
            rows.append((words.column("lang")[0].as_py(), source, shard.column("stored_shard")[0].as_py(), counts.tobytes()))
    kinds = [pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "shard", "counts"])


def _stored(shards: DataFrame) -> DataFrame:
    """The shards with names of their own, for grouping beside other tables."""
    return shards.withColumnsRenamed({"lang": "stored_lang", "shard": "stored_shard"})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One array for each key; equal keys follow each other."""
    key, total = None, None

    def made() -> pa.RecordBatch:
        columns = [*zip(key), [total.tobytes()], [int(total.sum())]]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "shard", "counts", "n"]
        )

    for batch in batches:
        for *found, counts in zip(*[c.to_pylist() for c in batch.columns]):
            if found != key:
                if key:
                    yield made()
                key, total = found, 0
            total = total + np.frombuffer(counts, np.int64)
    if key:
        yield made()


def term_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``counts`` (packed 64-bit numbers by place) and their sum ``n`` for each
    ``lang``, ``source`` and ``shard`` in which the source has a term."""
    schema = "lang string, source string, shard long, counts binary"
    keys = ["lang", "source", "shard"]
    size = shards.agg(F.sum(F.aggregate("terms", F.lit(0), lambda n, t: n + F.octet_length(t) + 8))).first()[0] or 0
    if size <= SENT_BYTES:
        found = docs.mapInArrow(_recount(shards.toArrow()), schema)
    else:
        words = docs.mapInArrow(_word_counts, "lang string, source string, term binary, h long, n long")
        words = words.groupBy("lang", "source", "term", "h").agg(F.sum("n").alias("n"))
        found = (
            salted_join(words, shards.groupBy("lang").agg(F.first("shards").alias("shards")), "lang", "h")
            .withColumn("shard", F.expr("(h & 16777215) % shards"))
            .groupBy("lang", "shard")
            .cogroup(_stored(shards).groupBy("stored_lang", "stored_shard"))
            .applyInArrow(_fill, schema)
        )
    return found.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_summed, f"{schema}, n long")


# ---------------------------------------------------------------- comparison


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(billion * (count + 1) / total), without leaving 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q)."""
    return (p - q) ** 2 // q


def _compare(top: int):
    """Differences over one shard of a language's terms."""

    def run(groups: pa.Table, shard: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(groups) and len(shard):
            lang, sources = groups.column("lang")[0].as_py(), groups.column("source").to_pylist()
            names, vocabulary = shard.column("terms")[0].as_py(), shard.column("vocabulary")[0].as_py()
            zero = bytes(8 * len(names))
            counts = np.frombuffer(b"".join(c or zero for c in groups.column("counts").to_pylist()), np.int64).reshape(len(sources), -1)
            totals = groups.column("total").to_numpy()
            p = shares(counts, (totals + vocabulary)[:, None])
            q = shares(counts.sum(0), totals.sum() + vocabulary)
            for i, source in enumerate(sources):
                values = excess(p[i], p).sum(1).tolist()
                rows += [(lang, source, "pair", other.encode(), value) for j, (other, value) in enumerate(zip(sources, values)) if i != j]
                more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                # The shard's first terms are enough to find those of all shards.
                best = sorted(zip((-excess(p[i], q)[more]).tolist(), (names[k] for k in more)))[:top]
                rows += [(lang, source, "term", term, -value) for value, term in best]
        kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "part", "item", "value"])

    return run


def divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """For each ``lang`` and ``source``: in part ``pair`` how far the source's
    shares of all frequent terms are from those of every other source, and in
    part ``term`` the ``top`` terms it uses more than its language does. With
    ``item`` (source or term), ``value`` and ``rank`` (highest value first)."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(blank("lang"), blank("source"), blank("text"))
    shards = stage(hashed_shards(frequent_terms(docs, least)), "term-hashes")
    counted = stage(term_counts(docs, shards), "term-counts")
    sources = stage(
        docs.select("lang", "source").distinct()
        .join(counted.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("n", F.lit(0)).alias("total")),
        "term-totals",
    )
    # Every source appears in every shard, with or without a term there.
    everywhere = sources.join(shards.select("lang", "shard"), "lang").join(counted.drop("n"), ["lang", "source", "shard"], "left")
    compared = stage(
        everywhere.groupBy("lang", "shard")
        .cogroup(_stored(shards).groupBy("stored_lang", "stored_shard"))
        .applyInArrow(_compare(top), "lang string, source string, part string, item binary, value long"),
        "term-differences",
    )
    # Languages without frequent terms have no shard: their pairs differ by 0.
    other = sources.select("lang", F.col("source").cast("binary").alias("item"))
    bare = sources.join(shards.select("lang").distinct(), "lang", "left_anti").join(other, "lang").where("cast(source as binary) <> item")
    pairs = compared.where("part = 'pair'").unionByName(bare.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    pairs = pairs.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    found = ranked(pairs).unionByName(ranked(compared.where("part = 'term'")).where(F.col("rank") <= top))
    return found.withColumn("item", F.col("item").cast("string"))
