"""Text quality by logistic regression over hashed word n-grams.

A text is cut into words (runs of letters, of digits, or of other signs). Its
words and pairs of neighbouring words are hashed into a fixed number of
buckets; two more buckets count the words that repeat the one before, and the
one before that. The counts, scaled to length 1, are the sparse vector whose
dot product with the learned weights gives the score.

The weights are trained with follow-the-regularised-leader updates (FTRL-
Proximal), on a sample of at most ``SAMPLE_ROWS`` labelled documents. Each task
updates the model with its share of the sample, the tasks' changes are averaged,
and the next round starts from there. The sample's ids and the weights
have a fixed largest size, so both can be sent to every task; no text is
shuffled.

Defined results for odd rows: a NULL or empty text is scored by the bias alone;
labels that are NULL are not learned from; without any label every score is
0.5; repeated rows are learned from and scored each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.staging import stage

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
ROWS_PER_TASK = 2_500
ROUNDS = 3
PIECE_BYTES = 1 << 20
PRIME = 0x9E3779B97F4A7C15
# Step size, smoothing, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
BIAS, REPEATED, ALTERNATING = 0, 1, 2


class NgramHasher:
    """Turns texts into sparse vectors, many at a time."""

    def __init__(self, piece_bytes: int = PIECE_BYTES) -> None:
        self.piece_bytes = piece_bytes
        self.powers = np.cumprod(np.full(piece_bytes + 2, np.uint64(PRIME)))
        self.inverses = np.cumprod(np.full(piece_bytes + 2, np.uint64(pow(PRIME, -1, 1 << 64))))
        kind = np.full(256, 3, np.uint8)
        kind[:33] = 0  # white space and control characters
        kind[ord("0") : ord("9") + 1] = 2
        kind[ord("A") : ord("Z") + 1] = kind[ord("a") : ord("z") + 1] = kind[128:] = 1
        self.kind = kind

    def grams(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Position of the word that ends each n-gram, and its bucket. A zero
        byte separates texts: no n-gram crosses it."""
        chars = np.frombuffer(data, np.uint8)
        kind = self.kind[chars]
        starts = np.flatnonzero((kind != 0) & (kind != np.concatenate([[0], kind[:-1]])))
        if not len(starts):
            return starts, starts
        # A word's hash is a polynomial in its bytes, made independent of its
        # place by the inverse power; white space adds nothing.
        terms = np.where(kind != 0, chars, 0).astype(np.uint64) * self.powers[: len(chars)]
        word = np.add.reduceat(terms, starts) * self.inverses[starts]
        ends, buckets = self.word_grams(word, np.cumsum(chars == 0)[starts])
        return starts[ends], buckets

    @staticmethod
    def word_grams(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the hashes of words and the number of each one's text: which
        word ends each n-gram, and its bucket."""
        mixed = word ^ (word >> np.uint64(29))
        pair = (mixed[1:] * np.uint64(0xBF58476D1CE4E5B9)) ^ (mixed[:-1] * np.uint64(0x94D049BB133111EB))
        beside, beyond = text[1:] == text[:-1], text[2:] == text[:-2]
        same = np.flatnonzero((word[1:] == word[:-1]) & beside) + 1
        every_other = np.flatnonzero((word[2:] == word[:-2]) & beyond) + 2
        hashed = np.concatenate([mixed * np.uint64(0xD6E8FEB86659FD93), pair[beside]])
        buckets = (hashed >> np.uint64(46)).astype(np.int64)
        buckets = np.maximum(buckets, ALTERNATING + 1)
        ends = np.concatenate([np.arange(len(word)), np.flatnonzero(beside) + 1, same, every_other])
        special = np.repeat([REPEATED, ALTERNATING], [len(same), len(every_other)])
        return ends, np.concatenate([buckets, special])

    def vectors(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, bucket and value of the texts' vectors, some texts at a time,
        in order. Each vector has the bias with value 1."""
        group: list[bytes] = []
        first = size = 0
        for i, text in enumerate(texts):
            data = (text or "").replace("\0", " ").encode()
            if size + len(data) + 1 > self.piece_bytes and group:
                yield self._group(first, group)
                first, group, size = i, [], 0
            if len(data) > self.piece_bytes:
                yield self._long(i, data)
                first = i + 1
            else:
                group.append(data)
                size += len(data) + 1
        if group:
            yield self._group(first, group)

    def _group(self, first: int, group: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places, buckets = self.grams(b"\0".join(group))
        begins = np.array([0, *accumulate(len(d) + 1 for d in group)])
        rows = np.searchsorted(begins, places, "right") - 1
        keys, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        return self._scaled(first, len(group), keys // BUCKETS, keys % BUCKETS, counts)

    def long_words(self, data: bytes) -> Iterator[np.ndarray]:
        """The hashes of a text's words in order, a piece of the text at a
        time. A word that goes on in the next piece is given with that one."""
        last, begun, open_word = 0, -1, 0
        for at in range(0, len(data), self.piece_bytes):
            chars = np.frombuffer(data[at : at + self.piece_bytes], np.uint8)
            kind = self.kind[chars]
            starts = np.flatnonzero((kind != 0) & (kind != np.concatenate([[last], kind[:-1]])))
            last = kind[-1]
            terms = np.where(kind != 0, chars, 0).astype(np.uint64) * self.powers[: len(chars)]
            if begun >= 0:
                rest = int(terms[: starts[0] if len(starts) else len(terms)].sum())
                open_word = (open_word + rest * pow(PRIME, at - begun - 1, 1 << 64)) % (1 << 64)
            if len(starts):
                found = np.add.reduceat(terms, starts) * self.inverses[starts]
                yield np.array([open_word] * (begun >= 0) + found[:-1].tolist(), np.uint64)
                begun, open_word = at + int(starts[-1]), int(found[-1])
        if begun >= 0:
            yield np.array([open_word], np.uint64)

    def _long(self, row: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A text over a piece's size. The last two words of each piece are
        kept for the n-grams that end in the next one."""
        counts, known = np.zeros(BUCKETS, np.int64), np.empty(0, np.uint64)
        for found in self.long_words(data):
            word = np.concatenate([known, found])
            ends, buckets = self.word_grams(word, np.zeros(len(word), np.int8))
            counts += np.bincount(buckets[ends >= len(known)], minlength=BUCKETS)
            known = word[-2:]
        found = np.flatnonzero(counts)
        return self._scaled(row, 1, np.zeros(len(found), np.int64), found, counts[found])

    @staticmethod
    def _scaled(first: int, n: int, rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray):
        norm = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, minlength=n))
        order = np.argsort(np.concatenate([np.arange(n), rows]), kind="stable")
        values = np.concatenate([np.ones(n), counts / norm[rows]])[order]
        return (
            first + np.concatenate([np.arange(n), rows])[order],
            np.concatenate([np.full(n, BIAS), buckets])[order],
            values,
        )


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the state of the updates stands for."""
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def update(z: np.ndarray, n: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
    """Learn one labelled vector."""
    old = n[buckets]
    w = weights(z[buckets], old)
    p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
    g = (p - label) * values
    new = old + g * g
    z[buckets] += g - (np.sqrt(new) - np.sqrt(old)) / ALPHA * w
    n[buckets] = new


def _round(z: np.ndarray, n: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What this task's share of the sample changes in the state."""
        hasher, own_z, own_n = NgramHasher(), z.copy(), n.copy()
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for rows, buckets, values in hasher.vectors(batch.column(0).to_pylist()):
                bounds = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
                for a, b in zip(bounds, bounds[1:]):
                    update(own_z, own_n, buckets[a:b], values[a:b], labels[rows[a]])
        changed = np.flatnonzero(own_n != n)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(changed, pa.int32()),
                pa.array((own_z - z)[changed], pa.float32()),
                pa.array((own_n - n)[changed], pa.float32()),
            ],
            names=["bucket", "z", "n"],
        )

    return run


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``label`` 0 or 1) and the
    texts of ``docs``; the sample is picked by a hash of the id."""
    sample = stage(
        labels.where("label is not null and doc_id is not null")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows),
        "quality-sample",
    )
    tasks = max(1, sample.count() // ROWS_PER_TASK)
    texts = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "label", F.xxhash64("doc_id").alias("h")),
        "quality-texts",
    )
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(ROUNDS):
        changes = (
            texts.repartition(tasks)
            .sortWithinPartitions("h", "text")
            .select("text", "label")
            .mapInArrow(_round(z, n), "bucket int, z float, n float")
            .groupBy("bucket")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("tasks"))
            .toArrow()
        )
        bucket, dz, dn, learned = (c.to_numpy() for c in changes.columns)
        # Every task that learned anything has changed the bias.
        shares = max([1, *learned[bucket == BIAS]])
        z[bucket] += dz / shares
        n[bucket] += dn / shares
    return weights(z, n)


def score(text: Column, learned: np.ndarray) -> Column:
    """Probability, from 0 to 1, that the text is of good quality."""

    @F.arrow_udf("double")
    def scored(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher()
        for texts in arrays:
            sums = np.zeros(len(texts))
            for rows, buckets, values in hasher.vectors(texts.to_pylist()):
                first = rows[0]
                part = np.bincount(rows - first, learned[buckets] * values)
                sums[first : first + len(part)] = part
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return scored(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` whose score is at least ``least``."""
    learned = train(docs, labels)
    return docs.where(score(F.col("text"), learned) >= least)
