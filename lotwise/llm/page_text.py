"""Main text of web pages, by a recurrent block labeller.

A page is a sequence of text blocks. Each block is a vector of hashed names of
the elements around it (its tag path with classes and ids), hashed words, its
length and its share of links. A bidirectional LSTM in numpy reads the whole
sequence and says for every block whether it belongs to the main text, so a
block is judged by the page before and after it, whatever its own markup.

The model is small and is trained from made-up layouts filled with text of a
bounded sample of the pages. In some layouts the classes and ids are mere codes, so
that the model also learns from the order and shape of the blocks. It is a dict of
numpy arrays, which ``numpy.savez`` stores for later runs. Pages are then labelled where they are
read, without a shuffle.

Defined results for odd rows: a NULL or empty page, or one without any main
text, gives an empty text; repeated rows are read each by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.page_blocks import Block, blocks, made_up_page

PATH, WORDS, HIDDEN = 1024, 32, 16
SIZE = PATH + WORDS + 3
SAMPLE_PAGES, SAMPLE_BLOCKS, SAMPLE_CHARS = 200, 10, 400
TRAINING_PAGES, EPOCHS, PAGES_AT_ONCE = 4000, 5, 32
MAX_CELLS = 100_000  # blocks, padding included, that are labelled at once


class Hashed(dict):
    """Words by their hash class, each computed once."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = crc32(word.encode()) % self.size
        return self[word]


class Features:
    """Turns the blocks of pages into rows of numbers."""

    def __init__(self) -> None:
        self.words, self.names = Hashed(WORDS), Hashed(PATH)

    def __call__(self, page: list[Block]) -> np.ndarray:
        x = np.zeros((len(page), SIZE), np.float32)
        for row, block in zip(x, page):
            row[[self.names[n] for n in block.path]] = 1
            hashed = map(self.words.__getitem__, block.text.lower().split())
            words = np.bincount(np.fromiter(hashed, np.int64), minlength=WORDS)
            row[PATH : PATH + WORDS] = words / math.sqrt(words @ words)
            row[-3:] = math.log1p(len(block.text)) / 8, block.linked, 1
        return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence back to front, its padding still at the end."""
    t = np.arange(x.shape[1])
    at = np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)
    return np.take_along_axis(x, at[:, :, None], 1)


def new_model(random: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights of both directions (input, recurrent) and of the output."""
    scale = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    return {
        "in0": scale(SIZE, 4 * HIDDEN), "in1": scale(SIZE, 4 * HIDDEN),
        "re0": scale(HIDDEN, 4 * HIDDEN), "re1": scale(HIDDEN, 4 * HIDDEN),
        "out": scale(2 * HIDDEN + 1),
    }


def _read(x: np.ndarray, w_in: np.ndarray, w_re: np.ndarray):
    """One direction: the outputs, and what learning needs."""
    pre = x @ w_in
    h = c = np.zeros((len(x), HIDDEN), np.float32)
    steps, outputs = [], np.zeros((*x.shape[:2], HIDDEN), np.float32)
    for t in range(x.shape[1]):
        gates = pre[:, t] + h @ w_re
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, c = (h, c), f * c + i * g
        h = o * np.tanh(c)
        outputs[:, t] = h
        steps.append((i, f, o, g, c, *before))
    return outputs, steps


def _learn_read(x: np.ndarray, w_re: np.ndarray, steps: list, d_out: np.ndarray):
    """Gradients of one direction's weights from those of its outputs."""
    d_pre = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_re = np.zeros_like(w_re)
    d_h = d_c = np.zeros((len(x), HIDDEN), np.float32)
    for t in reversed(range(x.shape[1])):
        i, f, o, g, c, h_before, c_before = steps[t]
        d_h = d_h + d_out[:, t]
        squashed = np.tanh(c)
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates = np.concatenate(
            [d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1
        )
        d_pre[:, t] = d_gates
        d_re += h_before.T @ d_gates
        d_h, d_c = d_gates @ w_re.T, d_c * f
    return x.reshape(-1, SIZE).T @ d_pre.reshape(-1, 4 * HIDDEN), d_re


def _forward(model: dict, x: np.ndarray, lengths: np.ndarray):
    ahead, steps0 = _read(x, model["in0"], model["re0"])
    back_x = _turned(x, lengths)
    back, steps1 = _read(back_x, model["in1"], model["re1"])
    seen = np.concatenate([ahead, _turned(back, lengths), np.ones((*x.shape[:2], 1), np.float32)], axis=2)
    return _sigmoid(seen @ model["out"]), seen, back_x, steps0, steps1


def gradients(model: dict, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy over the blocks."""
    p, seen, back_x, steps0, steps1 = _forward(model, x, lengths)
    real = np.arange(x.shape[1]) < lengths[:, None]
    d = ((p - labels) * real / real.sum()).astype(np.float32)
    d_seen = d[:, :, None] * model["out"]
    in0, re0 = _learn_read(x, model["re0"], steps0, d_seen[:, :, :HIDDEN])
    in1, re1 = _learn_read(back_x, model["re1"], steps1, _turned(d_seen[:, :, HIDDEN : 2 * HIDDEN], lengths))
    return {"in0": in0, "in1": in1, "re0": re0, "re1": re1, "out": np.einsum("bt,bth->h", d, seen)}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), pages[0].shape[1]), np.float32)
    for i, p in enumerate(pages):
        x[i, : len(p)] = p
    return x, lengths


def train(texts: list[str], seed: int = 7) -> dict[str, np.ndarray]:
    """A model learned from made-up layouts that hold the given texts."""
    layouts, random = Random(seed), np.random.default_rng(seed)
    examples, features = [], Features()
    for _ in range(TRAINING_PAGES):
        page, labels = made_up_page(texts or ["text"], layouts)
        examples.append((features(blocks(page)), np.array(labels, np.float32)[:, None]))
    model = new_model(random)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    examples.sort(key=lambda e: len(e[0]))
    groups = [examples[i : i + PAGES_AT_ONCE] for i in range(0, len(examples), PAGES_AT_ONCE)]
    step = 0
    for epoch in range(EPOCHS):
        for g in random.permutation(len(groups)):
            x, lengths = _padded([e[0] for e in groups[g]])
            labels, _ = _padded([e[1] for e in groups[g]])
            step += 1
            for k, d in gradients(model, x, lengths, labels[:, :, 0]).items():  # Adam
                mean[k] += 0.1 * (d - mean[k])
                square[k] += 0.01 * (d * d - square[k])
                rate = 0.01 * 0.5**epoch * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return model


def main_text(model: dict, pages: list[str | None]) -> list[str]:
    """The main text of each page: its main blocks, joined by line feeds."""
    parsed = [blocks(p) for p in pages]
    texts, features = [""] * len(pages), Features()
    order = sorted((i for i, p in enumerate(parsed) if p), key=lambda i: len(parsed[i]))
    while order:
        # Pages of similar length go together, longest first.
        n = max(1, min(64, MAX_CELLS // len(parsed[order[-1]])))
        some, order = order[-n:], order[:-n]
        x, lengths = _padded([features(parsed[i]) for i in some])
        for i, p in zip(some, _forward(model, x, lengths)[0]):
            texts[i] = "\n".join(b.text for b, share in zip(parsed[i], p) if share >= 0.5)
    return texts


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [b.text[:SAMPLE_CHARS] for page in batch.column(0) for b in blocks(page.as_py())[:SAMPLE_BLOCKS]]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])


def learn(pages: DataFrame) -> dict[str, np.ndarray]:
    """A model for these pages."""
    chosen = pages.orderBy(F.xxhash64("page_id"), "page_id", "url").limit(SAMPLE_PAGES).select("html")
    texts = sorted(r.text for r in chosen.mapInArrow(_sample, "text string").collect())
    return train(texts)


def extract(pages: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``. Without a ``model``
    from :func:`learn`, one is learned first."""
    model = model or learn(pages)

    @F.arrow_udf("string")
    def extracted(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in arrays:
            parts = [some.slice(i, 256).to_pylist() for i in range(0, len(some), 256)]
            yield pa.array([t for part in parts for t in main_text(model, part)], pa.string())

    return pages.select("page_id", "url", extracted("html").alias("text"))
