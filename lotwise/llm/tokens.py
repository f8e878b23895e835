"""Token ids and token counts of whole texts.

Texts are cut where no token can cross: before a space that a character other
than white space follows. A task encodes each distinct piece once and puts the
texts together from the pieces. Pieces that differ only in the signs after a
word share the word. New parts are encoded in batches of a fixed size in
bytes. Memory stays bounded for very long texts, and frequent words cost one
look-up.

The tokenizer's definition travels with the job; executors need no file.
Defined result for odd rows: a NULL text counts as empty and has no tokens.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space includes all that tokenizers treat as such, so a cut
# is never made inside a run of white space.
SAFE_CUT = re.compile(r"(?= \S)")
OTHER_SPACE = re.compile(r" (?!\S)")
# Tokens also end between a letter and these signs; special tokens use others.
SIGNS = ",.!?*%$#&;:"
# Words of Latin letters that normalisation leaves apart from each other. They
# are one unit to every tokenizer here, and can go straight to its model.
LETTERS = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")
SLICE_CHARS = 1 << 20
BATCH_BYTES = 1 << 18
KEPT_PIECES = 1_000_000


def definition(path: str) -> str:
    """The tokenizer's JSON definition."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def slices(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut at safe places."""
    at = 0
    while at < len(text):
        cut = SAFE_CUT.search(text, at + SLICE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Spelling(dict):
    """Characters as the tokenizer's model sees them, each looked up once."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, char: str) -> str:
        if char == " ":  # seen with the letter after it
            self[char] = self._seen(" a")[:-1]
        else:
            self[char] = self._seen(char)
        return self[char]

    def _seen(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]


class PieceEncoder:
    """Encodes texts to packed little-endian 32-bit ids, without adding any
    special token."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.spelling = Spelling(self.tokenizer)
        # Pieces without the space before them. Those not used for long are
        # forgotten with the older half.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        return b"".join(part for some in slices(text or "") for part in self._encode(some))

    def count(self, text: str | None) -> int:
        return sum(sum(map(len, self._encode(some))) for some in slices(text or "")) // 4

    def _encode(self, text: str) -> Iterator[bytes]:
        if OTHER_SPACE.search(text):
            first, *pieces = SAFE_CUT.split(text)
            pieces = [piece[1:] for piece in pieces]
        else:
            first, *pieces = text.split(" ")
        found = list(map(self.known.get, pieces))
        if None in found:
            if len(self.known) > KEPT_PIECES // 2:
                self.known, self.older = {}, self.known
            self._learn(set(pieces).difference(self.known))
            found = map(self.known.__getitem__, pieces)
        return chain(self._encode_batch([first]), found)

    def _learn(self, pieces: set[str]) -> None:
        known, older, signed, rest = self.known, self.older, [], set()
        model, spelt = self.tokenizer.model, self.spelling.__getitem__
        for piece in pieces:
            if piece in older:
                known[piece] = older[piece]
                continue
            stem = piece.rstrip(SIGNS)
            if stem != piece and stem[-1:].isalpha():
                signed.append((piece, stem, piece[len(stem) :]))
            else:
                stem = piece
            if stem in known:
                continue
            if LETTERS.fullmatch(stem):
                ids = [token.id for token in model.tokenize("".join(map(spelt, " " + stem)))]
                known[stem] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.add(stem)
        batch, size = [], 0
        for stem in rest:
            batch.append(stem)
            size += len(stem)
            if size > BATCH_BYTES:
                known.update(zip(batch, self._encode_batch([" " + some for some in batch])))
                batch, size = [], 0
        known.update(zip(batch, self._encode_batch([" " + some for some in batch])))
        new = list({signs for _, _, signs in signed}.difference(self.signs))
        self.signs.update(zip(new, self._encode_batch(new)))
        for piece, stem, signs in signed:
            known[piece] = known[stem] + self.signs[signs]

    def _encode_batch(self, batch: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return [struct.pack(f"<{len(one.ids)}I", *one.ids) for one in found]


def kept_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this Python process. Spark runs many tasks in one process,
    and each finds the pieces that those before it have learned."""
    held = sys.modules.setdefault("lotwise_kept_encoders", ModuleType("lotwise_kept_encoders"))
    if getattr(held, "tokenizer", None) != tokenizer:
        held.tokenizer, held.encoder = tokenizer, PieceEncoder(tokenizer)
    return held.encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of the text under the tokenizer defined by
    ``tokenizer`` (see :func:`definition`)."""

    @F.arrow_udf("long")
    def counted(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(tokenizer)
        for texts in arrays:
            yield pa.array([encoder.count(t.as_py()) for t in texts], pa.int64())

    return counted(text)
