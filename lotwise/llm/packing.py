"""Training sequences of power-of-two lengths that never mix documents.

Each document's token ids, closed by an end id, are cut into pieces by the
binary form of their number: as many pieces of the largest length as fit, then
one for each bit that is left, longest first. Every piece is a sequence of its
own, so no padding is needed and no attention crosses documents. Pieces of
equal length form a bucket from which batches of one shape are drawn.

Documents are cut independently of each other, without a shuffle. Defined
results for odd rows: a NULL or empty text is one piece with the end id alone;
repeated rows are packed each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tokens import kept_encoder

LONGEST = 2048
FLUSH_BYTES = 8_000_000
COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """``n`` as powers of two, none above ``longest`` (itself a power of two)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = LONGEST) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (packed little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence, always 0)."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, size = kept_encoder(tokenizer), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                start, n = 0, len(ids) // 4
                for length in piece_lengths(n, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    start += length
                size += len(ids)
                if size > FLUSH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(run, schema)
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COLUMNS.values())], names=list(COLUMNS))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences to one folder for each length."""
    pieces.write.partitionBy("length").parquet(path)
