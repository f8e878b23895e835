"""Quality rules as a ledger of failure bits.

Each text is measured once. Every rule then gets one bit of a mask, and the
ledger keeps the mask beside the measurements. A policy is a named set of
rules: applying one, comparing two or asking what a rule costs are operations
on the masks and never read a text again.

Words are runs of characters other than ASCII white space. Defined results for
odd rows: a NULL or empty text has no words and all its measurements are 0;
repeated rows are measured each by itself; an empty table gives an empty
ledger. Other columns of the documents stay in the ledger, except those that
bear the name of one of its columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.slices import slices

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Words that are compared at a time; a longer text is taken whole.
GROUP_WORDS = 1 << 19

# A rule's place in this list is its bit, so new rules go to the end. The
# conditions are in whole numbers and therefore exact.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
}
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols"],
    "v2": ["few_words", "repeated_words", "symbols", "repeated_lines", "short_words"],
}
CURRENT = "v2"


def in_repeats(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """For each word (given by number) whether it lies in a window of ``size``
    words that occurs more than once."""
    n = max(0, len(words) - size + 1)
    window = words
    for k in range(1, size):
        window = window[: len(words) - k] * (len(words) + 1) + words[k:]
        # Numbered anew, so that the next word fits beside it.
        _, window, times = np.unique(window, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    if n:
        again = times[window] > 1
        change[:n] += again
        change[size : size + n] -= again
    return np.cumsum(change[:-1]) > 0


def _measured(texts: list[bytes]) -> Iterator[tuple[int, ...]]:
    """The measurements of some texts, in order."""
    numbers, ends, rows = [], [], []
    fresh = count()
    total = 0
    for data in texts:
        # Numbers are never shared by two texts, so no window is either.
        number = defaultdict(fresh.__next__)
        for part in slices(data):
            numbers.append(np.fromiter(map(number.__getitem__, part.split()), np.int64))
            total += len(numbers[-1])
        ends.append(total)
        lines = [line for line in data.split(b"\n") if line.strip()]
        chars = len(data.translate(None, SPACES).decode())
        rows.append((chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines))))
    repeats = np.concatenate([[0], np.cumsum(in_repeats(np.concatenate(numbers)))]) if numbers else [0]
    start = 0
    for end, row in zip(ends, rows):
        yield (end - start, *row, int(repeats[end] - repeats[start]))
        start = end


def measurements(text: Column) -> Column:
    """A struct of the text's MEASURES."""

    @F.arrow_udf("struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")
    def measured(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            rows, group, size = [], [], 0
            for text in texts.cast(pa.binary()):
                data = text.as_py() or b""
                group.append(data)
                size += len(data)
                if size > 6 * GROUP_WORDS:
                    rows += _measured(group)
                    group, size = [], 0
            rows += _measured(group)
            columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names=MEASURES)

    return measured(text)


def mask(rules: list[str]) -> int:
    """The bits of some rules."""
    bits = {rule: 1 << place for place, rule in enumerate(RULES)}
    return sum(bits[rule] for rule in set(rules))


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` without the text, with the MEASURES and ``failed``, the bits of
    all rules that the text fails."""
    others = [c for c in docs.columns if c.lower() not in {"text", "failed", *MEASURES}]
    failed = [F.when(F.expr(fails), F.lit(mask([rule]))).otherwise(0) for rule, fails in RULES.items()]
    return (
        docs.select(*others, measurements(F.col("text")).alias("_measured"))
        .select(*others, "_measured.*")
        .withColumn("failed", sum(failed[1:], failed[0]).cast("long"))
    )


def passes(policy: str = CURRENT) -> Column:
    """Whether a row of the ledger passes all rules of a policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy ``n_failed``, the documents that fail it, and
    ``n_only``, those that fail nothing else and would stay without it.

    The documents are counted by mask first, of which there are few.
    """
    masks = entries.groupBy(F.col("failed").bitwiseAND(mask(POLICIES[policy])).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (
        masks.select("failed", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )

