"""Personal data, and the words that give it away.

Email addresses, IPv4 addresses, payment card numbers (with a valid check
digit) and phone numbers are found by their form. Around a person's data,
other words can reveal who is meant. How strongly word t reveals entity e is
measured over the whole corpus as the share of e's information that t carries:

    disclosure = PMI(e; t) / IC(e),   IC(e) = -log2 P(e)

with P(e) the share of all words that stand near e, and PMI from the share of
t's occurrences that do. It is 1 for a word that is only ever used near e. In
every document that mentions e, a word at or above ``REMOVE`` is removed
wherever it stands, one at or above ``GENERALISE`` replaced by its general kind. The share of t's occurrences is smoothed: seen
with e in n different surroundings, it counts n / (n + 1) of what it is. A word
seen once can thus reveal a rare entity, and copies of one text add nothing.

Defined results for odd rows: a NULL text counts as empty and has no spans;
repeated rows are counted and reported each by itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.staging import stage
from lotwise.llm.words import LOWERED, WORD, words

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats give the same matches and stay linear on long digit runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

REACH = 8  # words on either side of an entity
REMOVE, GENERALISE = 0.9, 0.75

SPANS = "array<struct<kind: string, start: int, end: int>>"
NEAR = "array<struct<entity: long, around: long, term: string>>"


def _local_start(text: str, low: int, at: int) -> int:
    """Where the run of local-part characters that ends at ``at`` begins."""
    step = 64
    while True:
        cut = max(low, at - step)
        start = cut + len(text[cut:at].rstrip(LOCAL_CHARS))
        if start > cut or cut == low:
            return start
        step *= 2


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from each domain back over the local part: linear for any text."""
    done = 0
    for domain in DOMAIN.finditer(text):
        start = _local_start(text, done, domain.start())
        if start < domain.start():
            done = domain.end()
            yield start, done


def _is_ip(match: str) -> bool:
    parts = [p.lstrip("0") for p in match.split(".")]
    return all(len(p) <= 3 and int(p or "0") <= 255 for p in parts)


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(c.isdigit() for c in match) <= 15


def entities(text: str) -> list[tuple[str, int, int]]:
    """``kind``, ``start`` and ``end`` of the personal data in a text, by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern, valid in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _outside(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether a word from a to b touches none of the spans."""
    starts = [s[1] for s in spans]

    def free(a: int, b: int) -> bool:
        i = bisect_right(starts, b - 1)
        return all(end <= a for _, _, end in spans[max(0, i - 4) : i])

    return free


def _entity(text: str, span: tuple[str, int, int]) -> int:
    kind, start, end = span
    return xxhash.xxh64_intdigest(f"{kind}:{text[start:end]}") >> 1


def _words_before(text: str, at: int) -> list[tuple[int, int]]:
    """The last ``REACH`` words that begin before ``at``, looked for further
    and further back."""
    step = 400
    while True:
        low = max(0, at - step)
        # A word at the very start of the stretch may have begun earlier.
        found = [m.span() for m in WORD.finditer(text, low, at) if m.start() > low or not low]
        if len(found) >= REACH or not low:
            return found[-REACH:]
        step *= 4


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str]]:
    """The words near each entity: hash of the entity, hash of what stands
    directly around it, and the word."""
    near, free = [], _outside(spans)
    for span in spans:
        _, start, end = span
        before = _words_before(text, start)
        after = [m.span() for m in islice(WORD.finditer(text, end), REACH)]
        tokens = [text[a:b].translate(LOWERED) for a, b in before + after if free(a, b)]
        around = " ".join(tokens[max(0, len(before) - 3) : len(before) + 3])
        hashed = _entity(text, span), xxhash.xxh64_intdigest(around) >> 1
        near += [(*hashed, t) for t in tokens]
    return near


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without personal data are not needed any more and left out."""
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    near_type = pa.list_(pa.struct([("entity", pa.int64()), ("around", pa.int64()), ("term", pa.string())]))
    names = [f.name for f in near_type.value_type]
    for batch in batches:
        texts, spans, held, near = [], [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = entities(text)
            texts.append(text if found else None)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            held.append(list({_entity(text, span) for span in found}))
            near.append([dict(zip(names, row)) for row in surroundings(text, found)])
        columns = [pa.array(texts, pa.string()), pa.array(spans, spans_type), pa.array(held, pa.list_(pa.int64())), pa.array(near, near_type)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "text", "spans", "held", "near"])


def with_terms(text: str, spans: list[dict], terms: dict[str, str]) -> list[dict]:
    """The spans and every place of the given words outside them, by start.
    ``terms`` has the kind of span for each word."""
    free = _outside([(s["kind"], s["start"], s["end"]) for s in spans])
    found = [
        {"kind": terms[term], "start": m.start(), "end": m.end()}
        for m in WORD.finditer(text)
        if (term := m[0].translate(LOWERED)) in terms and free(*m.span())
    ]
    return sorted(spans + found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def disclosures(near: DataFrame, counts: DataFrame) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` for the words seen with an
    entity. ``counts`` has every word of the corpus with its ``count``."""
    pairs = (
        near.groupBy("entity", "term", "around")
        .count()
        .groupBy("entity", "term")
        .agg(F.sum("count").alias("together"), F.count("around").alias("different"))
    )
    beside = near.groupBy("entity").agg(F.count(F.lit(1)).alias("beside"))
    total = counts.agg(F.sum("count")).first()[0] or 1
    information = -F.log2(F.least(F.col("beside") / F.lit(total), F.lit(0.5)))
    # A word near two mentions of an entity is seen twice.
    share = F.least(F.col("together") / F.col("count"), F.lit(1.0)) * F.col("different") / (F.col("different") + 1)
    return (
        pairs.join(beside, "entity")
        .join(counts.withColumnRenamed("word", "term"), "term")
        .select("entity", "term", (1 + F.log2(share) / information).alias("disclosure"))
    )


def find_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, the personal data and
    the revealing words as ``kind``, ``start``, ``end`` (in characters)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = stage(
        texts.mapInArrow(_scan, f"doc_id long, text string, spans {SPANS}, held array<long>, near {NEAR}").withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "personal-data",
    )
    counts = stage(docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count(), "word-counts")
    revealing = disclosures(scanned.select(F.inline("near")), counts).where(F.col("disclosure") >= GENERALISE)
    mentioning = scanned.where("text is not null")
    # By word first: a word reveals few entities, but an entity that many
    # documents mention can have very many revealing words.
    terms = (
        mentioning.select("row_no", F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
        .join(revealing, "term")
        .join(mentioning.select("row_no", F.explode("held").alias("entity")), ["row_no", "entity"])
        .groupBy("row_no", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .select("row_no", F.struct("term", F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised").alias("kind")).alias("term"))
        .groupBy("row_no")
        .agg(F.collect_list("term").alias("terms"))
    )

    @F.arrow_udf(SPANS)
    def merged(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist(), terms)
        return pa.array([with_terms(t.as_py(), s, {x["term"]: x["kind"] for x in found.as_py()}) for t, s, found in rows], spans.type)

    revealed = mentioning.join(terms, "row_no").select("row_no", merged("text", "spans", "terms").alias("all_spans"))
    return (
        scanned.select("row_no", "doc_id", "spans")
        .join(revealed, "row_no", "left")
        .select("doc_id", F.coalesce("all_spans", "spans").alias("spans"))
    )


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with personal data replaced by its kind,
    revealing words removed or replaced by ``[NUMBER]``, ``[NAME]`` or
    ``[WORD]``."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([replace_spans(t.as_py() or "", s.as_py()) for t, s in zip(texts, spans)], pa.string())

    found = find_spans(docs).withColumnRenamed("doc_id", "span_id").dropDuplicates(["span_id", "spans"])
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("span_id"))).select("doc_id", cleaned("text", "spans").alias("text"))


def replace_spans(text: str, spans: list[dict]) -> str:
    """The text with each span replaced; of overlapping ones the first."""
    parts, at = [], 0
    for span in spans:
        start, end, kind = span["start"], span["end"], span["kind"]
        if start < at:
            at = max(at, end)
            continue
        word = text[start:end]
        general = "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"
        parts += [text[at:start], {"removed": "", "generalised": general}.get(kind, f"[{kind.upper()}]")]
        at = end
    return "".join(parts) + text[at:]
