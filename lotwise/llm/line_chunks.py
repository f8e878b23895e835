"""Removal of multi-line passages that other documents already have.

A rolling hash runs over every two neighbouring lines. Where its value is a
multiple of ``SPREAD``, a chunk of lines ends and the next one begins. Chunks also
end where the text stops being shared, so their borders depend on shared lines
alone: text inserted before a passage shifts its chunks and changes none.

A chunk that stands at an earlier place too (by document id, then place) is
removed. It takes along the lines before and after it for as long as each of them
also follows its neighbour somewhere earlier, so a shared passage goes whole even
if the documents agree on only one of its chunks. What is removed has at least
``LEAST_CHARS`` characters other than white space, and neither begins nor ends
with a blank line: closing braces, rulers and paragraph breaks stay. The first
place of every passage is kept, so no line disappears from the corpus.

Hashes find the candidates. Their bytes are compared before removal: a passage
with lines whose hash other lines share stays.

Everything is DataFrame work inside the JVM. First places are formed per hash
before the shuffle, so lines that a third of all documents share are a handful
of rows; adaptive execution splits their copies when they are marked. Only
hashes travel to find repeats; texts travel once, to meet their marks.

Defined results for odd rows: a NULL text counts as empty, which is one empty
line; a NULL id comes first; rows that repeat both id and text count as one
document and get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.staging import stage

SPREAD = 4
LEAST_CHARS = 24
KEY = ["doc_id", "version"]
RUNS = "array<struct<start: int, end: int>>"
MARKS = "array<struct<place: int, hash: long>>"


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _earlier(rows: DataFrame, content: str) -> DataFrame:
    """Contents that stand at several places, with the first."""
    return (
        rows.groupBy(F.col(content).alias("repeated"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("first < last")
        .drop("last")
    )


def _line_pairs(docs: DataFrame) -> DataFrame:
    """The rolling hash at each place (``at``) with a line after it."""
    size = F.size("hashes")
    before, after = F.slice("hashes", 1, F.greatest(size - 1, F.lit(0))), F.slice("hashes", 2, size)
    return stage(
        docs.select(*KEY, F.transform(F.split("text", "\n"), _hash).alias("hashes"))
        .select(*KEY, F.posexplode(F.arrays_zip(before.alias("a"), after.alias("b"))).alias("place", "pair"))
        .select(F.struct(*KEY, "place").alias("at"), F.xxhash64("pair.a", "pair.b").alias("hash")),
        "line-pairs",
    )


def _marks(docs: DataFrame) -> DataFrame:
    """For each document with repeated lines its ``runs`` of places to remove,
    and as ``marks`` all places whose hash is repeated."""
    pairs = _line_pairs(docs)
    in_order = Window.partitionBy(*KEY).orderBy("place")
    follows = F.coalesce(F.lag("place").over(in_order) == F.col("place") - 1, F.lit(False))
    # Merge joins at every size: how the cost grows is then seen on small tables
    # already.
    shared = (
        pairs.join(_earlier(pairs, "hash").hint("merge"), F.col("hash") == F.col("repeated"))
        .select("at", "at.*", "hash", (F.col("at") > F.col("first")).alias("later"))
        .repartition(*KEY)
        .dropDuplicates([*KEY, "place"])  # rows can repeat both id and text
        .withColumn("cut", ~follows | (F.pmod(F.lag("hash").over(in_order), F.lit(SPREAD)) == 0))
        .withColumn("chunk", F.count_if("cut").over(in_order))
    )
    shared = stage(shared.drop("cut"), "shared-lines")
    chunks = shared.groupBy(*KEY, "chunk").agg(
        F.min("at").alias("at"), F.xxhash64(F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"]).alias("content")
    )
    again = chunks.join(_earlier(chunks, "content").hint("merge"), F.col("content") == F.col("repeated")).where(F.col("at") > F.col("first"))
    starts_run = ~(follows & F.col("later") & F.lag("later").over(in_order))
    gone = (
        shared.join(again.select(F.col("at").alias("found")).hint("merge"), F.col("at") == F.col("found"), "left")
        .withColumn("starts", starts_run)
        .withColumn("run", F.count_if("starts").over(in_order))
        .groupBy(*KEY, "run")
        .agg(
            F.when(F.bool_and("later") & (F.count("found") > 0), F.struct(F.min("place").alias("start"), F.max("place").alias("end"))).alias("gone"),
            F.collect_list(F.struct("place", "hash")).alias("marks"),
        )
    )
    return gone.groupBy(*[F.col(k).alias(f"marked_{k}") for k in KEY]).agg(
        F.sort_array(F.collect_list("gone")).alias("runs"), F.flatten(F.collect_list("marks")).alias("marks")
    )


def _without_shared_hashes(marked: DataFrame) -> DataFrame:
    """``marked`` without the runs in which a hash stands for different lines."""
    compared = marked.select(F.explode(F.transform("marks", lambda m: F.struct(m["hash"], F.slice("lines", m["place"] + 1, 2).alias("lines")))).alias("m"))
    different = stage(compared.select("m.*").distinct().groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    if different.isEmpty():  # as good as always
        return marked
    places = marked.select("doc_id", "version", F.explode("marks").alias("m")).join(different, F.col("m.hash") == F.col("hash"))
    kept = places.groupBy(*[F.col(k).alias(f"kept_{k}") for k in KEY]).agg(F.collect_set("m.place").alias("kept"))
    inside = lambda run: F.exists("kept", lambda place: place.between(run["start"], run["end"]))
    return marked.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_doc_id")) & (F.col("version") == F.col("kept_version")), "left").withColumn(
        "runs", F.when(F.col("kept").isNull(), F.col("runs")).otherwise(F.filter("runs", lambda run: ~inside(run)))
    )


def _trimmed(run: Column) -> Column:
    """A run as its lines (numbered from 1) without blank ones at the ends, and
    its characters other than white space."""
    chars = F.transform(F.slice("lines", run["start"] + 1, run["end"] - run["start"] + 2), lambda line: F.length(F.regexp_replace(line, r"\s+", "")))
    filled = F.transform(chars, lambda n: n > 0)
    return F.struct(
        (run["start"] + F.array_position(filled, True)).cast("int").alias("start"),
        (run["end"] + 3 - F.array_position(F.reverse(filled), True)).cast("int").alias("end"),
        F.aggregate(chars, F.lit(0), lambda a, b: a + b).alias("chars"),
    )


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated passages,
    ``n_lines``, ``n_removed`` (lines) and ``n_chunks_removed`` (the repeated
    passages they made up)."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    marked = stage(
        keyed.join(
            _marks(keyed).hint("merge"),
            F.col("doc_id").eqNullSafe(F.col("marked_doc_id")) & (F.col("version") == F.col("marked_version")),
            "left",
        ).select(
            *KEY,
            F.split("text", "\n").alias("lines"),
            F.coalesce("runs", F.array().cast(RUNS)).alias("runs"),
            F.coalesce("marks", F.array().cast(MARKS)).alias("marks"),
        ),
        "marked-lines",
    )
    runs = F.filter(F.transform("runs", _trimmed), lambda run: run["chars"] >= LEAST_CHARS)
    # What is kept lies between the end of one run and the start of the next.
    starts = F.concat(F.array(F.lit(1)), F.transform("gone", lambda run: run["end"] + 1))
    ends = F.concat(F.transform("gone", lambda run: run["start"] - 1), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a, b - a + 1)))
    return (
        _without_shared_hashes(marked)
        .select("doc_id", "lines", runs.alias("gone"))
        .select("doc_id", "lines", F.size("gone").cast("long").alias("n_chunks_removed"), kept.alias("kept"))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            "n_chunks_removed",
        )
    )
