"""Benchmark passages inside training documents, by a positional index.

Texts are compared as words: A-Z lower-cased, split at every ASCII character
that is no letter or digit. Each benchmark item gives its windows of 13
consecutive words (a shorter item is one window). The search

1. counts, over all documents, the words that the windows use;
2. stores the postings (word, document, position) of the two rarest words of
   every window, each with the words around it;
3. intersects the two lists of a window, each shifted by the word's place in
   the window, so that only documents with both words at the right distance
   remain; the words stored around the posting settle the rest of the phrase;
4. reports as near matches the places where most of a window's words stand
   around its rarest word in any order.

Common words are never indexed, so the index stays small. The windows are
broadcast in blocks of a fixed size; each block is searched in all documents.
Everything is DataFrame work inside the JVM.

Defined results for odd rows: a NULL or empty text has no words and no
matches; an item without words has no window; an item without an id marks
words as hit but is not listed; rows that share a ``doc_id`` are read as parts
of one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.staging import stage
from lotwise.llm.words import words

WINDOW = 13
# Characters of windows and item ids that one pass over the documents broadcasts.
BLOCK_BYTES = 16_000_000


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``phrase`` (its words) and ``items``
    (the ids, as strings, of the items that hold it)."""
    split = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    size = F.least(F.size("w"), F.lit(window))
    return (
        split.where(F.size("w") > 0)
        .select("item", "w", size.alias("n"), F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("at"))
        .groupBy(F.slice("w", F.col("at"), F.col("n")).alias("phrase"))
        .agg(F.collect_set("item").alias("items"))
    )


def _seeds(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows with their rarest and second rarest word (by their count in
    all documents) and the places of the two in the window. Windows with a
    word that no document has are left out."""
    places = windows.select("phrase_id", F.posexplode("phrase").alias("place", "word"))
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .join(F.broadcast(places.select("word").distinct()), "word")
        .groupBy("word")
        .count()
    )
    ranked = (
        places.join(counts, "word", "left")
        .groupBy("phrase_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place"))).alias("r"))
        .where("r[0].n > 0")
    )
    return windows.join(ranked, "phrase_id").select(
        "phrase_id",
        "phrase",
        "items",
        F.col("r")[0]["word"].alias("word"),
        F.col("r")[0]["place"].alias("place"),
        F.get("r", F.lit(1))["word"].alias("word_2"),
        F.get("r", F.lit(1))["place"].alias("place_2"),
    )


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Stored postings of the given ``word``s: ``word``, ``doc_id``, ``pos``
    (from 0), and ``around``: the words from ``reach`` before to ``reach``
    after, of which the first has position ``first``."""
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    # The broadcast join keeps this in one generated loop: a document's words
    # are held once, and sliced only where an indexed word stands.
    postings = (
        docs.select("doc_id", words(F.col("text")).alias("w"))
        .select("doc_id", "w", F.posexplode("w").alias("pos", "word"))
        .join(F.broadcast(terms), "word")
        .select("word", "doc_id", "pos", first.alias("first"), F.slice("w", first + 1, F.lit(2 * reach + 1)).alias("around"))
    )
    return stage(postings, "positional-index")


def _search(docs: DataFrame, windows: DataFrame, window: int, near_share: float) -> DataFrame:
    seeds = stage(_seeds(docs, windows), "window-seeds")
    terms = seeds.select(F.explode(F.array_compact(F.array("word", "word_2"))).alias("word")).distinct()
    index = build_index(docs, terms, window - 1)
    # The place in the document where the window would start.
    start = F.col("pos") - F.col("place")
    n = F.size("phrase")
    rarest = index.join(F.broadcast(seeds), "word").withColumn("start", start)
    second = index.join(
        F.broadcast(seeds.where("word_2 is not null").select("phrase_id", F.col("word_2").alias("word"), F.col("place_2").alias("place"))),
        "word",
    ).select("phrase_id", F.col("doc_id").alias("doc_2"), start.alias("start"))
    # Compared only from the window's first word on: a slice cannot start
    # before the words that are stored.
    same = (F.col("start") >= F.col("first")) & (
        F.slice("around", F.greatest(F.col("start") - F.col("first") + 1, F.lit(1)), n) == F.col("phrase")
    )
    single = rarest.where("word_2 is null and start >= 0")
    both = rarest.where("word_2 is not null and start >= 0").join(
        second.withColumnRenamed("phrase_id", "phrase_2").withColumnRenamed("start", "start_2"),
        (F.col("phrase_id") == F.col("phrase_2"))
        & (F.col("start") == F.col("start_2"))
        & F.col("doc_id").eqNullSafe(F.col("doc_2")),
        "left_semi",
    )
    exact = single.unionByName(both).where(same)
    shared = F.size(F.array_intersect("phrase", "around"))
    near = rarest.where(shared >= F.ceil(near_share * F.size(F.array_distinct("phrase"))))
    return exact.select("doc_id", "items", "start", (F.col("start") + n).alias("end"), F.lit(True).alias("exact")).unionByName(
        near.select("doc_id", "items", F.col("first").alias("start"), (F.col("first") + F.size("around")).alias("end"), F.lit(False).alias("exact"))
    )


def matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, near_share: float = 0.8) -> DataFrame:
    """Places where the items' windows occur in the documents: ``doc_id``,
    ``items``, word positions ``start`` and ``end`` (exclusive), and ``exact``.

    Rows with ``exact`` false are the proximity matches: around the window's
    rarest word stand at least ``near_share`` of its different words. Every
    exact match is also a proximity match.
    """
    windows = stage(
        item_windows(items, window).withColumn("phrase_id", F.monotonically_increasing_id()), "item-windows"
    )
    size = windows.agg(F.sum(F.length(F.concat_ws(" ", "phrase", "items")))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = [
        _search(docs, windows.where(F.pmod(F.xxhash64("phrase_id"), F.lit(blocks)) == b), window, near_share)
        for b in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, one_in: int = 20) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside an exact
    match), ``n_items``, ``item_ids`` (sorted), ``n_near_items`` (items with a
    proximity match) and ``contaminated`` (words are hit, and they make up
    at least one in ``one_in`` of all words)."""
    found = stage(matches(docs, items), "benchmark-matches")
    # Words covered by a match and by no earlier one of the same document.
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hit = (
        found.where("exact")
        .withColumn("new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    listed = (
        found.select("doc_id", "exact", F.explode("items").alias("item"))
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("item_ids"),
            F.count_distinct("item").alias("n_near_items"),
        )
    )
    none = F.array().cast("array<string>")
    sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = sized
    for part in (hit.withColumnRenamed("doc_id", "hit_id"), listed.withColumnRenamed("doc_id", "listed_id")):
        joined = joined.join(part, F.col("doc_id").eqNullSafe(F.col(part.columns[0])), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(F.coalesce("item_ids", none)).cast("long").alias("n_items"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents."""
    bad = contamination(docs.select("doc_id", "text"), items).where("contaminated").select(F.col("doc_id").alias("_bad_id"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad_id"]), "left_anti")
