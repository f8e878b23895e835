"""The corpus jobs as functions of (spark, source folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (
    decontaminate,
    exact_dedup,
    line_chunks,
    packing,
    page_text,
    privacy,
    quality,
    rule_ledger,
    simhash,
    suffix_dedup,
    term_shares,
    tokens,
    vector_codes,
)


def _read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document repeats benchmark passages of 13 words."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, _read(spark, source, "benchmark"))
    ids = F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", ids.alias("items_sha256"), "contaminated", "n_near_items"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(_read(spark, source, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_labels(spark: SparkSession, source: str) -> DataFrame:
    """The labels that the quality classifier learns from."""
    labels = _read(spark, source, "labels").where(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    learned = quality.train(docs, quality_labels(spark, source))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), learned).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder TOKENIZER_DIR names."""
    return tokens.definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every document, and which documents exceed 512."""
    count = tokens.token_count(F.col("text"), tokenizer("byte_bpe_50k.json"))
    return (
        _read(spark, source, "documents")
        .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 512)
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """All documents as sequences of power-of-two lengths, ids as checksums."""
    return pack_documents(_read(spark, source, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def without_repeated_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the multi-line passages that earlier ones have."""
    return line_chunks.drop_repeated_chunks(_read(spark, source, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data and revealing words in every document, by place."""
    found = privacy.find_spans(_read(spark, source, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: ~s["kind"].isin("removed", "generalised"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(privacy.written(base).cast("binary"), 256).alias("base_sha256"),
        privacy.written(F.col("spans")).alias("spans"),
        *[count(k) for k in ("removed", "generalised")],
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract(_read(spark, source, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def without_repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without strings that earlier ones have."""
    found = suffix_dedup.remove_repeats(_read(spark, source, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Measurements of every document and whether the quality rules keep it."""
    entries = rule_ledger.ledger(_read(spark, source, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.passes("base")).alias("base_failed"),
        rule_ledger.passes().alias("kept"),
        "failed",
    )


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    found = term_shares.divergence(_read(spark, source, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every usable embedding as a code of four bytes, with its error."""
    coded, books = vector_codes.compress(_read(spark, source, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    two_digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return vector_codes.with_group_error(coded, "label").select(
        "vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
