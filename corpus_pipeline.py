"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, source folder) that takes what the
stage before it kept. All but the last return documents with their columns.

Every stage reads a NULL text as an empty one. How each treats repeated ids and
other odd rows is stated in its operator's module in ``lotwise.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm import decontaminate, exact_dedup, jobs, quality, simhash
from lotwise.llm.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, jobs.quality_labels(spark, source))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group with linked fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The remaining documents as training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents in ``source``."""
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, source), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, source)
