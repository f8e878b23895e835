"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every
    node in ``links`` (long columns ``a`` and ``b``, any order, repeats
    allowed).

    Alternates two steps until the links no longer change: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours.
    That needs few rounds even for long chains, and a node with very many
    neighbours is only ever split over tasks, never gathered in one. Each
    round is saved in the shared folder.
    """
    shared_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = _saved(links)
    while True:
        links, now = _saved(_smaller_to_least(_larger_to_least(links)))
        if now == before:
            break
        before = now
    least = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)


def _saved(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.checkpoint()
    return links, tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
