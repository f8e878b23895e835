"""What shoppers may have meant: the nearest name for searches that find nothing.

A text and a name are near when few single characters have to be inserted,
deleted or replaced: up to a third of the text's. If ``d`` edits are enough
and the name is cut into ``d + 1`` pieces, then some piece stands unchanged in
the text, and it has moved by no more than the edits on either side of it
allow. Names are therefore indexed by their pieces, and a text looks up those
of its substrings that could be one. Only names found this way are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import blank_to_null, trim_space
from lotwise.operators.search import contained_texts, haystack

KEY = ["name_length", "allowed", "piece", "part"]


def car_names(listing: DataFrame) -> DataFrame:
    """Every brand, model and brand with model, as ``name``, and how many
    ``cars`` bear it."""
    both = F.concat("brand", F.lit(" "), "model")
    names = F.array(*[blank_to_null(F.lower(trim_space(c))) for c in (F.col("brand"), F.col("model"), both)])
    return listing.select(F.explode(F.array_distinct(F.array_compact(names))).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("cars"))


def _start(piece: Column, length: Column, allowed: Column) -> Column:
    """Where a piece of a name of this length starts (from 0)."""
    return F.floor(piece * length / (allowed + 1)).cast("int")


def _pieces(names: DataFrame) -> DataFrame:
    """The names by piece, for every number of edits that some text allows."""
    length = F.length("name")
    near = F.filter(F.sequence(F.lit(3), F.greatest(2 * length, F.lit(3))), lambda n: F.abs(n - length) <= F.floor(n / 3))
    return (
        names.select("name", "cars", length.alias("name_length"), F.explode(F.array_distinct(F.transform(near, lambda n: F.floor(n / 3).cast("int")))).alias("allowed"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("allowed"))))
        .withColumn("at", _start(F.col("piece"), F.col("name_length"), F.col("allowed")))
        .withColumn("end", _start(F.col("piece") + 1, F.col("name_length"), F.col("allowed")))
        .select("name", "cars", *KEY[:3], F.expr("substring(name, at + 1, end - at)").alias("part"))
    )


def _probes(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """The substrings of each text that could be a piece of a name."""
    length, allowed = F.length("searched_text"), F.col("allowed")
    known = F.array(*map(F.lit, lengths)).cast("array<int>")
    return (
        texts.withColumn("allowed", F.floor(length / 3).cast("int"))
        .where("allowed > 0")
        .withColumn("name_length", F.explode(F.filter(known, lambda n: F.abs(n - length) <= allowed)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), allowed)))
        .withColumn("at", _start(F.col("piece"), F.col("name_length"), allowed))
        .withColumn("size", _start(F.col("piece") + 1, F.col("name_length"), allowed) - F.col("at"))
        .withColumn("longer", length - F.col("name_length"))
        .withColumn("from", F.expr("greatest(0, at - piece, at + longer - (allowed - piece))"))
        .withColumn("to", F.expr("least(length(searched_text) - size, at + piece, at + longer + (allowed - piece))"))
        .where(F.col("from") <= F.col("to"))
        .withColumn("place", F.explode(F.sequence("from", "to")))
        .select("searched_text", *KEY[:3], F.expr("substring(searched_text, place + 1, size)").alias("part"))
        .distinct()
    )


def search_spelling_suggestions(listing: DataFrame, searches: DataFrame) -> DataFrame:
    """One row for each searched text that no car of ``listing`` contains, with
    the number of its ``searches``, and the nearest name as ``suggestion``
    (then that of more cars, then the first) with its ``edits``."""
    asked = (
        searches.select(blank_to_null(F.lower(trim_space("text"))).alias("searched_text"))
        .where("searched_text is not null")
        .groupBy("searched_text")
        .agg(F.count(F.lit(1)).alias("searches"))
        .checkpoint()
    )
    found = contained_texts(listing.select(haystack().alias("hay")), asked.select(F.col("searched_text").alias("sub")))
    failed = asked.join(found.select(F.col("sub").alias("searched_text")).distinct(), "searched_text", "left_anti").checkpoint()
    names = car_names(listing).checkpoint()
    lengths = [r[0] for r in names.select(F.length("name")).distinct().collect()]  # a name is a few dozen characters long
    edits = F.levenshtein("searched_text", "name")
    nearest = (
        _probes(failed.select("searched_text"), lengths)
        .join(_pieces(names), KEY)
        .select("searched_text", "name", "cars", "allowed")
        .distinct()
        .withColumn("edits", edits)
        .where("edits <= allowed")
        .groupBy("searched_text")
        .agg(F.min(F.struct("edits", -F.col("cars"), "name")).alias("best"))
    )
    return failed.join(nearest, "searched_text", "left").select(
        "searched_text", "searches", F.col("best.name").alias("suggestion"), F.col("best.edits").alias("edits")
    )
