"""Standing searches: which newly listed cars each logged search meets.

New cars are filed under the ZIP, body style and text that a search may ask for,
and searches look up what they ask. A search that leaves a filter blank looks
under "any". A short list of cars is then read through for price, year and time.
In a long one these are ranks, and ranks form blocks of 1, 2, 4, 8... neighbours:
a car lies in one block of each size, and any range is made of a few whole
blocks, each of which knows its number of cars and its newest ones. So the work
grows with the searches and with the cars, never with pairs of the two, however
broad the searches are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import WIDE_DECIMAL
from lotwise.operators.inventory import available_listing
from lotwise.operators.search import bound_ranks, contained_texts, haystack, parsed_searches
from lotwise.session import shared_root
from lotwise.sources.tables import Tables

FILTERS = ["zip", "body", "needle"]
# Car values and search bounds that are compared in one order.
RANGES = {"p": ["lo", "hi"], "y": ["ylo", "yhi"], "s": ["requested_at"]}
# Cars in a list that is read through.
SHORT = 1000
_LEVEL = 1 << 40
_ANY = ""


def _block(level: int, index: Column) -> Column:
    return F.lit(level * _LEVEL).cast("long") + index


def blocks_with(rank: Column, levels: int) -> Column:
    """The blocks that hold a rank, one of each size."""
    return F.array(*[_block(k, F.shiftright(rank, k)) for k in range(levels)])


def blocks_between(start: Column, end: Column, levels: int) -> Column:
    """The fewest blocks that make up the ranks from ``start`` up to, but not
    including, ``end``."""
    found = []
    for k in range(levels):
        first, last = F.shiftright(start + (1 << k) - 1, k), F.shiftright(end, k)
        found.append(F.when((first < last) & (first % 2 == 1), _block(k, first)))
        found.append(F.when((first < last) & (last % 2 == 1), _block(k, last - 1)))
    return F.array_compact(F.array(*found))


def _ranked(cars: DataFrame, searches: DataFrame, name: str) -> tuple[DataFrame, DataFrame, int]:
    """Cars with the rank of one value, searches with the ranks of its bounds,
    and the number of ranks. Values that no search tells apart share a rank."""
    bounds = RANGES[name]
    asked = searches.select(F.explode(F.array(*bounds)).alias("v"))
    ranks = bound_ranks(cars.select(F.col(name).alias("v")), asked).checkpoint()
    named = lambda column: ranks.select(F.col("v").alias(column), F.col("r").alias(f"r_{column}"))
    cars = cars.join(named(name), name)
    for bound in bounds:
        searches = searches.join(named(bound), bound, "left")
    return cars, searches, (ranks.agg(F.max("r")).first()[0] or 0) + 1


def new_listings(t: Tables, day: dt.date) -> DataFrame:
    """The unsold cars that were listed on one (UTC) day, with the time."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    new = t.vehicles.where((F.col("created_stamp") >= F.lit(start)) & (F.col("created_stamp") < F.lit(start + dt.timedelta(days=1))))
    listing = available_listing(replace(t, vehicles=new))
    return listing.join(new.select("vehicle_id", "created_stamp"), "vehicle_id")


def _numbered(met: DataFrame) -> DataFrame:
    """Cars that a search meets, numbered from the newest."""
    newest = Window.partitionBy("search_seq").orderBy(F.desc("s"), F.desc("vehicle_id"))
    return met.withColumn("alert_rank", F.row_number().over(newest))


def _read_through(asked: DataFrame, filed: DataFrame, place: list[str], limit: int) -> DataFrame:
    """Alerts from short lists."""

    def within(car: Column) -> Column:
        free = lambda bound: F.col(bound).isNull()
        return (
            (free("lo") | (car["p"] >= F.col("lo")))
            & (free("hi") | (car["p"] <= F.col("hi")))
            & (free("ylo") | (car["y"] >= F.col("ylo")))
            & (free("yhi") | (car["y"] <= F.col("yhi")))
            & (free("requested_at") | (car["s"] > F.col("requested_at")))
        )

    lists = filed.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("s", "vehicle_id", "p", "y")), asc=False).alias("cars"))
    # A list stays one value: only a search's newest cars become rows.
    met = (
        asked.join(lists, place)
        .select("search_seq", F.filter("cars", within).alias("met"))
        .select("search_seq", F.size("met").alias("n"), F.posexplode(F.slice("met", 1, limit)))
        .select("search_seq", "col.vehicle_id", "col.s", F.when(F.col("pos") == 0, F.col("n")).alias("n"))
    )
    return (
        _numbered(met)
        .withColumn("new_matches", F.sum("n").over(Window.partitionBy("search_seq")))
        .where(F.col("alert_rank") <= limit)
    )


def _by_blocks(asked: DataFrame, filed: DataFrame, place: list[str], limit: int) -> DataFrame:
    """Alerts from long lists."""
    sizes = {}
    for name in RANGES:
        filed, asked, sizes[name] = _ranked(filed, asked, name)
    levels = {name: max(1, n.bit_length()) for name, n in sizes.items()}
    uses = [f"use_{name}" for name in RANGES]
    whole, zero = F.array(F.lit(-1).cast("long")), F.lit(0).cast("long")
    bound = lambda name, other: F.coalesce(F.col(f"r_{name}"), other)
    ends = {
        "p": (bound("lo", zero), bound("hi", F.lit(sizes["p"] - 1)) + 1),
        "y": (bound("ylo", zero), bound("yhi", F.lit(sizes["y"] - 1)) + 1),
        "s": (bound("requested_at", zero) + 1, F.lit(sizes["s"]).cast("long")),
    }
    probes = (
        asked.withColumns({f"use_{n}": F.coalesce(*bounds).isNotNull() for n, bounds in {k: [F.col(f"r_{b}") for b in v] for k, v in RANGES.items()}.items()})
        .select(
            "search_seq", "requested_at", *place, *uses,
            *[F.when(F.col(f"use_{n}"), blocks_between(*ends[n], levels[n])).otherwise(whole).alias(f"b_{n}") for n in RANGES],
        )
        .checkpoint()
    )
    in_blocks = (
        filed.join(probes.select(*place, *uses).distinct(), place)
        .select(
            "vehicle_id", "s", *place, *uses,
            *[F.when(F.col(f"use_{n}"), blocks_with(F.col(f"r_{n}"), levels[n])).otherwise(whole).alias(f"b_{n}") for n in RANGES],
        )
        .withColumn("b_p", F.explode("b_p"))
        .withColumn("b_y", F.explode("b_y"))
    )
    probes = probes.withColumn("b_p", F.explode("b_p")).withColumn("b_y", F.explode("b_y"))
    block = [*place, *uses, "b_p", "b_y"]
    counts = (
        probes.withColumn("b_s", F.explode("b_s"))
        .join(in_blocks.withColumn("b_s", F.explode("b_s")).groupBy(*block, "b_s").count(), [*block, "b_s"])
        .groupBy("search_seq")
        .agg(F.sum("count").alias("new_matches"))
    )
    newest = Window.partitionBy(*block).orderBy(F.desc("s"), F.desc("vehicle_id"))
    best = in_blocks.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= limit)
    met = probes.join(best.select(*block, "vehicle_id", "s"), block).where("requested_at is null or s > requested_at")
    return _numbered(met.select("search_seq", "vehicle_id", "s")).where(F.col("alert_rank") <= limit).join(counts, "search_seq")


def saved_search_alerts(listing: DataFrame, searches: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest cars of ``listing`` that each search meets, by the
    rules of the faceted search, among those listed after it was made; and in
    ``new_matches`` the number of all such cars."""
    shared_root(listing.sparkSession)
    cars = listing.select(
        "vehicle_id",
        F.col("created_stamp").alias("s"),
        F.col("store_zip").alias("zip"),
        F.col("body_style").alias("body"),
        haystack().alias("hay"),
        F.coalesce(F.col("price"), F.lit(0)).cast(WIDE_DECIMAL).alias("p"),
        F.coalesce(F.col("year"), F.lit(0)).cast(WIDE_DECIMAL).alias("y"),
    ).checkpoint()
    first, last = cars.agg(F.min("s"), F.max("s")).first()
    # Searches made before the first of the cars need no look at the time.
    asked = parsed_searches(searches.where(F.col("requested_at") < F.lit(last)), "requested_at")
    blank = [f"any_{f}" for f in FILTERS]
    place = [*blank, *FILTERS]
    asked = (
        asked.withColumn("requested_at", F.when(F.col("requested_at") >= F.lit(first), F.col("requested_at")))
        .withColumns({f"any_{f}": F.col(f).isNull() for f in FILTERS})
        .fillna(_ANY, FILTERS)
        .checkpoint()
    )
    texts = asked.where("not any_needle").select(F.col("needle").alias("sub")).distinct()
    found = contained_texts(cars.select("hay"), texts).groupBy("hay").agg(F.collect_list("sub").alias("texts"))
    # A car is listed for every set of filters that a search may leave blank.
    lists = [
        F.struct(
            *[F.lit(f in free).alias(f"any_{f}") for f in FILTERS],
            *[F.lit(_ANY).alias(f) if f in free else F.col(f) for f in ("zip", "body")],
            (F.array(F.lit(_ANY)) if "needle" in free else F.coalesce("texts", F.array().cast("array<string>"))).alias("needle"),
        )
        for n in range(len(FILTERS) + 1)
        for free in combinations(FILTERS, n)
    ]
    filed = (
        cars.join(found, "hay", "left")
        .select("vehicle_id", "s", "p", "y", F.explode(F.array(*lists)).alias("k"))
        .select("vehicle_id", "s", "p", "y", "k.*")
        .withColumn("needle", F.explode("needle"))
        .join(asked.select(*place).distinct(), place)
        .checkpoint()
    )
    lengths = filed.groupBy(*place).count().checkpoint()
    is_short = F.col("count") <= SHORT
    pick = lambda rows, which: rows.join(lengths.where(which).drop("count"), place)
    alerts = _read_through(asked, pick(filed, is_short), place, limit)
    columns = ["search_seq", F.col("alert_rank").cast("long").alias("alert_rank"), "vehicle_id", "new_matches"]
    if lengths.where(~is_short).isEmpty():
        return alerts.select(*columns)
    return alerts.select(*columns).unionByName(_by_blocks(pick(asked, ~is_short), pick(filed, ~is_short), place, limit).select(*columns))
