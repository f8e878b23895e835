"""Faceted search over the unsold-car listing.

The filters behave like the dashboard's filter boxes: text is trimmed and
lower-cased and must appear literally in "brand model"; the body style must
match exactly; price and year bounds are inclusive and a bound of 0, blank
or not a number is no bound; a NULL price or year reads as 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import ROUND_DOWN, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import DECIMALS, WHOLE_DIGITS, WIDE_DECIMAL, search_bound
from lotwise.functions.text import blank_to_null, is_blank, trim_space

_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_bound(value: object) -> Decimal | None:
    """A filter-box bound: its decimal value, or None for blank, zero or
    anything that is not a number."""
    if value is None:
        return None
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        d = Decimal(str(value))
    else:
        text = str(value).strip()
        if not _NUMBER.match(text):
            return None
        d = Decimal(text)
    return None if d == 0 else _storable(d)


def _storable(d: Decimal) -> Decimal:
    """A number that compares with every stored one as ``d`` does and fits a
    decimal column (see :data:`lotwise.functions.numbers.WIDE_DECIMAL`)."""
    if d.adjusted() >= WHOLE_DIGITS:
        return Decimal(10**WHOLE_DIGITS - 1).copy_sign(d)
    with localcontext(prec=60, Emin=-(10**9), Emax=10**9):
        cut = d.quantize(Decimal(1).scaleb(-DECIMALS), ROUND_DOWN)
        return cut if cut == d else cut + Decimal(1).scaleb(-DECIMALS - 1).copy_sign(d)


def haystack(brand: str | Column = "brand", model: str | Column = "model") -> Column:
    """lower(brand + ' ' + model), NULL parts read as ''."""
    b = F.col(brand) if isinstance(brand, str) else brand
    m = F.col(model) if isinstance(model, str) else model
    return F.lower(F.concat(F.coalesce(b, F.lit("")), F.lit(" "), F.coalesce(m, F.lit(""))))


def search_condition(
    text: str | None = None,
    body: str | None = None,
    min_price: object = None,
    max_price: object = None,
    year_from: object = None,
    year_to: object = None,
) -> Column:
    """The AND of the set filters, as one column expression."""
    cond = F.lit(True)
    needle = (text or "").strip().lower()
    if needle:
        cond = cond & haystack().contains(F.lit(needle))
    if body:
        cond = cond & (F.col("body_style") == F.lit(body))
    price = F.coalesce(F.col("price"), F.lit(0))
    year = F.coalesce(F.col("year"), F.lit(0))
    lo, hi = parse_bound(min_price), parse_bound(max_price)
    ylo, yhi = parse_bound(year_from), parse_bound(year_to)
    if lo is not None:
        cond = cond & (price >= F.lit(lo))
    if hi is not None:
        cond = cond & (price <= F.lit(hi))
    if ylo is not None:
        cond = cond & (year >= F.lit(ylo))
    if yhi is not None:
        cond = cond & (year <= F.lit(yhi))
    return cond


def search_vehicles(
    listing: DataFrame,
    text: str | None = None,
    body: str | None = None,
    min_price: object = None,
    max_price: object = None,
    year_from: object = None,
    year_to: object = None,
) -> DataFrame:
    """The listing rows that pass every set filter, in listing order (the
    filter is planned below the listing's sort)."""
    return listing.where(search_condition(text, body, min_price, max_price, year_from, year_to))


# --------------------------------------------------------------------------
# Counting the cars every logged search finds


_ANY = ""


# A dyadic block is encoded as one long: level * 2^40 + index (ranks stay
# below 2^40); -1 stands for "the whole dimension".
_LEVEL_SHIFT = 1 << 40


def _block(k: int, i: Column) -> Column:
    return (F.lit(k * _LEVEL_SHIFT).cast("bigint") + i.cast("bigint")).cast("bigint")


def _no_blocks() -> Column:
    return F.array().cast("array<bigint>")


def _placeholder() -> Column:
    return F.array(F.lit(-1).cast("bigint"))


def _dyadic_blocks(x: str, levels: int, used: str) -> Column:
    """The dyadic blocks that tile the rank prefix [0, x): one block per set
    bit of ``x``. When the dimension is not used by the search, the prefix
    is "everything" (the placeholder block) for x > 0 and empty for x = 0."""
    xc = F.col(x)
    real = F.array_compact(
        F.array(
            *[
                F.when(F.shiftright(xc, k).bitwiseAND(F.lit(1)) == 1, _block(k, F.shiftright(xc, k) - 1))
                for k in range(levels)
            ]
        )
    ) if levels else _no_blocks()
    return F.when(F.col(used), real).when(xc > 0, _placeholder()).otherwise(_no_blocks())


def _point_blocks(r: str, levels: int, used: str) -> Column:
    """The blocks containing rank ``r``, one per level (or the placeholder
    block when the dimension is not used)."""
    rc = F.col(r)
    real = F.array(*[_block(k, F.shiftright(rc, k)) for k in range(levels)]) if levels else _no_blocks()
    return F.when(F.col(used), real).otherwise(_placeholder())


# Values that are numbered together when bounds are counted.
_TOGETHER = 10_000
# Rows of a lookup table that may be sent to every task.
_FEW_ROWS = 200_000


def bound_ranks(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """``v`` and its rank ``r`` for the distinct values and bounds. The bounds, in
    order, have the ranks 1, 3, 5...; all values between two bounds share the rank
    between theirs, as no search tells them apart."""
    from lotwise.operators.ids import assign_ids

    flagged = (
        values.select("v", F.lit(0).alias("is_bound"))
        .unionByName(bounds.select("v", F.lit(1).alias("is_bound")))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.max("is_bound").alias("is_bound"))
    )
    numbered = assign_ids(flagged, "v", "_n", 0).withColumn("_group", F.floor(F.col("_n") / _TOGETHER))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group of values.
    before = numbered.groupBy("_group").agg(F.sum("is_bound").alias("_bounds")).select(
        "_group", F.coalesce(F.sum("_bounds").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.sum("is_bound").over(Window.partitionBy("_group").orderBy("_n"))
    return (
        numbered.withColumn("_within", within)
        .join(F.broadcast(before), "_group")
        .select("v", (2 * (F.col("_before") + F.col("_within")) - F.col("is_bound")).cast("bigint").alias("r"))
    )


def _looked_up(table: DataFrame) -> DataFrame:
    """A saved lookup table, to be sent to every task if it is short."""
    return F.broadcast(table) if table.count() <= _FEW_ROWS else table


def parsed_searches(searches: DataFrame, *others: str) -> DataFrame:
    """The filters each logged search sets; NULL where it sets none."""
    return searches.select(
        "search_seq",
        *others,
        blank_to_null(trim_space("zip_code")).alias("zip"),
        blank_to_null(F.lower(trim_space("text"))).alias("needle"),
        F.when(~is_blank("body_style"), F.col("body_style")).alias("body"),
        search_bound("min_price").alias("lo"),
        search_bound("max_price").alias("hi"),
        search_bound("year_from").alias("ylo"),
        search_bound("year_to").alias("yhi"),
    )


def contained_texts(hays: DataFrame, needles: DataFrame) -> DataFrame:
    """``hay`` and ``sub`` for every distinct car text (``hay``) and search text
    (``sub``) that stands in it: each car text is cut into its substrings, up
    to the longest search text, and these are joined to the search texts."""
    longest = needles.agg(F.max(F.length("sub"))).first()[0] or 0
    length = F.length("hay")
    subs = hays.distinct().select(
        "hay",
        F.explode(
            F.when(length > 0, F.flatten(F.transform(
                F.sequence(F.lit(1), length),
                lambda i: F.transform(
                    F.sequence(F.lit(1), F.least(F.lit(max(longest, 1)), length - i + 1)),
                    lambda n: F.substring(F.col("hay"), i, n),
                ),
            ))).otherwise(F.array().cast("array<string>"))
        ).alias("sub"),
    ).distinct()
    return subs.join(needles, "sub")


def search_match_counts(
    listing: DataFrame, searches: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """For every logged search, the number of listing cars it finds.

    No search is paired with every car. Cars are first folded into cells of
    (ZIP, body, search texts found, price and year between the bounds that any
    search sets) with counts. Text filters
    become equi-joins: every distinct car text is cut into its substrings
    (up to the longest search text) and joined to the distinct search
    texts. Blank filters are handled by also filing each cell under "any"
    for that filter. Price and year bounds become rank prefixes, and each
    rectangle count is four signed prefix counts, each the sum of at most
    log2(ranks) x log2(ranks) dyadic block totals; cells are filed under
    their blocks and searches probe theirs, all with equi-joins and grouped
    sums, so the work is O((cars + searches) log^2) however broad the
    searches are. ``stage`` may materialise the small shared inputs (the
    cells and the parsed searches), which several steps read.
    """
    keep = stage or (lambda df: df)
    cells = (
        listing.select(
            F.col("store_zip").alias("zip"),
            F.col("body_style").alias("body"),
            haystack().alias("hay"),
            F.coalesce(F.col("price"), F.lit(0)).cast(WIDE_DECIMAL).alias("p"),
            F.coalesce(F.col("year"), F.lit(0)).cast(WIDE_DECIMAL).alias("y"),
        )
    )
    cells = keep(cells)
    q = keep(parsed_searches(searches))

    # Rank spaces shared by car values and search bounds.
    def ranks(value: str, low: str, high: str) -> tuple[DataFrame, int]:
        bounds = q.select(F.col(low).alias("v")).unionByName(q.select(F.col(high).alias("v")))
        ranked = keep(bound_ranks(cells.select(F.col(value).alias("v")), bounds))
        return _looked_up(ranked), (ranked.agg(F.max("r")).first()[0] or 0) + 1

    price_ranks, n_price = ranks("p", "lo", "hi")
    year_ranks, n_year = ranks("y", "ylo", "yhi")
    # Prefix lengths run up to the rank count itself, so the levels must
    # cover its highest bit.
    lp, ly = max(1, n_price.bit_length()), max(1, n_year.bit_length())

    def rank_of(df: DataFrame, col: str, ranks: DataFrame, out: str) -> DataFrame:
        return df.join(ranks.select(F.col("v").alias(col), F.col("r").alias(out)), col, "left")

    q = rank_of(q, "lo", price_ranks, "r_lo")
    q = rank_of(q, "hi", price_ranks, "r_hi")
    q = rank_of(q, "ylo", year_ranks, "r_ylo")
    q = rank_of(q, "yhi", year_ranks, "r_yhi")
    q = q.select(
        "search_seq",
        F.coalesce("zip", F.lit(_ANY)).alias("zip_key"),
        F.col("zip").isNull().alias("zip_any"),
        F.coalesce("body", F.lit(_ANY)).alias("body_key"),
        F.col("body").isNull().alias("body_any"),
        F.coalesce("needle", F.lit(_ANY)).alias("needle_key"),
        F.col("needle").isNull().alias("needle_any"),
        (F.col("lo").isNotNull() | F.col("hi").isNotNull()).alias("use_p"),
        (F.col("ylo").isNotNull() | F.col("yhi").isNotNull()).alias("use_y"),
        # Prefix lengths: ranks below the upper bound's end, and below the
        # lower bound.
        F.coalesce(F.col("r_hi") + 1, F.lit(n_price).cast("bigint")).alias("p_hi"),
        F.coalesce(F.col("r_lo"), F.lit(0).cast("bigint")).alias("p_lo"),
        F.coalesce(F.col("r_yhi") + 1, F.lit(n_year).cast("bigint")).alias("y_hi"),
        F.coalesce(F.col("r_ylo"), F.lit(0).cast("bigint")).alias("y_lo"),
    )
    # A lower bound above the upper one leaves an empty range.
    q = q.withColumn("p_lo", F.least("p_lo", "p_hi")).withColumn("y_lo", F.least("y_lo", "y_hi"))
    group_cols = ["zip_key", "zip_any", "body_key", "body_any", "needle_key", "needle_any", "use_p", "use_y"]
    # Every (filters, bounding) combination some search uses gets a numeric
    # id (a hash, plus a tie number among groups sharing the hash), so the
    # block sums below group on numbers only.
    wanted = keep(
        q.select(*group_cols)
        .distinct()
        .withColumn("_h", F.xxhash64(*group_cols))
        .withColumn("_t", F.row_number().over(Window.partitionBy("_h").orderBy(*group_cols)))
    )
    # Car texts that contain the same search texts are one class from here on:
    # cells are folded by class before any search text is attached, so the
    # rows grow with the classes and not with cars times texts.
    needles = q.where(~F.col("needle_any")).select(F.col("needle_key").alias("sub")).distinct()
    classes = _looked_up(keep(
        contained_texts(cells.select("hay"), needles).groupBy("hay").agg(F.sort_array(F.collect_list("sub")).alias("found"))
    ))
    ranked_cells = rank_of(rank_of(cells, "p", price_ranks, "r_p"), "y", year_ranks, "r_y")
    folded_cells = keep(
        ranked_cells.join(classes, "hay", "left")
        .groupBy("zip", "body", "found", "r_p", "r_y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A kind of search is the set of filters it uses. Per kind, cells that differ
    # in nothing the kind asks about are folded before search texts are attached.
    flags = ["zip_any", "body_any", "needle_any", "use_p", "use_y"]
    kinds = wanted.select(*flags).distinct().collect()  # at most 32
    if not kinds:
        return searches.select("search_seq", F.lit(0).cast("bigint").alias("matches"))

    def asked_of_cell(kind: Row) -> Column:
        no_rank, no_text = F.lit(0).cast("bigint"), F.array(F.lit(_ANY))
        return F.struct(
            *[F.lit(kind[c]).alias(c) for c in flags],
            (F.lit(_ANY) if kind.zip_any else F.col("zip")).alias("zip_key"),
            (F.lit(_ANY) if kind.body_any else F.col("body")).alias("body_key"),
            (no_text if kind.needle_any else F.col("found")).alias("found"),
            (F.col("r_p") if kind.use_p else no_rank).alias("r_p"),
            (F.col("r_y") if kind.use_y else no_rank).alias("r_y"),
        )

    filed = keep(
        folded_cells.select("n", F.explode(F.array(*map(asked_of_cell, kinds))).alias("k"))
        .select("n", "k.*")
        .groupBy(*flags, "zip_key", "body_key", "found", "r_p", "r_y")
        .agg(F.sum("n").alias("n"))
        .withColumn("needle_key", F.explode("found"))
        .join(wanted, ["zip_key", "body_key", "needle_key", *flags])
        .groupBy("_h", "_t", "use_p", "use_y", "r_p", "r_y")
        .agg(F.sum("n").alias("n"))
    )
    # Cells are filed under their blocks one dimension at a time, folding again
    # after each step.
    by_price = (
        filed.select("_h", "_t", "use_y", "r_y", "n", F.explode(_point_blocks("r_p", lp, "use_p")).alias("bp"))
        .groupBy("_h", "_t", "use_y", "r_y", "bp")
        .agg(F.sum("n").alias("n"))
    )
    totals = (
        by_price.select("_h", "_t", "bp", "n", F.explode(_point_blocks("r_y", ly, "use_y")).alias("by"))
        .groupBy("_h", "_t", "bp", "by")
        .agg(F.sum("n").alias("n"))
    )
    corners = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("p_hi").alias("xp"), F.col("y_hi").alias("xy")),
        F.struct(F.lit(-1).alias("sign"), F.col("p_lo").alias("xp"), F.col("y_hi").alias("xy")),
        F.struct(F.lit(-1).alias("sign"), F.col("p_hi").alias("xp"), F.col("y_lo").alias("xy")),
        F.struct(F.lit(1).alias("sign"), F.col("p_lo").alias("xp"), F.col("y_lo").alias("xy")),
    )
    probes = (
        q.join(wanted, group_cols)
        .select("search_seq", "_h", "_t", "use_p", "use_y", F.explode(corners).alias("_c"))
        .select("search_seq", "_h", "_t", "use_p", "use_y", "_c.sign", "_c.xp", "_c.xy")
        .select("search_seq", "_h", "_t", "use_y", "sign", "xy", F.explode(_dyadic_blocks("xp", lp, "use_p")).alias("bp"))
        .select("search_seq", "_h", "_t", "sign", "bp", F.explode(_dyadic_blocks("xy", ly, "use_y")).alias("by"))
    )
    found = (
        probes.join(totals, ["_h", "_t", "bp", "by"])
        .groupBy("search_seq")
        .agg(F.sum(F.col("sign") * F.col("n")).alias("matches"))
    )
    return (
        searches.select("search_seq")
        .join(found, "search_seq", "left")
        .select("search_seq", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
    )
