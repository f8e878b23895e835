"""The search-log match counts equal a row-by-row count over the listing,
on small random listings and search logs with odd values (blank filters,
NULL prices and years, bounds equal to values, minimum above maximum,
accented text, non-numeric bounds)."""

import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.operators.search import bound_ranks, search_match_counts

LISTING_SCHEMA = (
    "vehicle_id long, brand string, model string, year int, price decimal(10,2), "
    "body_style string, store_zip string"
)
SEARCH_SCHEMA = (
    "search_seq long, zip_code string, text string, body_style string, min_price string, "
    "max_price string, year_from string, year_to string, requested_at timestamp"
)
_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def bound(raw):
    if raw is None:
        return None
    t = raw.strip()
    if not _NUM.match(t):
        return None
    d = Decimal(t)
    return None if d == 0 else d


def brute(cars, s):
    _, zip_code, text, body, lo, hi, ylo, yhi, _ = s
    z = (zip_code or "").strip() or None
    needle = (text or "").strip().lower() or None
    b = body if body not in (None, "") else None
    lo, hi, ylo, yhi = bound(lo), bound(hi), bound(ylo), bound(yhi)
    n = 0
    for _, brand, model, year, price, style, store_zip in cars:
        p = price if price is not None else Decimal(0)
        y = year if year is not None else 0
        if z is not None and store_zip != z:
            continue
        if needle is not None and needle not in f"{brand or ''} {model or ''}".lower():
            continue
        if b is not None and style != b:
            continue
        if (lo is not None and p < lo) or (hi is not None and p > hi):
            continue
        if (ylo is not None and y < ylo) or (yhi is not None and y > yhi):
            continue
        n += 1
    return n


BRANDS = ["Arvena", "ÉLAN", "vantis", None, ""]
MODELS = ["Koda S", "Bora 6", "Mesa GT", None, "100% Pure"]
BODIES = ["SUV", "suv", "sedan", "SUV "]
ZIPS = ["30501", "92501", " 30501"]
TEXTS = [None, "", " ar ", "KODA", "é", "%", "a mesa", "élan k", "zzz", "bora 6"]
BOUNDS = [None, "", "0", "abc", "1,000", "20000", "20000.00", " 2e4 ", "15000.5", "-5", "2019", "2019.5", "2021", "99999"]


@settings(max_examples=12, deadline=None)
@given(st.integers(min_value=0, max_value=10**6))
def test_counts_equal_row_by_row(spark, seed):
    rng = random.Random(seed)
    cars = []
    for i in range(rng.randint(0, 40)):
        price = rng.choice([None, Decimal("20000.00"), Decimal("15000.50"), Decimal(rng.randint(-10, 60000)), Decimal("0.00")])
        year = rng.choice([None, 0, 2018, 2019, 2020, 2021, 2101])
        cars.append((i, rng.choice(BRANDS), rng.choice(MODELS), year, price, rng.choice(BODIES), rng.choice(ZIPS)))
    searches = []
    for j in range(rng.randint(1, 25)):
        searches.append((
            j, rng.choice([None, "", " 30501 ", "92501", "11111"]), rng.choice(TEXTS),
            rng.choice([None, "", "SUV", "suv", "sedan"]), rng.choice(BOUNDS), rng.choice(BOUNDS),
            rng.choice(BOUNDS), rng.choice(BOUNDS), None,
        ))
    listing = spark.createDataFrame(cars, LISTING_SCHEMA)
    log = spark.createDataFrame(searches, SEARCH_SCHEMA)
    got = {r.search_seq: r.matches for r in search_match_counts(listing, log).collect()}
    assert got == {s[0]: brute(cars, s) for s in searches}


def test_prices_between_two_bounds_share_a_rank(spark):
    values, bounds = (spark.createDataFrame([(v,) for v in vs], "v long") for vs in ([*range(25_000), None], [20, 11_000, 24_000, 30_000, None]))
    ranks = {r.v: r.r for r in bound_ranks(values, bounds).collect()}
    expected = {v: 2 * sum(b <= v for b in (20, 11_000, 24_000, 30_000)) - (v in (20, 11_000, 24_000, 30_000)) for v in [*range(25_000), 30_000]}
    assert ranks == expected
