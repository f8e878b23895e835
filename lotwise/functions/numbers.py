"""Reading numbers out of form text.

Form posts carry numbers as typed strings. A value counts as a number when,
after trimming, it is a plain decimal literal with an optional sign and
exponent (``12e3`` is one, ``$25,999`` and ``0x1F`` are not). Integer
columns round such a number half away from zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import col_of, trim_space

_DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
_LEADING_INTEGER = r"(?U)^\s*([+-]?[0-9]+)"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Typed numbers may be longer than any decimal type. They are held with 20
# whole digits and 18 decimals: larger ones as the largest such number, and
# whatever follows the 17th decimal as a last digit of 1. Every stored number
# is shorter, so comparing with one, or rounding, gives what the full number
# would.
WIDE_DECIMAL = "decimal(38,18)"
WHOLE_DIGITS, DECIMALS = 20, 17


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal literal; NULL for NULL."""
    return trim_space(col_of(c)).rlike(_DECIMAL_LITERAL)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _plain(parts: Column) -> Column:
    """The number written as digits with a point (see ``WIDE_DECIMAL``)."""
    # An exponent beyond an int moves the point further than any text is long.
    power = (
        F.when(parts["exponent"] == "", 0)
        .when(F.length(parts["exponent"]) < 10, parts["exponent"].try_cast("int"))
        .when(parts["exponent"].startswith("-"), -(10**9))
        .otherwise(10**9)
    )
    digits = F.regexp_replace(F.concat(parts["whole"], parts["fraction"]), "^0+", "")
    before_point = F.length(digits) - F.length(parts["fraction"]) + power

    def write(n: Column) -> Column:
        shown = F.greatest(n["point"], F.lit(0))
        zeros = F.repeat(F.lit("0"), F.least(F.greatest(-n["point"], F.lit(0)), F.lit(DECIMALS + 1)))
        return _let(
            F.concat(zeros, F.rpad(n["digits"], F.greatest(F.length(n["digits"]), shown), F.lit("0"))),
            lambda all_digits: F.concat(
                F.lit("0"),
                F.substring(all_digits, F.lit(1), shown),
                F.lit("."),
                F.rpad(F.substring(all_digits, shown + 1, F.lit(DECIMALS)), DECIMALS, "0"),
                F.when(F.substring(all_digits, shown + DECIMALS + 1, F.length(all_digits)).rlike("[1-9]"), "1").otherwise("0"),
            ),
        )

    return _let(
        F.struct(digits.alias("digits"), before_point.alias("point")),
        lambda n: F.when(n["digits"] == "", "0").when(n["point"] > WHOLE_DIGITS, "9" * WHOLE_DIGITS).otherwise(write(n)),
    )


def number_value(c: str | Column) -> Column:
    """The decimal value of number text of any length; NULL when it is not a
    number."""
    t = trim_space(col_of(c))
    parts = F.struct(
        *[F.regexp_extract(t, _PARTS, i + 1).alias(n) for i, n in enumerate(("sign", "whole", "fraction", "exponent"))]
    )
    sign = F.when(t.startswith("-"), "-").otherwise("")
    return F.when(t.rlike(_DECIMAL_LITERAL), F.concat(sign, _let(parts, _plain)).try_cast(WIDE_DECIMAL))


def rounded_integer(value: Column) -> Column:
    """A decimal rounded half away from zero to a whole number (still a
    decimal, so range tests see the true value)."""
    return F.round(value, 0)


def leading_integer(c: str | Column) -> Column:
    """The integer at the start of the text, as ``parseInt(x, 10)`` reads it:
    leading white space, an optional sign, then digits up to the first
    non-digit. NULL when there are no digits or the value overflows a long."""
    digits = F.regexp_extract(col_of(c), _LEADING_INTEGER, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def search_bound(c: str | Column) -> Column:
    """A search bound typed in a filter box: the decimal value, or NULL when
    the box is blank, not a number, or zero (all of which mean no bound)."""
    v = number_value(c)
    return F.when(v != F.lit(0), v)
