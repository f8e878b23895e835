"""Display text for catalogue and ledger feeds: money, dates, month labels
and the powertrain summary, fixed to US English with no time-zone shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import blank_to_null, col_of

# Placeholder shown for a missing value.
DASH = "—"
# Separator between parts of one display line.
DOT = " · "


def money_text(c: str | Column) -> Column:
    """US dollars with thousands commas and two decimals: '$25,999.00',
    '-$100.00'; the dash when NULL."""
    v = col_of(c)
    body = F.format_number(F.abs(v), 2)
    return (
        F.when(v.isNull(), F.lit(DASH))
        .when(v < 0, F.concat(F.lit("-$"), body))
        .otherwise(F.concat(F.lit("$"), body))
    )


def us_date_text(c: str | Column) -> Column:
    """month/day/year without leading zeros ('6/5/2026'); the dash when NULL."""
    d = col_of(c)
    return F.coalesce(F.date_format(d, "M/d/yyyy"), F.lit(DASH))


def month_label(year: str | Column, month: str | Column) -> Column:
    """English month name and four-digit year: 'June 2026'."""
    return F.date_format(F.make_date(col_of(year), col_of(month), F.lit(1)), "MMMM yyyy")


def non_empty_joined(sep: str, *parts: Column) -> Column:
    """The non-empty parts joined by ``sep`` ('' when none is)."""
    return F.concat_ws(sep, *[blank_to_null(p) for p in parts])


def or_dash(c: Column) -> Column:
    """The dash for NULL or ''."""
    return F.coalesce(blank_to_null(c), F.lit(DASH))


def powertrain_text(
    fuel: str | Column,
    transmission: str | Column,
    drivetrain: str | Column,
    mpg: str | Column,
    range_miles: str | Column,
) -> Column:
    """Fuel · transmission · drivetrain, then 'MPG n' and 'Range n mi' each
    on its own line when present; the dash when everything is empty."""
    line = non_empty_joined(DOT, col_of(fuel), col_of(transmission), col_of(drivetrain))
    mpg_c, range_c = col_of(mpg), col_of(range_miles)
    mpg_part = F.when(mpg_c.isNotNull(), F.concat(F.lit("MPG "), mpg_c.cast("string")))
    range_part = F.when(
        range_c.isNotNull(), F.concat(F.lit("Range "), range_c.cast("string"), F.lit(" mi"))
    )
    return or_dash(F.concat_ws("\n", blank_to_null(line), mpg_part, range_part))
