"""Text expressions shared by the jobs: collation, trimming, enum spelling,
names and one-line addresses. All are built-in column expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equality, uniqueness and sorting of stored text ignore case and accents but
# not white space.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Outer white space as a browser's String.prototype.trim sees it (Unicode
# spaces and the byte-order mark included, unlike Spark's trim).
_OUTER_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: str | Column) -> Column:
    """The value under the case- and accent-insensitive collation, for use
    as a comparison, grouping, join or sort key."""
    return F.collate(col_of(c), CASE_ACCENT_INSENSITIVE)


def trim_space(c: str | Column) -> Column:
    """Strip outer white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or the empty string; other values unchanged."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: str | Column) -> Column:
    """True for NULL or '' (white space alone is not blank)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def declared_spelling(c: str | Column, values: Iterable[str]) -> Column:
    """The declared value that ``c`` equals ignoring case and accents, else
    ``c`` as stored."""
    c = col_of(c)
    key = folded(c)
    expr = None
    for v in values:
        expr = F.when(key == F.lit(v), F.lit(v)) if expr is None else expr.when(key == F.lit(v), F.lit(v))
    return expr.otherwise(c)


def full_name(first: str | Column, last: str | Column) -> Column:
    """first + ' ' + last; NULL when either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def address_line(
    street_no: str | Column,
    street_name: str | Column,
    apartment_no: str | Column,
    city: str | Column,
    state: str | Column,
    zip_code: str | Column,
    *,
    empty_apartment_mark: bool,
) -> Column:
    """One-line store address, parts joined by single spaces.

    A missing apartment contributes an empty part, which leaves two spaces
    in a row. With ``empty_apartment_mark`` (the report header form) an
    empty-string apartment prints a lone '#'; without it (the listing form)
    it prints nothing, like NULL.
    """
    apt = col_of(apartment_no)
    if empty_apartment_mark:
        apt_part = F.when(apt.isNull(), F.lit("")).otherwise(F.concat(F.lit("#"), apt))
    else:
        apt_part = F.when(is_blank(apt), F.lit("")).otherwise(F.concat(F.lit("#"), apt))
    return F.concat_ws(
        " ",
        col_of(street_no),
        col_of(street_name),
        apt_part,
        col_of(city),
        col_of(state),
        col_of(zip_code),
    )


def row_key(*cols: str) -> Column:
    """A row's key as text; several columns are joined with ':'."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)
