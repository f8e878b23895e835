"""The stated password policy: at least 8 characters with an upper-case
letter, a lower-case letter, a digit and one other character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import col_of

MIN_PASSWORD_LENGTH = 8


def password_ok(c: str | Column, case_sensitive: bool = True) -> Column:
    """True when the password meets the policy; NULL for NULL.

    With ``case_sensitive=False`` both letter rules only ask for a letter,
    as a case-insensitive comparison of the letter classes would.
    """
    p = col_of(c)
    if case_sensitive:
        upper, lower = p.rlike("[A-Z]"), p.rlike("[a-z]")
    else:
        upper = lower = p.rlike("[A-Za-z]")
    return (
        (F.char_length(p) >= MIN_PASSWORD_LENGTH)
        & upper
        & lower
        & p.rlike("[0-9]")
        & p.rlike("[^A-Za-z0-9]")
    )
