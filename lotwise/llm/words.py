"""Words as ASCII letters and digits and all other non-ASCII characters.

A-Z is lower-cased; other letters stay as they are. The column and the Python
version give the same words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWERED = str.maketrans(UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes letters beyond A-Z, so it serves ASCII texts only.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )
    return F.array_remove(F.split(low, NOT_A_WORD), "")
