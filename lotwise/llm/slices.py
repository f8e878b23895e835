"""Long UTF-8 texts in parts that end at ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Iterator

SLICE_BYTES = 1 << 20
# As bytes.split() and bytes.strip() see it.
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def slices(data: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes; no word is cut."""
    at = 0
    while len(data) - at > size:
        space = SPACE.search(data, at + size)
        if not space:
            break
        yield data[at : space.start()]
        at = space.start()
    yield data[at:] if at else data
