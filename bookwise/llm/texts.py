"""Long texts in pieces, so that what a task builds from a text stays small."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE = 1 << 20  # characters


def pieces(text: str, gap: re.Pattern[str], size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, each but the last ending where ``gap`` matches.

    Nothing that holds no gap is ever cut, however long it is.
    """
    start = 0
    while start < len(text):
        found = gap.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end
