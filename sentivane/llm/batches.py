"""Bounding how much text a task takes apart at once."""

from __future__ import annotations

from collections.abc import Iterator


def runs(texts: list, characters: int = 1_000_000) -> Iterator[tuple[int, list]]:
    """Consecutive texts of about ``characters`` in all, with the number of the first.

    Lists of words take many times the memory of the text itself, so a batch
    is worked off run by run. A single longer text is a run of its own.
    """
    first, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text or "") > characters:
            yield first, texts[first:at]
            first, size = at, 0
        size += len(text or "") + 1
    if first < len(texts):
        yield first, texts[first:]
