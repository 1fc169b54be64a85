"""Cutting Arrow columns of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_CHARS = 1 << 18


def text_slices(column: pa.Array, most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of `column` in order, in lists of about `most` characters; a null counts as an empty text.

    A single longer text makes a list of its own, so a task holds one long text at a time.
    """
    held: list[str] = []
    chars = 0
    for start in range(0, len(column), 256):
        for text in column.slice(start, 256).to_pylist():
            text = text or ""
            if held and chars + len(text) > most:
                yield held
                held, chars = [], 0
            held.append(text)
            chars += len(text)
    if held:
        yield held
