"""Words of whole texts, taken batch by batch inside tasks.

A word is a run of characters other than space and U+0009 to U+000D. Upper-case
A-Z become lower case and all other characters stay as they are, which is what
``bytes.lower`` and ``bytes.split`` do with UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text, 0 for null, from the column's buffers."""
    if not len(column):
        return np.zeros(0, dtype=np.int64)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    ends = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    starts[first] = inside[first]  # a text's first character doesn't continue the text before it
    before = np.concatenate([[0], np.cumsum(starts, dtype=np.int64)])
    counts = before[ends[1:]] - before[ends[:-1]]
    if column.null_count:
        counts[column.is_null().to_numpy(zero_copy_only=False)] = 0
    return counts
