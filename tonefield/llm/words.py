"""Splitting Arrow text columns into words without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}
#: Byte tables: A-Z lower-cased; and the same with every ASCII character but digits and letters blanked.
LOWER_CASE = bytes(_LOWER.get(c, c) for c in range(256))
LOWER_ALNUM = bytes(
    _LOWER.get(c, c) if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)
)


def mapped(text: pa.Array, table: bytes) -> pa.Array:
    """``text`` with each byte replaced through ``table``; nulls become empty texts."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    _, offsets, data = text.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.LargeStringArray.from_buffers(len(text), offsets, data, None, 0, text.offset)


def split_words(text: pa.Array, table: bytes = LOWER_CASE) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and ``len(text) + 1`` offsets that delimit each text's words.

    Words are divided by runs of space, tab, line feed, vertical tab, form feed and carriage return.
    """
    lists = pc.ascii_split_whitespace(mapped(text, table))
    words = lists.flatten()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # white space at an edge of a text leaves an empty word there
        ends = np.concatenate([[0], np.cumsum(full)])[ends]
        words = words.filter(pa.array(full))
    return words, ends


def portions(batch: pa.RecordBatch, column: str, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``column`` holds about ``size`` bytes; a row is never divided."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        limit = (ends[at - 1] if at else 0) + size
        to = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range that ``ends`` delimits; 0 for an empty range."""
    out = np.zeros(len(ends) - 1, dtype=values.dtype)
    full = np.diff(ends) > 0
    if full.any():
        out[full] = np.add.reduceat(values, ends[:-1][full])
    return out
