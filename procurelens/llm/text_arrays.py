"""Word spans and hashes of many texts at once, on the byte buffers of Arrow columns.

Texts of a batch lie end to end in one byte array; ``offsets`` marks where each starts.
All functions work on whole arrays, so their cost per word is that of a few numpy
operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    rows = slice(column.offset, column.offset + len(column) + 1)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[rows] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, most_bytes: int = 1 << 20, most_rows: int = 50_000) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` each, to keep temporary arrays small; texts stay whole."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), start + most_rows, rows)
        yield start, end
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    starts_here, ends_here = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] = inside[edges + 1]
    ends_here[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; A-Z count as lower case.

    A polynomial over the bytes, so differences of running sums give any span's value.
    """
    length = 1 << max(21, int(len(data)).bit_length())
    powers, inverse = _powers(length)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_of(data: np.ndarray, start: int, end: int) -> str:
    """The characters of a byte span."""
    return data[start:end].tobytes().decode("utf-8", "replace")
