"""Vectorised hashing of words in Arrow text columns.

The functions here run inside Spark tasks, on one slice of an Arrow batch at a
time, so their arrays stay small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; each takes up to a hundred.
SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the offset of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text; a longer
    text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_tables = [_powers(0)]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial over the bytes, and what shifts them back."""
    n = len(data)
    if len(_tables[0][0]) <= n:
        _tables[0] = _powers(max(n, SLICE_BYTES))
    up, down = _tables[0]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return sums, down


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes in a row."""
    sums, down = _sums(data)
    return mix((sums[width:] - sums[:-width]) * down[:len(data) - width + 1])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    sums, down = _sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def spaces(data: np.ndarray) -> np.ndarray:
    """True at space, tab, newline, vertical tab, form feed, carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word and, per text, the number of its first word.

    Words are runs of bytes that are no white space; ``lower`` folds A-Z.
    """
    n = len(data)
    if lower:
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    word = np.zeros(n + 2, bool)
    word[1:-1] = ~spaces(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
