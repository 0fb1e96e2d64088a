"""Words and their hashes, computed over whole Arrow columns of text with numpy.

A word is a maximal run of bytes other than the six ASCII white-space characters,
so on UTF-8 it is the pattern ``[^\\x20\\x09-\\x0D]+``.  Columns are cut into slices
of a few megabytes, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: A fixed 64-bit code per byte value; white space counts as nothing.
BYTE_CODES = np.where(IS_SPACE, U64(0), mix(np.arange(1, 257, dtype=U64)))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class TextSlice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a column, as one byte array."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about ``limit`` bytes; nulls are empty texts.

    A text longer than the limit makes a slice of its own, so none is ever cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """``text``: index of the word's text within the slice; starts and ends are byte offsets."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of a slice in order, each with a 64-bit hash of its bytes."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(0, dtype=U64))
    solid = ~IS_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:n]
    ends[:-1] &= ~solid[1:] | cut[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    prefix = np.zeros(n + 1, dtype=U64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * powers(pow(BASE, -1, 1 << 64), n)[starts])
    return Words(np.searchsorted(offsets, starts, side="right") - 1, starts, ends, hashes)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; other bytes, UTF-8 sequences included, stay."""
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def run_hashes(hashes: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Hashes of the ``k`` consecutive word hashes from each position (k - 1 fewer positions)."""
    n = max(0, len(hashes) - k + 1)
    factors = mix(np.arange(seed * 1000, seed * 1000 + k, dtype=U64)) | U64(1)
    out = np.zeros(n, dtype=U64)
    for j in range(k):
        out += hashes[j : j + n] * factors[j]
    return mix(out)
