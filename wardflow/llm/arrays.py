"""Words and windows of many texts at once, as numpy arrays.

Texts stay UTF-8 bytes in one buffer. A word gets a 64-bit code from prefix sums
of random byte values times powers of an odd base, so no Python code runs for
each word. Windows of codes are hashed by doubling: the hash of 2m codes comes
from the two hashes of m codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLY = np.uint64(0xA0761D6478BD642F)
_HALF = np.uint64(32)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers = (out[0], out[1])
    return _powers[0][:n], _powers[1][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """The codes with every bit spread over all 64."""
    codes = codes ^ (codes >> _HALF)
    codes *= _MIX
    codes ^= codes >> _HALF
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte buffer, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about `limit` bytes together."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_table(separators: bytes, lower: bool) -> np.ndarray:
    """What each byte counts as: 0 for separators, A-Z as a-z if `lower`; NUL has the number of a separator, which is free."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = separators[0]
    table[list(separators)] = 0
    return table


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, starts and ends of all words, and the number of words before each text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    as_read = table[data]
    inside = as_read != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[as_read] * power[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start]), start, end, np.searchsorted(start, offsets)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of left parts followed by right parts."""
    codes = left * _MULTIPLY
    codes += right
    codes ^= codes >> _HALF
    codes *= _MIX
    codes ^= codes >> _HALF
    return codes


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of every window of `length` codes (windows may cross texts)."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    part, size, out, done = codes, 1, None, 0
    while True:
        if length & size:
            if out is None:
                out = part
            else:
                n = len(codes) - (done + size) + 1
                out = joined(part[:n], out[size:size + n])
            done += size
        if size * 2 > length:
            return out
        part, size = joined(part[:-size], part[size:]), size * 2


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values, the place of its smallest; the last one of equals."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    place = np.arange(len(values), 0, -1, dtype=np.uint64)  # smaller for later places
    least, size = ((values >> bits) << bits) | (place - np.uint64(1)), 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[:n], least[width - size:width - size + n])
    return len(values) - 1 - (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def whole_windows(before: np.ndarray, length: int) -> np.ndarray:
    """Which windows of `length` symbols lie in one text; `before`: symbols before each text."""
    total = int(before[-1])
    inside = np.zeros(max(0, total - length + 1) + 1, np.int64)
    counts = np.diff(before)
    first = before[:-1][counts >= length]
    np.add.at(inside, first, 1)
    np.add.at(inside, first + counts[counts >= length] - length + 1, -1)
    return np.cumsum(inside[:-1]) > 0
