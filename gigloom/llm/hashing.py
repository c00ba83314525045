"""Vectorised hashing of UTF-8 texts: any byte span or run of words in constant time.

A batch of texts is one byte array with document offsets.  A running sum of
``code(byte) * BASE**i`` modulo 2**64 gives the hash of every span as a
difference, divided by ``BASE**start``.  All sums are exact 64-bit arithmetic,
so equal spans always hash alike, wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
SLAB_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_lower = np.arange(256)
_lower[65:91] += 32
LOWER_CODES = BYTE_CODES[_lower]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        base = np.full(max(size, SLAB_BYTES + 1), _BASE if which == "up" else _INVERSE, dtype=np.uint64)
        base[0] = 1
        _powers[which] = np.cumprod(base, dtype=np.uint64)
    return _powers[which]


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slabs(offsets: np.ndarray, limit: int = SLAB_BYTES):
    """Ranges of whole documents of at most ``limit`` bytes; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def running_sum(codes: np.ndarray) -> np.ndarray:
    """The running sum behind ``span_hashes``, over 64-bit codes of any items."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(codes) + 1)[:len(codes)], dtype=np.uint64, out=total[1:])
    return total


def running_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    # In place, as running_sum() would be over codes[data].
    total = np.zeros(len(data) + 1, np.uint64)
    total[1:] = codes[data]
    total[1:] *= _power("up", len(total))[:len(data)]
    return np.cumsum(total, out=total)


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((running[ends] - running[starts]) * _power("down", len(running))[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Starts and ends of the runs of word bytes, none crossing documents, and each document's first word number."""
    inside = is_word[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def run_steps(items: np.ndarray, lengths):
    """For each of the ascending ``lengths``, the hashes of all runs of so many consecutive items."""
    total, done = items.copy(), 1
    for length in lengths:
        if len(items) < length:
            return
        for done in range(done, length):
            total = total[:-1]
            total *= _STEP
            total += items[done:]
        done = length
        yield length, mix(total + np.uint64(length))


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive items."""
    return next((hashes for _, hashes in run_steps(items, [length])), np.zeros(0, np.uint64))


def owners(firsts: np.ndarray) -> np.ndarray:
    """For items numbered through, the document of each: ``firsts`` has n + 1 item offsets."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
