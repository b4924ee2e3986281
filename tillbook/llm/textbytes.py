"""Words and word hashes of whole batches of texts, in NumPy.

Texts are scanned as UTF-8 bytes in blocks of a few megabytes, so the memory
needed does not grow with the batch.  Word hashes are 64 bits wide and equal
in every process, so tasks on different machines agree on them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get this module with the pickled function; executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte value whether it lies in one of the ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte but digits and lower-case letters.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit code for each byte value.
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD = _BACKWARD = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _FORWARD, _BACKWARD
    if n <= len(_FORWARD):
        return _FORWARD, _BACKWARD
    forward, backward = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    if n <= 2 * BLOCK_BYTES:
        _FORWARD, _BACKWARD = forward, backward
    return forward, backward


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run values[start:end] of 64-bit codes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    forward, backward = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each string of bytes data[start:end], none of them empty.

    Eight bytes at a time are mixed with their place before they are added up, so
    that long strings of few letters in regular patterns stay apart as well; sums
    of powers as in :func:`hash_spans` are equal for some of these.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = ends - starts
    parts = (size + 7) // 8
    first = np.cumsum(parts) - parts
    place = np.arange(parts.sum()) - np.repeat(first, parts)
    at = np.repeat(starts, parts) + 8 * place
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))[at]
    eight &= _LOW_BYTES[np.minimum(np.repeat(ends, parts) - at, 8)]
    mixed = mix(eight + mix((place + 1).astype(np.uint64) * np.uint64(_BASE)))
    return mix(np.add.reduceat(mixed, first) + size.astype(np.uint64))


class Words(NamedTuple):
    """Words of a block of texts: byte span, number of the text, hash; and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


class Block(NamedTuple):
    """Some texts of a batch: rows first..last, their bytes, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, separators: np.ndarray = BLANKS) -> Words:
        """The words between separator bytes, with A-Z lower-cased before anything else."""
        data, n = _LOWER[self.data], len(self.data)
        inside = ~separators[data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        start = np.flatnonzero(inside & (~before | edge[:n]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        text = np.searchsorted(self.offsets, start, side="right") - 1
        bounds = np.searchsorted(start, self.offsets)
        return Words(start, end, text, hash_strings(data, start, end), bounds)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into runs of texts of about ``size`` bytes; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(3) + hashes[k:k + n])
    return out
