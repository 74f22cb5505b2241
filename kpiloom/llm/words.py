"""Vectorised word scanning over Arrow string columns.

Words are runs of bytes other than the six ASCII white-space characters (space, tab, line
feed, vertical tab, form feed, carriage return). All work is done on the UTF-8 bytes of many
texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A text is hashed as a polynomial in _BASE over random byte values; _INVERSE undoes a shift.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}

CHUNK_BYTES = 2 << 20
# Hashing every word takes about 40 bytes of memory per byte of text, and a worker keeps what it once
# took. Pieces of this size are as fast as larger ones.
HASHED_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result is a good hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grown(kind: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n + n // 8, factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same in every process."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _grown("base", _BASE, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _grown("inverse", _INVERSE, n + 1)[starts])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``starts[i]:starts[i] + sizes[i]`` of an array, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES,
                scan: bool = True) -> Iterator[tuple[int, "Words"]]:
    """Scan a string column in pieces of about ``max_bytes``, never splitting a text.

    Yields (index of the first text, words of the piece). A null text has no words. Without
    ``scan`` only the bytes and offsets of the piece are set.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, Words(data[offsets[first]:offsets[last]],
                           offsets[first:last + 1] - offsets[first], scan)
        first = last
    # Arrow would keep the memory of earlier columns for as long as the worker lives.
    pa.default_memory_pool().release_unused()


class Words:
    """The words of some texts: byte ranges ``starts``/``ends`` and the range of words of
    text i, ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, scan: bool = True):
        self.data, self.offsets = data, offsets
        if not scan:
            return
        self.inside = inside = _IS_WORD[data]
        before = np.empty(len(data), bool)
        after = np.empty(len(data), bool)
        if len(data):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            edges = offsets[1:-1]
            before[edges[edges < len(data)]] = False
            after[edges[edges > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def lower(self) -> "Words":
        """Lower-case A-Z, in place of the scanned bytes."""
        self.data = _LOWER[self.data]
        return self

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return hash_ranges(self.data, self.starts, self.ends)

    def suffix_classes(self, n_classes: int) -> np.ndarray:
        """A spelling class from 1 to ``n_classes`` - 1 for each word: a hash of its last four
        bytes, with short words kept apart from longer ones that end like them."""
        code = np.minimum(self.ends - self.starts, 5).astype(np.uint64)
        for back in range(1, 5):
            at = self.ends - back
            code = (code << np.uint64(8)) | np.where(at >= self.starts,
                                                     self.data[np.maximum(at, 0)], 0).astype(np.uint64)
        return (mix(code) % np.uint64(n_classes - 1)).astype(np.int64) + 1
