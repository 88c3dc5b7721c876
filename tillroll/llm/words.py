"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. A word's hash is a polynomial over its bytes, so the hashes of all words
of a block of texts come from one running sum over the block's bytes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_FACTORS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64, grown when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full((2, n), _BASE, dtype=np.uint64)
            steps[1] = pow(_BASE, -1, 1 << 64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up, self.down


_powers = _Powers()


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, bytes, row offsets) of runs of ``texts`` of about ``size`` bytes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words begin (one entry more)."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~_SEPARATOR[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # a text's first byte never continues a word
    fresh[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends + 1] - total[begins]) * down[begins]), np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, its sorted distinct hashes of ``size`` consecutive words.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    count = max(len(words) - size + 1, 0)
    joined = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        joined += words[k:k + count] * _FACTORS[k]
    joined = mix(joined)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(joined[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            short = (words[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield joined[:0]
