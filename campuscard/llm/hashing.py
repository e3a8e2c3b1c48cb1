"""Hashes of the words of many texts at once, for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20140901)
_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def in_slices(batches: Iterable[pa.RecordBatch], column: str | int = "text",
              most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        full = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        for low, high in zip([0, *full], [*full, len(batch)]):
            if high > low:
                yield batch.slice(low, high - low)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that similar ones end up far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count``, modulo 2 to the 64."""
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Finds the words of each text and gives equal words equal 64-bit hashes.

    ``lower`` ignores the case of A to Z.  Prefix sums of byte values times
    powers of a constant give every word's sum by one subtraction.  They run
    over about a megabyte at a time, so memory does not grow with the texts.
    """

    def __init__(self, lower: bool = False):
        self.values = _VALUES[_LOWER] if lower else _VALUES
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``bytes, starts, ends, hashes, first``: text ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, dtype=np.uint8)[offsets[0]:offsets[-1]] if held and offsets[-1] > offsets[0] \
            else np.zeros(0, dtype=np.uint8)
        offsets = offsets - offsets[0]
        inside = ~BLANK[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return data, starts, ends, self._hashes(data, starts, ends), np.searchsorted(starts, offsets)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, word = np.empty(len(starts), dtype=np.uint64), 0
        while word < len(starts):
            low = starts[word]
            after = max(word + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
            size = int(ends[after - 1] - low)
            if size >= len(self.up):
                self.up, self.down = _powers(_STEP, max(size, _BLOCK)), _powers(pow(_STEP, -1, 1 << 64),
                                                                                max(size, _BLOCK))
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(self.values[data[low:low + size]] * self.up[:size], out=sums[1:])
            start, end = starts[word:after] - low, ends[word:after] - low
            hashes[word:after] = (sums[end] - sums[start]) * self.down[start]
            word = after
        return mixed(hashes + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, width: int, step: int = _STEP) -> np.ndarray:
    """Hash of every run of ``width`` hashes; ``len(hashes) - width + 1`` of them."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width if count else 0):
        total *= np.uint64(step)
        total += hashes[i:i + count]
    return mixed(total)
