"""Word hashing over Arrow batches, a bounded stretch of text at a time.

Texts are joined into one byte array and every word's hash follows from running sums, so no
Python code runs for each word. A stretch holds about a megabyte, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STRETCH_BYTES = 1 << 20
_rng = np.random.default_rng(20150131)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


@dataclass
class Stretch:
    """Some texts of a batch: rows first..last-1, their bytes and their words.

    ``starts`` and ``ends`` delimit words in ``data``; ``row`` is each word's text, counted
    from ``first``; ``per_row`` counts the words of each text.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    per_row: np.ndarray

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data) + 1
        total = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[self.data] * _powers(_STEP, n)[:-1], out=total[1:], dtype=np.uint64)
        return total, _powers(_UNSTEP, n)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``longest`` bytes."""
        if not hasattr(self, "_sums"):
            self._sums = self.sums()
        total, undo = self._sums
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((total[ends] - total[self.starts]) * undo[self.starts] + (ends - self.starts).astype(np.uint64))


def stretches(texts: pa.Array, most: int = STRETCH_BYTES) -> Iterator[Stretch]:
    """The texts of a batch in order; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        solid = np.zeros(len(part) + 2, bool)
        solid[1:-1] = ~_SPACE[part]
        # A word also ends where its text does, so a boundary between texts splits a run.
        before, after = solid[:-1].copy(), solid[1:].copy()
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        row = np.searchsorted(own, starts, "right") - 1
        yield Stretch(first, last, part, own, starts, ends, row, np.bincount(row, minlength=last - first))
        first = last


_EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``starts`` to ``ends`` of ``data``; case counts."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT[data] * _powers(_STEP, len(data) + 1)[:-1], out=total[1:], dtype=np.uint64)
    undo = _powers(_UNSTEP, len(data) + 1)
    return mix((total[ends] - total[starts]) * undo[starts] + (ends - starts).astype(np.uint64))
