"""Words and their hashes for many texts at once, as numpy arrays inside Spark tasks.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return (``[^\\x20\\x09-\\x0D]+``). Words are hashed with a polynomial over
their bytes modulo 2**64, taken from one running sum per slice of texts, so the cost is a
few array operations per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the arrays below (about 40 times this).
SLICE_BYTES = 1 << 19

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: An odd multiplier and its inverse modulo 2**64: powers of one undo powers of the other.
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count`` (at least); grown on demand and kept."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < count:
        steps = np.full(max(count, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        kept = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return kept


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, from one running sum."""
    inverse = pow(base, -1, 1 << 64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values))[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others (a bijection)."""
    h = hashes ^ (hashes >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """Words of consecutive texts: ``data[starts[i]:ends[i]]`` is word i; text t has words
    ``first[t]`` to ``first[t + 1]``. A null text has no words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Find the words of a column of strings; ``lower`` turns A-Z into a-z first."""
        raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        data = np.frombuffer(raw.buffers()[2], dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        offsets = offsets - low
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_BLANK[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before, after = inside[:-1], inside[1:]
        starts = np.flatnonzero(after & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~after))
        return cls(_LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Position of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return spans_hash(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
