"""Sets of 64-bit keys as bit arrays of a fixed size: no key is missed, and a full array lets more others through."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 16 MB whatever the number of keys.
FILTER_BITS = 27


class KeyFilter:
    """The bits of a filter. They travel compressed: every executor writes what is broadcast to its disk, and a
    filter of few keys is nearly empty."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self) -> tuple:
        return unpacked, (zlib.compress(self.bits, 1),)


def unpacked(packed: bytes) -> KeyFilter:
    """A filter from its compressed bits."""
    return KeyFilter(np.frombuffer(zlib.decompress(packed, bufsize=(1 << FILTER_BITS) // 8), np.uint8))


def key_filter(keys: DataFrame) -> KeyFilter:
    """The filter of a table with the column ``key``, put together by the executors in parts of 4 KB."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table, bits = parts.toArrow(), np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for part, found in zip(table["part"].to_pylist(), table["bits"]):  # parts count from 1
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found.as_buffer(), np.uint8)
    return KeyFilter(bits)


def may_hold(keys_held: KeyFilter, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (unsigned) may be in the filter."""
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (keys_held.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
