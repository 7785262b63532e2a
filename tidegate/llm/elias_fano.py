"""Compact integer sequences that support vectorized lookups without decompression.

Each is stored as one array of 64-bit words with a short header, so it can be a slice of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from tidegate.llm.arrays import sliding_int64_view

_MAX_BIT_WIDTH = 56
# Lookup table for the position of the n-th set bit of each byte value.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<i8")


class PackedIntegers:
    """Non-negative integers below 2**56, bit-packed at the width of the largest value."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._octets = sliding_int64_view(words[1:].view(np.uint8))

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack `values` into 64-bit words. If `width` is given, keep only that many low bits of each value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        raw = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
        return np.append(
            width,
            _pack_bits(
                np.unpackbits(raw, axis=1, count=width, bitorder="little").ravel()
            ),
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self.width
        return (
            self._octets[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )


class _SelectIndex:
    """Finds the n-th set bit of a bit vector using prefix sums of per-byte popcounts."""

    def __init__(self, raw: np.ndarray):
        self._raw = raw
        self._before = np.append(0, np.cumsum(np.bitwise_count(raw), dtype=np.int64))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SELECT_IN_BYTE[
                8 * self._raw[byte_idx].astype(np.int64)
                + ranks
                - self._before[byte_idx]
            ]
        )


class EliasFano:
    """A non-decreasing sequence of n non-negative integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are stored verbatim. The high bits are unary-coded: value `i`
    sets bit `high + i`, so the zeros delimit buckets of values with equal high bits.
    """

    def __init__(self, words: np.ndarray):
        self._count, self._last, num_low_words = map(int, words[:3])
        self._low = PackedIntegers(words[3 : 3 + num_low_words])
        self._high = words[3 + num_low_words :].view(np.uint8)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode the sequence as an array of 64-bit words."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = min(
            _MAX_BIT_WIDTH, max(0, (max_value // max(1, count)).bit_length() - 1)
        )
        low = PackedIntegers.encode(values, width)
        high = np.zeros((max_value >> width) + count + 1, bool)
        high[(values >> width) + np.arange(count)] = True
        return np.concatenate([[count, max_value, len(low)], low, _pack_bits(high)])

    @cached_property
    def _one(self) -> _SelectIndex:
        return _SelectIndex(self._high)

    @cached_property
    def _zero(self) -> _SelectIndex:
        return _SelectIndex(~self._high)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._one(indexes) - indexes << self._low.width | self._low[indexes]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        indexes = np.full(len(targets), self._count)
        is_match = np.zeros(len(targets), bool)
        in_range = np.flatnonzero(targets <= self._last)
        bucket = targets[in_range] >> self._low.width
        low_bits = targets[in_range] & (1 << self._low.width) - 1
        end = self._zero(bucket) - bucket
        lower_bound = np.where(
            bucket > 0, self._zero(np.maximum(bucket - 1, 0)) + 1 - bucket, 0
        )
        active = np.flatnonzero(lower_bound < end)
        start = lower_bound[active]
        count = (end - lower_bound)[active]
        keys = low_bits[active]
        while len(active):
            half = count >> 1
            is_less = self._low[start + half] < keys
            start += is_less * (half + 1)
            count = count - is_less >> 1
            lower_bound[active], remaining = start, np.flatnonzero(count > 0)
            active = active[remaining]
            start = start[remaining]
            count = count[remaining]
            keys = keys[remaining]
        indexes[in_range], is_match[in_range] = lower_bound, (lower_bound < end) & (
            self._low[lower_bound] == low_bits
        )
        return indexes, is_match
