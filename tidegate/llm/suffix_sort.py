"""Suffix merge sort that uses polynomial hashes to compare suffixes in logarithmic time.

All merges at the same level are vectorized together. Hashes can collide, so the result is verified
against the raw bytes, and the sort is retried with a different base if verification fails.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tidegate.llm.arrays import (
    hash_columns,
    sliding_int64_view,
    group_indices,
    find_runs,
    stable_argsort,
    concat_ranges,
)


class PrefixHashes:
    """Polynomial hashes of every prefix of a byte array, modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int):
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._prefixes[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each suffix pair's longest common prefix length, up to `depth`, assuming no hash collisions."""
        lcp = np.full(len(left), depth)
        mismatches = np.flatnonzero(~self._agree(left, right, depth))
        left = left[mismatches]
        right = right[mismatches]
        matched_len = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range(depth.bit_length() if len(mismatches) else 0)):
            probe_len = np.minimum(matched_len + (1 << bit), depth)
            matched_len = np.where(
                self._agree(left, right, probe_len), probe_len, matched_len
            )
        lcp[mismatches] = matched_len
        return lcp

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        left_hash = self._prefixes[left + length] - self._prefixes[left]
        right_hash = self._prefixes[right + length] - self._prefixes[right]
        return left_hash * self._powers[right] == right_hash * self._powers[left]


def random_bases() -> Iterator[int]:
    """Yield an infinite, deterministic sequence of odd hash bases."""
    rng = np.random.default_rng(0)
    while True:
        yield int(rng.integers(1 << 63)) | 1


def _merge_sort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int, base: int
) -> np.ndarray | None:
    """Sort consecutive buckets of suffixes and return a mask of those that duplicate an earlier suffix.

    Duplicates are dropped as they are found, so highly repetitive input is cheap. Returns None on a hash collision.
    """
    hashes = PrefixHashes(data, base)
    strings = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    is_dup = np.zeros(len(starts), bool)
    suffix = np.arange(len(starts))
    bucket = group_indices(sizes)
    run = concat_ranges(0, sizes)
    width = 1
    while len(suffix):
        pos = starts[suffix]
        offsets, lengths = find_runs(bucket, run >> 1)
        right_idx = np.flatnonzero(run & 1)
        merge_idx = group_indices(lengths)[right_idx]
        low = offsets[merge_idx]
        high = (offsets + lengths - np.bincount(merge_idx, minlength=len(offsets)))[
            merge_idx
        ]

        # Binary search the left run for the insertion point of each suffix in the right run.
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            right_pos = pos[right_idx[active]]
            left_pos = pos[mid]
            lcp = hashes.common_extension(right_pos, left_pos, depth)
            is_equal = lcp == depth
            if (strings[right_pos[is_equal]] != strings[left_pos[is_equal]]).any():
                return None
            is_dup[suffix[right_idx[active[is_equal]]]] = True
            lcp[is_equal] = 0
            is_less = data[right_pos + lcp] < data[left_pos + lcp]
            high[active[is_less]], low[active[~is_less]] = (
                mid[is_less],
                mid[~is_less] + 1,
            )
            active = active[~is_equal & (low[active] < high[active])]

        sort_keys = 2 * np.arange(len(suffix)) + 1
        sort_keys[right_idx] = 2 * low
        retained = np.flatnonzero(~is_dup[suffix])
        merged = retained[stable_argsort(sort_keys[retained])]
        width = 2 * width
        is_done = sizes[bucket[merged]] <= width
        done, pending = merged[is_done], merged[~is_done]
        adjacent = np.flatnonzero(np.diff(bucket[done]) == 0)
        if (strings[pos[done[adjacent]]] >= strings[pos[done[adjacent + 1]]]).any():
            return None
        suffix = suffix[pending]
        bucket = bucket[pending]
        run = run[pending] >> 1
    return is_dup


def mark_duplicate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> np.ndarray:
    """Return a mask of the suffixes whose first `depth` bytes match a suffix listed earlier in the same group.

    `groups` must be small non-negative integers, and `depth` must be at least 8. As in most suffix sorters,
    suffixes are bucketed by their leading bytes before any pairwise comparison.
    """
    bucket_keys = groups << 10 | hash_columns(sliding_int64_view(data)[starts]) & 1023
    order = stable_argsort(bucket_keys)
    bucket_starts, sizes = find_runs(bucket_keys[order])
    candidates = order[concat_ranges(bucket_starts[sizes > 1], sizes[sizes > 1])]
    is_dup = np.zeros(len(starts), bool)
    if not len(candidates):
        return is_dup
    for base in bases or random_bases():
        if (
            mask := _merge_sort(data, starts[candidates], sizes[sizes > 1], depth, base)
        ) is not None:
            is_dup[candidates] = mask
            return is_dup
    raise ArithmeticError("The hashes collided with every base given")
