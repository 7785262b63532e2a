"""NumPy helpers shared by the operators' executor-side code. All hashes and keys are int64."""

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a well-distributed hash for each row. The hash depends on column order."""
    state = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        state += column.view(np.uint64)
        state *= _FIRST
        state ^= state >> 29
        state += GOLDEN
    state *= _SECOND
    state ^= state >> 32
    return state.view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting the keys' high bits packed with their index is several times faster."""
    if not len(keys):
        return np.zeros(0, np.int64)
    packed = (keys - keys.min()).view(np.uint64)
    index_bits = len(keys).bit_length()
    excess_bits = max(0, int(packed.max()).bit_length() + index_bits - 64)
    packed >>= excess_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if excess_bits else order


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    order = stable_argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = group_indices(run_lengths)
    return keys[order[run_starts]], inverse


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the exact integer sum of `values` for each of `num_groups` groups."""
    totals = np.zeros(num_groups, np.int64)
    np.add.at(totals, group_ids, values.astype(np.int64, copy=False))
    return totals


def sliding_int64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each byte offset as a little-endian int64."""
    return np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
