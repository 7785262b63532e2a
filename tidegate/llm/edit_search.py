"""Edit-distance search using a random-walk embedding, bit sampling and exact verification.

The Chakraborty-Goldenberg-Koucky (CGK) walk emits the symbol under a cursor, then advances by a random bit
that depends on the step and the symbol. Two walks misaligned by an edit quickly resynchronize, so a small
edit distance maps to a small Hamming distance, and sampled positions of the embeddings often match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tidegate.llm.arrays import hash_columns

SAMPLES_PER_WALK = 8
MAX_WALKS = 256
_TRIALS = 400
_SYMBOLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Sketcher:
    """Hashes windows of `width` symbols. `coins` is indexed by step and walk, `positions` by walk and sample."""

    width: int
    coins: np.ndarray
    positions: np.ndarray

    @classmethod
    def draw(
        cls, width: int, num_walks: int, sample_size: int, rng: np.random.Generator
    ) -> "Sketcher":
        """Create a sketcher with random walks of two steps per symbol and randomly sampled positions."""
        coins = rng.integers(-(1 << 63), 1 << 63, (2 * width, num_walks, 1)) | 1
        return cls(
            width,
            coins,
            rng.integers(2 * width, size=(sample_size, num_walks, SAMPLES_PER_WALK)),
        )

    @classmethod
    def reaching(cls, recall: float, width: int, num_edits: int) -> "Sketcher":
        """Create a sketcher with enough walks to reach `recall` on sequences with `num_edits` random edits.

        Recall is measured on simulated edits, using only the window aligned with the start of the sequence.
        Adjacent windows increase it further. Exact matches are always found.
        """
        rng = np.random.default_rng([width, num_edits])
        trials = [_generate_edited_pair(width, num_edits, rng) for _ in range(_TRIALS)]
        symbols = np.ravel(trials)
        starts = np.arange(2 * _TRIALS) * width
        for sample_size in (3, 2, 1):
            num_walks = 1
            while num_walks <= MAX_WALKS:
                sketcher = cls.draw(width, num_walks, sample_size, rng)
                keys = np.concatenate(
                    [keys for _, keys in sketcher.keys(symbols, starts)], axis=1
                )
                if (keys[:, ::2] == keys[:, 1::2]).any(axis=0).mean() >= recall:
                    return sketcher
                num_walks *= 2
        raise ValueError(
            f"No sketch reaches a recall of {recall} for {num_edits} edits in {width} words"
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start offsets with their hash keys, one column of keys per window."""
        num_steps, num_walks, _ = self.coins.shape
        table_ids = np.arange(num_walks * SAMPLES_PER_WALK).reshape(num_walks, -1, 1)
        batch_size = _SYMBOLS_PER_BATCH // (num_steps * num_walks) + 1
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            cursor = np.tile(batch, (num_walks, 1))
            max_cursor = np.minimum(batch + self.width, len(symbols)) - 1
            embedded = np.empty((num_steps, num_walks, len(batch)), np.int64)
            for step in range(num_steps):
                embedded[step] = symbols[cursor]
                cursor += (embedded[step] * self.coins[step] < 0) & (
                    cursor < max_cursor
                )
            sampled = embedded[self.positions, np.arange(num_walks)[:, None]]
            yield batch, (hash_columns(*sampled) + table_ids).reshape(-1, len(batch))


def _generate_edited_pair(
    length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Stack a random sequence and a copy with substitutions, insertions and deletions, resized to `length`."""
    original, new_symbols = rng.integers(1 << 63, size=(2, length)).tolist()
    edited = list(original)
    for symbol in new_symbols[:num_edits]:
        position, edit_type = rng.integers([len(edited), 3])
        edited[position : position + 1] = ([symbol], [symbol, edited[position]], [])[
            edit_type
        ]
    return np.array([original, (edited + new_symbols)[:length]])


def _myers_distances(pattern: Sequence[int], text: Sequence[int]) -> list[int]:
    """Return the minimum edit distance from `pattern` to a passage ending at each offset 0, 1, ... of `text`.

    Uses Myers' algorithm, which stores a column of the dynamic programming table as bit vectors of deltas.
    """
    masks: dict[int, int] = {}
    for index, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        match_mask = masks.get(symbol, 0) | v_neg
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distances.append(
            distances[-1] + (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        )
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
    return distances


def find_closest_passage(
    pattern: list[int], text: list[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the earliest best match in `text`, or None if it exceeds `max_edits`."""
    distances = _myers_distances(pattern, text)
    if (min_distance := min(distances)) > max_edits:
        return None
    end = distances.index(min_distance)
    window = text[max(0, end - len(pattern) - min_distance) : end]
    return (
        min_distance,
        end - _myers_distances(pattern[::-1], window[::-1]).index(min_distance),
        end,
    )
