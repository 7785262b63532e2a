"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Items are bucketed by length. For each bucket, a sliding window of that size is embedded and hashed at every
word of a document (`edit_search`). Its keys retrieve candidate items, which are verified by exact edit distance.
A window is pruned only if it provably has no match: each edit breaks at most two word bigrams, so a match
retains most of an item's bigrams. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidegate.llm.arrays import (
    hash_columns,
    group_indices,
    find_runs,
    stable_argsort,
    concat_ranges,
)
from tidegate.llm.corpus import stored, unique_column_name, sanitized_text
from tidegate.llm.edit_search import Sketcher, find_closest_passage
from tidegate.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    normalize_texts,
    chunk_batches,
)

# Items are indexed and sent to the executors in blocks of about this size; each block costs one document scan.
BLOCK_BYTES = 4 << 20
# The embedding distorts long sequences too much, so longer items are split into parts for lookup. At least one
# part has an edit rate no higher than the full item's. Candidates are still verified against the full item.
PART_WORDS = 128

_CLASS_RATIO = 1.25
_LEAKS = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "edits", "first_word", "end_word")]
    )
)


@dataclass(frozen=True)
class LeakTolerance:
    """Match thresholds. A passage is a leak if its edit distance is at most `percent` of the item's word count.

    `recall` is the minimum fraction of passages detected at exactly that limit; closer matches have higher recall.
    """

    percent: int = 20
    recall: float = 0.98

    def __post_init__(self):
        if not (0 <= self.percent < 50 and 0 < self.recall <= 1):
            raise ValueError(
                "The percentage must be under 50, and the recall between 0 and 1"
            )


@dataclass(frozen=True)
class _LengthBucket:
    """Locality-sensitive hash (LSH) tables for benchmark items of similar length."""

    sketcher: Sketcher
    keys: np.ndarray
    items: np.ndarray
    longest: int
    least_pairs: int

    def windows(self, bigram_positions: np.ndarray, num_words: int) -> np.ndarray:
        """Return the start offsets of windows that contain enough of this bucket's bigrams."""
        if self.least_pairs < 1:
            return np.arange(num_words)
        last_positions = bigram_positions[self.least_pairs - 1 :]
        max_starts = bigram_positions[: len(last_positions)]
        min_starts = np.maximum(
            last_positions + 2 - self.longest, np.append(-1, max_starts)[:-1] + 1
        )
        return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))

    def candidates(
        self, symbols: np.ndarray, windows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the (item, window) pairs that share a hash key, encoded as `item * len(symbols) + start`."""
        for starts, keys in self.sketcher.keys(symbols, windows):
            lower_bounds = np.searchsorted(self.keys, keys)
            table, window = np.nonzero(
                self.keys.take(lower_bounds, mode="clip") == keys
            )
            counts = (
                np.searchsorted(self.keys, keys[table, window], "right")
                - lower_bounds[table, window]
            )
            items = self.items[
                concat_ranges(lower_bounds[table, window], counts)
            ].astype(np.int64)
            yield np.unique(items * len(symbols) + np.repeat(starts[window], counts))


class _BenchmarkIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: LeakTolerance):
        words = Words.of(normalize_texts(items["text"]), PUNCTUATION_TRANSLATION)
        self.ids = items["item_id"].to_pylist()
        self.symbols = words.hashes()
        self.bounds = words.bounds
        self.edits = words.counts * tolerance.percent // 100
        # Bitmasks indexed by bigram hash: each length bucket sets one bit for the bigrams in its items.
        self.pair_marks = np.zeros(16 << len(self.symbols).bit_length(), np.uint8)
        self.classes = []
        num_parts = -(-words.counts // PART_WORDS)
        item = group_indices(num_parts)
        part = concat_ranges(0, num_parts)
        bigram_slots = self._pair_slots(self.symbols)
        starts, ends = (
            self.bounds[item] + words.counts[item] * (part + step) // num_parts[item]
            for step in (0, 1)
        )
        bucket_ids = np.floor(np.log(ends - starts) / math.log(_CLASS_RATIO))
        for i, bucket_id in enumerate(np.unique(bucket_ids)):
            members, part_starts, lengths = (
                column[bucket_ids == bucket_id]
                for column in (item, starts, ends - starts)
            )
            self.pair_marks[bigram_slots[concat_ranges(part_starts, lengths - 1)]] |= (
                1 << i % 8
            )
            self.classes.append(
                self._length_class(members, part_starts, lengths, tolerance)
            )

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return hash_columns(symbols[:-1], symbols[1:]) & len(self.pair_marks) - 1

    def _length_class(
        self,
        members: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tolerance: LeakTolerance,
    ) -> _LengthBucket:
        max_edits = lengths * tolerance.percent // 100
        sketcher = Sketcher.reaching(
            tolerance.recall, int(lengths.min()), int(max_edits.max())
        )
        keys = np.concatenate(
            [keys for _, keys in sketcher.keys(self.symbols, starts)], axis=1
        ).ravel()
        order = stable_argsort(keys)
        items = members[order % len(members)].astype(np.int32)
        return _LengthBucket(
            sketcher,
            keys[order],
            items,
            lengths.max(),
            (lengths - 1 - 2 * max_edits).min(),
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the closest matching passage for every item it leaks."""
        words = Words.of(normalize_texts(texts), PUNCTUATION_TRANSLATION)
        symbols = words.hashes()
        masks = self.pair_marks[self._pair_slots(symbols)]
        hits = np.flatnonzero(masks != 0)
        candidates = [np.zeros(0, np.int64)]
        for i, bucket in enumerate(self.classes):
            candidates += bucket.candidates(
                symbols,
                bucket.windows(hits[masks[hits] >> i % 8 & 1 == 1], len(symbols)),
            )
        items, starts = np.divmod(
            np.sort(np.concatenate(candidates)), max(1, len(symbols))
        )
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        lengths = np.diff(self.bounds)[items]

        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for run_start, count in zip(
            *find_runs(items, text_ids, np.cumsum(np.diff(starts, prepend=0) > lengths))
        ):
            item, row, length = (
                items[run_start],
                text_ids[run_start],
                lengths[run_start],
            )
            begin = max(
                words.bounds[row], starts[run_start] - length - self.edits[item]
            )
            end = min(words.bounds[row + 1], starts[run_start + count - 1] + 2 * length)
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]].tolist()
            if passage := find_closest_passage(
                pattern, symbols[begin:end].tolist(), self.edits[item]
            ):
                match = (
                    passage[0],
                    *(begin - words.bounds[row] + offset for offset in passage[1:]),
                )
                best_matches[row][item] = min(match, best_matches[row].get(item, match))
        return [
            [(self.ids[item], *passage) for item, passage in leaks.items()]
            for leaks in best_matches
        ]

    def leaks(self) -> Column:
        """Return a column that applies `search` to `text` through an Arrow UDF."""

        @arrow_udf(from_arrow_type(_LEAKS))
        def leaks(texts: pa.Array) -> pa.Array:
            chunks = chunk_batches([pa.record_batch([texts], ["text"])], 4 << 20)
            return pa.array(
                [matches for chunk in chunks for matches in self.search(chunk["text"])],
                _LEAKS,
            )

        return leaks(sanitized_text())


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: LeakTolerance, name: str
) -> DataFrame:
    items = stored(
        benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    )
    num_blocks = (
        items.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0] // BLOCK_BYTES
        + 1
    )
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        leaks = _BenchmarkIndex(block_items, tolerance).leaks()
        docs = (
            stored(docs).withColumn(name, concat(name, leaks))
            if block
            else docs.withColumn(name, leaks)
        )
    return docs


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: LeakTolerance = LeakTolerance()
) -> DataFrame:
    """Return each row's `doc_id` and its `leaks` of `benchmark` (`item_id`, `text`), sorted by item.

    Each leak holds the `item_id`, the exact number of `edits`, and the passage's `first_word` and `end_word`.
    Ties go to the earliest passage. Matching ignores case and punctuation.

    Null text is treated as empty, and items with no words never match. Benchmark items are deduplicated. Each row
    is searched independently and in full, even if its ID is null or duplicated. Other columns are ignored. An
    empty benchmark produces no leaks, and empty input produces an empty result.
    """
    with_leaks = _with_leaks(
        docs.select("doc_id", "text"), benchmark, tolerance, "leaks"
    )
    return with_leaks.select("doc_id", sort_array("leaks").alias("leaks"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: LeakTolerance = LeakTolerance()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, tolerance, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )
