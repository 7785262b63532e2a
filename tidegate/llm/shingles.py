"""Build each document's set of word shingles, keeping only those shared with other documents.

A shingle unique to one document cannot be in any intersection, so a similarity join needs only each set's
size and its shared shingles. Most documents have very few of these. Shingles are 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, inline

from tidegate.llm.arrays import (
    GOLDEN,
    hash_columns,
    group_indices,
    find_runs,
    stable_argsort,
    concat_ranges,
)
from tidegate.llm.buckets import BLOCKS, Buckets
from tidegate.llm.corpus import Corpus, stored
from tidegate.llm.words import Words, to_utf8_bytes, chunk_batches

# A shingle in at least this many documents of one batch is a hot key that would overload the task counting it.
FREQUENT_SHINGLE_MIN_DOCS = 6
# Maximum number of frequent shingles to broadcast. The rest are counted like ordinary shingles.
MAX_FREQUENT_SHINGLES = 500_000

Batches = Iterator[pa.RecordBatch]


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs as two arrays, sorted by shingle.

    A text with fewer than `width` words produces one shingle of all its words. A text with no words produces none.
    """
    words = Words.of(to_utf8_bytes(texts))
    offsets = words.bounds + np.arange(len(words.bounds)) * width
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes().view(np.uint64)
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded[shift : shift - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_columns(rolling_hashes[concat_ranges(offsets[:-1], counts)])
    order = stable_argsort(shingles)
    shingles = shingles[order]
    doc_idx = group_indices(counts)[order]
    run_starts, _ = find_runs(shingles, doc_idx)
    return shingles[run_starts], doc_idx[run_starts]


def _to_list_arrays(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays([0, len(column)], column) for column in columns]


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per batch: document `keys`, set `sizes`, and frequent shingles (`crowds`) with their `counts`."""

    def summarize(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            shingles, doc_idx = build_shingle_sets(batch["text"], width)
            run_starts, counts = find_runs(shingles)
            is_hot = counts >= FREQUENT_SHINGLE_MIN_DOCS
            sizes = np.bincount(doc_idx, minlength=len(batch))
            columns = _to_list_arrays(
                batch["key"].to_numpy(),
                sizes,
                shingles[run_starts[is_hot]],
                counts[is_hot],
            )
            yield pa.record_batch(columns, ["keys", "sizes", "crowds", "counts"])

    return stored(
        texts.mapInArrow(
            summarize,
            "keys array<long>, sizes array<long>, crowds array<long>, counts array<long>",
        )
    )


def _count_frequent_shingles(
    texts: DataFrame, stats: DataFrame, width: int
) -> list[np.ndarray]:
    """Return the frequent shingles and their document frequencies across the whole corpus.

    This needs a second pass because `stats` counts a shingle only in batches where it is frequent. One spread
    thinly over thousands of documents would otherwise look rare and make every pair of them a candidate.
    """
    totals = (
        stats.select(inline(arrays_zip("crowds", "counts")))
        .groupBy("crowds")
        .agg(F.sum("counts").alias("n"))
    )
    frequent = (
        totals.orderBy(desc("n"), "crowds").limit(MAX_FREQUENT_SHINGLES).toArrow()
    )
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        frequent["crowds"].to_numpy()
    )

    def count(batches: Batches) -> Batches:
        frequent_index = pd.Index(frequent_bc.value)
        counts = np.zeros(len(frequent_bc.value), np.int64)
        for batch in chunk_batches(batches):
            positions = frequent_index.get_indexer(
                build_shingle_sets(batch["text"], width)[0]
            )
            np.add.at(counts, positions[positions >= 0], 1)
        yield pa.record_batch(
            [frequent_bc.value[counts > 0], counts[counts > 0]], ["shingle", "n"]
        )

    if len(frequent):
        frequent = (
            texts.select("text")
            .mapInArrow(count, "shingle long, n long")
            .groupBy("shingle")
            .sum("n")
            .toArrow()
        )
    return [column.to_numpy() for column in frequent.columns]


def _build_shared_postings(
    texts: DataFrame, stats: DataFrame, buckets: Buckets, width: int
) -> DataFrame:
    """Return blocks of (key, shingle, level) postings, bucketed by key, for shingles in two or more documents."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _count_frequent_shingles(texts, stats, width)
    )

    def bucket_by_shingle(batches: Batches) -> Iterator[np.ndarray]:
        frequent_index = pd.Index(frequent_bc.value[0])
        for batch in chunk_batches(batches):
            shingles, doc_idx = build_shingle_sets(batch["text"], width)
            keys = batch["key"].to_numpy()
            shuffle_key = np.where(
                frequent_index.get_indexer(shingles) < 0,
                shingles,
                hash_columns(keys)[doc_idx],
            )
            yield np.column_stack([buckets.of(shuffle_key), shingles, keys[doc_idx]])

    def sort_rows(records: np.ndarray) -> np.ndarray:
        return records.take(stable_argsort(records[:, 1]), axis=0)

    def bucket_by_key(batches: Batches) -> Iterator[np.ndarray]:
        frequent_index = pd.Index(frequent_bc.value[0])
        for records in buckets.unpack(batches):
            _, shingles, keys = sort_rows(records).T
            run_starts, run_lengths = find_runs(shingles)
            positions = frequent_index.get_indexer(shingles[run_starts])
            doc_freqs = run_lengths.copy()
            doc_freqs[positions >= 0] = frequent_bc.value[1][positions[positions >= 0]]
            is_shared = doc_freqs > 1
            rows = concat_ranges(run_starts[is_shared], run_lengths[is_shared])
            levels = np.repeat(
                np.log2(doc_freqs[is_shared]).astype(np.int64), run_lengths[is_shared]
            )
            yield np.column_stack(
                [
                    buckets.of(hash_columns(keys[rows])),
                    keys[rows],
                    shingles[rows],
                    levels,
                ]
            )

    # Sorted records compress better.
    postings = texts.mapInArrow(
        lambda batches: buckets.pack(bucket_by_shingle(batches), sort_rows), BLOCKS
    )
    return buckets.shuffle(postings).mapInArrow(
        lambda batches: buckets.pack(bucket_by_key(batches), sort_rows), BLOCKS
    )


def find_shared_shingles(
    corpus: Corpus, width: int, min_shared_percent: int
) -> DataFrame:
    """Materialize the shared shingles of documents that share at least `min_shared_percent` of their shingles.

    Returns `key`, the full set `size`, the shared `shingles` from rare to frequent, and their
    `levels`, defined as floor(log2(document frequency)). Documents below the threshold are included with
    their size and empty arrays.
    """
    texts, buckets = corpus.texts(), corpus.buckets
    stats = _compute_shingle_stats(texts, width)

    def bucket_sizes(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            keys, sizes = (column.flatten().to_numpy() for column in batch.columns)
            yield np.column_stack(
                [buckets.of(hash_columns(keys)), keys, sizes, np.zeros_like(keys)]
            )

    def assemble_sets(batches: Batches) -> Batches:
        for records in buckets.unpack(batches):
            order = stable_argsort(records[:, 2])
            for column in (3, 1):
                order = order[stable_argsort(records[order, column])]
            _, keys, values, levels = records.take(order, axis=0).T
            # A document's size record has level 0, so it sorts before its shingle records.
            run_starts, run_lengths = find_runs(keys)
            sizes = values[run_starts]
            counts = np.where(
                100 * (run_lengths - 1) >= min_shared_percent * sizes,
                run_lengths - 1,
                0,
            )
            rows, offsets = concat_ranges(run_starts + 1, counts), np.append(
                0, np.cumsum(counts)
            ).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(offsets, column)
                for column in (values[rows], levels[rows].astype("i1"))
            ]
            yield pa.record_batch(
                [keys[run_starts], sizes, *lists], ["key", "size", "shingles", "levels"]
            )

    size_blocks = stats.select("keys", "sizes").mapInArrow(
        lambda batches: buckets.pack(bucket_sizes(batches)), BLOCKS
    )
    blocks = buckets.shuffle(
        _build_shared_postings(texts, stats, buckets, width).union(size_blocks)
    )
    return stored(
        blocks.mapInArrow(
            assemble_sets,
            "key long, size long, shingles array<long>, levels array<byte>",
        )
    )
