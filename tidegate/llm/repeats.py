"""Exact substring deduplication using a distributed suffix sort.

A suffix array of the whole corpus would be eight times its size, and most entries would not be duplicates.
Suffixes are therefore partitioned by *anchor*, a minimizer: the minimum hash of the byte n-grams in their
first `window` bytes. Equal windows have equal anchors, and consecutive windows usually share an anchor,
so one record can represent a *piece*: a run of a few dozen suffixes.

1. Count pieces per anchor, without shuffling their text. A piece with a unique anchor has no duplicates.
2. Sort the remaining pieces with `suffix_sort`, first map-side, which resolves heavily duplicated text
   early, and then together with all pieces of the same anchor. To avoid skew, the pieces of a hot anchor
   are split into single suffixes and partitioned by content hash.
3. Join the duplicate windows back to their documents as spans, and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, make_valid_utf8, struct

from tidegate.llm.arrays import (
    GOLDEN,
    distinct,
    hash_columns,
    sliding_int64_view,
    group_indices,
    find_runs,
    stable_argsort,
    concat_ranges,
)
from tidegate.llm.buckets import BLOCKS, Buckets, buffer_chunks
from tidegate.llm.corpus import Corpus, stored
from tidegate.llm.suffix_sort import mark_duplicate_suffixes
from tidegate.llm.words import (
    to_utf8_bytes,
    concat_with_offsets,
    hash_spans,
    chunk_batches,
)
from tidegate.operators.joins import broadcast_if_small

WINDOW_BYTES = 100
HOT_KEY_PIECES = 2_000

Batches = Iterator[pa.RecordBatch]

# Column indices of a piece record. During anchor counting, NOTE is the number of pieces the record represents.
# Afterwards it flags a confirmed duplicate, and the remaining columns hold the bytes of an unresolved piece.
BUCKET, ANCHOR, KEY, START, WINDOWS, NOTE = range(6)
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 4_000
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side logic for counting anchors and sorting suffixes (steps 1 and 2)."""

    window: int
    buckets: Buckets

    @property
    def gram(self) -> int:
        """Length in bytes of the n-grams from which a window's anchor is chosen."""
        return min(32, 1 << max(8, self.window // 3).bit_length() - 1)

    @property
    def choices(self) -> int:
        """Number of n-grams per window, which is also the maximum number of windows per piece."""
        return self.window - self.gram + 1

    @property
    def text_buckets(self) -> Buckets:
        return replace(self.buckets, numeric=False)

    def anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether it is the hash of the window's first n-gram."""
        hashes = sliding_int64_view(data).view(np.uint64) * GOLDEN
        hashes ^= hashes >> 29
        for length in (8, 16):
            if length < self.gram:
                hashes = hashes[:-length] * (GOLDEN + length) + hashes[length:]
        min_hashes, covered = hashes, 1
        while step := min(covered, self.choices - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes.view(np.int64), min_hashes == hashes[: len(min_hashes)]

    def pieces(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield piece records for the runs of consecutive windows that share an anchor."""
        buffer, offsets = concat_with_offsets(to_utf8_bytes(batch["text"]), self.window)
        data = np.frombuffer(buffer, np.uint8)
        keys = batch["key"].to_numpy()
        stops = np.maximum(offsets[1:] - self.window, offsets[:-1])
        boundaries = np.concatenate([offsets, stops])
        for begin in range(1, offsets[-1], _HASH_BATCH_SIZE):
            end = min(begin + _HASH_BATCH_SIZE, offsets[-1])
            anchors, is_leading = self.anchors(data[begin : end + self.window - 1])
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[boundaries[(boundaries >= begin) & (boundaries < end)] - begin] = (
                True
            )
            starts = np.flatnonzero(is_start)
            pieces_per_run = -(-np.diff(starts, append=len(is_start)) // self.choices)
            starts = (
                np.repeat(starts, pieces_per_run)
                + concat_ranges(0, pieces_per_run) * self.choices
            )
            # A piece may contain its own duplicate if the anchor is unchanged after its n-gram leaves the window.
            counts = np.ones(len(starts), np.int64)
            counts[
                np.searchsorted(
                    starts, np.flatnonzero(is_leading[:-1] & ~is_start[1:]), "right"
                )
                - 1
            ] = 2
            anchor = hash_columns(anchors[starts])
            pos = starts + begin
            windows = np.diff(starts, append=len(is_start))
            doc_idx = np.searchsorted(offsets, pos, "right") - 1
            columns = [
                self.buckets.of(anchor),
                anchor,
                keys[doc_idx],
                pos - offsets[doc_idx],
                windows,
                counts,
            ]
            yield np.column_stack(columns)[pos < stops[doc_idx]]

    def send_anchors(self, batches: Batches) -> Batches:
        """Pre-aggregate anchor counts per buffer. Route each anchor's first piece by anchor and spread the rest."""

        def pre_aggregate(records: np.ndarray) -> np.ndarray:
            order = stable_argsort(records[:, ANCHOR])
            run_starts, _ = find_runs(records[order, ANCHOR])
            counts = np.add.reduceat(records[order, NOTE], run_starts)
            records[:, NOTE] = 0
            records[order[run_starts], NOTE] = counts
            rest = np.flatnonzero(records[:, NOTE] == 0)
            records[rest, BUCKET] = self.buckets.of(
                hash_columns(records[rest, KEY], records[rest, START])
            )
            return records

        pieces = (
            records
            for batch in chunk_batches(batches)
            for records in self.pieces(batch)
        )
        return self.buckets.pack(map(pre_aggregate, buffer_chunks(pieces)))

    def count_anchors(self, batches: Batches) -> Batches:
        """Yield the pieces whose anchor is not unique. One piece per anchor holds the total count in `copies`."""
        for records in self.buckets.unpack(batches):
            order = stable_argsort(records[:, ANCHOR])
            run_starts, run_lengths = find_runs(records[order, ANCHOR])
            totals = np.add.reduceat(records[order, NOTE], run_starts)
            records[:, NOTE] = 0
            records[order[run_starts], NOTE] = totals
            candidates = records[np.sort(order[np.repeat(totals != 1, run_lengths)])]
            yield pa.record_batch(
                list(candidates.T[1:]), ["anchor", "key", "start", "windows", "copies"]
            )

    def sort_locally(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Sort a batch's suffixes map-side and split its pieces into confirmed duplicates and unresolved pieces."""
        width = -(-(self.choices + self.window - 1) // 8) * 8
        buffer, offsets = concat_with_offsets(to_utf8_bytes(batch["text"]), width)
        data = np.frombuffer(buffer, np.uint8)
        doc_idx = group_indices(batch["pieces"].value_lengths().to_numpy())
        start, count, anchor, is_hot = (
            f.to_numpy(zero_copy_only=False)
            for f in batch["pieces"].flatten().flatten()
        )
        key = batch["key"].to_numpy()[doc_idx]
        offset = offsets[doc_idx]
        by_offset = stable_argsort(offset + start)
        for begin in range(0, len(key), 4 * _SORT_BATCH_SIZE):
            chunk = by_offset[begin : begin + 4 * _SORT_BATCH_SIZE]
            chunk = chunk[stable_argsort(key[chunk])]
            piece = np.repeat(chunk, count[chunk])
            pos = concat_ranges((offset + start)[chunk], count[chunk])
            groups = np.repeat(distinct(anchor[chunk])[1], count[chunk])
            is_dup = mark_duplicate_suffixes(
                data[pos.min() : pos.max() + width],
                pos - pos.min(),
                groups,
                self.window,
            )

            run_starts, windows = find_runs(
                piece, is_dup, pos * (is_hot[piece] & ~is_dup)
            )
            piece = piece[run_starts]
            pos = pos[run_starts]
            is_dup = is_dup[run_starts]
            shuffle_key = np.where(
                is_dup, hash_columns(key[piece], pos - offset[piece]), anchor[piece]
            )
            hot_rows = np.flatnonzero(is_hot[piece] & ~is_dup)
            shuffle_key[hot_rows] = hash_spans(
                data, pos[hot_rows], np.full(len(hot_rows), self.window)
            )
            content = sliding_window_view(data, width)[pos]
            content *= (
                np.arange(width)
                < np.where(is_dup, 0, windows + self.window - 1)[:, None]
            )
            columns = [
                self.buckets.of(shuffle_key),
                shuffle_key,
                key[piece],
                pos - offset[piece],
                windows,
                is_dup,
            ]
            yield np.column_stack([*columns, content.view(np.int64)])

    def send_pieces(self, batches: Batches) -> Batches:
        return self.text_buckets.pack(
            rows
            for batch in chunk_batches(batches)
            for rows in self.sort_locally(batch)
        )

    def sort_pieces(self, batches: Batches) -> Batches:
        """Sort the shuffled pieces and yield the byte spans covered by duplicate windows."""
        for records in self.text_buckets.unpack(batches):
            duplicates = [records[records[:, NOTE] == 1, KEY:NOTE]]
            order = np.flatnonzero(records[:, NOTE] == 0)
            order = order[
                np.lexsort([records[order, column] for column in (START, KEY, ANCHOR)])
            ]
            run_starts, _ = find_runs(records[order, ANCHOR])
            for begin, end in pairwise(
                [*run_starts[find_runs(run_starts // _SORT_BATCH_SIZE)[0]], len(order)]
            ):
                duplicates.append(self.repeats_among(records[order[begin:end]]))
            key, start, windows = np.concatenate(duplicates).T
            yield pa.record_batch(
                [key, start, start + windows + self.window - 1], ["key", "start", "end"]
            )

    def repeats_among(self, pieces: np.ndarray) -> np.ndarray:
        """Return (key, start, length) per run of duplicate windows. Pieces must be sorted by anchor, key and start."""
        content = np.ascontiguousarray(pieces[:, NOTE + 1 :]).view(np.uint8)
        piece = group_indices(pieces[:, WINDOWS])
        shift = concat_ranges(0, pieces[:, WINDOWS])
        groups = group_indices(find_runs(pieces[:, ANCHOR])[1])[piece]
        is_dup = mark_duplicate_suffixes(
            content.ravel(), piece * content.shape[1] + shift, groups, self.window
        )
        run_starts, windows = find_runs(piece, is_dup)
        span_starts = pieces[piece[run_starts], START] + shift[run_starts]
        return np.column_stack([pieces[piece[run_starts], KEY], span_starts, windows])[
            is_dup[run_starts]
        ]


def _remove_spans(batches: Batches) -> Batches:
    for batch in chunk_batches(batches):
        texts = to_utf8_bytes(batch["text"])
        sizes, spans = [len(text) for text in texts], [[] for _ in texts]
        for row in np.flatnonzero(
            batch["spans"].is_valid().to_numpy(zero_copy_only=False)
        ):
            starts, ends = (
                np.sort(field.to_numpy())
                for field in batch["spans"][row].values.flatten()
            )
            has_gap = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, has_gap)].tolist(),
                ends[np.append(has_gap, True)].tolist(),
            )
            spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][begin:end]
                for begin, end in zip([0, *ends], [*starts, sizes[row]])
            )
        columns = [
            batch["doc_id"],
            pa.array(sizes, pa.int64()),
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_KEY_PIECES
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by byte offset. Substrings may overlap, never cross document
    boundaries, and are matched against the original input. The result is exact. `crowd` is the piece count
    above which an anchor is treated as a hot key and split across tasks; it only affects the execution plan.

    Returns each row's `doc_id`, its UTF-8 length `n_bytes`, the maximal `removed` spans (`start`, `end`), the
    `kept` bytes, and those bytes decoded as `text`, where a partially removed character becomes U+FFFD.

    Null text is treated as empty. Rows that share an ID are separate documents ordered by text, so a
    duplicate row counts as a later occurrence. Null IDs sort last. Other columns are ignored, long texts
    are never truncated, and empty input produces an empty result.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes")
    corpus = Corpus.of(docs.select("doc_id", "text"))
    buckets = corpus.buckets
    finder = _RepeatFinder(window, corpus.buckets)

    anchors = buckets.shuffle(corpus.texts().mapInArrow(finder.send_anchors, BLOCKS))
    candidate_schema = "anchor long, key long, start long, windows long, copies long"
    candidates = stored(anchors.mapInArrow(finder.count_anchors, candidate_schema))
    hot_anchors = candidates.filter(col("copies") > crowd).select(
        "anchor", lit(True).alias("crowded")
    )
    flagged = candidates.join(broadcast_if_small(hot_anchors), "anchor", "left")
    piece = struct(
        "start", "windows", "anchor", col("crowded").isNotNull().alias("crowded")
    )
    pieces = flagged.groupBy("key").agg(collect_list(piece).alias("pieces"))

    # Repartition once so that both joins reuse the same shuffle of the texts.
    texts = corpus.texts().repartition("key")
    blocks = texts.join(pieces.hint("merge"), "key").mapInArrow(
        finder.send_pieces, BLOCKS
    )
    duplicates = finder.text_buckets.shuffle(blocks).mapInArrow(
        finder.sort_pieces, "key long, start long, end long"
    )
    spans = duplicates.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    deduplicated = texts.join(spans.hint("merge"), "key", "left").mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))
