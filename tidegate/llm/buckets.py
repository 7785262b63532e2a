"""Shuffle billions of small integer records as compressed blocks, with one row per block instead of per record.

A task yields records as the rows of int64 matrices, with the bucket ID in the first column.
`Buckets.pack` serializes them into Spark rows, `Buckets.shuffle` co-locates each bucket's rows, and
`Buckets.unpack` deserializes them one bucket at a time in the downstream task. The bucket count scales with
the corpus size, so a bucket fits in memory regardless of partition size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id

from tidegate.llm.arrays import find_runs, stable_argsort

BLOCKS = "bucket long, records int, block binary"
TEXT_BYTES_PER_BUCKET = 4 << 20
BUFFER_BYTES = 24 << 20
# With more destinations than this, a buffer would yield tiny blocks, so the shuffle runs in multiple stages.
FAN_OUT = 2048

Combiner = Callable[[np.ndarray], np.ndarray]


def buffer_chunks(
    chunks: Iterable[np.ndarray], size: float = BUFFER_BYTES
) -> Iterator[np.ndarray]:
    """Concatenate consecutive record matrices until they reach `size` bytes. Never yields an empty matrix."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= size:
            merged = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        merged, buffer = np.concatenate(buffer), []
        yield merged


@dataclass(frozen=True)
class Buckets:
    """Partitions records into `count` buckets, distributed evenly across `partitions` tasks.

    Numeric data compresses best with its bytes grouped by significance; disable `numeric` for text records.
    """

    count: int
    partitions: int
    fan_out: int
    numeric: bool = True

    @classmethod
    def for_text(cls, spark: SparkSession, text_bytes: int) -> "Buckets":
        """Create enough buckets for the records produced from `text_bytes` bytes of text."""
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            partitions * (text_bytes // (TEXT_BYTES_PER_BUCKET * partitions) + 1),
            partitions,
            FAN_OUT,
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket ID using its high bits."""
        return (hashes >> 32 & 0xFFFFFFFF) * self.count >> 32

    def pack(
        self, chunks: Iterable[np.ndarray], combine: Combiner | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Serialize records using the `BLOCKS` schema. `combine` may pre-aggregate or reorder each buffer."""
        return self._pack(chunks, combine, self._spans()[0])

    def shuffle(
        self,
        blocks: DataFrame,
        combine: Combiner | None = None,
        split: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition and sort blocks by bucket. Each bucket goes to a single task unless `split` is given.

        `split` lists the buckets to keep and the number of `tasks` to spread each one across. Its columns are
        joined onto the blocks.
        """
        for span in self._spans()[1:]:
            blocks = self._relay(blocks, combine, span)
        partition_key = col("bucket")
        if split is not None:
            # Salt by source partition ID so that a retried task routes its records the same way.
            blocks = blocks.withColumn("sender", spark_partition_id()).join(
                split, "bucket"
            )
            partition_key += F.hash(col("sender") % col("tasks"))
        repartitioned = blocks.repartitionById(
            self.partitions, pmod(partition_key, self.partitions).cast("int")
        )
        return repartitioned.sortWithinPartitions("bucket")

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one matrix per bucket containing all of its records."""
        for _, chunks in self.stream(batches):
            yield from buffer_chunks(chunks, math.inf)

    def stream(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each bucket ID with an iterator that decodes its records one block at a time."""
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[i].to_numpy() for i in (0, 1)), batch["block"])
        )
        for bucket, blocks in groupby(rows, itemgetter(0)):
            yield int(bucket), (
                self._decode(block.as_buffer(), num_records)
                for _, num_records, block in blocks
            )

    def _spans(self) -> list[int]:
        """Return the number of adjacent buckets that share a block at each shuffle stage."""
        num_stages = max(1, math.ceil(math.log(self.count, self.fan_out)))
        return [
            math.ceil(self.count ** (1 / num_stages)) ** stage
            for stage in reversed(range(num_stages))
        ]

    def _relay(
        self, blocks: DataFrame, combine: Combiner | None, span: int
    ) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, chunks in self.stream(batches):
                yield from self._pack(chunks, combine, span)

        return (
            blocks.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(repack, BLOCKS)
        )

    def _pack(
        self, chunks: Iterable[np.ndarray], combine: Combiner | None, span: int
    ) -> Iterator[pa.RecordBatch]:
        for records in buffer_chunks(chunks):
            records = combine(records) if combine else records
            targets = records[:, 0] // span
            order = stable_argsort(targets)
            run_starts, counts = find_runs(targets[order])
            blocks = [
                self._encode(records.take(order[i : i + n], axis=0))
                for i, n in zip(run_starts, counts)
            ]
            columns = [
                targets[order[run_starts]],
                counts.astype(np.int32),
                pa.array(blocks, pa.binary()),
            ]
            yield pa.record_batch(columns, ["bucket", "records", "block"])

    def _encode(self, records: np.ndarray) -> bytes:
        raw = records.view(np.uint8)
        compressed = pa.compress(
            np.ascontiguousarray(raw.T if self.numeric else raw), "zstd", asbytes=True
        )
        return raw.shape[1].to_bytes(4) + compressed

    def _decode(self, block: pa.Buffer, num_records: int) -> np.ndarray:
        row_bytes = int.from_bytes(block[:4])
        raw = np.frombuffer(
            pa.decompress(
                block[4:], int(num_records) * row_bytes, "zstd", asbytes=True
            ),
            np.uint8,
        )
        rows = (
            raw.reshape(row_bytes, num_records).T
            if self.numeric
            else raw.reshape(num_records, row_bytes)
        )
        return rows.reshape(-1).view(np.int64).reshape(num_records, -1)
