"""Uniform random shuffle into shards of exact sizes, using a single exchange of the rows.

The number of rows each source partition sends to each target is sampled from the distribution induced by a
uniform permutation: a hypergeometric communication matrix. Each source permutes its rows and splits them by
its matrix row; each target permutes the rows it receives (Gustedt, "Efficient Sampling of Random
Permutations"). A target is a *cell*, a contiguous slot range in one shard, so no task holds a whole shard. The
matrix is never materialized: each task derives its own row by bisecting the sources, using shared seeds.
"""

import math
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    floor,
    lit,
    struct,
    xxhash64,
)

from tidegate.llm.arrays import group_indices, find_runs
from tidegate.llm.corpus import stored, unique_column_name
from tidegate.sources.storage import replace_table

SOURCE_ROWS = 1 << 20


def even_split(total: int, num_parts: int) -> np.ndarray:
    """Split `total` into `num_parts` sizes that differ by at most one, largest first."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts without replacement. The method is exact for any population size.

    Starts with a Bernoulli sample, then corrects the surplus or shortfall (about the square root of the
    sample size) in the same way. Every step treats items symmetrically, so all subsets are equally likely.
    """
    sampled = np.zeros_like(population)
    while residual := sample_size - sampled.sum():
        pool = population - sampled if residual > 0 else sampled
        sampled += np.sign(residual) * rng.binomial(pool, abs(residual) / pool.sum())
    return sampled


def sample_matrix_row(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return row `source` of the random communication matrix with the given row and column sums."""
    low = 0
    high = len(source_sizes)
    counts = target_sizes
    while high - low > 1:
        mid = (low + high) // 2
        left = sample_hypergeometric(
            counts,
            source_sizes[low:mid].sum(),
            np.random.default_rng([seed, low, high]),
        )
        low, high, counts = (
            (low, mid, left) if source < mid else (mid, high, counts - left)
        )
    return counts


def _get_source_partitions(
    docs: DataFrame, name: str
) -> tuple[DataFrame, pa.Table] | None:
    """Return the rows tagged with their file position, and the source partitions; None if positions skip or repeat.

    A source is a row range within a file. Unlike a Spark partition, it is stable across jobs and retries.
    """
    meta = docs.metadataColumn("_metadata")
    range_idx = floor(meta.row_index / SOURCE_ROWS)
    source = xxhash64(meta.file_path, range_idx).alias("source")
    row = (meta.row_index % SOURCE_ROWS).alias("row")
    is_gapless = (count_distinct("row") == F.count("*")) & (
        F.max("row") + 1 == F.count("*")
    )
    positions = docs.select(
        meta.file_path.alias("file"), range_idx.alias("stretch"), source, row
    )
    sizes = positions.groupBy("file", "stretch", "source").agg(
        F.count("*").alias("size"), is_gapless.alias("gapless")
    )
    sources = sizes.toArrow().sort_by([("file", "ascending"), ("stretch", "ascending")])
    return (
        (docs.withColumn(name, struct(source, row)), sources)
        if all(sources["gapless"].to_pylist())
        else None
    )


def _shard_assignment(
    position: Column, sources: pa.Table, shards: int, seed: int
) -> Column:
    """Return a struct column with each row's `shard`, the `first_slot` of its cell and its global row `number`."""
    sizes = sources["size"].to_numpy()
    index = {key: i for i, key in enumerate(sources["source"].to_pylist())}
    cells_per_shard = math.isqrt(int(sizes.sum())) // shards + 1
    cell_sizes = np.array(
        [even_split(size, cells_per_shard) for size in even_split(sizes.sum(), shards)]
    )
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
    source_offsets = sizes.cumsum() - sizes

    @arrow_udf("shard int, first_slot long, number long")
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_source, row_cells = None, None
        for keys, rows in batches:
            keys, rows = keys.to_numpy(), rows.to_numpy()
            cell, row_number = np.empty((2, len(rows)), np.int64)
            for start, count in zip(*find_runs(keys)):
                source = index[keys[start]]
                run = slice(start, start + count)
                if source != cached_source:
                    ids = group_indices(
                        sample_matrix_row(source, sizes, cell_sizes.ravel(), seed)
                    )
                    cached_source = source
                    row_cells = np.random.default_rng(
                        [seed, source, source + 1]
                    ).permutation(ids)
                cell[run], row_number[run] = (
                    row_cells[rows[run]],
                    source_offsets[source] + rows[run],
                )
            columns = [
                (cell // cells_per_shard).astype(np.int32),
                first_slots[cell],
                row_number,
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot", "number"])

    return assign_cells(position.source, position.row)


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assign each row a random zero-based `shard` and a contiguous zero-based `slot` within that shard.

    Shard sizes differ by at most one row, and every permutation is equally likely. The result is deterministic
    for the same files and seed. Input that is not a plain scan of whole Parquet files is materialized first.

    Column values are never inspected, so nulls, long texts and duplicate rows need no special handling.
    Existing `shard` or `slot` columns are overwritten. Empty input produces an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    name = unique_column_name(docs, "place")
    source_info = None
    with suppress(AnalysisException):
        source_info = _get_source_partitions(docs, name) if docs.inputFiles() else None
    indexed, sources = source_info or _get_source_partitions(stored(docs), name)
    assigned = indexed.withColumn(
        name, _shard_assignment(col(name), sources, shards, seed)
    )
    target = col(name)
    cell_window = Window.partitionBy(target.shard, target.first_slot)
    rank = F.row_number().over(
        cell_window.orderBy(xxhash64(lit(seed), target.number), target.number)
    )
    return assigned.withColumns(
        {"shard": target.shard, "slot": target.first_slot + rank - 1}
    ).drop(name)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows partitioned by shard. Each file holds whole cells sorted by slot, avoiding another shuffle."""
    replace_table(sharded.sortWithinPartitions("shard", "slot"), path, ["shard"])
