"""Exact verification of the remaining similarity join candidates, without materializing a row per pair.

Thousands of texts generated from one template can share signatures yet all fall just below the threshold.
No filter can prune those pairs. Such a group is split into *blocks* of bounded size, and two blocks that share
a signature form a *tile*, whose overlaps are computed by matrix multiplication. A set is shuffled once per block
it is compared with, rather than once per candidate pair, and a tile emits fewer edges than it has sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidegate.llm.arrays import group_indices, find_runs, stable_argsort, concat_ranges
from tidegate.llm.corpus import stored
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources.storage import release_materialized

# Upper bounds on the expected number of sets and total shingles per block.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20

_COLUMNS_AT_ONCE = 4096


def required_block_count() -> Column:
    """Return an aggregate expression for the number of blocks a group needs, given each set's `size`."""
    return ceil(
        F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))) / BLOCK_SHINGLES
    )


def count_pairwise_overlaps(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets. The sets are concatenated, with lengths `counts`."""
    order = stable_argsort(shingles)
    run_starts, doc_freqs = find_runs(shingles[order])
    run_starts = run_starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    row = group_indices(counts)[order[concat_ranges(run_starts, doc_freqs)]]
    column = group_indices(doc_freqs)
    overlaps = np.zeros((len(counts), len(counts)), np.int64)
    for start in range(0, len(doc_freqs), _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(counts), min(_COLUMNS_AT_ONCE, len(doc_freqs) - start)), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each `key` a `block` based on its most frequent signature, so a large group spans few blocks.

    Sets already connected to that signature's leader get separate blocks, which need not be compared with each other.
    """
    primary_group = F.max(
        struct("members", "signature", (col("pairs") > 0).alias("stray"))
    )
    assigned = postings.groupBy("key", "size").agg(primary_group.alias("home"))
    groups = stored(
        assigned.select(
            "key", "size", xxhash64("home.signature", "home.stray").alias("home")
        )
    )
    block_counts = stored(
        groups.groupBy("home").agg(required_block_count().alias("blocks"))
    )
    block_id = xxhash64("home", pmod(xxhash64("key"), col("blocks")))
    blocks = stored(
        groups.join(broadcast_if_small(block_counts), "home").select(
            "key", block_id.alias("block")
        )
    )
    release_materialized(groups, block_counts)
    return blocks


def _visits(postings: DataFrame) -> DataFrame:
    """Assign each `key` to the tiles (`low` and `high` block) where it may match a set in another component."""
    blocks = _assign_blocks(postings)
    block_postings = postings.join(broadcast_if_small(blocks), "key")
    block_stats = stored(
        block_postings.groupBy("signature", col("block").alias("host")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole_component"
            ),
        )
    )
    # Pair the blocks first so the block salts the join key, spreading one signature's postings over many tasks.
    block_pairs = block_stats.select("signature", col("host").alias("block")).join(
        block_stats, "signature"
    )
    candidates = block_postings.join(block_pairs, ["signature", "block"]).filter(
        "size <= most_reach AND reach >= least_size AND NOT component <=> sole_component"
    )
    tile_columns = least("block", "host").alias("low"), greatest("block", "host").alias(
        "high"
    )
    assignments = stored(candidates.select("key", *tile_columns).distinct())
    release_materialized(blocks, block_stats)
    return assignments


def spanning_links(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return materialized edges (`key`, `other`) spanning the components of similar sets that share a signature.

    Each posting has a `signature` with its `members` count, and a set's `key`, `size`, `component` and `reach`
    (the size of the largest set it could match). `pairs` is 0 if the set is connected to the signature's leader.
    `sets` has the columns `key`, `size` and `shingles`.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        keys = tile["key"].to_numpy()
        sizes = tile["size"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        overlaps = count_pairwise_overlaps(
            shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
        )
        root_keys = keys[
            find_component_roots(
                overlaps * (100 + percent) >= percent * (sizes + sizes[:, None])
            )
        ]
        return pa.table(
            {"key": keys[keys != root_keys], "other": root_keys[keys != root_keys]}
        )

    assignments = _visits(postings)
    tiles = (
        sets.select("key", "size", "shingles")
        .join(broadcast_if_small(assignments), "key")
        .groupBy("low", "high")
    )
    edges = stored(tiles.applyInArrow(verify_tile, "key long, other long"))
    release_materialized(assignments)
    return edges
