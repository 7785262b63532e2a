"""Exact Jaccard similarity join on word shingles, using prefix filtering over token combinations.

Shingles are sorted by ascending frequency. Two similar sets must share a token in their prefixes, but a
frequent token generates too many candidate pairs. Frequent tokens are therefore indexed only in combinations
of two or three, and the prefix is extended so that a match is still guaranteed (Wang et al., "Local Similarity
Search for Unstructured Text"). Sets that share such a *signature* are verified by comparing their shingles.

Only connected components are needed, so sets are first compared with one leader per signature. This keeps the
cost linear for thousands of near duplicates. New leaders are chosen only while each round halves the remaining
comparisons. Candidates that are still unconnected are verified in `tiles`, so no link between groups is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tidegate.llm.arrays import hash_columns, find_runs, stable_argsort, concat_ranges
from tidegate.llm.buckets import buffer_chunks
from tidegate.llm.corpus import Corpus, stored
from tidegate.llm.shingles import find_shared_shingles
from tidegate.llm.tiles import spanning_links
from tidegate.operators.graphs import connected_components
from tidegate.operators.joins import broadcast_if_small, fits_broadcast
from tidegate.sources.storage import release_materialized

LINKS_PER_BLOCK = 500_000
# At or below this many unconnected pairs per posting, switch from choosing new leaders to tiled verification.
PAIRS_PER_POSTING = 8


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Shingles that occur in at least `2 ** common_levels[0]` documents are combined in pairs, those from the next
    level up in triples, and so on. This affects only the execution plan, not the result.
    """

    width: int = 5
    percent: int = 75
    common_levels: tuple[int, ...] = (5, 14)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage between 1 and 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return -(-size * self.percent // 100)

    def signatures(
        self, size: int, shingles: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, the maximum size of a set that can first match on it.

        Sizes are grouped into power-of-two bands, and two sets are matched in the smaller set's band.
        """
        bands = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        parts = [
            part
            for band in bands
            for part in self._in_band(size, shingles, levels, band)
        ]
        hashes, mismatches = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort([mismatches, hashes])
        best_idx = order[find_runs(hashes[order])[0]]
        return (
            hashes[best_idx],
            (100 + self.percent) * (size - mismatches[best_idx]) // self.percent - size,
        )

    def _in_band(
        self, size: int, shingles: np.ndarray, levels: np.ndarray, band: int
    ) -> Iterator[tuple]:
        """Yield the prefix's combination hashes, each with its unmatched token count assuming no earlier match.

        Tokens are combined only within buckets, which keeps the number of combinations linear. A bucket of
        `k`-token combinations can leave `k - 1` matching tokens undetected, so the number of buckets is
        limited by the band's smallest set.
        """
        num_classes = len(self.common_levels)
        num_buckets = (self.least_overlap(1 << band) - 1) // max(
            1, num_classes * (num_classes + 1) // 2
        )
        extra_tokens = np.searchsorted(self.common_levels, levels, "right") * (
            num_buckets > 0
        )
        bucket = extra_tokens * num_buckets + shingles % max(1, num_buckets)
        order = stable_argsort(bucket)
        rank = np.empty(len(order), np.int64)
        rank[order] = concat_ranges(0, find_runs(bucket[order])[1])
        ends_combination = rank >= extra_tokens
        mismatches = (
            size - len(shingles) + np.cumsum(ends_combination) - ends_combination
        )
        in_prefix = (
            ends_combination & (mismatches <= size - self.least_overlap(size))
        )[order]
        shingles = shingles[order]
        extra_tokens = extra_tokens[order]
        rank = rank[order]
        mismatches = mismatches[order]
        for num_extra in range(num_classes + 1):
            token_idx = np.flatnonzero(in_prefix & (extra_tokens == num_extra))
            hashes = shingles[token_idx]
            unmatched = mismatches[token_idx]
            for _ in range(num_extra if len(token_idx) else 0):
                num_prior = rank[token_idx]
                token_idx = concat_ranges(token_idx - num_prior, num_prior)
                hashes = hash_columns(np.repeat(hashes, num_prior), shingles[token_idx])
                unmatched = np.repeat(unmatched, num_prior)
            yield hashes, unmatched


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative document per distinct set, and links (`key`, `other`) from its duplicates to it."""

    @arrow_udf("binary")
    def digest(shingles: pa.Array) -> pa.Array:
        return pa.array(
            [
                blake2b(row.values.to_numpy(), digest_size=16).digest()
                for row in shingles
            ],
            pa.binary(),
        )

    digests = stored(
        sets.filter(F.size("shingles") == col("size")).select(
            "key", digest("shingles").alias("digest")
        )
    )
    # Materialize the aggregate before joining to it, so that Spark can split skewed partitions.
    min_keys = stored(digests.groupBy("digest").agg(F.min("key").alias("other")))
    duplicates = stored(
        digests.join(broadcast_if_small(min_keys), "digest")
        .filter("key != other")
        .select("key", "other")
    )
    release_materialized(digests, min_keys)
    return (
        sets.join(broadcast_if_small(duplicates.select("key")), "key", "left_anti"),
        duplicates,
    )


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    columns = ["signature", "key", "size", "reach"]

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for key, size, *lists in zip(
                batch["key"].to_pylist(), batch["size"].to_pylist(), *batch.columns[2:]
            ):
                hashes, max_match_sizes = similarity.signatures(
                    size, *(column.values.to_numpy() for column in lists)
                )
                yield np.column_stack(
                    [
                        hashes,
                        np.full_like(hashes, key),
                        np.full_like(hashes, size),
                        max_match_sizes,
                    ]
                )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(chunk.T), columns)
            for chunk in buffer_chunks(generate_postings(batches), 1 << 22)
        )

    return sets.select("key", "size", "shingles", "levels").mapInArrow(
        index_partition, " long, ".join(columns) + " long"
    )


def _get_unresolved_postings(
    postings: DataFrame, components: DataFrame | None
) -> DataFrame:
    """Return the postings that could still merge two components, each with its signature's `leader`.

    The leader is the member with the largest `reach - size`, which is the most likely to match the others.
    `pairs` is an upper bound on the comparisons involving a posting outside the leader's component.
    """
    labelled = postings.withColumn("component", col("key"))
    if components is not None:
        with_components = postings.join(
            broadcast_if_small(components.withColumnRenamed("node", "key")),
            "key",
            "left",
        )
        labelled = with_components.withColumn("component", coalesce("component", "key"))
    leader_score = shiftleft(col("reach") - col("size"), 24) + pmod(
        xxhash64("key"), lit(1 << 24)
    )
    signature_stats = labelled.groupBy("signature").agg(
        max_by("key", leader_score).alias("leader"),
        max_by("component", leader_score).alias("led"),
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("component") != F.max("component")).alias("divided"),
    )
    unresolved_signatures = stored(
        signature_stats.filter("divided AND most_reach >= least_size")
    )
    joined = labelled.join(broadcast_if_small(unresolved_signatures), "signature")
    num_pairs = (
        when(col("component") != col("led"), col("members")).otherwise(0).alias("pairs")
    )
    candidates = joined.filter("size <= most_reach AND reach >= least_size")
    unresolved = stored(
        candidates.select(
            *postings.columns, "component", "leader", "members", num_pairs
        )
    )
    release_materialized(unresolved_signatures)
    return unresolved


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs (`key`, `other`) that meet the Jaccard similarity threshold."""

    def alias_sets(key_col: str) -> DataFrame:
        return sets.select(
            col("key").alias(key_col),
            struct("size", "shingles").alias(f"{key_col}_set"),
        )

    candidates = stored(pairs.distinct())
    # Broadcasting a small candidate table filters the sets during the scan, so only the needed ones are shuffled.
    is_small = fits_broadcast(candidates)
    others = (
        alias_sets("other").join(broadcast(candidates), "other", "left_semi")
        if is_small
        else alias_sets("other")
    )
    joined = (
        alias_sets("key")
        .join(broadcast(candidates) if is_small else candidates, "key")
        .join(others.hint("merge"), "other")
    )
    overlap = F.size(array_intersect("key_set.shingles", "other_set.shingles")).cast(
        "long"
    )
    is_similar = overlap * (100 + percent) >= percent * (
        col("key_set.size") + col("other_set.size")
    )
    links = stored(joined.filter(is_similar).select("key", "other"))
    release_materialized(candidates)
    return links


def _find_components(links: DataFrame) -> DataFrame:
    block = pmod(xxhash64("node"), lit(links.count() // LINKS_PER_BLOCK + 1))
    return connected_components(
        links.withColumnRenamed("key", "node"), [block.alias("block")]
    )


def _estimate_workload(unresolved: DataFrame) -> tuple[int, float | None]:
    """Return the number of unresolved postings and an upper bound on their remaining comparisons."""
    return tuple(unresolved.agg(count("*"), F.sum(col("pairs").cast("double"))).first())


def _materialize_unresolved_sets(sets: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Materialize the sets that have an unresolved posting, to avoid rescanning the others."""
    keys = stored(unresolved.select("key").distinct())
    unresolved_sets = stored(
        sets.select("key", "size", "shingles").join(
            broadcast_if_small(keys), "key", "left_semi"
        )
    )
    release_materialized(keys)
    return unresolved_sets


def _cluster_documents(
    corpus: Corpus, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the `size` of every `key`, and the `component` of every `node` except each component's minimum."""
    all_sets = find_shared_shingles(corpus, similarity.width, similarity.percent)
    sets = all_sets.filter(F.size("shingles") > 0)
    distinct_sets, links = _deduplicate_sets(sets)
    postings = stored(_build_postings(distinct_sets, similarity))
    unresolved = _get_unresolved_postings(postings, None)
    components = None
    release_materialized(postings)
    percent = similarity.percent
    is_final_round = False
    sets_pruned = False
    _, prev_num_pairs = _estimate_workload(unresolved)
    while True:
        leader_pairs = unresolved.filter("pairs > 0").select(
            "key", col("leader").alias("other")
        )
        new_links = (
            spanning_links(unresolved, sets, percent)
            if is_final_round
            else _verified(leader_pairs, sets, percent)
        )
        no_new_links = new_links.isEmpty()
        if components is None or not no_new_links:
            links = links.union(new_links)
            components = _find_components(links)
        if is_final_round:
            break
        # Each leader has been compared with every other component under its signature, so drop that posting.
        previous = unresolved
        unresolved = _get_unresolved_postings(
            previous.filter("key != leader").select(*postings.columns), components
        )
        release_materialized(previous)
        num_postings, num_pairs = _estimate_workload(unresolved)
        if not num_pairs:
            break
        # In a large group almost every new leader matches one more outlier, so new links alone don't justify another round.
        is_final_round = (
            no_new_links
            or 2 * num_pairs > prev_num_pairs
            or num_pairs <= PAIRS_PER_POSTING * num_postings
        )
        prev_num_pairs = num_pairs
        if not (is_final_round or sets_pruned):
            sets = _materialize_unresolved_sets(sets, unresolved)
            sets_pruned = True
    if sets_pruned:
        release_materialized(sets)
    return all_sets.select("key", "size"), components


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component).

    Text is split on ASCII whitespace, and A-Z is lowercased. Text with fewer words than the shingle width
    forms a single shingle. Null or empty text has no shingles and matches nothing.

    Rows that share an id are treated as separate documents and match like any other duplicates. Rows with a
    null id can also match; a group with only null ids gets a null `component_id`. Other columns are ignored,
    long text is never truncated, and empty input gives an empty result.
    """
    corpus = Corpus.of(docs.select("doc_id", "text"))
    sizes, components = _cluster_documents(corpus, similarity)
    labelled = sizes.join(
        broadcast_if_small(components.withColumnRenamed("node", "key")), "key", "left"
    )
    groups = labelled.select("key", "size", coalesce("component", "key")).toDF(
        "doc_id", "n_shingles", "component_id"
    )
    if corpus.key != "doc_id":
        id_lookup = corpus.texts().select("key", col("doc_id").alias("id"))
        for name in ("doc_id", "component_id"):
            groups = (
                groups.join(id_lookup.toDF(name, "id"), name)
                .withColumn(name, col("id"))
                .select(*groups.columns)
            )
    return groups


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the minimum id, with all its columns."""
    corpus = Corpus.of(docs)
    duplicates = _cluster_documents(corpus, similarity)[1].select(
        col("node").alias(corpus.key)
    )
    deduped = corpus.rows.join(
        broadcast_if_small(duplicates),
        corpus.rows[corpus.key] == duplicates[corpus.key],
        "left_anti",
    )
    return deduped if corpus.key == "doc_id" else deduped.drop(corpus.key)
