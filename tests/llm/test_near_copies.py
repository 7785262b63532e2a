"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
)
from tidegate.llm import near_copies, queries, tiles
from tidegate.llm.corpus import Corpus
from tidegate.llm.near_copies import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tidegate.llm.shingles import find_shared_shingles


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows, shingle_sets, inverted_index = (
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)),
        [],
        defaultdict(list),
    )
    for row_idx, (_, text, *_) in enumerate(rows):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    roots = list(range(len(rows)))
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if roots[a] != roots[b] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return to_sorted_tuples(
        (row[0], len(shingles), rows[root][0])
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    assert to_sorted_tuples(
        queries.near_copy_groups(spark, sample_tables)
    ) == brute_force(read_sample_rows(sample_tables))


def test_handles_transitive_matches_borderline_pairs_and_short_texts(
    spark, tiny_buckets, monkeypatch
):
    monkeypatch.setattr(near_copies, "LINKS_PER_BLOCK", 300)
    words = random_text(0, 400).split()
    texts = [" ".join(words[start : start + 60]) for start in range(0, 120, 8)]
    texts += [
        apply_random_edits(random_text(cluster, 40 * cluster), n % (cluster + 2), n)
        for cluster in (1, 2, 3)
        for n in range(40)
    ]
    # A Jaccard similarity of 3/4 meets the threshold; 2/3 does not.
    texts += ["a b c d e f g h", "A b c d e f G", "i j k l m n o", "i j k l m n"]
    texts += ["one two", "ONE\ttwo", "one", "É", "é"]
    rows = list(zip(random.Random(0).sample(range(-50, 999), len(texts)), texts))
    assert to_sorted_tuples(
        find_near_duplicate_groups(
            make_documents(spark, rows), Similarity(common_levels=(2, 5))
        )
    ) == brute_force(rows)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = near_copies._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_copies, "_verified", verified_spy)
    groups_df = find_near_duplicate_groups(
        make_documents(
            spark, [apply_random_edits(random_text(0, 150), 1, n) for n in range(1_500)]
        )
    )
    assert to_sorted_tuples(groups_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 10 * 1_500


def test_shingle_frequent_in_one_partition_is_counted_across_all_partitions(spark):
    phrase = random_text(0, 5)
    single_partition_df = (
        make_documents(spark, [phrase] * 6).select("doc_id", "text").coalesce(1)
    )
    multi_partition_df = spark.range(6, 36, numPartitions=6).selectExpr(
        "id AS doc_id", f"'{phrase}' AS text"
    )
    shingle_sets_df = find_shared_shingles(
        Corpus.of(single_partition_df.union(multi_partition_df)), 5, 75
    )
    assert to_sorted_tuples(shingle_sets_df.select("levels")) == [([5],)] * 36


def test_falls_back_to_tiles_when_leaders_find_few_matches(spark, monkeypatch):
    set_counts = []
    original_verified = near_copies._verified

    def verified_spy(pairs_df, shingle_sets_df, percent):
        set_counts.append(shingle_sets_df.count())
        assert len(set_counts) <= 3
        return original_verified(pairs_df, shingle_sets_df, percent)

    monkeypatch.setattr(near_copies, "_verified", verified_spy)
    # Each paired text has a single near duplicate, so every new leader finds exactly one match.
    paired_texts = [
        f"{random_text(0, 64)} {random_text(1 + n % 60, 11)} end{n}" for n in range(120)
    ]
    suffix_texts = [random_text(1 + n % 60, 11) for n in range(60 * 126)]
    cluster_texts = [apply_random_edits(random_text(99, 150), 1, n) for n in range(200)]
    rows = list(enumerate(paired_texts + cluster_texts + suffix_texts))
    assert to_sorted_tuples(
        find_near_duplicate_groups(
            make_documents(spark, rows), Similarity(common_levels=())
        )
    ) == brute_force(rows)
    assert set_counts[-1] <= len(paired_texts)


def test_connected_sets_are_compared_only_with_other_components(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 64)
    posting_exprs = [
        "id AS key",
        "7L AS signature",
        "2000L AS members",
        "100L AS size",
        "100L AS reach",
    ]
    postings_df = spark.range(2_000).selectExpr(
        *posting_exprs, "least(id, 60) AS component", "if(id < 60, 2000, 0) AS pairs"
    )
    assignments_df = tiles._visits(postings_df)
    assert to_sorted_tuples(
        assignments_df.filter("key >= 60").select("key")
    ) == to_sorted_tuples((key,) for key in range(60, 2_000))


def make_templated_texts(count: int) -> list[str]:
    """Generate ten-paragraph texts with four variants per paragraph. Many share a signature, but few match."""
    rng = random.Random(0)
    return [
        " ".join(
            random_text(4 * paragraph + rng.randrange(4), 30) for paragraph in range(10)
        )
        for _ in range(count)
    ]


def test_finds_matches_across_blocks_of_hot_signature(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 16)
    monkeypatch.setattr(near_copies, "PAIRS_PER_POSTING", 10**9)
    edge_dfs = []

    def spanning_links_spy(*args):
        edge_dfs.append(tiles.spanning_links(*args))
        return edge_dfs[-1]

    monkeypatch.setattr(near_copies, "spanning_links", spanning_links_spy)
    templated_texts = make_templated_texts(150)
    edited_texts = [
        " ".join([random_text(n % 4, 30), *text.split()[30:]])
        for n, text in enumerate(templated_texts[:40])
    ]
    rows = list(enumerate(templated_texts + edited_texts))
    assert to_sorted_tuples(
        find_near_duplicate_groups(make_documents(spark, rows))
    ) == brute_force(rows)
    assert edge_dfs[0].distinct().count() >= 10


def test_candidates_below_threshold_are_shuffled_per_block_not_per_pair(
    spark, monkeypatch
):
    shuffled_row_counts = []
    original_visits = tiles._visits

    def visits_spy(postings_df):
        assignments_df = original_visits(postings_df)
        shuffled_row_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(tiles, "_visits", visits_spy)
    assert (
        find_near_duplicate_groups(
            make_documents(spark, make_templated_texts(3_000))
        ).count()
        == 3_000
    )
    assert 0 < sum(shuffled_row_counts) < 40 * 3_000


def test_tile_computes_pairwise_overlaps_and_connected_components(monkeypatch):
    monkeypatch.setattr(tiles, "_COLUMNS_AT_ONCE", 7)
    rng = random.Random(1)
    shingle_sets = [rng.sample(range(-30, 30), size) for size in (0, 1, 5, 20, 20, 45)]
    overlaps = tiles.count_pairwise_overlaps(
        np.array(sum(shingle_sets, [])),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
    assert all(
        overlaps[a, b] == overlaps[b, a] == len({*shingle_sets[a]} & {*shingle_sets[b]})
        for a, b in combinations(range(6), 2)
    )

    adjacency = np.zeros((7, 7), bool)
    adjacency[[6, 2, 5, 3], [2, 5, 0, 4]] = True
    assert tiles.find_component_roots(adjacency | adjacency.T).tolist() == [
        0,
        1,
        0,
        3,
        3,
        0,
        0,
    ]


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_always_share_signature_passing_size_filter(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent, common_levels=(2, 3))
    for _ in range(500):
        union_size = int(rng.integers(1, 70))
        shingles, levels = np.sort(rng.integers(1 << 62, size=union_size)), np.sort(
            rng.integers(1, 5, size=union_size)
        )
        levels += rng.integers(3)
        excluded_from = np.zeros(union_size, int)
        diff_indexes = rng.permutation(union_size)[
            : union_size - similarity.least_overlap(union_size)
        ]
        excluded_from[diff_indexes] = rng.choice(
            [1, 2], len(diff_indexes), p=rng.dirichlet([0.5, 0.5])
        )
        sizes = [int((excluded_from != set_id).sum()) for set_id in (1, 2)]
        left, right = (
            dict(
                zip(
                    *similarity.signatures(
                        size,
                        shingles[excluded_from != set_id],
                        levels[excluded_from != set_id],
                    )
                )
            )
            for set_id, size in zip((1, 2), sizes)
        )
        assert any(
            left[signature] >= sizes[1] and right[signature] >= sizes[0]
            for signature in left.keys() & right.keys()
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    assert to_sorted_tuples(
        find_near_duplicate_groups(make_edge_case_documents(spark))
    ) == brute_force(EDGE_CASE_ROWS)
    assert to_sorted_tuples(find_near_duplicate_groups(make_documents(spark, []))) == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select(*docs.columns[:4])
    ) == to_sorted_tuples(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (5, 7)
    )
