"""Tests for repeated passage removal, checked against a brute-force lookup of every byte window."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
)
from tidegate.llm import queries
from tidegate.llm.repeats import remove_repeats
from tidegate.llm.suffix_sort import PrefixHashes, mark_duplicate_suffixes


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return the expected ID, byte size, removed spans and retained bytes for each document."""
    seen, results = set(), []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).tolist()
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes(),
            )
        )
    return results


def collect_removal_results(docs, **options) -> list[tuple]:
    rows = remove_repeats(docs, **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in rows
    )


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    reference = brute_force(read_sample_rows(sample_tables), 100)
    expected = [
        (i, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for i, size, spans, retained in reference
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, sample_tables)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("window, crowd", [(100, 3), (13, 40)])
def test_periodic_text_shared_passages_and_skewed_groups_match_brute_force(
    spark, tiny_buckets, window, crowd
):
    rng = random.Random(window)
    passage = random_text(0, 40)
    texts = [
        f"{random_text(n, n)} {passage[: rng.randrange(90, 240)]}{random_text(-n, 9)}"
        for n in range(1, 60)
    ]
    periods = [f"{n}abcdefghijklmnopqrstuvwxyz"[:n] for n in range(1, 28)]
    texts += [(period * 200)[: window + len(period)] for period in periods]
    texts += [(period.upper() * 200)[: window + len(period) - 1] for period in periods]
    texts += [
        "".join(rng.choices("ab", k=3_000)),
        passage[:99],
        passage[:100],
        "é" * 300,
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    assert collect_removal_results(
        make_documents(spark, rows), window=window, crowd=crowd
    ) == to_sorted_tuples(brute_force(rows, window))


def test_handles_edge_case_rows_and_empty_input(spark):
    assert collect_removal_results(make_edge_case_documents(spark)) == to_sorted_tuples(
        brute_force(EDGE_CASE_ROWS, 100)
    )
    assert collect_removal_results(make_documents(spark, [])) == []


def test_texts_are_shuffled_once(spark, sample_tables, capsys):
    deduplicated_df = remove_repeats(queries.read(spark, sample_tables))
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_prefix_hashes_find_longest_common_extensions():
    data = np.random.default_rng(0).integers(2, size=500, dtype=np.uint8)
    first, second = np.random.default_rng(1).integers(480, size=(2, 2_000))
    leading_runs = (
        next(groupby(data[a : a + 6] == data[b : b + 6])) for a, b in zip(first, second)
    )
    expected = [len(list(run)) if equal else 0 for equal, run in leading_runs]
    assert (
        PrefixHashes(data, 1_000_003).common_extension(first, second, 6).tolist()
        == expected
    )


def test_hash_collision_is_detected_and_sort_is_retried():
    # With base 1 the hash is a plain sum, so these anagrams collide.
    data = np.frombuffer(
        b"samehead_ab" b"samehead_ba" b"samehead_ab" + bytes(8), np.uint8
    )
    args = data, np.array([0, 11, 22]), np.zeros(3, np.int64), 11
    with pytest.raises(ArithmeticError):
        mark_duplicate_suffixes(*args, bases=[1])
    assert mark_duplicate_suffixes(*args, bases=[1, 257]).tolist() == [
        False,
        False,
        True,
    ]
