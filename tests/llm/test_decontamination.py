"""Test benchmark decontamination against a reference edit distance implementation."""

import random

from tests.building import make_df
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
)
from tidegate.llm import decontamination, queries
from tidegate.llm.decontamination import drop_leaks, find_leaks
from tidegate.llm.edit_search import find_closest_passage


def edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_closest_passage_minimizes_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(4), k=rng.randint(1, max_length))
            for max_length in (80, 120)
        )
        distance, start, end = find_closest_passage(pattern, text, len(pattern))
        assert (
            distance
            == edit_distance(pattern, text)
            == edit_distance(pattern, text[start:end], anywhere=False)
        )
        assert find_closest_passage(pattern, text, distance - 1) is None


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    items = [
        random_text(n, length, 2_000)
        for n, length in enumerate([*range(8, 80, 2), 150, 300])
    ]
    injected_items = [
        (
            n % len(items),
            len(items[n % len(items)].split()) * (20 if n % 5 else 45) // 100,
        )
        for n in range(800)
    ]
    texts = [
        f"{random_text(-n, 9, 2_000)} {apply_random_edits(items[item_id], num_edits, n)} {random_text(n + 99, 9, 2_000)}"
        for n, (item_id, num_edits) in enumerate(injected_items, 1000)
    ]
    distances = (
        (n, item_id, edit_distance(items[item_id].split(), texts[n].split()))
        for n, (item_id, _) in enumerate(injected_items)
    )
    expected = {
        leak for leak in distances if leak[2] <= len(items[leak[1]].split()) // 5
    }
    leaks = find_leaks(
        make_documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    ).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in leaks for leak in row.leaks
    }
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and 640 <= len(expected) < 700
    )


def test_finds_all_exact_matches_in_sample_corpus(spark, sample_tables):
    docs = read_sample_rows(sample_tables)
    items = read_sample_rows(sample_tables, "benchmark")
    exact_matches = {
        (doc[0], item_id) for doc in docs for item_id, text in items if text in doc[1]
    }
    leaks = queries.benchmark_leaks(spark, sample_tables).collect()
    assert exact_matches and exact_matches <= {
        (leak.doc_id, leak.item_id) for leak in leaks
    }
    assert len(leaks) < 1.5 * len(exact_matches)


def test_handles_case_punctuation_and_edge_case_items_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    question = "What is the capital of Österreich, then?"
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, question), (1, question), (None, "lonely"), (2, None), (3, "?!")],
    )
    docs = make_documents(
        spark,
        ["the capital of", "Q: “WHAT is—the capital\nof ÖSTERREICH then”", "so lonely"],
    )
    actual = to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.leaks)))
        for row in find_leaks(docs, benchmark_df).collect()
    )
    assert actual == [(0, []), (1, [(1, 0, 1, 8)]), (2, [(None, 0, 1, 2)])]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    long_item = apply_random_edits(
        " ".join(EDGE_CASE_ROWS[10][1].split()[-10_000:]), 1_900, 0
    )
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, long_item), (2, random_text(1, 20))]
    )
    clean_df = drop_leaks(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df.select(*docs.columns[:4])) == to_sorted_tuples(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (0, 7, 10)
    )
    assert drop_leaks(docs, benchmark_df.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(make_documents(spark, []), benchmark_df).isEmpty()
