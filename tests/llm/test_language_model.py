"""Test the language model against brute-force n-gram counts, along with its Elias-Fano storage."""

import math
import mmap
import zlib
from collections import Counter
from pathlib import Path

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
from tidegate.llm.elias_fano import EliasFano
from tidegate.llm.language_model import LanguageModel, Smoothing
from tidegate.llm.ngram_trie import mmap_words, write_words

HIGH_PRECISION_SMOOTHING = Smoothing(
    bigram_prior=30.0, trigram_prior=3.0, step=2.0**-30
)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def brute_force(
    training: list[str], rows: list[tuple], smoothing: Smoothing
) -> list[tuple]:
    """Return the expected (ID, token count, in-vocabulary token count, base score, score) for each row."""
    counts = Counter()
    for text in training:
        padded = [b"", b"", *tokenize(text)]
        for u, v, w in zip(padded, padded[1:], padded[2:]):
            counts.update([w, (v, w), (u, v, w)])
    unigram_counts = {
        word: count for word, count in counts.items() if isinstance(word, bytes)
    }
    normalizer = sum(unigram_counts.values()) + len(unigram_counts) + 1
    results = []
    for doc_id, text, *_ in rows:
        tokens, score = tokenize(text), 0.0
        for u, v, w in zip([b"", b"", *tokens], [b"", *tokens], tokens):
            prob = (counts[w] + 1) / normalizer
            prob = (counts[v, w] + smoothing.bigram_prior * prob) / (
                counts[v] + smoothing.bigram_prior
            )
            if v:
                prob = (counts[u, v, w] + smoothing.trigram_prior * prob) / (
                    counts[u, v] + smoothing.trigram_prior
                )
            score += math.log10(prob)
        base_score = sum(math.log10((counts[w] + 1) / normalizer) for w in tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                sum(w in unigram_counts for w in tokens),
                base_score,
                score,
            )
        )
    return to_sorted_tuples(results)


def assert_close(actual: list[tuple], expected: list[tuple], per_token: float) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (_, num_tokens, _, base_score, score), expected_row in zip(actual, expected):
        assert base_score == pytest.approx(expected_row[3], rel=1e-9, abs=1e-9)
        assert score == pytest.approx(expected_row[4], abs=per_token * num_tokens)


def test_sample_scores_match_brute_force_and_beat_unigram_baseline(
    spark, sample_tables
):
    rows = read_sample_rows(sample_tables)
    training = [
        text for doc_id, text, *_ in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    scored_rows = queries.language_model_scores(spark, sample_tables).collect()
    actual = to_sorted_tuples(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_rows
    )
    assert_close(
        actual, brute_force(training, rows, Smoothing()), per_token=Smoothing().step
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for text in training)
    }
    beats_baseline = [row.score > row.base_score for row in scored_rows if row.held_out]
    assert (
        len(beats_baseline) == len(rows) - len(training)
        and np.mean(beats_baseline) > 0.9
    )


def test_reloaded_model_with_few_common_words_retains_full_vocabulary(
    spark, tiny_buckets, tmp_path
):
    training = [random_text(n, 100, vocabulary=20 * n) for n in range(1, 60)]
    LanguageModel.train(
        make_documents(spark, training),
        f"file://{tmp_path}/model",
        HIGH_PRECISION_SMOOTHING,
        common_words=50,
    )
    rows = list(
        enumerate(
            [
                *training[::6],
                *(random_text(-n, 100, vocabulary=300 * n) for n in range(1, 9)),
            ]
        )
    )
    scored_df = LanguageModel(spark, f"{tmp_path}/model").score(
        make_documents(spark, rows)
    )
    assert_close(
        to_sorted_tuples(scored_df),
        brute_force(training, rows, HIGH_PRECISION_SMOOTHING),
        per_token=1e-8,
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    training = [random_text(n, 100, vocabulary=5 * n) for n in range(1, 60)]
    train_df = make_documents(spark, training)
    eval_df = make_documents(
        spark, [*training[::6], "never seen", random_text(0, 100, 900)]
    )
    no_broadcast, partial_broadcast, full_broadcast = (
        to_sorted_tuples(LanguageModel.train(train_df, common_words=n).score(eval_df))
        for n in (0, 50, 1_000)
    )
    assert no_broadcast == partial_broadcast == full_broadcast


@pytest.mark.parametrize(
    "training",
    [[row[1] for row in EDGE_CASE_ROWS], ["a"], []],
    ids=["odd", "one word", "nothing"],
)
def test_handles_edge_case_rows_and_empty_tables(spark, training):
    model = LanguageModel.train(
        make_documents(spark, training), smoothing=HIGH_PRECISION_SMOOTHING
    )
    assert_close(
        to_sorted_tuples(model.score(make_edge_case_documents(spark))),
        brute_force(training, EDGE_CASE_ROWS, HIGH_PRECISION_SMOOTHING),
        per_token=1e-8,
    )
    assert training or model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "count, universe", [(0, 1), (1, 2**63 - 1), (500, 20), (5_000, 10**6), (300, 2**62)]
)
def test_elias_fano_round_trip_and_successor_lookup(tmp_path, count, universe):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(universe, size=count))
    write_words(f"{tmp_path}/words", EliasFano.encode(values))
    sequence = EliasFano(mmap_words(f"{tmp_path}/words"))
    targets = np.append(values, rng.integers(universe, size=500))
    assert sequence[np.arange(count)].tolist() == values.tolist()
    indexes, is_exact_match = sequence.successor(targets)
    assert indexes.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()
    bits_per_value = 2 + max(0, math.log2(universe / max(1, count)))
    assert (
        Path(f"{tmp_path}/words").stat().st_size <= 64 + count * bits_per_value / 8 + 16
    )


def test_stored_trie_level_is_memory_mapped(tmp_path):
    write_words(f"{tmp_path}/words", np.array([1, 2]))
    mapped_words = mmap_words(f"{tmp_path}/words")
    with open(f"{tmp_path}/words", "r+b") as file, mmap.mmap(
        file.fileno(), 0
    ) as writable_mmap:
        writable_mmap[0] = 7
    assert mapped_words.tolist() == [7, 2]
