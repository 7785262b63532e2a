"""Tests for uniform shuffling into shards and corpus mixing by raking (iterative proportional fitting)."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)
from tidegate.llm import mixing, queries, sharding
from tidegate.llm.mixing import Margin, Mixture, is_sampled, mix_corpus
from tidegate.llm.sharding import (
    sample_hypergeometric,
    sample_matrix_row,
    shuffle_into_shards,
)
from tidegate.operators import joins, skew


def assert_exact_shards(sharded_df, num_rows: int, num_shards: int) -> None:
    assert sorted(to_sorted_tuples(sharded_df.select("shard", "slot"))) == sorted(
        (n % num_shards, n // num_shards) for n in range(num_rows)
    )


def test_sampled_matrix_matches_margins_and_uniform_permutation_distribution():
    sources = np.array([2, 1, 2])
    targets = np.array([3, 2])
    rng = np.random.default_rng(0)
    matrices = [
        np.array([sample_matrix_row(row, sources, targets, seed) for row in range(3)])
        for seed in range(2_000)
    ]
    assert all(
        (m.sum(axis=0) == targets).all() and (m.sum(axis=1) == sources).all()
        for m in matrices
    )
    observed = Counter(tuple(matrix[:, 0]) for matrix in matrices)
    expected = Counter(
        tuple(np.bincount(rng.permutation([0, 0, 1, 2, 2])[:3], minlength=3))
        for _ in range(20_000)
    )
    assert observed.keys() == expected.keys()
    assert all(
        observed[outcome] / 2_000
        == pytest.approx(expected[outcome] / 20_000, abs=0.035)
        for outcome in observed
    )


def test_hypergeometric_sample_from_100_billion_rows_has_expected_variance():
    population = np.array([4, 6]) * 10**10
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_hypergeometric(population, 5 * 10**10, rng) for _ in range(1_000)]
    )
    assert (samples.sum(axis=1) == 5 * 10**10).all()
    assert samples[:, 0].var() == pytest.approx(5e10 * 0.4 * 0.6 * 0.5, rel=0.15)


def test_shuffle_randomizes_order_and_is_deterministic_per_seed(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sharding, "SOURCE_ROWS", 700)
    spark.range(5_003, numPartitions=3).write.option(
        "parquet.block.size", 4096
    ).parquet(f"{tmp_path}/rows")
    sharded_df = shuffle_into_shards(spark.read.parquet(f"{tmp_path}/rows"), 5)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_exact_shards(sharded_df, 5_003, 5)
    ids, shards, slots = np.array(sorted(to_sorted_tuples(sharded_df))).T
    for x, y in [
        (ids, shards),
        (ids, slots),
        (slots[1:], slots[:-1]),
        (shards[1:], shards[:-1]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.05

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    assert to_sorted_tuples(
        shuffle_into_shards(small_split_session.read.parquet(f"{tmp_path}/rows"), 5)
    ) == to_sorted_tuples(sharded_df)
    assert to_sorted_tuples(
        shuffle_into_shards(
            small_split_session.read.parquet(f"{tmp_path}/rows"), 5, seed=1
        )
    ) != to_sorted_tuples(sharded_df)
    assert_exact_shards(
        shuffle_into_shards(
            spark.read.parquet(f"{tmp_path}/rows").filter("id % 2 = 0"), 3
        ),
        2_502,
        3,
    )

    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns)
    ) == to_sorted_tuples(sharded_df)


def test_manifest_covers_every_document(spark, sample_tables):
    manifest = queries.shard_manifest(spark, sample_tables)
    texts = [
        (doc_id, text.encode()) for doc_id, text, *_ in read_sample_rows(sample_tables)
    ]
    assert to_sorted_tuples(
        manifest.select("doc_id", "size", "text_crc32")
    ) == to_sorted_tuples((n, len(t) + 1, zlib.crc32(t)) for n, t in texts)
    assert_exact_shards(manifest, len(texts), queries.SHARDS)


def test_manifest_is_computed_from_post_shuffle_text(
    spark, tmp_path, monkeypatch, capsys
):
    make_documents(spark, ["one", "three", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    queries.shard_manifest(spark, str(tmp_path)).explain("formatted")
    (exchange_input,) = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert "text#" in exchange_input

    def shuffle_and_truncate(docs, shards):
        # Simulate data corruption by truncating the text after the shuffle.
        return shuffle_into_shards(docs, shards).withColumn(
            "text", substring("text", 1, 2)
        )

    monkeypatch.setattr(sharding, "shuffle_into_shards", shuffle_and_truncate)
    manifest = queries.shard_manifest(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_sorted_tuples(manifest) == [
        (n, len(text) + 1, zlib.crc32(text))
        for n, text in enumerate([b"on", b"th", b""])
    ]


def test_sharding_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = shuffle_into_shards(
        docs.withColumns({"shard": lit("old"), "_metadata": lit(1)}), 20
    )
    assert to_sorted_tuples(
        sharded_df.drop("shard", "slot", "_metadata")
    ) == to_sorted_tuples(docs)
    assert_exact_shards(sharded_df, len(EDGE_CASE_ROWS), 20)
    assert shuffle_into_shards(make_documents(spark, [])).isEmpty()


def make_correlated_corpus(spark):
    """Build a corpus skewed toward one source, with language and topic both correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "if(id % 11 < if(id % 10 < 6, 9, 5), 'en', 'de') AS lang",
        "if(id % 13 < if(id % 10 < 9, 3, 9), 'science', NULL) AS topic",
    )


def test_mixture_matches_margins_in_expectation_and_approximately_when_sampled(spark):
    targets = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"science": 0.45, None: 0.55},
    }
    docs = make_correlated_corpus(spark)
    tokens = mixing.token_count()
    mixture = Mixture.fit(
        docs,
        [Margin(col(name), target_shares) for name, target_shares in targets.items()],
        share=0.45,
    )
    token_budget = 0.45 * docs.agg(F.sum(tokens)).first()[0]
    weighted_df = mixture.weigh(docs)
    probability = col("probability")
    assert weighted_df.agg(F.max(probability)).first()[0] == 1
    for name, target_shares in targets.items():
        for weight, tolerance in [
            (probability, 1e-6),
            (is_sampled(probability).cast("int"), 0.015),
        ]:
            shares = dict(
                to_sorted_tuples(
                    weighted_df.groupBy(name).agg(F.sum(tokens * weight) / token_budget)
                )
            )
            assert shares == pytest.approx(target_shares, abs=tolerance)


def test_many_small_sources_each_get_temperature_scaled_share(spark):
    # Source n has 2n + 1 single-token documents.
    docs = spark.range(300**2).selectExpr(
        "id AS doc_id", "'' AS text", "floor(sqrt(id)) AS source"
    )
    weighted_df = Mixture.fit(
        docs, [Margin(col("source"), exponent=0.5)], share=0.5
    ).weigh(docs)
    allocated_tokens = np.array(
        [
            tokens
            for _, tokens in sorted(
                to_sorted_tuples(weighted_df.groupBy("source").sum("probability"))
            )
        ]
    )
    sizes = 2 * np.arange(300) + 1
    assert allocated_tokens == pytest.approx(
        np.minimum(sizes, np.sqrt(sizes / sizes[-1]) * allocated_tokens[-1])
    )
    assert allocated_tokens.sum() == pytest.approx(0.5 * sizes.sum())


def test_raking_above_broadcast_threshold_matches_in_memory_probabilities(
    spark, monkeypatch
):
    docs = make_correlated_corpus(spark)
    margins = [
        Margin(col("source"), {"web": 1, "books": 1}),
        Margin(col("topic"), exponent=0.5),
    ]

    def fit_and_summarize() -> list[float]:
        mixture = Mixture.fit(docs, margins, share=0.55, most_sweeps=2)
        cell_totals_df = (
            mixture.weigh(docs).groupBy("source", "topic").sum("probability")
        )
        return [
            mixture.miss,
            *(expected for *_, expected in to_sorted_tuples(cell_totals_df)),
        ]

    in_memory = fit_and_summarize()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10_000)
    monkeypatch.delattr(mixing, "_rake_in_memory")
    assert (
        fit_and_summarize() == pytest.approx(in_memory, rel=1e-9) and in_memory[0] > 0
    )


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    mixed_df = mix_corpus(
        make_correlated_corpus(spark),
        [Margin(col("source"), {"web": 1, "code": 1, "absent": 1})],
        0.4,
    )
    assert dict(to_sorted_tuples(mixed_df.groupBy("source").count())) == {
        "code": 4_000,
        "web": pytest.approx(12_000, rel=0.03),
    }


def test_sample_corpus_mixture_matches_target_token_fraction(spark, sample_tables):
    mixture = queries.raked_mixture(spark, sample_tables)
    share = mixture.agg(
        F.sum(col("n_tokens") * col("probability")) / F.sum("n_tokens")
    ).first()[0]
    assert share == pytest.approx(queries.MIX_FRACTION, abs=1e-4)


def test_mixing_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    margins = mixing.tempered_margins()
    assert to_sorted_tuples(mix_corpus(docs, margins, share=1.0)) == to_sorted_tuples(
        docs
    )
    row_counts = Counter(
        to_sorted_tuples(
            mix_corpus(docs, margins, share=0.001).select(*docs.columns[:4])
        )
    )
    assert row_counts.keys() <= set(EDGE_CASE_ROWS) and row_counts[
        EDGE_CASE_ROWS[4]
    ] in (0, 2)
    assert mix_corpus(make_documents(spark, []), margins, 0.5).isEmpty()
