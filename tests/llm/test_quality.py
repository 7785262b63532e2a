"""Test the risk-controlled quality rules and the quadratic discriminant classifier."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, nullif, pmod, xxhash64

from tests.building import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
)
from tidegate.llm import queries
from tidegate.llm.discriminant import Discriminant, classify_quality
from tidegate.llm.quality_rules import (
    Rule,
    binomial_tail,
    calibrate_cutoffs,
    apply_quality_rules,
    text_statistics,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOISE_RULES = [Rule("noise", "noise", "size", lenient=1.0, strict=0.0)]


def compute_expected_statistics(doc_id: int, text: str | None, *_) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_rules_match_reference_statistics_and_separate_sample_corpus_by_quality(
    spark, sample_tables
):
    result_df = queries.risk_controlled_quality(spark, sample_tables)
    assert to_sorted_tuples(result_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        compute_expected_statistics(*row) for row in read_sample_rows(sample_tables)
    )
    calibrated_df = result_df.filter("level IS NOT NULL AND NOT base_failed")
    labelled_df = calibrated_df.join(
        queries.read(spark, sample_tables, "labels"), "doc_id"
    )
    retention_rates = dict(
        to_sorted_tuples(
            labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.1


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark, capsys):
    half_repeated = f"{random_text(1, 13)} x {random_text(1, 13)} {random_text(2, 25)}"
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        "a a a",
        "a a a a",
        "x\n\nx\n \nx \n \nx\r",
    ]
    stats_df = text_statistics(make_documents(spark, texts))
    assert to_sorted_tuples(stats_df.select(*BASE_COLUMNS)) == [
        compute_expected_statistics(*row) for row in enumerate(texts)
    ]
    assert [
        row[-1] for row in to_sorted_tuples(stats_df.select(*BASE_COLUMNS))[:4]
    ] == [True, False, False, True]

    labels_df = make_df(
        spark, LABELS_SCHEMA, [(4, 1), (4, 1), (7, 1), (7, 0), (None, 1), (-5, None)]
    )
    result_df = apply_quality_rules(make_edge_case_documents(spark), labels_df)
    assert to_sorted_tuples(result_df.select(*BASE_COLUMNS)) == to_sorted_tuples(
        compute_expected_statistics(*row) for row in EDGE_CASE_ROWS
    )
    assert result_df.filter("kept = base_failed OR level IS NOT NULL").isEmpty()
    assert apply_quality_rules(make_documents(spark, []), labels_df).isEmpty()
    stats_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_binomial_tail_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1_000), (1_400, 30_000)]
    tails = (
        make_df(spark, "k long, n long", cases)
        .select(binomial_tail(col("k"), col("n"), 0.05))
        .collect()
    )
    expected = [
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        for k, n in cases
    ]
    assert [row[0] for row in tails] == pytest.approx(expected, rel=1e-8)


def make_holdout(spark, strata: int, good: int):
    """Build holdout features and labels with uniform noise and a 3:1 ratio of bad to good documents per stratum."""
    df = spark.range(strata * good * 4).select(
        col("id").alias("doc_id"),
        nullif(col("id") % strata, lit(0)).alias("stratum"),
        (pmod(xxhash64("id"), lit(10**6)) / 1e6).alias("noise"),
        lit(1).alias("size"),
        lit(False).alias("base_failed"),
        (col("id") < strata * good).cast("int").alias("quality"),
    )
    return df.drop("quality"), df


def test_risk_bound_holds_per_stratum_even_when_stricter_cutoffs_fit_holdout_better(
    spark,
):
    cutoffs = calibrate_cutoffs(
        *make_holdout(spark, strata=100, good=400), NOISE_RULES, risk=0.2
    ).collect()
    true_risks = [1 - row.cutoffs.noise for row in cutoffs]
    assert (
        len(true_risks) == 100 and max(true_risks) <= 0.2 and np.mean(true_risks) > 0.1
    )
    assert max(row.p_value for row in cutoffs) <= 0.05 / 100


def test_calibration_returns_no_cutoffs_with_too_few_labels(spark):
    assert calibrate_cutoffs(
        *make_holdout(spark, strata=1, good=58), NOISE_RULES
    ).isEmpty()


def test_discriminant_matches_gaussian_density_ratio(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(300, 2)) @ [[6, 3], [0, 5]],
        rng.normal(size=(700, 2)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    model = Discriminant.fit(
        make_df(spark, "statistics array<double>, label int", rows), 0.0, 0.0, size=2
    )

    def compute_weighted_density(points: np.ndarray, x: np.ndarray) -> float:
        covariance = np.cov(points.T, bias=True)
        offset = x - points.mean(axis=0)
        mahalanobis = offset @ np.linalg.solve(covariance, offset)
        return (
            (len(points) + 1)
            * math.exp(-mahalanobis / 2)
            / math.sqrt(np.linalg.det(covariance))
        )

    test_points = np.array([[0.0, 0.0], [2.0, -2.0], [-4.0, 1.0], [4.0, 1.0]])
    expected = [
        1
        / (
            1
            + compute_weighted_density(class_samples[0], x)
            / compute_weighted_density(class_samples[1], x)
        )
        for x in test_points
    ]
    assert model.probabilities(test_points) == pytest.approx(expected, rel=1e-2)


def test_classifier_is_accurate_on_held_out_documents(spark, sample_tables):
    scored_df = queries.quality_scores(spark, sample_tables).join(
        queries.read(spark, sample_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        to_sorted_tuples(
            scored_df.filter("held_out").groupBy("quality").avg("predicted")
        )
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1)], [(4, 1), (4, 1), (-5, 1), (6, 0), (1, 0), (None, 0), (2, None)]],
)
def test_classifier_scores_edge_case_rows_with_any_labels(spark, labels):
    scores = to_sorted_tuples(
        classify_quality(
            make_edge_case_documents(spark), make_df(spark, LABELS_SCHEMA, labels)
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert (
        labels
        or classify_quality(
            make_documents(spark, []), make_df(spark, LABELS_SCHEMA, labels)
        ).isEmpty()
    )
