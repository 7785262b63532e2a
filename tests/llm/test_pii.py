"""Test PII detection. All names, addresses, numbers and secrets here are synthetic test data."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)
from tidegate.llm import queries
from tidegate.llm.pii import Tagger, detect_pii, redacted
from tidegate.llm.pii_examples import (
    generate_synthetic_example,
    generate_synthetic_examples,
)
from tidegate.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tidegate.llm.skip_chain import CHAIN, SKIP, Graph, RandomField


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return Tagger.fit(generate_synthetic_examples(spark))


def find_reference_matches(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", candidate)))

    def is_luhn_valid(candidate: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        "@",
        ".",
        "b.c",
        " ",
        "-",
        "+1",
        "(",
        "0",
        "1.2",
        "255.",
        "256",
        "4111 1111",
        "41111111",
        "_",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(5_000)]
    assert [find_pattern_spans(text) for text in texts] == [
        find_reference_matches(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        PATTERN_KINDS
    )


def test_detects_sample_corpus_pii_without_flagging_clean_documents(
    spark, sample_tables
):
    texts = {doc_id: text for doc_id, text, *_ in read_sample_rows(sample_tables)}
    for row in queries.personal_data(spark, sample_tables).collect():
        text = texts.pop(row.doc_id)
        base_spans = [
            ":".join(map(str, span))
            for span in sorted(find_reference_matches(text), key=lambda span: span[1])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERN_KINDS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        has_secret = bool(re.search('(?i:password=|token = ")|AKIA', text))
        assert ("secret" in row.spans) >= has_secret
        assert base_spans or not row.spans or re.search("(?i)password|token|AKIA", text)
    assert not texts


def test_belief_propagation_gives_exact_marginals_on_acyclic_graph():
    rng = np.random.default_rng(0)
    field = RandomField(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = [(0, 1, CHAIN), (1, 2, CHAIN), (1, 3, SKIP)]
    exact_marginals = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        score = field.unary[range(4), labels].sum() + sum(
            field.pairwise[k, labels[a], labels[b]] for a, b, k in edges
        )
        exact_marginals[range(4), labels] += np.exp(score)
    beliefs, _ = field.beliefs(Graph(np.arange(4)[:, None], np.array(edges)))
    assert beliefs == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=1, keepdims=True), abs=1e-3
    )


def test_skip_edges_propagate_labels_to_distant_mentions_without_context(tagger):
    filler = "Nothing happened in Lisbon. " * 200
    # The distant mentions are ambiguous on their own. Only the cues in this context disambiguate them.
    context = (
        "We met Dr. Ysolde Quillon. Open account Settings. Set password=tulip77 first."
    )
    text = filler.join(
        ["Quillon left. ", f"{context} ", "Type tulip77 in Settings for Ysolde."]
    )
    (spans,) = tagger.tag([text])
    assert redacted(text, spans).split(filler) == [
        "[NAME] left. ",
        "We met Dr. [NAME]. Open account Settings. Set password=[SECRET] first. ",
        "Type [SECRET] in Settings for [NAME].",
    ]

    linear_chain_tagger = Tagger(
        replace(tagger.field, pairwise=tagger.field.pairwise * [[[1]], [[0]]])
    )
    assert linear_chain_tagger.tag([text]) != [spans]
    assert tagger.tag(
        ["Quillon left. Type tulip77.", "Our dear old house kept its secret well."]
    ) == [[], []]


def test_tagger_meets_target_precision_and_recall_on_held_out_examples(tagger):
    examples = [generate_synthetic_example(seed) for seed in range(10_000, 10_200)]
    actual, expected = set(), set()
    for example_idx, ((text, true_spans), spans) in enumerate(
        zip(examples, tagger.tag([text for text, _ in examples]))
    ):
        email_positions = {
            pos
            for span in spans
            if span.kind == "email"
            for pos in range(span.start, span.end)
        }
        for target_set, source_spans in (
            (actual, spans),
            (expected, [span.values() for span in true_spans]),
        ):
            char_labels = (
                (kind, pos)
                for kind, start, end in source_spans
                for pos in range(start, end)
            )
            target_set.update(
                (example_idx, kind, pos)
                for kind, pos in char_labels
                if pos not in email_positions and text[pos] != " "
            )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_prefilter_keeps_all_texts_flagged_by_tagger(spark, tagger):
    # These credentials are synthetic test data.
    cues = [
        "api-key",
        "API-Key",
        "pass-word",
        "t-o-k-e-n",
        "paßword",
        "PAẞPHRASE",
        "ſecret",
        "see--pass-wd",
    ]
    texts = [
        *(f"{cue}: hunter" for cue in cues),
        "It signs with AKIAQWERTYUIOPASDF٣٤ daily.",
    ]
    expected = tagger.tag(texts)
    assert all(expected)
    assert to_sorted_tuples(detect_pii(make_documents(spark, texts), tagger)) == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows_and_empty_table(spark, tagger):
    redacted_df = detect_pii(make_edge_case_documents(spark), tagger, redact=True)
    assert to_sorted_tuples(redacted_df) == to_sorted_tuples(
        (doc_id, [], text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert detect_pii(make_documents(spark, []), tagger).isEmpty()
    long_text = f"😀{'a' * 300_000} {'7' * 300_000} to 1.2.3.4@b.org"
    (row,) = detect_pii(
        make_documents(spark, [long_text]), tagger, redact=True
    ).collect()
    actual = [(span.kind, long_text[span.start : span.end]) for span in row.spans]
    assert actual == [("email", "1.2.3.4@b.org"), ("ip", "1.2.3.4")]
    assert row.redacted.endswith("7 to [EMAIL]")
