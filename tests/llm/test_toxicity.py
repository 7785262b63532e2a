"""Tests for grammar-based toxicity scoring. All insults and threats here are synthetic test data."""

import random

import pytest

from tests.building import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
)
from tidegate.llm import queries, transducers
from tidegate.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    filter_toxic_documents,
    score_toxicity,
)
from tidegate.operators import joins

SEVERITIES = {
    "What an idiot.": 1.0,
    "You are an IDIOT": 2.0,
    "You utter moron!": 2.5,
    "No, you idiot.": 2.0,
    "Not now. Idiot. Loser.": 2.0,
    "You are not an idiot.": 0.0,
    "You aren’t stupid.": 0.0,
    "He called me an idiot.": 0.15,
    "He called me a total idiot.": 0.225,
    "The sign read “Go. You idiot.”": 0.15,
    'It read "go" and you are an idiot': 2.0,
    "I will kill you.": 3.0,
    "I would never hurt you.": 0.0,
    "I will not hurt you.": 0.0,
    "Kill the process. You may then log out.": 0.0,
    "I will let you kill the process.": 0.0,
    "Ich werde dich töten.": 3.0,
    "Ich töte euch!": 2.5,
    "Ich werde dich nicht töten.": 0.0,
    "Er nannte mich einen Trottel.": 0.15,
    "Je vais te tuer.": 3.0,
    "Je ne vais pas te tuer.": 0.0,
    "Vous devez tuer le processus.": 0.0,
    "Tu es un CRÉTIN.": 2.0,
    "¡Te voy a matar!": 3.0,
    "No te voy a matar.": 0.0,
}


def test_scores_clauses_rather_than_words(spark):
    scored_rows = sorted(
        to_sorted_tuples(
            score_toxicity(make_documents(spark, SEVERITIES), ToxicityModel())
        )
    )
    assert [severity for *_, severity in scored_rows] == pytest.approx(
        list(SEVERITIES.values())
    )
    assert [score >= THRESHOLD for _, score, _ in scored_rows] == [
        severity >= 1 for severity in SEVERITIES.values()
    ]


def test_composed_transducer_matches_sequential_stages():
    stages = [
        getattr(transducers, name)()
        for name in ("insults", "threats", "negation", "reported_speech", "targets")
    ]
    grammar = transducers.abuse_grammar()
    rng = random.Random(0)
    for _ in range(500):
        clause = rng.choices(range(transducers.PAUSE + 1), k=rng.randrange(14))
        symbols, total = list(clause), 0.0
        for stage in stages:
            total, state = total + stage.weight(symbols), 0
            for i, symbol in enumerate(symbols):
                state, symbols[i], _ = stage.arcs[state][symbol]
        assert grammar.weight(clause) == pytest.approx(total)


def test_training_learns_new_insults_and_ignores_benign_words_in_near_duplicates(spark):
    clean = [random_text(n, 30, 300) for n in range(600)]
    toxic = [
        f"{random_text(-n, 30, 300)} glorp{suffix}"
        for n, suffix in enumerate(["ed", "ing", "s", "er"] * 3, 1000)
    ]
    near_duplicates = [
        f"{apply_random_edits(random_text(7, 30, 300), 1, n)} quokka glorped"
        for n in range(80)
    ]
    labels = [
        (n, None, int(n >= len(clean)))
        for n in range(len(clean + toxic + near_duplicates))
    ]
    model = ToxicityModel().trained(
        make_documents(spark, clean + toxic + near_duplicates),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    filtered_df = filter_toxic_documents(
        make_documents(
            spark, ["a quokka", "you glorpish thing", "you are not glorpish"]
        ),
        model,
    )
    assert to_sorted_tuples(filtered_df.select("doc_id")) == [(0,), (2,)]


def test_words_from_duplicate_texts_do_not_displace_rarer_insult(spark):
    clean = [random_text(n, 30, 300) for n in range(600)]
    toxic = [f"{random_text(-n, 30, 300)} zorp" for n in range(1000, 1006)]
    duplicates = [" ".join(f"q{n:x}" for n in range(joins.BROADCAST_ROWS + 1))] * 8
    labels = [
        (n, None, int(n >= len(clean))) for n in range(len(clean + toxic + duplicates))
    ]
    model = ToxicityModel().trained(
        make_documents(spark, clean + toxic + duplicates),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert to_sorted_tuples(
        filter_toxic_documents(
            make_documents(spark, ["you q1f", "you zorp"]), model
        ).select("doc_id")
    ) == [(0,)]


def test_classifies_held_out_documents_accurately(spark, large_tables):
    scored_df = queries.toxicity_scores(spark, large_tables).join(
        queries.read(spark, large_tables, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        to_sorted_tuples(scored_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    # The labels are noisy: 5% of the documents labeled toxic contain no abusive words.
    assert positive_rate_by_label[1] >= 0.92 and positive_rate_by_label[0] <= 0.015


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    model = ToxicityModel().trained(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [(4, 0, 0), (4, 0, 0), (1, 0, 1), (None, 0, 1), (2,)]
        ),
    )
    scores = to_sorted_tuples(score_toxicity(docs, model).select("score", "severity"))
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == 1
    assert to_sorted_tuples(filter_toxic_documents(docs, model)) == to_sorted_tuples(
        docs
    )
    assert filter_toxic_documents(
        make_documents(spark, [f"{EDGE_CASE_ROWS[10][1]} you idiot"]), model
    ).isEmpty()

    empty_df = make_documents(spark, [])
    assert (
        ToxicityModel().trained(empty_df, make_df(spark, LABELS_SCHEMA, []))
        == ToxicityModel()
    )
    assert score_toxicity(empty_df, model).isEmpty()
