"""Test the corpus pipeline end to end. The insults here are synthetic test data."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tests.building import make_df
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
)
from tidegate.llm import (
    buckets,
    decontamination,
    discriminant,
    language_model,
    near_copies,
    pii,
    repeats,
    toxicity,
)
from tidegate.llm.corpus import stored

BENCHMARK_ITEM = random_text(30, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Create an input directory with one benchmark item and empty documents and labels tables."""
    make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    injected_rows = [
        (20, f"{random_text(20, 60)}. You worthless idiot.", "en", "web"),
        (21, apply_random_edits(EDGE_CASE_ROWS[0][1], 1, 0), "en", "web"),
        (
            22,
            f"{random_text(22, 60)} {apply_random_edits(BENCHMARK_ITEM, 2, 0)}",
            "en",
            "web",
        ),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, injected_rows), allowMissingColumns=True
    )
    input_columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, folder))
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )
    assert docs.columns == [*input_columns, "shard", "slot"]

    clean_ids = [-5, 1, 2, 3, 4, 4, 2**62, 6, 7, None]
    assert ids_by_stage[:3] == [
        sorted(ids, key=str)
        for ids in ([*clean_ids, 4, None, 21, 22], [*clean_ids, 22], clean_ids)
    ]
    assert set(ids_by_stage[3]) <= set(clean_ids) and ids_by_stage[4] == ids_by_stage[3]


def test_empty_corpus_produces_empty_shards(spark, folder):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, folder).select("doc_id", "shard", "slot")
        )
        == []
    )


def test_executor_code_unpickles_without_package_installed():
    kernels = [
        buckets.Buckets,
        decontamination._BenchmarkIndex,
        language_model._compute_score_terms,
        near_copies.Similarity(),
        repeats._RepeatFinder,
    ]
    kernels += [discriminant.Discriminant, pii.Tagger, toxicity._compute_severities]
    unpickle_script = "import pickle, sys; sys.modules['tidegate'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(kernels),
        check=True,
        timeout=120,
    )
