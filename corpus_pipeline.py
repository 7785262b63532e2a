"""Build shuffled training shards from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT

TABLES contains the `documents`, `labels` and `benchmark` Parquet tables. Every stage preserves its input
columns regardless of their names, and the last adds `shard` and `slot`. Null and empty texts are never flagged
as toxic, duplicated or contaminated, so they reach the mixing stage. Duplicate rows with non-blank text are
deduplicated. Null IDs get no special treatment, texts are never truncated, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidegate.llm import decontamination, mixing, near_copies, sharding, toxicity
from tidegate.llm.corpus import stored
from tidegate.llm.queries import MIX_FRACTION, SHARDS, read
from tidegate.session import build_session
from tidegate.sources.storage import release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity grammar on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = toxicity.ToxicityModel().trained(
        read(spark, sf_dir), read(spark, sf_dir, "labels")
    )
    return toxicity.filter_toxic_documents(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return near_copies.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards temperature-scaled source, language and topic proportions."""
    return mixing.mix_corpus(docs, mixing.tempered_margins(), MIX_FRACTION)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a uniformly random position across equal-sized shards."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs, previous_dfs = read(spark, sf_dir), []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        release_materialized(*previous_dfs)
        previous_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("out", help="the folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.tables), arguments.out)
