"""Run each operator with production settings on the `documents`, `labels` and `benchmark` tables in a directory.

Model-based operators hold one fold of the documents out of training, so their results can be audited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline_outer,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from tidegate.llm import (
    decontamination,
    discriminant,
    mixing,
    near_copies,
    pii,
    quality_rules,
    repeats,
    sharding,
    toxicity,
)
from tidegate.llm.language_model import LanguageModel
from tidegate.llm.pii_examples import generate_synthetic_examples
from tidegate.llm.pii_patterns import PATTERN_KINDS

SHARDS = 8
# Fraction of all tokens to sample into the data mixture.
MIX_FRACTION = 0.6


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, fold_count: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % fold_count)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules calibrated for its language."""
    quality_df = quality_rules.apply_quality_rules(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", "level"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the matching passage and its edit distance."""
    leaks_df = decontamination.find_leaks(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", inline_outer("leaks")).filter(
        col("edits").isNotNull()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans in each document that duplicate earlier text, and hash the remaining text."""
    return repeats.remove_repeats(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its group of exact and near duplicates."""
    return near_copies.find_near_duplicate_groups(read(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position after a uniform shuffle into shards of equal row count."""
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    sharded_df = sharding.shuffle_into_shards(read(spark, data_dir), SHARDS)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        size,
        crc32(text).alias("text_crc32"),
        strategy,
        "shard",
        "slot",
        grown_shard,
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated inclusion probability and `kept` flag for a temperature-scaled mixture."""
    docs_df = read(spark, data_dir)
    mixture = mixing.Mixture.fit(docs_df, mixing.tempered_margins(), MIX_FRACTION)
    metadata_cols = [
        mixing.keyword_topic().alias("topic"),
        mixing.token_count().alias("n_tokens"),
    ]
    is_sampled = mixing.is_sampled(col("probability")).alias("kept")
    return mixture.weigh(docs_df).select(
        "doc_id", "source", "lang", *metadata_cols, "probability", is_sampled
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    docs_df = read(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = LanguageModel.train(docs_df.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier trained on 2/3 of the labels."""
    held_out = _in_fold(1, 3)
    scored_df = discriminant.classify_quality(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~held_out)
    )
    return scored_df.select("doc_id", held_out, "score", _predicted_label(0.5))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the regex-detected spans."""
    pii_df = pii.detect_pii(
        read(spark, data_dir), pii.Tagger.fit(generate_synthetic_examples(spark))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    count_cols = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    return pii_df.select(
        "doc_id", *count_cols, digest, serialize_spans(col("spans")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a classifier trained on 3/4 of the labels."""
    docs_df = read(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = toxicity.ToxicityModel().trained(
        docs_df, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", held_out, "score", _predicted_label(toxicity.THRESHOLD), "severity"
    )
