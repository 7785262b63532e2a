"""Shared helpers that prepare a document DataFrame for the operators."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tidegate.llm.buckets import Buckets
from tidegate.operators.joins import broadcast_if_small
from tidegate.session import unless_set
from tidegate.sources.storage import materialize

# The first key cleans up a job's shuffle files when it ends. The others retry the whole stage if a task rerun
# after executor loss partitions its records differently, which can happen when its input is unordered.
_MATERIALIZE_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and immediately clean up its upstream shuffle files."""
    with ExitStack() as stack:
        for key in _MATERIALIZE_CONF_KEYS:
            stack.enter_context(unless_set(df.sparkSession, key, True))
        return materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def join_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner-join `df` on `doc_id` with the 0/1 values of `labels[label_col]`, added as `label`.

    Duplicate labels count once. Documents with conflicting labels are treated as unlabelled.
    """
    valid = labels.select("doc_id", col(label_col).cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return df.join(
        broadcast_if_small(stored(label_ranges.filter("label = most").drop("most"))),
        "doc_id",
    )


@dataclass(frozen=True)
class Corpus:
    """A document DataFrame whose rows are uniquely identified by the long column named by `key`."""

    rows: DataFrame
    key: str
    buckets: Buckets

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus keyed by `doc_id`, or by a surrogate key if `doc_id` has nulls or duplicates.

        Surrogate keys are ordered by `doc_id` (nulls last), then by text.
        """
        sizes = docs.select("doc_id", octet_length("text").alias("size"))
        num_rows, num_ids, size = sizes.agg(
            count("*"), count_distinct("doc_id"), zeroifnull(F.sum("size"))
        ).first()
        buckets = Buckets.for_text(docs.sparkSession, size + 8 * num_rows)
        if num_rows == num_ids:
            return cls(docs, "doc_id", buckets)
        key_col = unique_column_name(docs, "row_key")
        # The initial IDs act as a tiebreaker, so the sort can spread heavily duplicated rows across tasks.
        with_ids = stored(docs.withColumn(key_col, monotonically_increasing_id()))
        ordered = with_ids.orderBy(asc_nulls_last("doc_id"), "text", key_col)
        return cls(
            stored(ordered.withColumn(key_col, monotonically_increasing_id())),
            key_col,
            buckets,
        )

    def texts(self) -> DataFrame:
        """Select the `key`, `doc_id` and `text` columns."""
        keyed = self.rows.filter(col(self.key).isNotNull())
        text = col("text").cast("string")
        return keyed.select(
            col(self.key).cast("long").alias("key"), col("doc_id").cast("long"), text
        )
