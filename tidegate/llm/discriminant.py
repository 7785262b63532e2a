"""A quality classifier that applies Friedman's regularised quadratic discriminant analysis to text statistics.

High-quality text clusters tightly in this feature space, while low-quality text deviates in many directions.
The classes are not linearly separable, but per-class covariance matrices can separate them.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tidegate.llm.arrays import hash_columns, find_runs, stable_argsort
from tidegate.llm.corpus import stored, join_labels
from tidegate.llm.words import Words, to_utf8_bytes, chunk_batches

# Byte categories whose relative frequencies are used as features.
BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]\\^~",
    "exclamations": "!?",
    "stops": ".,;:",
    "line_breaks": "\n",
}
WORD_RATIOS = ("short_words", "stuttered_words", "repeated_words", "repeated_triples")
STATISTICS = ("words", "word_length", *WORD_RATIOS, *BYTE_KINDS)

_KIND_OF = {
    char: kind for kind, chars in enumerate(BYTE_KINDS.values(), 1) for char in chars
}
_KIND_OF_BYTE = bytes(_KIND_OF.get(chr(byte), 0) for byte in range(256))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` for each text. Log and arcsine square root transforms make them roughly normal."""
    words = Words.of(to_utf8_bytes(texts))
    text_ids, hashes = words.texts(), words.hashes()

    def sum_by_text(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts))

    def count_duplicates(row_ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        keys = hash_columns(row_ids, *columns)
        order = stable_argsort(keys)
        return sum_by_text(row_ids) - sum_by_text(
            row_ids[order[find_runs(keys[order])[0]]]
        )

    trigram_idx = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    word_counts = [
        sum_by_text(text_ids[words.lengths <= 3]),
        words.counts - sum_by_text(text_ids[find_runs(text_ids, hashes)[0]]),
        count_duplicates(text_ids, hashes),
        count_duplicates(
            text_ids[trigram_idx],
            hashes[trigram_idx],
            hashes[trigram_idx + 1],
            hashes[trigram_idx + 2],
        ),
    ]
    kinds = np.frombuffer(words.original.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    matched_idx = np.flatnonzero(kinds != 0)
    positions_by_kind = (
        matched_idx[kinds[matched_idx] == kind]
        for kind in range(1, len(BYTE_KINDS) + 1)
    )
    byte_counts = [
        np.diff(np.searchsorted(positions, words.offsets))
        for positions in positions_by_kind
    ]
    ratios = [
        *(word_counts / np.maximum(words.counts, 1)),
        *(byte_counts / np.diff(words.offsets)),
    ]
    mean_word_length = (sum_by_text(text_ids, words.lengths) + 1) / (words.counts + 1)
    return np.column_stack(
        [np.log1p(words.counts), np.log(mean_word_length), *np.arcsin(np.sqrt(ratios))]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the transformed `statistics` of its full text."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            vectors = pa.FixedSizeListArray.from_arrays(
                _compute_statistics(chunk["text"]).ravel(), len(STATISTICS)
            )
            yield pa.record_batch(
                [chunk["doc_id"], vectors.cast(pa.list_(pa.float64()))],
                ["doc_id", "statistics"],
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(extract_features, "doc_id long, statistics array<double>")


def _class_moments(examples: DataFrame, size: int) -> np.ndarray:
    """Sum the outer products x x' for each label, where x is the statistics vector with a leading 1."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            features, labels = (
                np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            moments += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield pa.record_batch(
            [np.arange(moments.size), moments.ravel()], ["cell", "value"]
        )

    partial_sums = examples.select("statistics", "label").mapInArrow(
        sum_moments, "cell long, value double"
    )
    cell, value = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    return np.bincount(cell, value, 2 * (size + 1) ** 2).reshape(2, size + 1, size + 1)


@dataclass(frozen=True)
class Discriminant:
    """Per-class model parameters: mean, inverse Cholesky factor of the covariance, and log-density constant."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
        size: int = len(STATISTICS),
    ) -> "Discriminant":
        """Fit on all rows of `statistics` and `label`; only their moments are collected to the driver.

        Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the diagonal
        of the overall variances by `shrinkage`. If either class has no examples, every score is the
        prior probability of label 1 with Laplace (add-one) smoothing.
        """
        moments = _class_moments(examples, size)
        counts = moments[:, 0, 0]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(np.zeros((2, size)), np.zeros((2, size, size)), log_priors)
        means = moments[:, 0, 1:] / counts[:, None]
        overall_moments = moments.sum(axis=0) / counts.sum()
        class_cov = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        blended_cov = (1 - pooling) * class_cov + pooling * np.average(
            class_cov, axis=0, weights=counts
        )
        variances = np.diag(overall_moments)[1:] - overall_moments[0, 1:] ** 2
        # The variance floor prevents a feature that was constant in training from dominating the score.
        factors = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + np.diag(shrinkage * variances + 1e-4)
        )
        return cls(
            means,
            np.linalg.inv(factors),
            log_priors - np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `features`."""
        distances = np.square((features - self.means[:, None]) @ self.whiteners.mT).sum(
            axis=2
        )
        negative_logit, positive_logit = self.constants[:, None] - distances / 2
        return np.exp(-np.logaddexp(0, negative_logit - positive_logit))

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return a column that applies `probabilities` to `statistics` through an Arrow UDF."""

        @arrow_udf("double")
        def posterior(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(vectors)))

        return posterior(statistics)


def classify_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Train on `labels` and return each row's `doc_id` and `score`, the probability that its `quality` is 1.

    Each text is read once, in full, and is the only input to its score. Null text is treated as empty.
    Rows are scored independently, even if their ID is null or duplicated, and identical texts get identical
    scores. Other columns are ignored, and empty input produces an empty result.
    """
    statistics = stored(document_statistics(docs))
    model = Discriminant.fit(
        join_labels(statistics, labels, "quality"), pooling, shrinkage
    )
    return statistics.select("doc_id", model.score().alias("score"))
