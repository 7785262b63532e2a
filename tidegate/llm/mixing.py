"""Sample a corpus to match target token shares by source, language and topic simultaneously.

These dimensions are correlated: downsampling a source also downsamples its languages. Iterative proportional
fitting (raking) finds one factor per value of each margin, such that sampling each document with probability
equal to the product of its factors, capped at 1, meets all targets in expectation.

Raking needs only the token count of each *cell* (a combination of values). Every value gets its own factor,
regardless of cardinality. If the cell table is too large to broadcast, the same arithmetic runs as joins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tidegate.llm.corpus import stored, unique_column_name
from tidegate.llm.words import WORD_PATTERN
from tidegate.operators.joins import broadcast_if_small, fits_broadcast
from tidegate.operators.skew import skew_aware_left_join
from tidegate.sources.storage import release_materialized

# Keywords used to infer a topic when the corpus has no topic column. The first matching topic is used.
# Some omit their first letter so that they match with or without an initial capital.
TOPIC_KEYWORDS = {
    "technical": ["password", "token", "http"],
    "legal": ["icense", "opyright", "rights reserved"],
    "contact": ["@"],
}

# Clipping bounds that keep the factors finite when targets conflict.
_LEAST_FACTOR, _MOST_FACTOR = 1e-30, 1e30


def keyword_topic(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS, default: str = "general"
) -> Column:
    """Return the first topic with a keyword in `text`, or `default` if none matches."""
    conditions = {
        topic: reduce(or_, map(col("text").contains, words))
        for topic, words in keywords.items()
    }
    return coalesce(
        *(when(condition, topic) for topic, condition in conditions.items()),
        lit(default),
    )


def token_count() -> Column:
    """Return the number of words in `text`, plus one for the end-of-text token."""
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long") + 1


@dataclass(frozen=True)
class Margin:
    """A dimension to stratify the corpus by, with a target weight for each `value`.

    Nulls and values missing from `targets` are pooled under the key None, and get zero weight if that key is
    absent. Without `targets`, a value's weight is its token count raised to `exponent`.
    """

    value: Column
    targets: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def pooled(self) -> Column:
        """Return the value cast to a string, or null if it is pooled."""
        value = self.value.cast("string")
        return value if self.targets is None else when(value.isin(self._named()), value)

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the target weight of a value from `pooled`, given its token count."""
        if self.targets is None:
            return when(tokens > 0, tokens**self.exponent).otherwise(0.0)
        target_keys = self._named()
        index = zeroifnull(
            array_position(lit(target_keys).cast("array<string>"), value)
        ).cast("int")
        return get(
            lit([float(self.targets.get(key, 0)) for key in (None, *target_keys)]),
            index,
        )

    def _named(self) -> list[str]:
        return [value for value in self.targets if value is not None]


def _attainable_levels(
    value_totals: DataFrame, num_margins: int, budget: float
) -> Column:
    """Allocate each margin's budget by `weight`, capping each value at its `tokens` and redistributing the shortfall.

    Uses water-filling: a margin's level (tokens per unit of weight) is raised until no more values saturate.
    """
    tokens = col("tokens")
    weight = col("weight")
    levels = [0.0] * num_margins
    needs_update = True
    while needs_update:
        has_capacity = tokens / weight > get(lit(levels), "margin")
        margin_stats = (
            value_totals.filter(weight > 0)
            .groupBy("margin")
            .agg(
                F.sum(when(has_capacity, 0).otherwise(tokens)).alias("given"),
                F.sum(when(has_capacity, weight)).alias("open_weight"),
                F.min(when(has_capacity, tokens / weight)).alias("room"),
            )
        )
        needs_update = False
        for (
            margin,
            allocated,
            unsaturated_weight,
            saturation_level,
        ) in margin_stats.dropna().collect():
            levels[margin] = max(
                levels[margin], (budget - allocated) / unsaturated_weight
            )
            needs_update |= levels[margin] > saturation_level
    return least(tokens, weight * get(lit(levels), "margin"))


def _hash_cell_key(values: Sequence[Column]) -> Column:
    # xxhash64 skips nulls, so hash each value first to preserve their positions.
    return xxhash64(*map(xxhash64, values))


def _aggregate_cells(
    docs: DataFrame, margins: Sequence[Margin], share: float, tokens: Column
) -> tuple[DataFrame, float]:
    """Return the cell table (`cell`, `tokens`, and `code_m` and `target_m` per margin m) and the total token count."""
    token_sum = F.sum("tokens").alias("tokens")
    doc_tokens = docs.select(
        array(*(margin.pooled() for margin in margins)).alias("values"),
        tokens.alias("tokens"),
    )
    cell_totals = stored(doc_tokens.groupBy("values").agg(token_sum))
    total_tokens = cell_totals.agg(token_sum).first()[0] or 0

    weights = array(*(margin.weight(col("value"), col("tokens")) for margin in margins))
    by_value = cell_totals.select(
        posexplode("values").alias("margin", "value"), "tokens"
    ).groupBy("margin", "value")
    value_totals = stored(
        by_value.agg(token_sum).withColumn("weight", get(weights, "margin"))
    )
    target = _attainable_levels(value_totals, len(margins), share * total_tokens)
    num_values = value_totals.count()

    value_cols = [col("values")[margin] for margin in range(len(margins))]
    code_cols = [
        xxhash64(value).alias(f"code_{margin}")
        for margin, value in enumerate(value_cols)
    ]
    cells = cell_totals.select(
        _hash_cell_key(value_cols).alias("cell"), "tokens", *code_cols
    )
    for margin in range(len(margins)):
        targets = value_totals.filter(col("margin") == margin).select(
            xxhash64("value"), target
        )
        targets = broadcast_if_small(
            targets.toDF(f"code_{margin}", f"target_{margin}"), at_most=num_values
        )
        cells = cells.join(targets, f"code_{margin}")
    cells = stored(cells)
    release_materialized(cell_totals, value_totals)
    return cells, total_tokens


def _rake_in_memory(
    cells: DataFrame, num_margins: int, abs_tolerance: float, most_sweeps: int
) -> tuple[DataFrame, float]:
    """Rake on the driver, returning the `probability` per `cell` and the maximum target error in tokens.

    Each sweep scales the margins to their targets in turn. Stops after the first sweep within `abs_tolerance`.
    """
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    codes = []
    targets = []
    for margin in range(num_margins):
        unique_codes = np.unique_all(table[f"code_{margin}"].to_numpy())
        codes.append(unique_codes.inverse_indices)
        targets.append(table[f"target_{margin}"].to_numpy()[unique_codes.indices])
    factors = [(target > 0).astype(float) for target in targets]

    def compute_probabilities() -> np.ndarray:
        return np.minimum(
            1, math.prod(factor[code] for factor, code in zip(factors, codes))
        )

    for _ in range(most_sweeps):
        max_error = 0.0
        for factor, code, target in zip(factors, codes, targets):
            expected = np.bincount(code, tokens * compute_probabilities(), len(target))
            max_error = max(max_error, np.abs(expected - target).max(initial=0))
            nonzero = expected > 0
            factor[nonzero] = np.clip(
                factor[nonzero] * target[nonzero] / expected[nonzero],
                _LEAST_FACTOR,
                _MOST_FACTOR,
            )
        if max_error <= abs_tolerance:
            break
    raked = pa.table(
        {"cell": table["cell"].to_numpy(), "probability": compute_probabilities()}
    )
    return cells.sparkSession.createDataFrame(
        raked, "cell long, probability double"
    ), float(max_error)


def _rake_by_joins(
    cells: DataFrame, num_margins: int, abs_tolerance: float, most_sweeps: int
) -> tuple[DataFrame, float]:
    """Rake like `_rake_in_memory`, using distributed joins to handle any number of cells.

    Each step is materialized, so losing an executor only requires recomputing part of one step.
    """
    column_names = [
        (f"code_{margin}", f"target_{margin}", f"factor_{margin}")
        for margin in range(num_margins)
    ]
    probability = least(lit(1.0), math.prod(col(factor) for *_, factor in column_names))
    raked = stored(
        cells.withColumns(
            {
                factor: (col(target) > 0).cast("double")
                for _, target, factor in column_names
            }
        )
    )
    for _ in range(most_sweeps):
        max_error = 0.0
        for code, target, factor in column_names:
            totals = stored(
                raked.groupBy(code, target).agg(
                    F.sum(col("tokens") * probability).alias("kept")
                )
            )
            num_values, margin_error = totals.agg(
                count("*"), F.max(F.abs(col("kept") - col(target)))
            ).first()
            scaled = col(factor) * col(target) / col("kept")
            clipped = when(
                col("kept") > 0,
                greatest(lit(_LEAST_FACTOR), least(lit(_MOST_FACTOR), scaled)),
            )
            joined = raked.join(
                broadcast_if_small(totals.drop(target), at_most=num_values), code
            )
            previous = raked
            raked = stored(
                joined.withColumn(factor, coalesce(clipped, factor)).drop("kept")
            )
            release_materialized(previous, totals)
            max_error = max(max_error, margin_error)
        if max_error <= abs_tolerance:
            break
    return raked.select("cell", probability.alias("probability")), max_error


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling `probability` of each `cell`.

    `miss` is the maximum deviation from a target, as a fraction of all tokens. It stays above the tolerance
    if the targets conflict.
    """

    margins: Sequence[Margin]
    chances: DataFrame
    miss: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        margins: Sequence[Margin],
        share: float,
        tokens: Column | None = None,
        tolerance: float = 1e-9,
        most_sweeps: int = 1000,
    ) -> "Mixture":
        """Fit sampling probabilities by raking to the margins, targeting `share` of the corpus's tokens.

        Documents are never upsampled: a value with fewer tokens than its target is kept in full, and the
        shortfall is redistributed to the other values. Values and cells are identified by 64-bit hashes.
        """
        if not (margins and most_sweeps > 0 and 0 < share <= 1):
            raise ValueError(
                "There must be a margin and a sweep, and the share must lie above 0 and be at most 1"
            )
        cells, total_tokens = _aggregate_cells(
            docs,
            margins,
            share,
            token_count() if tokens is None else zeroifnull(tokens),
        )
        rake = _rake_in_memory if fits_broadcast(cells) else _rake_by_joins
        probabilities, max_error = rake(
            cells, len(margins), tolerance * total_tokens, most_sweeps
        )
        release_materialized(cells)
        return cls(margins, probabilities, max_error / max(1, total_tokens))

    def weigh(self, docs: DataFrame, name: str = "probability") -> DataFrame:
        """Add each row's sampling probability as column `name`. Cells not seen during fitting get 0."""
        key = unique_column_name(docs, f"{name}_cell")
        keyed_docs = docs.withColumn(
            key, _hash_cell_key([margin.pooled() for margin in self.margins])
        ).drop(name)
        return (
            skew_aware_left_join(keyed_docs, self.chances.toDF(key, name), key)
            .withColumn(name, zeroifnull(name))
            .drop(key)
        )


def is_sampled(probability: Column, seed: int = 0) -> Column:
    """Return whether a document is sampled. Hashes its id, text and the seed, so retries are deterministic."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(1 << 53)
        < probability
    )


def tempered_margins() -> list[Margin]:
    """Return temperature-scaled margins that flatten sources strongly, languages moderately and topics slightly."""
    return [
        Margin(col("source"), exponent=0.5),
        Margin(col("lang"), exponent=0.7),
        Margin(keyword_topic(), exponent=0.9),
    ]


def mix_corpus(
    docs: DataFrame, margins: Sequence[Margin], share: float, seed: int = 0
) -> DataFrame:
    """Fit a `Mixture` and return the rows selected by `is_sampled`, with all their columns.

    Text is shuffled only if the cell table is too large to broadcast, and even then not for hot cells.

    Null or empty text counts as one token, and long text is never truncated. A null source, language or topic
    goes to its margin's pooled category. Duplicate rows are all counted and are kept or dropped together; a row
    with a null id is sampled by its text. No columns are added, and empty input gives an empty result.
    """
    prob_col = unique_column_name(docs, "probability")
    return (
        Mixture.fit(docs, margins, share)
        .weigh(docs, prob_col)
        .filter(is_sampled(col(prob_col), seed))
        .drop(prob_col)
    )
