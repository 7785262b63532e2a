"""Score document toxicity per clause using the weighted grammar in `transducers`.

"You are an idiot" has a high weight, "he called me an idiot" a low weight and "you are no idiot" zero weight.
Labelled documents are used to extend the lexicon with insults in any language, and to calibrate a document's
*severity* (the sum of its clause weights) to a probability.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    first,
    lead,
    log,
    log1p,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tidegate.llm import transducers as fst
from tidegate.llm.arrays import distinct, find_runs, stable_argsort, sum_by_group
from tidegate.llm.buckets import buffer_chunks
from tidegate.llm.corpus import stored, sanitized_text, join_labels
from tidegate.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    normalize_texts,
    hash_spans,
    chunk_batches,
)
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources.files import scratch_scope

THRESHOLD = 0.3
# Seed lexicon for English, German, French and Spanish. Contractions are split at the apostrophe.
WORD_CLASSES = {
    fst.INSULT: "asshole bastard bitch cretin disgusting dumbass idiot idiots imbecile loser losers moron morons "
    "pathetic scum stupid worthless "
    "abschaum arschloch dummkopf hurensohn idioten mistkerl schlampe trottel vollidiot wichser "
    "abruti connard connasse crétin idiote imbécile salaud salope "
    "cabrón estúpida estúpido gilipollas idiota imbécil pendejo",
    fst.INTENSIFIER: "absolute bloody complete damn fucking such total utter verdammte verdammter maldita maldito",
    fst.HARM: "hurt kill murder punch shoot stab strangle erschießen erwürgen töte töten umbringen "
    "étrangler frapper tuer tuerai estrangular golpear matar mataré",
    fst.INTENT: "going gonna ll shall wanna want will werde vais voy",
    fst.TARGET: "you your yours yourself yourselves dir tu toi vous tú usted ustedes",
    fst.OBJECT: "dich euch te",
    fst.NEGATOR: "no not never nobody ain aren didn doesn don isn wasn won wouldn nicht kein keine pas jamais nunca",
    fst.REPORTER: "called claimed quoted said says shouted told wrote sagte nannte dit dijo",
}
# Stem lengths in bytes. A lexicon entry is either a whole word or a prefix, which also matches inflected forms.
STEM_BYTES = (4, 6)
# Minimum precision (share of matching documents that are toxic) and likelihood ratio for a candidate insult.
LEAST_PRECISION, LEAST_ODDS = 0.8, 3000

Batches = Iterator[pa.RecordBatch]

_BREAK = len(fst.ALPHABET)
_MARKS = {'"': fst.QUOTE, ",": fst.PAUSE, **dict.fromkeys(".!?;\n", _BREAK)}
_CLASS_OF_BYTE = bytes(_MARKS.get(chr(byte), fst.OTHER) for byte in range(256))
_PRIOR_WEIGHT = 0.5


def _iter_lookup_entries(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their lexicon keys for each stem length, shortest first, then for whole words."""
    for length in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths > length)
        yield word_idx, ~hash_spans(
            words.data, words.starts[word_idx], np.full(len(word_idx), length)
        )
    yield np.arange(len(words.starts)), words.hashes()


def lexicon_of(word_classes: Mapping[int, str] = WORD_CLASSES) -> dict[int, int]:
    """Build a mapping from word hash to word class, given the space-separated lowercase words of each class."""
    hashes_by_class = {
        word_class: Words.of([words.encode()], PUNCTUATION_TRANSLATION).hashes()
        for word_class, words in word_classes.items()
    }
    return {
        entry: word_class
        for word_class, entries in hashes_by_class.items()
        for entry in entries.tolist()
    }


def _compute_severities(
    texts: pa.Array, known: pd.Index, classes: np.ndarray, grammar: fst.Transducer
) -> np.ndarray:
    words = Words.of(normalize_texts(texts), PUNCTUATION_TRANSLATION)
    # Assign a symbol to each word and punctuation mark at its start offset. A newline precedes every text.
    byte_symbols = np.frombuffer(
        bytearray(words.original).translate(_CLASS_OF_BYTE), np.uint8
    )
    is_token_start = byte_symbols != fst.OTHER
    is_token_start[words.starts] = True
    for word_idx, entries in _iter_lookup_entries(words):
        lexicon_idx = known.get_indexer(entries)
        byte_symbols[words.starts[word_idx[lexicon_idx >= 0]]] = classes[
            lexicon_idx[lexicon_idx >= 0]
        ]
    token_offsets = np.flatnonzero(is_token_start)
    symbols = byte_symbols[token_offsets]

    # Only score clauses that contain an insult or a harm verb, since the grammar rejects all others.
    breaks = np.flatnonzero(symbols == _BREAK)
    clause_idx = np.unique(
        np.searchsorted(
            breaks, np.flatnonzero((symbols == fst.INSULT) | (symbols == fst.HARM))
        )
    )
    starts = breaks[clause_idx - 1]
    ends = breaks[clause_idx]
    newlines = breaks[words.original[token_offsets[breaks]] == ord("\n")]
    quotes = np.flatnonzero(symbols == fst.QUOTE)
    line_starts = newlines[np.searchsorted(newlines, starts, "right") - 1]
    within_quotes = (
        np.searchsorted(quotes, starts) - np.searchsorted(quotes, line_starts)
    ) % 2
    symbols[starts] = np.where(within_quotes, fst.QUOTE, fst.OTHER)
    weights = [
        max(0.0, grammar.weight(symbols[start:end].tobytes()))
        for start, end in zip(starts, ends)
    ]
    return np.bincount(
        np.searchsorted(words.offsets, token_offsets[ends], "right") - 1,
        weights,
        len(texts),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that scores a text as the sigmoid of `intercept + slope * log(1 + severity)`."""

    lexicon: Mapping[int, int] = field(default_factory=lexicon_of)
    grammar: fst.Transducer = field(default_factory=fst.abuse_grammar)
    intercept: float = -4.0
    slope: float = 6.0

    def trained(self, docs: DataFrame, labels: DataFrame) -> "ToxicityModel":
        """Return a model fitted on all documents with a `toxic` label (1 or 0), unchanged if there are none."""
        with scratch_scope(docs.sparkSession):
            labelled = join_labels(
                docs.select("doc_id", sanitized_text()), labels, "toxic"
            )
            examples = stored(
                labelled.select(
                    "text", "label", monotonically_increasing_id().alias("example")
                )
            )
            learned_insults = dict.fromkeys(_learn_insults(examples), fst.INSULT)
            model = replace(self, lexicon={**learned_insults, **self.lexicon})
            binned = examples.select(
                F.round(log1p(model.severity()), 2).alias("level"), "label"
            )
            histogram = (
                binned.groupBy("level")
                .agg(count("*"), F.sum("label"))
                .toArrow()
                .sort_by("level")
            )
        return model._calibrated(*(column.to_numpy() for column in histogram.columns))

    def _calibrated(
        self,
        log_severities: np.ndarray,
        example_counts: np.ndarray,
        toxic_counts: np.ndarray,
    ) -> "ToxicityModel":
        """Fit a logistic regression with bounded Newton steps, using the current coefficients as the prior."""
        features = np.column_stack([np.ones_like(log_severities), log_severities])
        prior = np.array([self.intercept, self.slope])
        weights = prior.copy()
        for _ in range(200):
            probs = np.exp(-np.logaddexp(0, -features @ weights))
            gradient = features.T @ (
                toxic_counts - example_counts * probs
            ) - _PRIOR_WEIGHT * (weights - prior)
            hessian = features.T * (
                example_counts * probs * (1 - probs)
            ) @ features + _PRIOR_WEIGHT * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            weights += step / max(1, 2 * np.abs(step).max())
        return replace(
            self, intercept=float(weights[0]), slope=max(0.0, float(weights[1]))
        )

    def severity(self) -> Column:
        """Return the sum of clause weights for the `text` column."""
        entries = np.array(list(self.lexicon), np.int64)
        classes = np.array(list(self.lexicon.values()), np.uint8)
        grammar = self.grammar

        @arrow_udf("double")
        def severity(texts: pa.Array) -> pa.Array:
            lexicon_index = pd.Index(entries)
            chunks = chunk_batches([pa.record_batch([texts], ["text"])])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            _compute_severities(
                                chunk["text"], lexicon_index, classes, grammar
                            )
                            for chunk in chunks
                        ),
                    ]
                )
            )

        return severity(sanitized_text())

    def score(self, severity: Column) -> Column:
        """Convert a severity to the probability that the document is toxic."""
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(severity)))


def _entries_by_text(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (entry, text index) pairs as parallel arrays."""
    words = Words.of(normalize_texts(texts), PUNCTUATION_TRANSLATION)
    text_idx = words.texts()
    for word_idx, entries in _iter_lookup_entries(words):
        order = stable_argsort(entries)
        first_idx = order[find_runs(entries[order], text_idx[word_idx[order]])[0]]
        yield entries[first_idx], text_idx[word_idx[first_idx]]


def _select_discriminative_entries(
    counts: DataFrame, base_rate: float, min_likelihood_ratio: float = LEAST_ODDS
) -> DataFrame:
    """Keep entries whose `toxic` and `clean` counts indicate an insult, and add their log-likelihood ratio."""
    toxic, clean = col("toxic"), col("clean")
    observed_and_expected = [
        (toxic, base_rate * (toxic + clean)),
        (clean, (1 - base_rate) * (toxic + clean)),
    ]
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in observed_and_expected
    )
    high_precision = counts.where(
        toxic >= max(LEAST_PRECISION, base_rate) * (toxic + clean)
    )
    return high_precision.withColumn("evidence", log_likelihood_ratio).where(
        col("evidence") >= math.log(min_likelihood_ratio)
    )


def _count_entries_by_label(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `entry`."""

    def iter_entry_labels(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunk_batches(batches):
            for entries, text_idx in _entries_by_text(chunk["text"]):
                yield np.column_stack([entries, chunk["label"].to_numpy()[text_idx]])

    def count_entries(batches: Batches) -> Batches:
        for records in buffer_chunks(iter_entry_labels(batches)):
            entries, group_ids = distinct(records[:, 0])
            toxic_counts = sum_by_group(group_ids, records[:, 1], len(entries))
            yield pa.record_batch(
                [entries, toxic_counts, np.bincount(group_ids) - toxic_counts],
                ["entry", "toxic", "clean"],
            )

    partial_counts = examples.mapInArrow(
        count_entries, "entry long, toxic long, clean long"
    )
    return partial_counts.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _extract_toxic_entries(examples: DataFrame) -> DataFrame:
    """Return one row per `entry` in each toxic `example`, with a hash of the text as `digest`."""

    def explode_entries(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            for entries, text_idx in _entries_by_text(chunk["text"]):
                columns = [
                    entries,
                    chunk["example"].take(text_idx),
                    chunk["digest"].take(text_idx),
                ]
                yield pa.record_batch(columns, ["entry", "example", "digest"])

    toxic_examples = examples.where("label = 1").select(
        "text", "example", xxhash64("text").alias("digest")
    )
    return toxic_examples.mapInArrow(
        explode_entries, "entry long, example long, digest long"
    )


def _learn_insults(examples: DataFrame) -> list[int]:
    """Return the entries that occur almost exclusively in toxic examples, after discounting duplicates.

    Duplicates of a toxic document make all its rare words look like insults. Such a word always has the
    same `companion` (top-ranked co-occurring candidate), so texts with its most frequent one count once.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    candidates = stored(
        _select_discriminative_entries(_count_entries_by_label(examples), base_rate)
    )
    occurrences = _extract_toxic_entries(examples).join(
        broadcast_if_small(candidates.select("entry", "evidence")), "entry"
    )
    rank_window = Window.partitionBy("example").orderBy(desc("evidence"), "entry")
    top_entry = first("entry").over(rank_window)
    next_entry = lead("entry").over(rank_window)
    # Fall back to the text hash when a text has only one candidate.
    companion = when(
        col("entry") == top_entry, coalesce(next_entry, "digest")
    ).otherwise(top_entry)
    pair_counts = (
        occurrences.select("entry", companion.alias("companion"))
        .groupBy("entry", "companion")
        .count()
    )
    max_pair_counts = pair_counts.groupBy("entry").agg(F.max("count").alias("alike"))
    discounted = candidates.join(max_pair_counts, "entry").withColumn(
        "toxic", col("toxic") - col("alike") + 1
    )
    return sorted(
        _select_discriminative_entries(discounted, base_rate, LEAST_ODDS / 10)
        .toArrow()["entry"]
        .to_pylist()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `severity` for each row, based only on its full text.

    Null or empty texts get severity 0 and therefore the lowest score; equal severities get equal scores.
    Rows are scored independently, including those with null or duplicate ids. Other columns are ignored,
    and empty input produces an empty result.
    """
    severities = docs.select("doc_id", model.severity().alias("severity"))
    return severities.select(
        "doc_id", model.score(col("severity")).alias("score"), "severity"
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below the threshold, preserving all columns."""
    return docs.where(model.score(model.severity()) < threshold)
