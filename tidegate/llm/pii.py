"""Detect and redact PII, using regexes for fixed formats and a skip-chain conditional random field (CRF) otherwise.

Names, secrets and account numbers often appear once with a context cue ("Dr. Okafor", "password: ...") and
then again without one. The CRF labels a document's tokens jointly, so the label propagates to those mentions.
Tokens with no evidence of their own, and no edge to a token with evidence, are fixed as non-entities. This
keeps the graphs small, and empty for most documents.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tidegate.llm.corpus import sanitized_text
from tidegate.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tidegate.llm.skip_chain import CHAIN, SKIP, Graph, RandomField
from tidegate.llm.words import chunk_batches

LABELS = (None, "name", "secret", "account")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
TRAINING_DOCUMENTS = 5_000
# Keywords that typically precede an entity, grouped by cue type.
CONTEXT_CUES = {
    "title": [
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ],
    "address": ["dear", "name", "regards", "sincerely"],
    "secret": [
        "password",
        "passwd",
        "passphrase",
        "secret",
        "token",
        "api_key",
        "apikey",
    ],
    "account": ["account", "iban", "passport", "ssn"],
}
# Access key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "xoxb-")

_TOKEN = re.compile(r"\w+(?:[-+/]\w+)*")
_CUE_BY_WORD = {word: cue for cue, words in CONTEXT_CUES.items() for word in words}
_FILLERS = {"is", "was", "no", "number"}
# Before cue matching, tokens are stripped of hyphens and case-folded, which also turns ß into ss.
_CUE_PATTERN = "|".join(
    "-?".join(word).replace("s-?s", "(?:s-?s|ß)") for word in _CUE_BY_WORD
)
# Text that fails this prefilter has no regex spans and no candidate tokens. A key's digits may be in any script.
_PREFILTER_PATTERN = rf"[\pN@]|(?i:(?:^|[^\pL])(?:{_CUE_PATTERN})[^\pL])"
_SHAPES = (
    "lower",
    "title",
    "upper",
    "number",
    "long_number",
    "mixed",
    "long_mixed",
    "key",
)
_CONTEXTS = (
    "none",
    "sentence_start",
    "mailbox",
    "cue",
    *map("-".join, product(CONTEXT_CUES, ("next", "assigned"))),
)
_FEATURES = {
    name: index
    for index, name in enumerate([*_SHAPES, *_CONTEXTS, *product(_SHAPES, _CONTEXTS)])
}
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _word_shape(word: str) -> str:
    digit_count = 0 if word.isalpha() else sum(map(str.isdigit, word))
    if not digit_count:
        return (
            "upper"
            if word.isupper() and len(word) > 1
            else "title" if word[0].isupper() else "lower"
        )
    if not any(map(str.isalpha, word)):
        return "long_number" if digit_count >= 6 else "number"
    return (
        "mixed"
        if len(word) < 16
        else "key" if word.startswith(KEY_PREFIXES) else "long_mixed"
    )


class _Document:
    """A tokenized text with its candidate entity tokens (`nodes`) and the CRF `graph` over them."""

    def __init__(self, text: str):
        self.text = text
        self.patterns = find_pattern_spans(text)
        self.tokens = list(_TOKEN.finditer(text))
        terms = [token[0].casefold().replace("-", "") for token in self.tokens]
        contexts = self._contexts(terms)
        seeds = {i for i, context in contexts.items() if context != "cue"}
        seeds |= {
            i
            for i, term in enumerate(terms)
            if len(term) > 14 and _word_shape(self.tokens[i][0]) == "key"
        }
        # An ordinary lowercase word after a cue ("dear old house") is not evidence for its other mentions.
        informative = (
            i
            for i in self._with_neighbours(seeds)
            if not self._is_ordinary(i, contexts)
        )
        anchors = {
            terms[i]: i for i in sorted(informative, reverse=True) if len(terms[i]) > 1
        }
        mentions = [i for i, term in enumerate(terms) if term in anchors]
        # Neither is an email local part that also appears in the text as a common word.
        common = {
            terms[i]
            for i in mentions
            if i not in contexts and not self.tokens[i][0].istitle()
        }
        mentions = [
            i
            for i in mentions
            if terms[i] not in common or contexts.get(anchors[terms[i]]) != "mailbox"
        ]
        self.nodes = sorted(self._with_neighbours(seeds.union(mentions)))

        node_ids = {i: node for node, i in enumerate(self.nodes)}
        edges = {
            (node_ids[i - 1], node_ids[i], CHAIN)
            for i in self.nodes
            if i - 1 in node_ids and self._gap(i) == " "
        }
        last_mention = dict(anchors)
        for i in mentions:
            for j in {anchors[terms[i]], last_mention[terms[i]]} - {i}:
                edges.add((*sorted([node_ids[j], node_ids[i]]), SKIP))
            last_mention[terms[i]] = i
        features = [self._features(i, contexts) for i in self.nodes]
        self.graph = Graph(
            *(
                np.array(rows, np.int64).reshape(-1, 3)
                for rows in (features, sorted(edges))
            )
        )

    def _gap(self, i: int) -> str:
        """Return the text between token `i` and the previous token, or a newline at document boundaries."""
        return (
            self.text[self.tokens[i - 1].end() : self.tokens[i].start()]
            if 0 < i < len(self.tokens)
            else "\n"
        )

    def _is_ordinary(self, i: int, contexts: dict[int, str]) -> bool:
        return _word_shape(self.tokens[i][0]) == "lower" and contexts.get(
            i, ""
        ).endswith("next")

    def _contexts(self, terms: list[str]) -> dict[int, str]:
        contexts = {}
        for i in (i for i, term in enumerate(terms) if term in _CUE_BY_WORD):
            contexts[i], cue, next_index = "cue", _CUE_BY_WORD[terms[i]], i + 1
            while next_index < len(terms) and terms[next_index] in _FILLERS:
                next_index += 1
            gap = self._gap(next_index)
            if (
                next_index < len(terms)
                and len(gap) <= 5
                and ("." not in gap or cue == "title" or next_index > i + 1)
            ):
                contexts[next_index] = (
                    f"{cue}-{'assigned' if ':' in gap or '=' in gap else 'next'}"
                )
        if emails := [span for span in self.patterns if span.kind == "email"]:
            starts = np.array([token.start() for token in self.tokens])
            for email in emails:
                local_part_bounds = np.searchsorted(
                    starts, [email.start, self.text.index("@", email.start)]
                )
                contexts.update(dict.fromkeys(range(*local_part_bounds), "mailbox"))
        return contexts

    def _with_neighbours(self, indices: set[int]) -> set[int]:
        """Return `indices` plus any capitalised token right after a capitalised one, to cover multi-word names."""
        pairs = ((i, i + 1) for i in indices if self._gap(i + 1) == " ")
        return indices | {
            pair[1]
            for pair in pairs
            if all(_word_shape(self.tokens[i][0]) == "title" for i in pair)
        }

    def _features(self, i: int, contexts: dict[int, str]) -> list[int]:
        shape = _word_shape(self.tokens[i][0])
        context = contexts.get(
            i, "none" if set(self._gap(i)).isdisjoint(".!?\n") else "sentence_start"
        )
        return [_FEATURES[shape], _FEATURES[context], _FEATURES[shape, context]]

    def labels(self, spans: Sequence[Span]) -> list[int]:
        """Convert annotated spans to a label index for each node."""
        starts = [self.tokens[i].start() for i in self.nodes]
        entities = [span for span in spans if span.kind in LABELS]
        return [
            next(
                (LABELS.index(s.kind) for s in entities if s.start <= start < s.end), 0
            )
            for start in starts
        ]

    def spans(self, labels: np.ndarray) -> list[Span]:
        """Return the regex spans plus spans for labelled tokens outside them, merging multi-word entities."""
        covered = np.zeros(len(self.text), bool)
        entity_spans = []
        for span in self.patterns:
            covered[span.start : span.end] = True
        for i, label in zip(self.nodes, labels):
            start, end = self.tokens[i].span()
            if label and not covered[start:end].any():
                if entity_spans and (
                    entity_spans[-1].kind,
                    entity_spans[-1].end,
                    self._gap(i),
                ) == (LABELS[label], start - 1, " "):
                    start = entity_spans.pop().start
                entity_spans.append(Span(LABELS[label], start, end))
        return sorted(
            self.patterns + entity_spans,
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace each of the sorted spans with `[KIND]`. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class Tagger:
    """A PII tagger backed by a CRF trained on this module's features."""

    field: RandomField

    @classmethod
    def fit(
        cls, annotated_df: DataFrame, max_documents: int = TRAINING_DOCUMENTS
    ) -> "Tagger":
        """Train on a hash-based sample of at most `max_documents` rows with `text` and `spans` columns.

        Use `pii_examples.generate_synthetic_examples` if no annotated data is available.
        """
        rows = (
            annotated_df.select(sanitized_text(), "spans")
            .orderBy(xxhash64("text"))
            .take(max_documents)
        )
        documents = [_Document(row.text) for row in rows]
        labels = [
            label
            for document, row in zip(documents, rows)
            for label in document.labels(row.spans or [])
        ]
        graph = Graph.union(
            [document.graph for document in [_Document(""), *documents]]
        )
        return cls(
            RandomField.fit(
                graph, np.array(labels, np.int64), (len(_FEATURES), len(LABELS))
            )
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by start offset and then by kind."""
        documents = [_Document(text) for text in texts]
        if not documents:
            return []
        beliefs, _ = self.field.beliefs(
            Graph.union([document.graph for document in documents])
        )
        labels = np.split(
            beliefs.argmax(axis=1),
            np.cumsum([len(document.nodes) for document in documents]),
        )
        return [
            document.spans(doc_labels)
            for document, doc_labels in zip(documents, labels)
        ]


def detect_pii(docs_df: DataFrame, tagger: Tagger, redact: bool = False) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`), plus `redacted` text if `redact` is set.

    Offsets are in code points, and spans are sorted by start, then by position in `KINDS`. The CRF only adds to
    the regex spans. Null text is treated as empty. Each row is tagged independently and without truncation, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            candidates = pc.indices_nonzero(
                pc.match_substring_regex(chunk["text"], _PREFILTER_PATTERN)
            )
            spans_by_row = dict(
                zip(
                    candidates.to_pylist(),
                    tagger.tag(chunk["text"].take(candidates).to_pylist()),
                )
            )
            spans = [spans_by_row.get(row, []) for row in range(len(chunk))]
            columns = {
                "doc_id": chunk["doc_id"],
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
            if redact:
                columns["redacted"] = pa.array(
                    map(redacted, chunk["text"].to_pylist(), spans), pa.string()
                )
            yield pa.record_batch(columns)

    schema = f"doc_id long, spans {SPANS_TYPE}" + ", redacted string" * redact
    return docs_df.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tag_batches, schema
    )
