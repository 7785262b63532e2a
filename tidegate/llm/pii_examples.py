"""Generate synthetic training data for the PII tagger from templates, since real annotations are rarely available.

All names, secrets and numbers are random. Each document introduces a sample of entities and hard negatives,
then repeats them without context cues, so that only the skip edges can disambiguate those mentions.
"""

import random
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.pii import CONTEXT_CUES, KEY_PREFIXES, SPANS_TYPE

# Each entry is (entity kind or None for a hard negative, sentence template, format of the {0} and {1} values).
ENTITY_TEMPLATES = [
    ("name", "We met {title}. {0} {1} there.", "word"),
    ("name", "{title} {0} agreed.", "word"),
    ("name", "Dear {0},", "word"),
    ("name", "My name is {0} {1}.", "word"),
    ("name", "Name: {0} {1}\n", "word"),
    ("name", "Write to {mailbox}@example.org today.", "word"),
    ("secret", "Set {secret}={0} first.", "code"),
    ("secret", 'It reads {secret} = "{0}" now.', "digest"),
    ("secret", "The {secret} is {0}.", "code"),
    ("secret", "The {secret} {0} expired.", "digest"),
    ("secret", "Use {secret}: {0} there.", "lower"),
    ("secret", "Use {secret}: {0} there.", "number"),
    ("secret", "It signs with {0} daily.", "key"),
    ("account", "Her {account} number is {0}.", "number"),
    ("account", "See {account}: {0} above.", "number"),
    ("account", "See {account}: {0} above.", "digest"),
    ("account", "With {account} {0} we left.", "code"),
    (None, "We read The Secret {0} twice.", "word"),
    (None, "Open {account} {0} {1} now.", "word"),
    (None, "Ask {mailbox}@example.org for help.", "lower"),
    (None, "Orders go to {mailbox}@example.org only.", "lower"),
    (None, "{opening} is at {mailbox}@example.org now.", "lower"),
    (None, "Our dear {0} stayed.", "lower"),
    (None, "It took 9 ms {0} then.", "lower"),
    (None, "The {secret} {0} failed.", "lower"),
    (None, "The {secret} {0} failed.", "upper"),
    (None, "By that {account} {0} won.", "lower"),
    (None, "Field name: {0} here.", "lower"),
    (None, "Field name: {0} here.", "code"),
    (None, "The name {0} is reserved.", "upper"),
    (None, "The {account} is {0} years old.", "count"),
    (None, "A {secret} is {0} bytes.", "count"),
]
MENTION_TEMPLATES = [
    "Then {} came up again.",
    "{} was there.",
    "Nobody asked about {}.",
    "So, {} it is.",
]


def _generate_value(value_format: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    letters = random_string(string.ascii_lowercase, 5, 9)
    return {
        "word": letters.title(),
        "lower": letters,
        "upper": letters.upper(),
        "count": random_string(string.digits, 2, 3),
        "number": random_string(string.digits, 7, 11),
        "code": letters + random_string(string.digits, 1, 4),
        "digest": random_string("0123456789abcdef", 18, 40),
        "key": rng.choice(KEY_PREFIXES)
        + random_string(string.ascii_uppercase, 14, 14)
        + random_string(string.digits, 2, 2),
    }[value_format]


def generate_synthetic_example(seed: int) -> tuple[str, list[dict]]:
    """Generate one synthetic document and its annotated spans."""
    rng, sentences, entities = random.Random(seed), [], []
    for kind, template, value_format in rng.sample(ENTITY_TEMPLATES, 3):
        values = [
            _generate_value(value_format, rng) for _ in range(1 + ("{1}" in template))
        ]
        cues = {cue: rng.choice(words) for cue, words in CONTEXT_CUES.items()}
        sentences.append(
            template.format(
                *values, mailbox=values[0].lower(), opening=values[0].title(), **cues
            )
        )
        sentences += (
            rng.choice(MENTION_TEMPLATES).format(rng.choice(values))
            for _ in range(rng.choice([0, 1, 2, 6]))
        )
        entities += (
            (kind, variant)
            for value in values
            if kind
            for variant in {value, value.lower()}
        )
    rng.shuffle(sentences)
    text = " ".join(sentences)
    matches = (
        (i, kind, value)
        for kind, value in entities
        for i in range(len(text))
        if text.startswith(value, i)
    )
    return text, [
        {"kind": kind, "start": start, "end": start + len(value)}
        for start, kind, value in sorted(matches)
    ]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 300, first_seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic documents with `doc_id`, `text` and `spans` columns."""

    def generate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (seed, *generate_synthetic_example(seed))
                for seed in batch["id"].tolist()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "text", "spans"])

    seeds_df = spark.range(
        first_seed, first_seed + count, numPartitions=count // 1000 + 1
    )
    return seeds_df.mapInPandas(
        generate_batches, f"doc_id long, text string, spans {SPANS_TYPE}"
    )
