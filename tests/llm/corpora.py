"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row_key",
    "size",
    "label",
    "score",
    "leaks",
    "place",
    "tokens",
    "words",
    "stratum",
    "a.b",
]
CONFLICTING_COLUMNS += ["values", "probability", "probability__cell"]


def random_text(seed: int, num_words: int, vocabulary: int = 50_000) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_idx in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"x{seed}y{edit_idx}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from tuples or plain texts. Plain texts get their zero-based index as the ID."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)],
    )


EDGE_CASE_ROWS = [
    (-5, random_text(1, 80), "en", "web"),
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\n\v\f\r", None, "web"),
    (4, random_text(2, 70), "en", "web"),
    (4, random_text(2, 70), "en", "web"),
    (4, random_text(3, 60), "de", "web"),
    (None, random_text(1, 80), "en", "books"),
    (None, random_text(4, 60), "en", "books"),
    (6, "Ünï 😀 CÖDE\x00 a\xa0b\n" * 30, "de", "books"),
    (7, random_text(5, 200_000), "en", "web"),
    (2**62, "z" * 3_000, "en", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank, long and non-ASCII texts, duplicate rows and IDs, and conflicting columns."""
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return list(
        zip(*pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values())
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by `repr` so the ordering is null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
