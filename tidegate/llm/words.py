"""Vectorized tokenization: concatenate a batch of texts and split it into words with array operations."""

import hashlib
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegate.llm.arrays import (
    hash_columns,
    sliding_int64_view,
    group_indices,
    find_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_BLANKS = b"\t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
# Both tables lowercase A-Z. The first treats whitespace as a delimiter, the second also punctuation.
WHITESPACE_TRANSLATION = bytes.maketrans(_UPPER + _BLANKS, _LOWER + b" " * len(_BLANKS))
PUNCTUATION_TRANSLATION = bytes.maketrans(
    _UPPER + _BLANKS + _PUNCTUATION, _LOWER + b" " * len(_BLANKS + _PUNCTUATION)
)
# ASCII replacements for Unicode punctuation.
_PUNCTUATION_TO_ASCII = {
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "‘": "'",
    "’": "'",
    "–": "-",
    "—": "-",
    "…": ".",
}
_PUNCTUATION_TO_ASCII |= dict.fromkeys("¡¿\N{NO-BREAK SPACE}", " ")

_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)
_LONG_WORD_BYTES = 128


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about `chunk_bytes` of `text`, to bound task memory."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, num_rows in zip(*find_runs(np.cumsum(lengths + 1) // chunk_bytes)):
            yield batch.slice(start, num_rows)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with Unicode lowercasing and typographic punctuation mapped to ASCII."""
    normalized = to_utf8_bytes(pc.utf8_lower(texts))
    for index, text in enumerate(normalized):
        if b"\xc2" in text or b"\xe2" in text:
            for char, replacement in _PUNCTUATION_TO_ASCII.items():
                text = text.replace(char.encode(), replacement.encode())
            normalized[index] = text
    return normalized


def concat_with_offsets(
    texts: list[bytes], padding: int = 8
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline before each. Return the buffer and the start offsets plus an end offset."""
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return b"\n".join([b"", *texts, b" " * padding]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. `data` needs seven bytes of padding after the last span."""
    blocks = sliding_int64_view(data)
    hashes = hash_columns(
        blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _LONG_WORD_BYTES:
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = hash_columns(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
        )
        pending = pending[remaining_bytes > 8]
        offset = offset + 8
    for span in pending:
        digest = hashlib.blake2b(
            data[starts[span] : starts[span] + lengths[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest, signed=True)
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as word spans in a shared byte buffer. Text `i` starts at word index `bounds[i]`."""

    original: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Tokenize texts by applying the byte translation table and splitting on spaces."""
        joined, offsets = concat_with_offsets(texts)
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        is_word_byte = data != _SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[::2] + 1
        lengths = edges[1::2] - edges[::2]
        return cls(
            np.frombuffer(joined, np.uint8),
            data,
            offsets,
            starts,
            lengths,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)
