"""One shard of an n-gram model: a trie whose levels are Elias-Fano sequences, in one memory-mapped file.

Each level stores its node labels (word indices) grouped by parent. Offsetting each sibling group by the last
value of the previous group makes the sequence monotone, so a child lookup takes one successor search relative
to its context. Monotone pointers map each node to its children (Pibiri and Venturini, "Efficient Data
Structures for Massive N-Gram Datasets").
"""

import os
from collections.abc import Sequence
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
from pyarrow import fs

from tidegate.llm.arrays import find_runs
from tidegate.llm.elias_fano import EliasFano, PackedIntegers

NOT_FOUND = -1


class TrieLevel:
    """The trie nodes at one depth. `values` holds zero or more integer arrays, indexed by node."""

    def __init__(self, buffer: np.ndarray):
        pointers, labels, *values = split_sections(buffer)
        self._pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)
        self.values = [PackedIntegers(section) for section in values]

    @staticmethod
    def encode(
        parent_count: int, parents: np.ndarray, labels: np.ndarray, *values: np.ndarray
    ) -> np.ndarray:
        """Encode a level as 64-bit words. Nodes must be sorted by parent and label."""
        run_starts, run_lengths = find_runs(parents)
        increments = labels[run_starts + run_lengths - 1] + 1
        monotone_labels = (
            labels + 1 + np.repeat(np.cumsum(increments) - increments, run_lengths)
        )
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=parent_count)))
        sequences = [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, monotone_labels)),
        ]
        return join_sections([*sequences, *map(PackedIntegers.encode, values)])

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, label) pair. Inputs and results may be `NOT_FOUND`.

        Consecutive duplicates are looked up once, so sorted queries are fastest.
        """
        query_starts, query_counts = find_runs(parents, labels)
        parents = parents[query_starts]
        labels = labels[query_starts]
        nodes = np.full(len(query_starts), NOT_FOUND)
        valid = np.flatnonzero((parents != NOT_FOUND) & (labels != NOT_FOUND))
        run_starts, run_lengths = find_runs(parents[valid])
        contexts = parents[valid[run_starts]]
        base = self._labels[self._pointers[contexts]]
        end = self._pointers[contexts + 1]
        positions, is_match = self._labels.successor(
            np.repeat(base, run_lengths) + labels[valid] + 1
        )
        nodes[valid] = np.where(
            is_match & (positions <= np.repeat(end, run_lengths)),
            positions - 1,
            NOT_FOUND,
        )
        return np.repeat(nodes, query_counts)

    def value(self, value_index: int, nodes: np.ndarray) -> np.ndarray:
        """Return each node's entry in `values[value_index]`, or 0 if the node is `NOT_FOUND`."""
        return np.where(
            nodes == NOT_FOUND, 0, self.values[value_index][np.maximum(nodes, 0)]
        )


class Vocabulary:
    """Maps a shard's word ids to zero-based indices. Dense and sparse ids are stored separately."""

    def __init__(self, buffer: np.ndarray):
        self._dense, self._sparse = map(EliasFano, split_sections(buffer))

    @staticmethod
    def encode(ids: np.ndarray, sparse_start: int) -> np.ndarray:
        """Encode sorted ids as 64-bit words."""
        return join_sections(
            [
                EliasFano.encode(part)
                for part in np.split(ids, [np.searchsorted(ids, sparse_start)])
            ]
        )

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """Return the shard-local index of each id, or `NOT_FOUND`."""
        (dense, in_dense), (sparse, in_sparse) = self._dense.successor(
            ids
        ), self._sparse.successor(ids)
        return np.where(in_dense | in_sparse, dense + sparse, NOT_FOUND)


def join_sections(sections: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate sections into one int64 array, prefixed with the section count and lengths."""
    return np.concatenate(
        [[len(sections)], [len(section) for section in sections], *sections]
    ).astype("<i8")


def split_sections(buffer: np.ndarray) -> list[np.ndarray]:
    """Return a view of each section in an array built by `join_sections`."""
    count = int(buffer[0])
    return [
        buffer[start:end]
        for start, end in pairwise(np.cumsum([1 + count, *buffer[1 : 1 + count]]))
    ]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:").removeprefix("//")
        )
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )


def write_words(path: str, buffer: np.ndarray) -> None:
    """Write an array of 64-bit words from a task. The directory must be shared by all executors."""
    filesystem, resolved_path = _resolve_filesystem(path)
    filesystem.create_dir(resolved_path.rpartition("/")[0])
    with filesystem.open_output_stream(resolved_path) as stream:
        stream.write(buffer.view(np.uint8))


def mmap_words(path: str) -> np.ndarray:
    """Memory-map a file of 64-bit words. Files on unmounted storage, such as HDFS, are read into memory instead."""
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        return np.frombuffer(file.read_buffer(), "<i8")
