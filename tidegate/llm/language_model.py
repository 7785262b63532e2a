"""Train a trigram language model, stored as sharded Elias-Fano tries, and score documents with it.

Each order is smoothed towards the next lower order with a Dirichlet prior (MacKay and Peto):

    P(w | u v) = (c(u v w) + a P(w | v)) / (c(u v) + a)
    P(w | v)   = (c(v w)   + b P(w))     / (c(v)   + b)
    P(w)       = (c(w) + 1) / (tokens + types + 1)

In log space this is log P(w), minus a backoff for each context, plus a gain for each observed n-gram.
Every term belongs to a single trie node, so shards can compute their partial sums independently.
Trigrams are sharded by their last two words (Brants et al., "Large Language Models in Machine
Translation"), and the trie levels are ordered v, w, u. No n-grams are pruned.

Counts are broadcast for a bounded number of *common* words. For each remaining *rare* word, all continuations
go to one shard, which can therefore compute its count locally. During training, a join also sends that count
to the shards where the word ends an n-gram. Every word thus has its own P(w), regardless of the broadcast limit.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    zeroifnull,
)

from tidegate.llm.arrays import (
    distinct,
    hash_columns,
    find_runs,
    stable_argsort,
    concat_ranges,
    sum_by_group,
)
from tidegate.llm.buckets import BLOCKS, Buckets, buffer_chunks
from tidegate.llm.corpus import Corpus, stored
from tidegate.llm.ngram_trie import (
    NOT_FOUND,
    TrieLevel,
    Vocabulary,
    join_sections,
    mmap_words,
    split_sections,
    write_words,
)
from tidegate.llm.words import Words, to_utf8_bytes, chunk_batches
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources.files import qualify_path, create_scratch_folder

MAX_COMMON_WORDS = 1_000_000

Batches = Iterator[pa.RecordBatch]

# Token ids: 0 for a text boundary, the 1-based rank for a common word, and otherwise the hash with the _RARE bit set.
_EDGE, _RARE = 0, 1 << 62
# Sentinel for u and v that marks a unigram record, which carries the count of the rare word w to a shard.
_UNIGRAM = -1
# Partial log sums are shuffled as fixed-point integers, so scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strengths `b` and `a`, and the log10 quantisation `step` for stored terms."""

    bigram_prior: float = 4000.0
    trigram_prior: float = 500.0
    step: float = 1 / 64

    def quantised(self, counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        """Return log10(1 + counts / prior) in quantisation steps. All gains and backoffs have this form."""
        return np.rint(np.log10(1 + counts / prior) / self.step).astype(np.int64)


class _Unigrams:
    """Task-local lookup table of common words.

    `counts` is indexed by token id and ends with a 0 for rare words, whose counts are added by the shards.
    """

    def __init__(self, vocab_bc: Broadcast):
        hashes, counts, num_texts, num_tokens, num_types = vocab_bc.value
        self._ranks = pd.Index(hashes)
        self.counts = np.concatenate([[num_texts], counts, [0]])
        self.scale = num_tokens + num_types + 1

    def entries(self, ids: np.ndarray) -> np.ndarray:
        return np.minimum(ids, len(self.counts) - 1)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with a boundary token after each text, and the token count per text."""
        words = Words.of(to_utf8_bytes(texts))
        hashes = words.hashes()
        ranks = self._ranks.get_indexer(hashes)
        ids = np.full(len(hashes) + len(texts), _EDGE)
        positions = concat_ranges(
            words.bounds[:-1] + np.arange(len(texts)), words.counts
        )
        ids[positions] = np.where(ranks < 0, hashes & _RARE - 1 | _RARE, ranks + 1)
        return ids, words.counts + 1

    def trigrams(
        self, texts: pa.Array, values: np.ndarray, shards: Buckets
    ) -> np.ndarray:
        """Return a (shard, u, v, w, value) record for each token w, given one value per text."""
        w, lengths = self.tokens(texts)
        v = np.roll(w, 1)
        u = np.roll(w, 2) * (v != _EDGE)
        return np.column_stack(
            [_assign_shards(v, w, shards), u, v, w, np.repeat(values, lengths)]
        )


def _assign_shards(v: np.ndarray, w: np.ndarray, shards: Buckets) -> np.ndarray:
    return shards.of(hash_columns(v, w * (v < _RARE)))


def _fixed_point_log(counts: np.ndarray) -> np.ndarray:
    """Return log10(counts + 1) as fixed-point integers."""
    return np.rint(np.log10(counts + 1) / _FIXED_POINT_UNIT).astype(np.int64)


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all other columns."""
    records = records.take(stable_argsort(hash_columns(*records.T[:-1])), axis=0)
    run_starts, _ = find_runs(*records.T[:-1])
    merged = records.take(run_starts, axis=0)
    merged[:, -1] = np.add.reduceat(records[:, -1], run_starts)
    return merged


def _reindex_words(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word ids, and each record's u, v and w as indices into them.

    Common ids are small enough for a lookup table, so only the few rare ids need sorting.
    """
    ids = records[:, 1:4].flatten()
    rare_positions = np.flatnonzero(ids >= _RARE)
    rare_ids, rare_inverse = distinct(ids[rare_positions])
    ids[rare_positions] = _EDGE
    present = np.zeros(ids.max() + 1, bool)
    present[ids] = True
    indices = (np.cumsum(present) - 1)[ids]
    indices[rare_positions] = rare_inverse + np.count_nonzero(present)
    return np.append(np.flatnonzero(present), rare_ids), indices.reshape(-1, 3)


def _encode_shard(
    records: np.ndarray, rare: np.ndarray, unigrams: _Unigrams, smoothing: Smoothing
) -> np.ndarray:
    """Encode one shard's trigram counts as a trie. `rare` holds the counts of rare words that end a trigram."""
    ids, indices = _reindex_words(records)
    (u, v, w), size = indices.T, len(ids)
    bigrams, bigram_idx = distinct(v * size + w)
    trigrams, trigram_idx = distinct(bigram_idx * size + u)
    contexts, context_idx = distinct(bigrams // size)
    trigram_counts = sum_by_group(trigram_idx, records[:, 4], len(trigrams))
    bigram_counts = sum_by_group(bigram_idx, records[:, 4], len(bigrams))
    rare_counts = sum_by_group(context_idx, bigram_counts, len(contexts)) * (
        ids[contexts] >= _RARE
    )
    context_counts = rare_counts + unigrams.counts[unigrams.entries(ids[contexts])]

    last_word_ids = ids[bigrams % size]
    word_counts = unigrams.counts[unigrams.entries(ids)] + sum_by_group(
        np.searchsorted(ids, rare[:, 3]), rare[:, 4], size
    )
    pseudocounts = (
        smoothing.bigram_prior * ((word_counts + 1) / unigrams.scale)[bigrams % size]
    )
    bigram_probs = (bigram_counts + pseudocounts) / (
        context_counts[context_idx] + smoothing.bigram_prior
    )
    bigram_gains = smoothing.quantised(bigram_counts, pseudocounts)
    backoffs = smoothing.quantised(
        bigram_counts * (last_word_ids != _EDGE), smoothing.trigram_prior
    )
    trigram_gains = smoothing.quantised(
        trigram_counts, smoothing.trigram_prior * bigram_probs[trigrams // size]
    )
    return join_sections(
        [
            Vocabulary.encode(ids, _RARE),
            TrieLevel.encode(1, np.zeros_like(contexts), contexts, rare_counts),
            TrieLevel.encode(
                len(contexts), context_idx, bigrams % size, bigram_gains, backoffs
            ),
            TrieLevel.encode(
                len(bigrams), trigrams // size, trigrams % size, trigram_gains
            ),
        ]
    )


def _compute_score_terms(
    trie: np.ndarray, records: np.ndarray, smoothing: Smoothing
) -> np.ndarray:
    """Return, per key, the quantised score, the number of known rare words and their sum of log10(c + 1)."""
    vocabulary, *sections = split_sections(trie)
    contexts, bigrams, trigrams = map(TrieLevel, sections)
    ids, indices = _reindex_words(records)
    # Sort lookups into trie order for CPU cache locality.
    order = stable_argsort(indices[:, 1] * len(ids) + indices[:, 2])
    indices = indices.take(order, axis=0)
    u, v, w = Vocabulary(vocabulary).numbers(ids)[indices].T
    context_idx = contexts.children(np.zeros_like(v), v)
    bigram_idx = bigrams.children(context_idx, w)
    trigram_idx = trigrams.children(
        bigram_idx, np.where(ids[indices[:, 1]] == _EDGE, NOT_FOUND, u)
    )

    steps = (
        bigrams.value(0, bigram_idx)
        - bigrams.value(1, bigram_idx)
        + trigrams.value(0, trigram_idx)
    )
    counts = contexts.value(0, context_idx)
    rare_idx = np.flatnonzero(counts)
    steps[rare_idx] -= smoothing.quantised(counts[rare_idx], smoothing.bigram_prior)
    keys, key_idx = distinct(records[order, 4])
    num_known = np.bincount(key_idx[rare_idx], minlength=len(keys))
    log_counts = _fixed_point_log(counts[rare_idx])
    return np.column_stack(
        [
            keys,
            sum_by_group(key_idx, steps, len(keys)),
            num_known,
            sum_by_group(key_idx[rare_idx], log_counts, len(keys)),
        ]
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for hashes in buffer_chunks(
            Words.of(to_utf8_bytes(chunk["text"])).hashes()
            for chunk in chunk_batches(batches)
        ):
            hashes.sort()
            run_starts, counts = find_runs(hashes)
            yield pa.record_batch([hashes[run_starts], counts], ["word", "n"])

    return (
        docs.select("text")
        .mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


class LanguageModel:
    """A trained model, backed by a shared folder with the tries, a shard manifest and the common word counts."""

    def __init__(self, spark: SparkSession, folder: str):
        """Load a model that `train` wrote to `folder`."""
        summary = spark.read.parquet(f"{folder}/summary").first()
        self.tokens = summary.tokens
        self.types = summary.types
        self.shard_count = summary.shards
        self.smoothing = Smoothing(
            summary.bigram_prior, summary.trigram_prior, summary.step
        )
        # Without a URI scheme, tasks would resolve the path against their local filesystem.
        self.folder = qualify_path(spark, folder)
        vocab = (
            spark.read.parquet(f"{folder}/common")
            .toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])
        )
        hashes, counts = (column.to_numpy() for column in vocab.columns)
        self._common = spark.sparkContext.broadcast(
            (hashes, counts, summary.texts, self.tokens, self.types)
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        smoothing: Smoothing = Smoothing(),
        common_words: int = MAX_COMMON_WORDS,
    ) -> "LanguageModel":
        """Count all n-grams in `text` and write the model to a new `folder` (a scratch folder by default).

        Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null or
        empty text yields only that token. Duplicate rows are all counted, and other columns are ignored. A
        model trained on no rows gives every text probability 1. Words are identified by 62 bits of their hashes.
        `common_words` limits the broadcast size and does not affect scores.
        """
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark, "language-model")
        num_texts, num_bytes = docs.agg(
            count("*"), zeroifnull(F.sum(octet_length("text")))
        ).first()
        shards = Buckets.for_text(spark, num_bytes + 8 * num_texts)
        word_counts = stored(_count_words(docs))
        # There are at most sqrt(2 * tokens) distinct counts.
        histogram = (
            word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        frequency, num_words = (column.to_numpy() for column in histogram.columns)
        rare_threshold = int(
            frequency[np.cumsum(num_words) > common_words].max(initial=0)
        )
        word_counts.where(col("n") > rare_threshold).write.parquet(f"{folder}/common")
        totals = {
            "tokens": num_texts + int(frequency @ num_words),
            "types": int(num_words.sum()) + (num_texts > 0),
        }
        summary = {
            "texts": num_texts,
            "shards": shards.count,
            **totals,
            **asdict(smoothing),
        }
        summary_df = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in summary.items())
        )
        summary_df.write.parquet(f"{folder}/summary")
        model = cls(spark, folder)
        rare_counts = (
            word_counts.where(col("n") <= rare_threshold) if rare_threshold else None
        )
        stored(model._build(docs, rare_counts, shards)).write.parquet(
            f"{folder}/shards"
        )
        return model

    def _rare_unigrams(
        self, docs: DataFrame, rare_counts: DataFrame, shards: Buckets
    ) -> DataFrame:
        """Return blocks with each rare word's count, once per shard that has a trigram ending in that word."""
        vocab_bc = self._common

        def emit_lookups(batches: Batches) -> Batches:
            unigrams = _Unigrams(vocab_bc)
            for chunk in chunk_batches(batches):
                ids, _ = unigrams.tokens(chunk["text"])
                rare_idx = np.flatnonzero(ids >= _RARE)
                yield pa.record_batch(
                    [
                        _assign_shards(ids[rare_idx - 1], ids[rare_idx], shards),
                        ids[rare_idx],
                    ],
                    ["shard", "id"],
                )

        def pack_counts(batches: Batches) -> Batches:
            return shards.pack(
                np.column_stack([column.to_numpy() for column in batch.columns])
                for batch in batches
            )

        lookups = (
            docs.select("text")
            .mapInArrow(emit_lookups, "shard long, id long")
            .repartition("id")
            .distinct()
        )
        counts = rare_counts.select(
            col("word").bitwiseAND(_RARE - 1).bitwiseOR(_RARE).alias("id"), "n"
        )
        sentinels = (lit(_UNIGRAM).cast("long").alias(name) for name in "uv")
        return (
            lookups.join(counts.hint("merge"), "id")
            .select("shard", *sentinels, "id", "n")
            .mapInArrow(pack_counts, BLOCKS)
        )

    def _build(
        self, docs: DataFrame, rare_counts: DataFrame | None, shards: Buckets
    ) -> DataFrame:
        vocab_bc = self._common
        smoothing = self.smoothing
        folder = self.folder

        def count_trigrams(batches: Batches) -> Batches:
            unigrams = _Unigrams(vocab_bc)
            records = (
                unigrams.trigrams(c["text"], np.ones(len(c), np.int64), shards)
                for c in chunk_batches(batches)
            )
            return shards.pack(records, _sum_by_key)

        def write_tries(batches: Batches) -> Batches:
            unigrams = _Unigrams(vocab_bc)
            for shard, chunks in shards.stream(batches):
                buffers = buffer_chunks(chunks)
                records = next(buffers)
                for buffer in buffers:
                    records = _sum_by_key(np.concatenate([records, buffer]))
                is_unigram = records[:, 1] == _UNIGRAM
                records, counts = (
                    records.compress(~is_unigram, axis=0),
                    records[is_unigram],
                )
                # Each task attempt writes a unique file, and only one successful attempt is listed in the manifest.
                filename = f"{shard}-{uuid.uuid4().hex}.trie"
                trie = _encode_shard(records, counts, unigrams, smoothing)
                write_words(f"{folder}/tries/{filename}", trie)
                yield pa.record_batch(
                    [[shard], [filename], [records[:, 4].sum()]],
                    ["shard", "file", "tokens"],
                )

        blocks = docs.select("text").mapInArrow(count_trigrams, BLOCKS)
        if rare_counts is not None:
            blocks = blocks.union(self._rare_unigrams(docs, rare_counts, shards))
        return shards.shuffle(blocks, _sum_by_key).mapInArrow(
            write_tries, "shard long, file string, tokens long"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` per row.

        `score` is the log10 probability of the whole text under the model, and `base_score` under an add-one
        unigram model. Null or empty text is a single end-of-text token. Rows are scored independently, even
        with null or duplicate ids. Other columns are ignored, and empty input gives an empty result.
        """
        corpus = Corpus.of(docs.select("doc_id", "text"))
        shard_terms = self._sharded_terms(corpus)
        all_terms = (
            self._common_terms(corpus)
            .join(shard_terms, "key", "left")
            .fillna(0, shard_terms.columns[1:])
        )
        log_scale = float(np.log10(self.tokens + self.types + 1))
        base_score = (col("common_logs") + col("logs")) * _FIXED_POINT_UNIT - col(
            "n_tokens"
        ) * log_scale
        steps = col("steps") - col("common_back_offs")
        return all_terms.select(
            "doc_id",
            "n_tokens",
            (col("common_known") + col("known")).alias("n_known"),
            base_score.alias("base_score"),
            # Clamp the score, since rounding could push a probability close to 1 above 1.
            least(lit(0.0), base_score + steps * self.smoothing.step).alias("score"),
        )

    def _common_terms(self, corpus: Corpus) -> DataFrame:
        vocab_bc, smoothing = self._common, self.smoothing
        column_names = [
            "key",
            "doc_id",
            "n_tokens",
            "common_known",
            "common_logs",
            "common_back_offs",
        ]

        def sum_common_terms(batches: Batches) -> Batches:
            unigrams = _Unigrams(vocab_bc)
            counts = unigrams.counts
            # Use the same rounding as the shards, so a word scores the same whether it is common or rare.
            terms = [
                np.sign(counts),
                _fixed_point_log(counts),
                smoothing.quantised(counts, smoothing.bigram_prior),
            ]
            for chunk in chunk_batches(batches):
                ids, lengths = unigrams.tokens(chunk["text"])
                indices, offsets = unigrams.entries(ids), np.cumsum(lengths) - lengths
                totals = [np.add.reduceat(term[indices], offsets) for term in terms]
                yield pa.record_batch(
                    [chunk["key"], chunk["doc_id"], lengths, *totals], column_names
                )

        schema = "key long, doc_id long, n_tokens long, common_known long, common_logs long, common_back_offs long"
        return corpus.texts().mapInArrow(sum_common_terms, schema)

    def _sharded_terms(self, corpus: Corpus) -> DataFrame:
        spark = corpus.rows.sparkSession
        doc_buckets = corpus.buckets
        vocab_bc = self._common
        smoothing = self.smoothing
        folder = self.folder
        shards = Buckets(self.shard_count, doc_buckets.partitions, doc_buckets.fan_out)

        def emit_lookups(batches: Batches) -> Batches:
            unigrams = _Unigrams(vocab_bc)
            return shards.pack(
                unigrams.trigrams(c["text"], c["key"].to_numpy(), shards)
                for c in chunk_batches(batches)
            )

        def look_up_terms(batches: Batches) -> Iterator[np.ndarray]:
            shard_files = {}

            def track_shard_files() -> Batches:
                for batch in batches:
                    shard_files.update(
                        zip(batch["bucket"].to_pylist(), batch["file"].to_pylist())
                    )
                    yield batch

            for shard, chunks in shards.stream(track_shard_files()):
                trie = mmap_words(f"{folder}/tries/{shard_files[shard]}")
                for records in buffer_chunks(chunks):
                    terms = _compute_score_terms(trie, records, smoothing)
                    yield np.column_stack(
                        [doc_buckets.of(hash_columns(terms[:, 0])), terms]
                    )

        def sum_by_doc(records: np.ndarray) -> np.ndarray:
            records = records.take(stable_argsort(records[:, 1]), axis=0)
            run_starts, _ = find_runs(records[:, 1])
            return np.column_stack(
                [records[run_starts, :2], np.add.reduceat(records[:, 2:], run_starts)]
            )

        def emit_totals(batches: Batches) -> Batches:
            for records in doc_buckets.unpack(batches):
                yield pa.record_batch(
                    list(sum_by_doc(records).T[1:]), ["key", "steps", "known", "logs"]
                )

        # Lookup volume is proportional to a shard's training tokens, so split hot shards across more tasks.
        num_tasks = greatest(
            F.round(col("tokens") * (doc_buckets.count / max(1, self.tokens))).cast(
                "long"
            ),
            lit(1),
        )
        manifest = (
            spark.read.parquet(f"{folder}/shards")
            .select("shard", "file", num_tasks)
            .toDF("bucket", "file", "tasks")
        )
        lookups = shards.shuffle(
            corpus.texts().mapInArrow(emit_lookups, BLOCKS),
            split=broadcast_if_small(manifest),
        )
        partial_sums = lookups.mapInArrow(
            lambda batches: doc_buckets.pack(look_up_terms(batches), sum_by_doc), BLOCKS
        )
        return doc_buckets.shuffle(partial_sums, sum_by_doc).mapInArrow(
            emit_totals, "key long, steps long, known long, logs long"
        )
