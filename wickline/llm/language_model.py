"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts the highest-order n-grams. Each lower order is derived from the one above it: a
distinct n-gram adds one to the continuation count of its suffix, and adds its count to the context
statistics of its prefix. These are all sums keyed by the full n-gram and pre-aggregated before
each shuffle, so frequent words and contexts do not cause skew. Each task writes its counts as
sorted hash arrays, which are memory-mapped at scoring time, so scoring needs no shuffle.

A text is tokenized into its words, with A to Z lowercased, followed by one end token.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    changes,
    find_equal_runs,
    hash_rows,
    concat_ranges,
    approx_argsort,
)
from wickline.llm.frames import (
    sort_partitions_deterministically,
    releasing_shuffles,
    total_text_bytes,
    text_or_empty,
)
from wickline.llm.hash_arrays import AddShard, ShardedHashTable
from wickline.llm.packets import PACKETS, Records, Shards, unpack_records
from wickline.llm.words import split_batches, text_slices, word_hashes
from wickline.session import new_scratch_path

_END_HASH = 0
_START_ID = 1  # Unknown tokens have id 0, and vocabulary ids start at 2.
_TRAINING_BATCH_BYTES = 6 * 2**20
_SCORING_BATCH_BYTES = 2 * 2**20
_MAX_FILES = 2048
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Each training token's id and count. Frequent tokens have small ids, which compress well."""

    table: ShardedHashTable
    size: int
    tokens: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up ids and counts by token hash. Both are 0 for an out-of-vocabulary token."""
        return self.table.find(hash_rows(hashes))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model backed by one sharded hash table per order.

    ``tables[n - 1]`` holds each n-gram's count (its continuation count below the highest order).
    Below the highest order it also holds the n-gram's context statistics: the total count of its
    successors, and the number of successors with a count of 1, 2, and 3 or more.
    ``tallies[n - 1]`` holds the total count and the counts of counts for 1, 2, 3, 4, and 5 or more.
    """

    vocabulary: Vocabulary
    tables: list[ShardedHashTable]
    tallies: np.ndarray

    def discounts(self, order: int) -> np.ndarray:
        """Estimate the discounts for counts of 1, 2, and 3 or more.

        Falls back to 0.5, 1 and 1.5 when the corpus is too small to estimate them.
        """
        count_freqs = self.tallies[order - 1, 1:5].astype(float)
        if count_freqs.min() > 0:
            scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            counts = np.arange(1, 4)
            estimate = counts - (counts + 1) * scale * count_freqs[1:] / count_freqs[:3]
            if estimate.min() > 0:
                return estimate
        return np.array(_FALLBACK_DISCOUNTS)

    def probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of each token given the preceding tokens in its text."""
        padded, positions = _pad_with_start_tokens(ids, offsets, len(self.tables))
        probability = np.full(len(ids), 1 / (self.vocabulary.size + 1))
        context = np.append(self.tallies[0, :3], self.tallies[0, 3:].sum())[:, None]
        for order, table in enumerate(self.tables, 1):
            stats = table.find(
                hash_rows(*(np.roll(padded, lag) for lag in range(order)[::-1]))
            )
            count, total, discounts = (
                stats[0, positions],
                context[0],
                self.discounts(order),
            )
            discounted = count - np.append(0, discounts)[np.minimum(count, 3)]
            backoff_mass = sum(
                discount * freq for discount, freq in zip(discounts, context[1:])
            )
            interpolated = (discounted + backoff_mass * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
            context = stats[1:, positions - 1]
        return probability

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Score in-memory texts and return the fields described in ``with_scores``."""
        hashes, offsets = _hash_tokens(texts)
        ids, counts = self.vocabulary.find(hashes)
        unigram_probs = (counts + 1) / (
            self.vocabulary.tokens + self.vocabulary.size + 1
        )
        score = np.add.reduceat(
            np.log10(self.probabilities(ids, offsets)), offsets[:-1]
        )
        fields = {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
            "score": score,
            "perplexity": 10 ** (-score / np.diff(offsets)),
        }
        return pa.record_batch(fields).to_struct_array()


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    path: str | None = None,
    shard_bytes: int = 8 * 2**20,
) -> LanguageModel:
    """Train a model on all n-grams, without pruning, and write its tables under ``path``.

    The path defaults to a new directory in the cluster's shared scratch space. Each task holds the
    n-grams of about ``shard_bytes`` of text at a time. Duplicate rows are counted each time. With
    empty input, the vocabulary is empty and the unknown token has probability 1.
    """
    spark = documents.sparkSession
    prefix = f"{path or new_scratch_path(spark)}/{uuid.uuid4().hex}"
    texts = documents.select(text_or_empty().alias("text"))
    min_shards = total_text_bytes(texts) / shard_bytes
    texts = sort_partitions_deterministically(texts)
    vocabulary = _build_vocabulary(
        texts, _create_aggregating_shards(min_shards / 4, 1), f"{prefix}-vocabulary"
    )

    # Map-side aggregation merges most repeated unigrams, so they need fewer shards.
    shards = [
        _create_aggregating_shards(min_shards / 4 if n == 1 else min_shards, n)
        for n in range(1, order + 1)
    ]
    tables = [
        _create_table(
            spark,
            f"{prefix}-{n}-grams",
            order_shards,
            1 if n == order else 5,
            np.uint32,
        )
        for n, order_shards in enumerate(shards, 1)
    ]

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TRAINING_BATCH_BYTES):
            hashes, offsets = _hash_tokens(batch["text"])
            padded, positions = _pad_with_start_tokens(
                vocabulary.find(hashes)[0], offsets, order
            )
            ngrams = [padded[positions - lag] for lag in range(order)[::-1]]
            yield shards[-1].pack([*ngrams, np.ones_like(positions)])

    packets = texts.mapInArrow(pack_ngrams, PACKETS)
    for n in range(order, 0, -1):
        lower_shards = shards[n - 2] if n > 1 else None
        packets = _store_ngrams(packets, n, shards[n - 1], tables[n - 1], lower_shards)
    with releasing_shuffles(spark):
        packets.count()
    for table in tables:
        table.share(spark)
    return LanguageModel(vocabulary, tables, _compute_counts_of_counts(spark, tables))


def with_scores(
    documents: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column of scores for each full text, replacing any existing ``output_col``.

    Its fields are ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the text's log10
    probability), ``perplexity``, and ``unigram_score`` (the log10 probability under an add-one
    unigram baseline). A null or empty text is scored as just the end token. No rows are dropped.
    """

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SCORING_BATCH_BYTES)
        return pa.concat_arrays([model.score(texts[row_slice]) for row_slice in slices])

    return documents.withColumn(output_col, score_texts(text_or_empty()))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with ``order - 1`` start tokens before each text, and their new positions."""
    lengths = np.diff(offsets)
    positions = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(1, len(offsets)), lengths
    )
    padded = np.full(len(ids) + (order - 1) * len(lengths), _START_ID, np.uint64)
    padded[positions] = ids
    return padded, positions


def _sum_by_key(records: Records, n_keys: int) -> Records:
    """Group by the first ``n_keys`` columns and sum the remaining columns."""
    hashes = hash_rows(*records[:n_keys])
    return _merge_adjacent_keys(records, n_keys, hashes, np.argsort(hashes))


def _partial_sum_by_key(records: Records, n_keys: int) -> Records:
    """Sum by key and order by the first column in one fast sort. May leave a few duplicate keys."""
    hashes = hash_rows(*records[:n_keys])
    return _merge_adjacent_keys(
        records, n_keys, hashes, approx_argsort(records[0], hashes)
    )


def _merge_adjacent_keys(
    records: Records, n_keys: int, hashes: np.ndarray, sort_order: np.ndarray
) -> Records:
    run_ends = np.flatnonzero(np.roll(changes(hashes[sort_order]), -1))
    key_rows = sort_order[run_ends]

    def sum_runs(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return column[: len(run_ends)]
        return np.diff(np.cumsum(column[sort_order])[run_ends], prepend=np.uint64(0))

    return [
        *(column[key_rows] for column in records[:n_keys]),
        *map(sum_runs, records[n_keys:]),
    ]


def _create_aggregating_shards(min_shards: float, n_keys: int) -> Shards:
    return Shards(
        min_shards,
        lambda records: hash_rows(*records[:n_keys]),
        lambda records: _partial_sum_by_key(records, n_keys),
    )


def _create_table(
    spark: SparkSession, path: str, shards: Shards, width: int, key_type: type
) -> ShardedHashTable:
    """Create a table with one file per shuffle partition, capped so a worker can mmap them all."""
    n_files = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_FILES)
    return ShardedHashTable(spark, path, shards.count, n_files, width, key_type)


def _write_shards(
    table: ShardedHashTable,
    packets: DataFrame,
    write_shard: Callable[[int, pa.Table, AddShard], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``write_shard`` to every shard, including empty ones, with one task per file."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(*find_equal_runs(batch["shard"].to_numpy()))
        )
        with table.writing(TaskContext.get().partitionId()) as add_shard:
            for shard, shard_chunks in groupby(
                chunks, lambda chunk: chunk["shard"][0].as_py()
            ):
                yield from write_shard(
                    shard, pa.Table.from_batches(shard_chunks), add_shard
                )

    all_shards = packets.sparkSession.range(table.shards, numPartitions=1).toDF("shard")
    return (
        packets.unionByName(all_shards, allowMissingColumns=True)
        .repartitionById(table.files, (F.col("shard") % table.files).cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(write_partition, schema)
    )


def _build_vocabulary(texts: DataFrame, shards: Shards, path: str) -> Vocabulary:
    spark = texts.sparkSession
    table = _create_table(spark, path, shards, 2, np.uint64)

    def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TRAINING_BATCH_BYTES):
            hashes, _ = _hash_tokens(batch["text"])
            yield shards.pack([hashes, np.ones_like(hashes)])

    def write_shard(
        shard: int, group: pa.Table, add_shard: AddShard
    ) -> Iterator[pa.RecordBatch]:
        hashes, counts = _sum_by_key(unpack_records(group, 2), 1)
        ids = np.empty_like(hashes)
        ids[np.lexsort((hashes, ~counts))] = (
            np.arange(len(ids)) * shards.count + shard + 2
        )
        add_shard(shard, hash_rows(hashes), [ids, counts])
        yield pa.record_batch({"size": [len(hashes)], "tokens": [int(counts.sum())]})

    packets = shards.routed(texts.mapInArrow(pack_tokens, PACKETS))
    shard_stats = _write_shards(table, packets, write_shard, "size long, tokens long")
    with releasing_shuffles(spark):
        [(vocab_size, n_tokens)] = shard_stats.agg(
            F.sum("size"), F.sum("tokens")
        ).collect()
    table.share(spark)
    return Vocabulary(table, vocab_size, n_tokens)


def _store_ngrams(
    packets: DataFrame,
    n: int,
    shards: Shards,
    table: ShardedHashTable,
    lower_shards: Shards | None,
) -> DataFrame:
    """Write the n-grams and return continuation and context counts for the next lower order."""

    def write_shard(
        shard: int, group: pa.Table, add_shard: AddShard
    ) -> Iterator[pa.RecordBatch]:
        records = _sum_by_key(unpack_records(group, n + table.width), n)
        add_shard(shard, hash_rows(*records[:n]), records[n:])
        if lower_shards is None:
            return
        # Drop zero counts: a context made up only of start tokens never occurs as an n-gram.
        *ngram, count = (column[records[n] > 0] for column in records[: n + 1])
        zeros = np.zeros_like(count)
        yield lower_shards.pack([*ngram[1:], count > 0, zeros, zeros, zeros, zeros])
        yield lower_shards.pack(
            [*ngram[:-1], zeros, count, count == 1, count == 2, count > 2]
        )

    return _write_shards(table, shards.routed(packets), write_shard, PACKETS)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> np.ndarray:
    """Compute each order's counts of counts by scanning the stored shards in parallel."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((len(tables), 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order_stats, table in zip(stats, tables):
                if shard < table.shards:
                    rows, freqs = table.distinct_rows(shard)
                    counts = rows[:, 0].astype(np.int64)
                    np.add.at(
                        order_stats,
                        np.minimum(counts, 5)[counts > 0],
                        freqs[counts > 0],
                    )
                    order_stats[0] += counts @ freqs
        yield pa.record_batch({"cell": np.arange(stats.size), "n": stats.ravel()})

    shard_ids = spark.range(max(table.shards for table in tables))
    sums = (
        shard_ids.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    return np.array([total for _, total in sorted(sums)]).reshape(len(tables), 6)
