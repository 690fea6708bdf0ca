"""Pack documents into training sequences with shortest-pack-first packing (Krell et al., 2021).

The packing is computed from the histogram of chunk lengths, whose size depends only on the
sequence length. The result is a list of length patterns, each with a count. Each chunk is then
assigned a slot by its rank among chunks of the same length, avoiding sequential placement.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    lengths_to_run_ids,
    concat_ranges,
)
from wickline.llm.frames import materialized, text_or_empty
from wickline.llm.tokens import Encoder
from wickline.llm.words import to_binary_array, split_batches
from wickline.session import checkpoint_to_parquet

_BATCH_BYTES = 4 * 2**20
_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, in_task long"
_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, given as ordered ``(length, copies)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    packs: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths, longest first, to the emptiest packs, opening new packs when none fit."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    for length, remaining in sorted(histogram.items(), reverse=True):
        for free_space in range(capacity, length - 1, -1):
            while remaining and by_free_space[free_space]:
                contents, n_packs = by_free_space[free_space].pop()
                n_assigned = min(n_packs, remaining)
                if n_assigned < n_packs:
                    by_free_space[free_space].append(
                        PackingPattern(contents, n_packs - n_assigned)
                    )
                by_free_space[free_space - length].append(
                    PackingPattern(_append_length(contents, length), n_assigned)
                )
                remaining -= n_assigned
        # No existing pack fits this length, so fill each new pack with as many copies as possible.
        max_copies = capacity // length
        for copies, n_packs in (
            (max_copies, remaining // max_copies),
            (remaining % max_copies, 1),
        ):
            if copies and n_packs:
                by_free_space[capacity - copies * length].append(
                    PackingPattern(((length, copies),), n_packs)
                )
    return [pattern for patterns in by_free_space for pattern in patterns]


def pack_documents(
    documents: DataFrame, tokenizer_json: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and pack the tokens into sequences.

    Documents are split every ``capacity`` tokens. Returns one row per chunk: ``doc_id``, ``start``
    within the document, ``length``, ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id``
    (contiguous from 0) and ``offset`` within the sequence. A null or empty text produces only the
    EOS token. All rows are packed, even with null or duplicate ids. Other columns are ignored.
    """
    spark = documents.sparkSession
    chunks = materialized(
        _tokenize_and_chunk(documents, tokenizer_json, capacity, eos_id)
    )
    counts = chunks.groupBy("length", "task").count()
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts = checkpoint_to_parquet(
        counts.withColumn("before_task", running_count - F.col("count"))
    )
    histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = _slots(spark, shortest_pack_first(histogram, capacity))

    # Join full chunks separately: they hold most tokens but have only one count row per task,
    # so their join rarely needs a shuffle.
    is_full = F.col("length") == capacity
    full, partial = (
        chunks.where(predicate).join(counts.where(predicate), ["length", "task"])
        for predicate in (is_full, ~is_full)
    )
    ranked = full.unionByName(partial).withColumn(
        "rank", F.col("before_task") + F.col("in_task")
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def build_padded_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence, with its ``ids``, unpadded ``n_tokens`` and chunk offsets.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("piece_offsets"),
    )


def _append_length(contents: tuple[tuple[int, int], ...], length: int) -> tuple:
    last_length, copies = contents[-1]
    if last_length == length:
        return (*contents[:-1], (length, copies + 1))
    return (*contents, (length, 1))


def _tokenize_and_chunk(
    documents: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and chunk documents, ranking each chunk among same-length chunks in its task."""
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = tokenizer_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"])
        length_counts = np.zeros(capacity + 1, np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = cache["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_sizes = np.diff(offsets).astype(np.int64) + 1
            n_chunks = -(-doc_sizes // capacity)
            doc_idx = lengths_to_run_ids(n_chunks)
            starts = concat_ranges(0, n_chunks) * capacity
            lengths = np.minimum(doc_sizes[doc_idx] - starts, capacity)

            sort_order = np.argsort(lengths, kind="stable")
            local_ranks = length_counts[lengths]
            local_ranks[sort_order] += concat_ranges(
                0, find_equal_runs(lengths[sort_order])[1]
            )
            length_counts += np.bincount(lengths, minlength=len(length_counts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_sizes[doc_idx],
                    "ids": to_binary_array(
                        ids.astype("<u4"), lengths_to_offsets(lengths) * _ID_BYTES
                    ),
                    "task": np.full(len(starts), TaskContext.get().partitionId()),
                    "in_task": local_ranks,
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table from chunk length and rank range to sequence and offset.

    Each distinct length adds at most three patterns.
    """
    slots, next_rank, sequence_id = [], {}, 0
    for contents, n_packs in patterns:
        offset = 0
        for length, copies in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_packs * copies
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, copies)
            )
            offset += length * copies
        sequence_id += n_packs
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_FIELDS, columns))))
