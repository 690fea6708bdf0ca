"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are compared on their first ``window`` bytes only, most significant digit first, and
singleton groups are pruned as soon as they appear. The groups that remain after the last digit
are exactly the duplicate windows.

The leading digit is the window's *anchor* (minimizer), the minimum hash of its 32-byte substrings.
Equal windows have equal anchors, and adjacent suffixes usually share an anchor, so this digit can
be sorted across the cluster while shuffling only a fraction of the text's size:

1. Spark groups the anchors and reports to each document block which of its anchors are shared.
2. Only runs of suffixes with shared anchors are shuffled, along with their bytes. A run already
   emitted by the same block is a known duplicate and carries no bytes. A group too large for one
   task is first split on an additional digit, the hash of the full window.
3. Tasks sort their groups on the raw bytes, four at a time. Hashes only group candidates and never
   determine equality, so the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    sliding_int_view,
    lengths_to_offsets,
    changes,
    interval_mask,
    find_equal_runs,
    splitmix64,
    lengths_to_run_ids,
    concat_ranges,
)
from wickline.llm.frames import total_text_bytes, text_or_empty
from wickline.llm.packets import PACKETS, Shards, unpack_records
from wickline.llm.words import to_binary_array, flatten_to_bytes, hash_spans

_ANCHOR_BYTES = 32
_MAX_RUN_LENGTH = 128
_CHUNK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_RUNS_SCHEMA = "part long, anchor long, doc_id long, block long, start int, count int, bytes binary"
_REPEATS_SCHEMA = "block long, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


class Runs(NamedTuple):
    """Runs of ``counts`` consecutive suffixes beginning at ``starts``, with one anchor per run."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        """Return the runs selected by ``mask``."""
        return Runs(*(column[mask] for column in self))


class DocumentBlock:
    """Sorted documents concatenated into a byte buffer that is deterministic across tasks."""

    def __init__(self, documents: pa.Table, window: int):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = documents["block"][0].as_py()
        self.window = window
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.data, self.bounds = flatten_to_bytes(documents["text"].combine_chunks())

    def runs(self) -> Runs:
        """Return runs covering every suffix whose window fits within its document."""
        limits = np.maximum(self.bounds[1:] - self.window + 1, self.bounds[:-1])
        splits = np.union1d(self.bounds, limits)
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(self.data) - self.window + 1, _CHUNK_SIZE):
            chunk = self.data[offset : offset + _CHUNK_SIZE + self.window - 1]
            chunk_anchors, ends_in_anchor = _compute_anchors(chunk, self.window)
            is_start = changes(chunk_anchors)
            is_start[
                splits[(splits >= offset) & (splits < offset + len(chunk_anchors))]
                - offset
            ] = True
            # A run can contain equal windows if its anchor recurs, so split such a run in two.
            events = np.flatnonzero(is_start | ends_in_anchor)
            is_start[events[1:][is_start[events[:-1]]]] = True
            starts.append(offset + np.flatnonzero(is_start))
            anchors.append(chunk_anchors[is_start])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        ends = np.minimum(
            np.append(starts[1:], len(self.data)), limits[self.document_at(starts)]
        )

        # Long runs only occur in periodic text, so splitting them yields duplicate segments.
        n_segments = -(-np.maximum(ends - starts, 0) // _MAX_RUN_LENGTH)
        run_idx = lengths_to_run_ids(n_segments)
        starts = starts[run_idx] + concat_ranges(0, n_segments) * _MAX_RUN_LENGTH
        return Runs(
            anchors[run_idx],
            starts,
            np.minimum(ends[run_idx] - starts, _MAX_RUN_LENGTH),
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def bytes_of(self, runs: Runs) -> pa.Array:
        """Return the bytes covered by each run's windows."""
        data = memoryview(self.data)
        ends = runs.starts + runs.counts + self.window - 1
        spans = zip(runs.starts.tolist(), ends.tolist())
        return pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )

    def rows(self, runs: Runs, payloads: pa.Array, n_partitions: int) -> pa.Table:
        """Convert runs to shuffle rows. Null payloads mark known duplicates, which skip sorting."""
        anchor_partitions = (splitmix64(runs.anchors) % np.uint64(n_partitions)).astype(
            np.int64
        )
        needs_sort = payloads.is_valid().to_numpy(zero_copy_only=False)
        return pa.table(
            {
                "part": np.where(
                    needs_sort, anchor_partitions, self.number % n_partitions
                ),
                "anchor": np.where(needs_sort, runs.anchors.view(np.int64), 0),
                "doc_id": self.doc_ids.take(self.document_at(runs.starts)),
                "block": np.full(len(payloads), self.number),
                "start": runs.starts.astype(np.int32),
                "count": runs.counts.astype(np.int32),
                "bytes": payloads,
            }
        )


def deduplicate_substrings(
    documents: DataFrame,
    window: int = 100,
    block_bytes: int = 4 * 2**20,
    max_group_size: int = 2**14,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset within the document. Substrings are
    compared on the input's UTF-8 bytes and never span documents. Each input row produces one output
    row with ``doc_id``, ``n_bytes``, the ``kept`` bytes (removal may split a multi-byte character)
    and the maximal ``removed`` byte ranges. Other columns are ignored.

    Nothing is removed from null, empty or short texts. Null IDs sort last. Rows that share an ID
    are treated as separate documents in a deterministic order, so one of a set of duplicate rows
    keeps its text. Each task holds about ``block_bytes`` of text and sorts groups of up to
    ``max_group_size`` runs.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    target_shards = total_text_bytes(texts) / block_bytes
    anchor_shards = Shards(target_shards, key=lambda records: splitmix64(records[0]))
    block_shards = Shards(target_shards, key=lambda records: records[0])
    blocks = texts.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_shards.count)).alias("block"),
        "doc_id",
        F.col("text").cast("binary"),
    )

    def count_anchors(group: pa.Table) -> pa.Table:
        block = DocumentBlock(group, window)
        anchors, counts = np.unique(block.runs().anchors, return_counts=True)
        return pa.table(
            anchor_shards.pack([anchors, np.full(len(counts), block.number), counts])
        )

    def find_shared_anchors(group: pa.Table) -> pa.Table:
        anchors, block_ids, counts = unpack_records(group)
        inverse = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(inverse, counts)[inverse]
        records = [
            column[totals > 1]
            for column in (block_ids, anchors, totals > max_group_size)
        ]
        return pa.table(block_shards.pack(records))

    def emit_runs(group: pa.Table, packets: pa.Table) -> pa.Table:
        block, (_, shared_anchors, is_skewed) = DocumentBlock(
            group, window
        ), unpack_records(packets, 3)
        batches = _iter_candidate_runs(
            block, shared_anchors, shared_anchors[is_skewed > 0]
        )
        return pa.concat_tables(
            block.rows(*batch, block_shards.count) for batch in batches
        )

    def find_duplicates(group: pa.Table) -> pa.Table:
        return _find_duplicate_ranges(group, window)

    def remove_duplicates(group: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_duplicate_ranges(DocumentBlock(group, window), duplicates)

    anchors = anchor_shards.routed(
        blocks.groupBy("block").applyInArrow(count_anchors, PACKETS)
    )
    shared_anchors = block_shards.routed(
        anchors.groupBy("shard").applyInArrow(find_shared_anchors, PACKETS)
    )
    runs = (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(emit_runs, _RUNS_SCHEMA)
    )
    duplicates = runs.groupBy("part").applyInArrow(find_duplicates, _REPEATS_SCHEMA)
    return (
        blocks.groupBy("block")
        .cogroup(duplicates.groupBy("block"))
        .applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    )


def find_duplicate_suffixes(
    digits: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match an earlier suffix in the same group.

    ``digits`` holds the four-byte big-endian value at each position. ``groups`` must be ascending.
    """
    is_first = changes(groups)
    for offset in range(0, depth, 4):
        digit = digits[suffixes + offset] >> np.uint32(8 * max(offset + 4 - depth, 0))
        group_ids = np.cumsum(is_first, dtype=np.int32)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[changes(digit) & ~is_first]] = True
        split_idx = np.flatnonzero(needs_split[group_ids])

        keys = group_ids[split_idx].astype(np.int64) << 32 | digit[split_idx]
        order = np.argsort(keys)
        suffixes[split_idx] = suffixes[split_idx[order]]
        is_first[split_idx] = changes(keys[order])
        is_candidate = ~(is_first & np.append(is_first[1:], True))
        suffixes = suffixes[is_candidate]
        is_first = is_first[is_candidate]
    earliest = np.minimum.reduceat(suffixes, np.flatnonzero(is_first))
    return suffixes[suffixes != earliest[np.cumsum(is_first) - 1]]


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's last substring.

    Both the hashes and their sliding minima are computed by repeatedly doubling the width covered.
    """
    length = min(_ANCHOR_BYTES, window)
    width = 8 if length >= 8 else 1
    hashes = splitmix64(sliding_int_view(data, f"<u{width}")[: len(data) - width + 1])
    while width < length:
        step = min(width, length - width)
        left = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (left ^ left >> np.uint64(29)) + hashes[step:]
        width = width + step
    minima = hashes
    width = 1
    n_substrings = window - length + 1
    while width < n_substrings:
        step = min(width, n_substrings - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima, minima == hashes[n_substrings - 1 :]


def _first_occurrence_mask(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return changes(np.maximum.accumulate(codes))


def _iter_candidate_runs(
    block: DocumentBlock, shared_anchors: np.ndarray, skewed_anchors: np.ndarray
) -> Iterator[tuple[Runs, pa.Array]]:
    """Yield runs with shared anchors and their bytes (null for duplicates of an earlier run)."""
    runs = block.runs()
    runs = runs.where(np.isin(runs.anchors, shared_anchors))
    payloads = block.bytes_of(runs)
    is_first = _first_occurrence_mask(payloads)
    needs_split = is_first & np.isin(runs.anchors, skewed_anchors)
    yield runs.where(~needs_split), pc.if_else(is_first, payloads, None).filter(
        ~needs_split
    )

    suffixes = concat_ranges(runs.starts[needs_split], runs.counts[needs_split])
    for offset in range(0, len(suffixes), _CHUNK_SIZE):
        starts = suffixes[offset : offset + _CHUNK_SIZE]
        hashes = hash_spans(block.data, starts, starts + block.window)
        singleton_runs = Runs(hashes, starts, np.ones_like(starts))
        payloads = block.bytes_of(singleton_runs)
        yield singleton_runs, pc.if_else(
            _first_occurrence_mask(payloads), payloads, None
        )


def _find_duplicate_ranges(rows: pa.Table, window: int) -> pa.Table:
    """Sort a partition's suffixes and return the duplicate byte ranges for each block."""
    known_duplicates = rows.filter(rows["bytes"].is_null())
    order = [(name, "ascending") for name in ("anchor", "doc_id", "block", "start")]
    rows = rows.filter(rows["bytes"].is_valid()).sort_by(order)
    data, bounds = flatten_to_bytes(rows["bytes"].combine_chunks())
    anchors = rows["anchor"].to_numpy()
    counts = rows["count"].to_numpy()
    blocks = rows["block"].to_numpy()
    starts = rows["start"].to_numpy()

    duplicate_runs = [
        [known_duplicates[name].to_numpy() for name in ("block", "start", "count")]
    ]
    group_starts, group_sizes = find_equal_runs(anchors)
    # Process whole groups in batches small enough to fit in the CPU cache.
    batch_ids = np.repeat(
        lengths_to_offsets(counts)[group_starts] // _CHUNK_SIZE, group_sizes
    )
    for first_row, size in zip(*find_equal_runs(batch_ids)):
        batch = slice(first_row, first_row + size)
        base = bounds[first_row]
        digits = sliding_int_view(data[base : bounds[first_row + size]], ">u4").astype(
            np.uint32
        )
        suffixes = concat_ranges(bounds[batch] - base, counts[batch])
        groups = np.repeat(anchors[batch], counts[batch])
        duplicates = base + np.sort(
            find_duplicate_suffixes(digits, suffixes, groups, window)
        )
        run_idx = np.searchsorted(bounds, duplicates, side="right") - 1
        first_idx, lengths = find_equal_runs(
            duplicates - np.arange(len(duplicates)), run_idx
        )
        run_idx = run_idx[first_idx]
        duplicate_runs.append(
            [
                blocks[run_idx],
                starts[run_idx] + duplicates[first_idx] - bounds[run_idx],
                lengths,
            ]
        )

    blocks, starts, counts = (np.concatenate(column) for column in zip(*duplicate_runs))
    order = np.argsort(blocks)
    first_idx, sizes = find_equal_runs(blocks[order])
    columns = {"starts": starts, "ends": starts + counts + window - 1}
    list_columns = {
        name: pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), values[order].astype(np.int32)
        )
        for name, values in columns.items()
    }
    return pa.table({"block": blocks[order[first_idx]], **list_columns})


def _remove_duplicate_ranges(block: DocumentBlock, duplicates: pa.Table) -> pa.Table:
    starts, ends = (
        pc.list_flatten(duplicates[name]).to_numpy() for name in ("starts", "ends")
    )
    is_removed = interval_mask(starts, ends, len(block.data))
    splits = np.union1d(np.flatnonzero(changes(is_removed)), block.bounds)
    starts = splits[:-1][is_removed[splits[:-1]]]
    ends = splits[1:][is_removed[splits[:-1]]]

    span_offsets = np.searchsorted(starts, block.bounds)
    kept_bounds = block.bounds - lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = block.bounds[block.document_at(starts)]
    spans = pa.record_batch(
        {"start": starts - doc_starts, "end": ends - doc_starts}
    ).to_struct_array()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "kept": to_binary_array(block.data[~is_removed], kept_bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
