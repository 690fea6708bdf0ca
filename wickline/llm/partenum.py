"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have a small Hamming distance. For a maximum distance ``k``, the hash range is split
into more than ``k / 2`` partitions of three cells each. By the pigeonhole principle, some partition
contains at most one difference, so the two sets agree on two of its cells. A signature is the hash
of a set's elements in such a pair of cells, and all pairs of all partitions are enumerated. Sets in
the same size band share a partitioning; those near its upper bound also get signatures for the
next band.

Prefix filtering reduces the signature count: given any global ordering, a set only needs the
shortest prefix of its signatures that ``k`` differences cannot fully invalidate. Signatures with
the most rare shingles are ordered first, so empty cells and boilerplate, which would produce
false-positive candidates, are rarely used.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.llm.arrays import (
    lengths_to_offsets,
    changes,
    hash_rows,
    splitmix64,
    lengths_to_run_ids,
    concat_ranges,
)
from wickline.llm.words import word_hashes

_CELLS_PER_PARTITION = 3
_MIN_RARE_SHINGLES = 4
_BAND_RATIO = 1.6
_PARTITION_HEADROOM = 1.3
_COLUMN_BATCH_SIZE = 2048


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray

    def where(self, mask: np.ndarray) -> "Sets":
        """Filter the sets with a boolean mask."""
        return Sets(self.elements[np.repeat(mask, self.sizes)], self.sizes[mask])

    def fingerprints(self) -> np.ndarray:
        """Return one hash per set, computed over all its elements."""
        return _segment_sums(splitmix64(self.elements), self.sizes)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent / 100``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive"
            )

    def shingle_sets(self, texts: pa.Array) -> Sets:
        """Return the set of shingle hashes for each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words, offsets = word_hashes(texts)
        n_words = np.diff(offsets)
        pad = self.shingle_words - 1
        starts = offsets[:-1] + pad * np.arange(len(n_words))
        padded = np.zeros(len(words) + pad * (len(n_words) + 1), np.uint64)
        padded[concat_ranges(starts, n_words)] = words
        shingles = hash_rows(
            *(padded[i : len(padded) - pad + i] for i in range(pad + 1))
        )

        counts = np.maximum(n_words - pad, n_words > 0)
        elements = shingles[concat_ranges(starts, counts)]
        set_ids = lengths_to_run_ids(counts)
        for segment in np.split(elements, lengths_to_offsets(counts)[1:-1]):
            segment.sort()
        is_first = changes(set_ids, elements)
        return Sets(
            elements[is_first], np.bincount(set_ids[is_first], minlength=len(counts))
        )

    def signatures(
        self, sets: Sets, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and signatures, such that similar sets share at least one signature.

        ``is_common`` is indexed by element hash modulo its length. Its values do not affect
        correctness, as long as the same array is used for all sets.
        """
        band_limits = self._band_tops(
            int(sets.sizes.max(initial=0)) * 100 // self.percent
        )
        band = np.searchsorted(band_limits, sets.sizes)
        max_match_band = np.searchsorted(band_limits, sets.sizes * 100 // self.percent)
        set_ids, signatures = [], []
        for step in range(int((max_match_band - band).max(initial=0)) + 1):
            mask = (sets.sizes > 0) & (band + step <= max_match_band)
            local_ids, band_signatures = self._sign(
                sets.where(mask), band_limits[band[mask] + step], is_common
            )
            set_ids.append(np.flatnonzero(mask)[local_ids])
            signatures.append(band_signatures)
        return np.concatenate(set_ids), np.concatenate(signatures)

    def links(self, sets: Sets) -> np.ndarray:
        """Return the adjacency matrix of the exact similarity graph, without self-loops.

        Intended for up to a few hundred sets.
        """
        intersection = _intersection_sizes(sets)
        sizes = sets.sizes
        np.fill_diagonal(intersection, 0)
        union = sizes[:, None] + sizes - intersection
        return (intersection > 0) & (100 * intersection >= self.percent * union)

    def components(self, sets: Sets) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Uses the exact similarity graph, and is intended for up to a few hundred sets.
        """
        adjacency = self.links(sets)
        labels = np.arange(len(adjacency))
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            labels, prev_labels = labels[min_labels], labels
        return labels

    def _differences_allowed(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _band_tops(self, max_size: int) -> np.ndarray:
        band_limits = [4]
        while band_limits[-1] < max_size:
            band_limits.append(
                int(band_limits[-1] * max(_BAND_RATIO, 100 / self.percent)) + 1
            )
        return np.array(band_limits)

    def _sign(
        self, sets: Sets, band_limits: np.ndarray, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_partitions = self._differences_allowed(band_limits) / 2
        n_partitions = (min_partitions * _PARTITION_HEADROOM).astype(int) + 2
        n_cells = n_partitions * _CELLS_PER_PARTITION
        cell_offsets = lengths_to_offsets(n_cells)
        high_bits = (sets.elements >> np.uint64(33)).astype(np.int64)
        cell_ids = high_bits * np.repeat(n_cells, sets.sizes) >> 31
        cell_ids += np.repeat(cell_offsets[:-1], sets.sizes)
        is_rare = ~is_common[sets.elements % np.uint64(len(is_common))]
        cell_sizes = np.bincount(cell_ids, minlength=cell_offsets[-1])
        rare_counts = np.bincount(cell_ids[is_rare], minlength=cell_offsets[-1])

        # Each signature omits one cell of its partition and is indexed by that cell.
        selectivity = np.minimum(_sum_other_cells(rare_counts), _MIN_RARE_SHINGLES)
        selectivity += _sum_other_cells(cell_sizes) > 0
        rank = (_MIN_RARE_SHINGLES + 1 - selectivity).astype(np.uint8)
        # One difference invalidates all but one of a partition's signatures; the last needs two.
        rank_keys = (
            rank.reshape(-1, _CELLS_PER_PARTITION).T.copy() * _CELLS_PER_PARTITION
        )
        rank_keys += np.arange(_CELLS_PER_PARTITION, dtype=np.uint8)[:, None]
        needs_extra_diff = (
            (rank_keys == rank_keys.min(axis=0)) | (rank_keys == rank_keys.max(axis=0))
        ).T.ravel()

        cell_set_ids = lengths_to_run_ids(n_cells)
        sort_keys = cell_set_ids * (_MIN_RARE_SHINGLES + 2) + rank
        sort_keys = sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0)))
        sort_order = np.argsort(sort_keys, kind="stable")
        diff_limits = 2 * lengths_to_offsets(n_partitions)[
            :-1
        ] + self._differences_allowed(sets.sizes)
        prefix = sort_order[
            lengths_to_offsets(needs_extra_diff[sort_order])[:-1]
            <= np.repeat(diff_limits, n_cells)
        ]

        pair_hashes = _sum_other_cells(
            _segment_sums(splitmix64(sets.elements), cell_sizes)
        )
        set_ids = cell_set_ids[prefix]
        return set_ids, hash_rows(
            band_limits[set_ids], prefix - cell_offsets[set_ids], pair_hashes[prefix]
        )


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(
        np.cumulative_sum(values, include_initial=True)[lengths_to_offsets(lengths)]
    )


def _sum_other_cells(values: np.ndarray) -> np.ndarray:
    """For each cell, sum the values of the other cells in its partition."""
    return (
        np.repeat(
            sum(
                values[cell::_CELLS_PER_PARTITION]
                for cell in range(_CELLS_PER_PARTITION)
            ),
            _CELLS_PER_PARTITION,
        )
        - values
    )


def _intersection_sizes(sets: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes as dot products of indicator vectors.

    Only elements that occur in more than one set are counted.
    """
    _, inverse, counts = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = lengths_to_run_ids(sets.sizes)[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    sizes = np.zeros((len(sets.sizes),) * 2, np.int64)
    for batch_start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _COLUMN_BATCH_SIZE
        )
        indicators = np.zeros((len(sizes), _COLUMN_BATCH_SIZE), np.float32)
        indicators[rows[in_batch], columns[in_batch] - batch_start] = 1
        sizes += (indicators @ indicators.T).astype(np.int64)
    return sizes
