"""Convert Arrow text arrays to byte buffers and word hashes, in batches that bound task memory."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.arrays import (
    sliding_int_view,
    lengths_to_offsets,
    find_equal_runs,
    hash_rows,
    splitmix64,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices, each at most ``target_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, count in zip(
        *find_equal_runs(lengths_to_offsets(lengths)[:-1] // target_bytes)
    ):
        yield slice(start, start + count)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the size of each ``text`` column to roughly ``target_bytes``."""
    for batch in batches:
        for rows in text_slices(batch["text"], target_bytes):
            yield batch[rows]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)


def find_words(texts: pa.Array) -> Words:
    """Concatenate the texts with a newline after each, and find their word spans."""
    data, offsets = flatten_to_bytes(texts)
    data = np.insert(data, offsets[1:], 10)
    offsets = offsets + np.arange(len(offsets))
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets[:-1], starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    u64_view = sliding_int_view(data, "<u8")
    lengths = ends - starts
    hashes = hash_rows(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(1, n_chunks) * 8
    chunk_sizes = np.minimum(np.repeat(lengths[long_spans], n_chunks) - offsets, 8)
    chunks = (
        u64_view[np.repeat(starts[long_spans], n_chunks) + offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    chunk_hashes = hash_rows(chunks, offsets)
    hashes[long_spans] += splitmix64(
        np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])
    )
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the offsets delimiting each text."""
    words = find_words(texts)
    return hash_spans(lower_ascii(words.data), words.starts, words.ends), words.bounds
