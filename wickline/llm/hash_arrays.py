"""Lookup tables from hashes to rows of counts, stored as sorted arrays that workers memory-map."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wickline.llm.arrays import (
    lengths_to_offsets,
    changes,
    find_equal_runs,
    hash_rows,
    fast_modulo,
    approx_argsort,
)
from wickline.sources.files import StorageDirectory

AddShard = Callable[[int, np.ndarray, Sequence[np.ndarray]], None]

_HASHES_PER_SLOT = 10
# Shard metadata fields: the byte offset of each array in the file, and the array sizes.
_ARRAYS = ("directory", "keys", "numbers", "rows")
_SIZES = ("slots", "fullest_slot", "n_keys", "number_bytes", "n_rows")
_ENTRY_DTYPE = np.dtype([(name, np.int64) for name in (*_ARRAYS, *_SIZES)])


class ShardedHashTable:
    """An on-disk hash table, partitioned by hash modulo ``shards`` and stored in ``files`` files.

    Each shard is sorted by hash. A directory holds the start offset of each range of high bits, so
    only the low bits of a hash are stored, as ``key_type``. With 32-bit keys, the false positive
    rate is about 1 in 150 million. Rows are dictionary-encoded: each key has an index into the
    shard's small set of distinct rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        files: int,
        width: int,
        key_type: type,
    ):
        self.folder = StorageDirectory(spark, folder).path
        self.shards = shards
        self.files = min(files, shards)
        self.width = width
        self._key_type, self._shards_per_file = key_type, -(-shards // self.files)
        self._is_mounted = urlparse(self.folder).scheme == "file"
        self._mapped: dict[int, _MappedFile] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_mapped": {}}

    @contextmanager
    def writing(self, file_id: int) -> Iterator[AddShard]:
        """Yield a callback that appends a shard. The file write is atomic and idempotent on retry."""
        filesystem, folder = self._storage()
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        entries = np.zeros(self._shards_per_file, _ENTRY_DTYPE)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as stream:

            def write_array(array: np.ndarray) -> int:
                offset = stream.tell()
                stream.write(array.tobytes() + bytes(-array.nbytes % (8 * self.width)))
                return offset

            def add_shard(
                shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
            ) -> None:
                arrays, sizes = _build_shard_layout(hashes, columns, self._key_type)
                entries[shard // self.files] = (*map(write_array, arrays), *sizes)

            write_array(np.zeros(self.width, np.int64))
            yield add_shard
            write_array(np.zeros(entries["fullest_slot"].max(), self._key_type))
            stream.write(entries.tobytes())
        filesystem.move(temp_path, f"{folder}/{file_id}")

    def share(self, spark: SparkSession) -> None:
        """Distribute the table to workers unless they have the folder mounted. Call after writing."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        return self._open(shard % self.files).distinct_rows(shard // self.files)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up hashes, returning an array of shape (width, n_hashes) with zeros for misses."""
        local_shards, file_ids = np.divmod(fast_modulo(hashes, self.shards), self.files)
        # Sort the lookups to read each file sequentially and look up duplicate hashes only once.
        order = approx_argsort(
            file_ids.astype(np.uint32) * self._shards_per_file + local_shards, hashes
        )
        is_first = changes(hashes[order])
        distinct_indices = order[is_first]
        results = np.empty((len(distinct_indices), self.width), np.int64)
        for start, length in zip(*find_equal_runs(file_ids[distinct_indices])):
            query_indices = distinct_indices[start : start + length]
            mapped_file = self._open(int(file_ids[query_indices[0]]))
            results[start : start + length] = mapped_file.find(
                local_shards[query_indices], hashes[query_indices]
            )
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_first) - 1
        return results.take(inverse_indices, axis=0).T

    def _storage(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted:
            return fs.LocalFileSystem(), self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))

    def _open(self, file_id: int) -> "_MappedFile":
        if file_id not in self._mapped:
            name = os.path.basename(self.folder)
            folder = self._storage()[1] if self._is_mounted else SparkFiles.get(name)
            self._mapped[file_id] = _MappedFile(
                f"{folder}/{file_id}", self._shards_per_file, self.width, self._key_type
            )
        return self._mapped[file_id]


class _MappedFile:
    """A memory-mapped file: a zero row for misses, each shard's arrays, and a shard metadata footer."""

    def __init__(self, path: str, n_shards: int, width: int, key_type: type):
        with pa.memory_map(path) as file:
            data = np.frombuffer(file.read_buffer(), np.uint8)
        self._entries = data[-n_shards * _ENTRY_DTYPE.itemsize :].view(_ENTRY_DTYPE)
        self._directories = data.view(np.uint32)
        self._keys = data.view(key_type)
        self._slots = sliding_window_view(
            self._keys, max(self._entries["fullest_slot"].max(), 1)
        )
        self._numbers = np.ndarray(len(data) - 3, np.uint32, data, strides=1)
        self._rows = np.ndarray((len(data) // (8 * width), width), np.int64, data)

    def find(self, local_shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        entry = self._entries.take(local_shards)
        keys = hashes.astype(self._keys.dtype)
        key_offsets = entry["keys"] // keys.itemsize
        key_indices = self._directories[
            entry["directory"] // 4 + _hash_to_slot(hashes, entry["slots"])
        ]
        key_indices = key_indices + (
            self._slots[key_offsets + key_indices] == keys[:, None]
        ).argmax(axis=1)
        is_hit = (self._keys[key_offsets + key_indices] == keys) & (
            key_indices < entry["n_keys"]
        )
        row_indices = entry["rows"] // self._rows.strides[0] + self._row_numbers(
            entry, key_indices
        )
        return self._rows.take(row_indices * is_hit, axis=0)

    def distinct_rows(self, local_shard: int) -> tuple[np.ndarray, np.ndarray]:
        entry = self._entries[local_shard]
        rows = self._rows[entry["rows"] // self._rows.strides[0] :][: entry["n_rows"]]
        return rows, np.bincount(self._row_numbers(entry, np.arange(entry["n_keys"])))

    def _row_numbers(self, entry: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        index_bytes = entry["number_bytes"]
        return (
            self._numbers[entry["numbers"] + key_indices * index_bytes]
            & (1 << 8 * index_bytes) - 1
        )


def _hash_to_slot(hashes: np.ndarray, n_slots: np.ndarray | int) -> np.ndarray:
    return (hashes >> np.uint64(33)).view(np.int64) * n_slots >> 31


def _build_shard_layout(
    hashes: np.ndarray, columns: Sequence[np.ndarray], key_type: type
) -> tuple:
    """Build a shard's arrays and sizes, in the order of ``_ARRAYS`` and ``_SIZES``."""
    order = np.argsort(hashes)
    n_slots = len(hashes) // _HASHES_PER_SLOT + 1
    slot_counts = np.bincount(_hash_to_slot(hashes, n_slots), minlength=n_slots)
    row_indices = (
        pa.array(hash_rows(*columns)[order]).dictionary_encode().indices.to_numpy()
    )
    first_indices = order[changes(np.maximum.accumulate(row_indices))]
    rows = np.stack([column[first_indices] for column in columns], axis=1).astype(
        np.int64
    )
    row_indices = row_indices.astype(np.min_scalar_type(len(rows)))
    arrays = (
        lengths_to_offsets(slot_counts)[:-1].astype(np.uint32),
        hashes[order].astype(key_type),
        row_indices,
        rows,
    )
    return arrays, (
        n_slots,
        slot_counts.max(),
        len(hashes),
        row_indices.itemsize,
        len(rows),
    )
