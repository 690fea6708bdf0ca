"""Shuffle small integer records by key, packing thousands of them into each Spark row.

An n-gram or a signature takes a few bytes, and a corpus has about one per word. Shuffling them as
individual rows would cost several times the corpus size. Instead, each task compresses all its
records for a shard into one binary value (a packet), and Spark groups the packets.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wickline.llm.arrays import lengths_to_offsets, find_equal_runs, fast_modulo

Records = Sequence[np.ndarray]

PACKETS = "shard long, packet binary"


class Shards:
    """Partitions columnar records by ``key`` into at least ``min_shards`` shards.

    Each task writes to at most ``fan_out`` shards, which keeps packets large. With more shards
    than that, records are routed through multiple shuffles, each resolving one more digit of the
    shard id. The optional ``combiner`` merges records with equal keys before each shuffle.
    """

    def __init__(
        self,
        min_shards: float,
        key: Callable[[Records], np.ndarray],
        combiner: Callable[[Records], Records] | None = None,
        fan_out: int = 1024,
    ):
        min_shards = max(math.ceil(min_shards), 1)
        self._digits = max(math.ceil(math.log(min_shards, fan_out)), 1)
        self._base = math.ceil(min_shards ** (1 / self._digits))
        self._key, self._combine = key, combiner
        self.count = self._base**self._digits

    def pack(
        self, records: Records, source_shard: int | None = None, digit: int = 0
    ) -> pa.RecordBatch:
        """Serialize records into ``PACKETS`` rows. A sorted first column compresses best."""
        records = [column.astype(np.uint64, copy=False) for column in records]
        records = self._combine(records) if self._combine else records
        keys = self._key(records)
        source_shard = (
            int(keys.sum()) % self.count if source_shard is None else source_shard
        )
        modulus = self._base ** (digit + 1)
        buckets = fast_modulo(keys, modulus)
        sort_order = np.argsort(buckets, kind="stable")
        starts, lengths = find_equal_runs(buckets[sort_order])

        widths = [
            (int(column.max(initial=0)).bit_length() + 7) // 8 for column in records
        ]
        widths[0] = max(widths[0], 1)
        first_column = records[0][sort_order]
        deltas = np.diff(first_column, prepend=np.uint64(0))
        deltas[starts] = first_column[starts]
        planes = [*_byte_planes(deltas, widths[0])]
        for column, width in zip(records[1:], widths[1:]):
            planes.extend(_byte_planes(column[sort_order], width) if width else [])
        header = bytes([len(widths), *widths])
        compressor = zstandard.ZstdCompressor(level=1)
        packets = [
            header
            + _compress_planes(
                compressor, [plane[start : start + length] for plane in planes]
            )
            for start, length in zip(starts, lengths)
        ]
        shard_ids = source_shard // modulus * modulus + buckets[
            sort_order[starts]
        ].astype(np.int64)
        return pa.record_batch(
            {"shard": shard_ids, "packet": pa.array(packets, pa.binary())}
        )

    def routed(self, packets: DataFrame) -> DataFrame:
        """Route records into packets labeled with their final shard, ready to be grouped by it."""
        for digit in range(1, self._digits):
            packets = packets.groupBy("shard").applyInArrow(
                self._forward(digit), PACKETS
            )
        return packets

    def _forward(self, digit: int) -> Callable[[pa.Table], pa.Table]:
        def repack_group(group: pa.Table) -> pa.Table:
            return pa.table(
                self.pack(unpack_records(group), group["shard"][0].as_py(), digit)
            )

        return repack_group


def _byte_planes(values: np.ndarray, width: int) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()


def _compress_planes(
    compressor: zstandard.ZstdCompressor, planes: list[np.ndarray]
) -> bytes:
    """Compress into one zstd frame, with a block per plane so each is entropy-coded separately."""
    stream = compressor.compressobj(size=sum(map(len, planes)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [stream.compress(plane) + stream.flush(flush_mode) for plane in planes]
    return b"".join([*blocks, stream.flush()])


def unpack_records(group: pa.Table, n_columns: int = 0) -> list[np.ndarray]:
    """Deserialize a group's packets into uint64 columns.

    Returns ``n_columns`` empty columns if the group has no packets.
    """
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for packet in group["packet"].drop_null().to_pylist() if len(group) else []:
        n_columns, widths = packet[0], packet[1 : 1 + packet[0]]
        planes = np.frombuffer(
            decompressor.decompress(packet[1 + n_columns :]), np.uint8
        )
        decoded.append((widths, planes.reshape(sum(widths), -1)))

    offsets = lengths_to_offsets(
        np.array([planes.shape[1] for _, planes in decoded], int)
    )
    records = [np.zeros(offsets[-1], np.uint64) for _ in range(n_columns)]
    for (widths, planes), start, end in zip(decoded, offsets, offsets[1:]):
        targets = (
            (column, byte)
            for column, width in zip(records, widths)
            for byte in range(width)
        )
        for (column, byte), plane in zip(targets, planes):
            column[start:end].view(np.uint8)[byte::8] = plane
        records[0][start:end] = np.cumsum(records[0][start:end]) & np.uint64(
            256 ** widths[0] - 1
        )
    return records
