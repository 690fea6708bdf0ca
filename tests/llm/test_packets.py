"""Tests for record packing, word hashing and memory-mapped hash tables."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm import corpus
from wickline.llm.arrays import splitmix64
from wickline.llm.frames import bounded_sample
from wickline.llm.hash_arrays import ShardedHashTable
from wickline.llm.packets import Shards, unpack_records
from wickline.llm.words import word_hashes


def test_multi_stage_shuffle_routes_records_to_correct_shard(spark):
    shards = Shards(20, key=lambda records: records[0], fan_out=3)
    keys = splitmix64(np.arange(3000) % 700)
    values = np.arange(3000) - 1500
    packets = [shards.pack([keys[i::4], values[i::4]]) for i in range(4)]
    routed = shards.routed(
        spark.createDataFrame(pa.Table.from_batches(packets))
    ).toArrow()

    record_counts = Counter()
    for row_index in range(len(routed)):
        actual_keys, actual_values = unpack_records(routed.slice(row_index, 1))
        assert set(actual_keys % shards.count) == {routed["shard"][row_index].as_py()}
        record_counts.update(zip(actual_keys, actual_values.view(np.int64)))
    assert record_counts == Counter(zip(keys, values))


def test_word_hashes_match_iff_lowercased_words_match():
    long_words = " ".join(
        "x" * n + suffix for n in range(1, 40) for suffix in ("", "y", "Y", "\x00")
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_words,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    expected = [corpus.lower_words(text) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    words = [word for doc_words in expected for word in doc_words]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_lookup_distinguishes_adjacent_hashes_in_multi_shard_file(spark, tmp_path):
    table = ShardedHashTable(
        spark, str(tmp_path / "a table"), 2, files=1, width=1, key_type=np.uint64
    )
    hashes = np.array([2**40 + 2 * n for n in range(5)] + [2**64 - 2], np.uint64)
    with table.writing(0) as write_shard:
        write_shard(0, hashes, [np.arange(1, 7) * 100_000])
        write_shard(1, hashes[:0], [hashes[:0]])
    lookup_keys = np.array(
        [*hashes[::-1], 2**40 + 10, 2**40 + 1, 0, 2**64 - 4], np.uint64
    )
    assert (table.find(lookup_keys)[0] // 100_000).tolist() == [
        6,
        5,
        4,
        3,
        2,
        1,
        0,
        0,
        0,
        0,
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n), 50, "id").collect() for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
