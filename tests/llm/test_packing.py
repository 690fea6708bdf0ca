"""Test that sequence packing round-trips exactly and that the encoder matches its tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from wickline.llm import queries
from wickline.llm.packing import (
    PackingPattern,
    pack_documents,
    build_padded_sequences,
    shortest_pack_first,
)
from wickline.llm.tokens import Encoder

FRAGMENTS = [*" \n\r\t.,'aZs1é日  　\x85😀", "<|endoftext|>", "'re", "word"]


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(name):
    encoder = Encoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(deadline=None, max_examples=400, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [encode_text(tokenizer, text) for text in texts]

    assert_ids_match()


@pytest.mark.parametrize("texts", [["\n\n", "a"], ["end\n\n", None, "", "é", ""]])
def test_token_ids_are_independent_of_next_text_in_batch(texts):
    ids, offsets = Encoder(read_tokenizer_file()).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_shortest_pack_first_selects_pack_with_most_remaining_capacity():
    assert set(shortest_pack_first({7: 1, 6: 2, 3: 1, 1: 1}, 10)) == {
        PackingPattern(((7, 1),), 1),
        PackingPattern(((6, 1), (3, 1)), 1),
        PackingPattern(((6, 1), (1, 1)), 1),
    }
    assert shortest_pack_first({3: 3 * 10**12}, 10) == [
        PackingPattern(((3, 3),), 10**12)
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500)))
def test_patterns_preserve_histogram_and_respect_capacity(histogram):
    packed_counts = Counter()
    for contents, num_packs in shortest_pack_first(histogram, 40):
        assert sum(length * copies for length, copies in contents) <= 40
        packed_counts.update(
            {length: copies * num_packs for length, copies in contents}
        )
    assert packed_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n, n % 70) for n in range(200)),
        corpus.generate_text(0, 9000),
    ]
    texts += ["a" + " a" * 62, "a" + " a" * 63]
    chunks = pack_documents(
        corpus.frame(spark, texts), read_tokenizer_file(), capacity=64
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(chunks, 64, pad_id=7).collect()
    }

    reconstructed = defaultdict(list)
    for chunk in sorted(chunks.collect()):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        reconstructed[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    assert list(reconstructed.values()) == [
        [*encode_text(tokenizer, text), 0] for text in texts
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, reconstructed.values())
    )


@pytest.mark.parametrize("rows, padding", [(3, 10), (4, 0), (0, None)])
def test_rows_with_duplicate_or_null_ids_are_packed_and_padded(spark, rows, padding):
    documents = corpus.frame(spark, ["a"] * rows, ids=[None, 5, 5, 5][:rows])
    sequences = build_padded_sequences(
        pack_documents(documents, read_tokenizer_file(), 16), 16, pad_id=7
    ).collect()
    expected = [[64, 0] * rows + [7] * padding] if rows else []
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == expected


def test_query_packs_efficiently_with_correct_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    ids = [
        np.array([*encode_text(tokenizer, text), 0], "<u4")
        for text in corpus.load_sample_texts(small_dir)
    ]
    sequence_lengths = Counter()
    for row in sorted(
        queries.packed_pieces(spark, small_dir).collect(), key=lambda row: row.offset
    ):
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert (row.doc_tokens, row.offset) == (
            len(ids[row.doc_id]),
            sequence_lengths[row.sequence_id],
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024 and sequence_lengths.total() == sum(
        map(len, ids)
    )
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.97
