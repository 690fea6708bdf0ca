"""Test the Jaccard similarity join against an all-pairs comparison of shingle sets."""

import itertools
import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import assert_results_equal, run_sql
from wickline.llm import jaccard, queries, sql
from wickline.llm.arrays import splitmix64
from wickline.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from wickline.llm.packets import Shards
from wickline.llm.partenum import Sets, JaccardSimilarity


def shingle_sets(texts, shingle_size=5):
    sets = []
    for words in map(corpus.lower_words, texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets.append({tuple(words[start : start + shingle_size]) for start in starts})
    return sets


def find_similar_pairs(sets, threshold_pct=80):
    for i, j in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            yield i, j


def brute_force_groups(texts):
    sets, groups = shingle_sets(texts), list(range(len(texts)))
    for i, j in find_similar_pairs(sets):
        low, high = sorted((groups[i], groups[j]))
        groups = (
            [low if group == high else group for group in groups]
            if low < high
            else groups
        )
    return [(n, len(sets[n]), groups[n]) for n in range(len(texts))]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choice(
            [["x"], [str(rng.random())]]
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_a_signature(percent):
    similarity = JaccardSimilarity(percent)
    rng = np.random.default_rng(percent)
    pairs = []
    for overlap in [*range(1, 120), *rng.integers(120, 3000, 80)] * 5:
        num_unshared = overlap * (100 - percent) // percent
        elements = splitmix64(rng.integers(0, 2**62, overlap + num_unshared))
        num_left_only = rng.choice([0, rng.integers(0, num_unshared + 1)])
        pairs += [
            np.sort(elements[: overlap + num_left_only]),
            np.sort(elements[num_left_only:]),
        ]
    sets = Sets(np.concatenate(pairs), np.array(list(map(len, pairs))))
    set_ids, signatures = similarity.signatures(sets, rng.random(64) < 0.4)
    order = np.argsort(set_ids, kind="stable")
    signatures_by_set = np.split(
        signatures[order], np.cumsum(np.bincount(set_ids))[:-1]
    )
    assert len(signatures_by_set) == len(pairs)
    assert all(
        np.intersect1d(left, right).size
        for left, right in zip(signatures_by_set[::2], signatures_by_set[1::2])
    )


def test_unrelated_texts_with_common_boilerplate_share_no_signature():
    similarity = JaccardSimilarity()
    boilerplate = corpus.generate_text(0, 40)
    texts = pa.array(
        [f"{boilerplate} {n} {corpus.generate_text(n, 150 + n)}" for n in range(1, 300)]
    )
    is_common = np.zeros(2**20, bool)
    is_common[
        similarity.shingle_sets(pa.array([boilerplate])).elements % len(is_common)
    ] = True
    _, signatures = similarity.signatures(similarity.shingle_sets(texts), is_common)
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize("block_bytes", [2**20, 6000])
def test_groups_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("wickline.llm.jaccard._SHINGLES_PER_SHARD", 5000)
    monkeypatch.setattr("wickline.llm.jaccard.Shards", partial(Shards, fan_out=5))
    rng = random.Random(1)
    base_text = corpus.generate_text(0, 110)
    boilerplate = corpus.generate_text(1, 60)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        None,
        "",
        "a b c",
        "A  b\nc",
        "a b c d",
        "a b c d e f g h",
    ]
    texts += [
        "a b c d e f g h i",
        "la " * 900,
        "la " * 5,
        *[corpus.generate_text(2, 40)] * 30,
    ]
    texts += [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [
        f"{boilerplate} {corpus.generate_text(n, rng.randrange(40))}"
        for n in range(100, 160)
    ]
    chain = [corpus.generate_text(3, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts += [
        *chain,
        corpus.generate_text(4, 30_000),
        apply_random_edits(corpus.generate_text(4, 30_000), 500, rng),
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(corpus.frame(spark, texts), block_bytes=block_bytes)
    assert corpus.collect_sorted_by_id(result) == brute_force_groups(texts)


def test_link_counts_match_brute_force(spark):
    rng = random.Random(2)
    base_text = corpus.generate_text(0, 110)
    texts = [
        base_text,
        "",
        *corpus.EDGE_CASE_TEXTS,
        *[corpus.generate_text(2, 40)] * 30,
        *[base_text.upper()] * 3,
    ]
    texts += [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(60)]
    texts += [
        corpus.generate_text(4, 30_000),
        apply_random_edits(corpus.generate_text(4, 30_000), 500, rng),
    ]
    ids = [*range(len(texts)), 0, 1]
    texts += texts[:2]
    link_counts = Counter(
        itertools.chain.from_iterable(find_similar_pairs(shingle_sets(texts)))
    )
    groups = brute_force_groups(texts)
    expected = sorted((*groups[doc_id], link_counts[n]) for n, doc_id in enumerate(ids))
    documents = corpus.frame(spark, [*texts, base_text], [*ids, None])
    result = near_duplicate_links(documents, block_bytes=6000)
    assert corpus.collect_sorted_by_id(result) == [*expected, (None, 106, None, 0)]


def test_link_counting_only_compares_blocks_sharing_a_bucket(spark, monkeypatch):
    """A chain of 60 texts forms one component of 60 blocks, but distant blocks are not compared."""
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 480, 8)
    ]
    tile_counts = []
    original_link_counts = jaccard._link_counts

    def spy_link_counts(tiles, similarity):
        tile_counts.append(tiles.count())
        return original_link_counts(tiles, similarity)

    monkeypatch.setattr(jaccard, "_link_counts", spy_link_counts)
    ids = [0, 0, *range(2, 60)]
    documents = corpus.frame(spark, texts, ids)
    result = near_duplicate_links(documents, block_bytes=sum(map(len, texts)) // 60 + 1)
    link_counts = Counter(
        itertools.chain.from_iterable(find_similar_pairs(shingle_sets(texts)))
    )
    assert sorted(result.collect()) == [
        (doc_id, 96, 0, link_counts[n]) for n, doc_id in enumerate(ids)
    ]
    assert tile_counts[0] < 60 * 60 / 3


def test_empty_input_returns_no_links(spark):
    assert near_duplicate_links(corpus.frame(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = corpus.generate_text(1, 50)
    unique_text = corpus.generate_text(2, 50)
    documents = corpus.frame(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            None,
            None,
        ],
        [7, 4, 4, None, -5, 1, 2],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [row.doc_id for row in corpus.collect_sorted_by_id(deduplicated)] == [
        -5,
        1,
        2,
        4,
        None,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_grouping_handles_empty_input_and_empty_texts(spark, texts):
    assert corpus.collect_sorted_by_id(
        near_duplicate_groups(corpus.frame(spark, texts))
    ) == brute_force_groups(texts)


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, tiny_dir)
    result = queries.near_duplicates(spark, tiny_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_results_equal(result, expected)
