"""Test source mixing against hand-computed targets and a sequential Sainte-Lague allocation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from wickline.llm import queries
from wickline.llm.mixing import plan_mixture, allocate_sainte_lague


@pytest.mark.parametrize("votes", [[53, 24, 23, 0], [10, 10, 30], [1000, *[9] * 60]])
def test_sainte_lague_allocates_seats_by_highest_quotient(spark, votes):
    seat_counts, expected = Counter(), []
    for position in range(50):
        party = max(
            range(len(votes)),
            key=lambda rank: votes[rank] / (2 * seat_counts[rank] + 1),
        )
        expected.append((party, seat_counts[party], position))
        seat_counts[party] += 1
    parties = spark.createDataFrame(list(enumerate(votes)), "rank long, votes long")
    assert sorted(allocate_sainte_lague(parties, "votes", 50).collect()) == sorted(
        expected
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, tmp_path):
    """Split 1,500 words by weights 3, 1, 2, 3, 1: "Z" and "b" are capped first, then "é"."""
    sizes = {"Z": 10, "a": 400, "b": 0, "é": 230, None: 360}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    documents = corpus.table(
        ["w " * 10] * len(sources) + [None, ""], sources=sources + ["b", "b"]
    )
    rows = queries.source_mix(
        spark, corpus.folder(tmp_path, documents=documents)
    ).collect()

    targets = {"Z": 20, "a": 510, "b": 0, "é": 460, None: 510}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == sizes
    assert {
        source: sum(row.taken for row in rows if row.source == source)
        for source in sizes
    } == targets
    assert len(rows) == len(documents) and all(
        0 <= row.taken <= 2 * row.size for row in rows
    )


def test_source_much_smaller_than_block_reaches_target(spark):
    texts = ["w " * 10_001] * 220 + ["w " * 400]
    documents = corpus.frame(spark, texts, sources=["a", "b"] * 110 + ["tiny"])
    mixture = queries.build_source_mixture(documents)
    assert mixture.block_words == 2048

    targets = {"a": 2_200_220, "b": 1_099_910, "tiny": 800}
    assert dict(mixture.documents.groupBy("source").sum("taken").collect()) == targets
    assert dict(mixture.excerpts().groupBy("source").sum("length").collect()) == targets
    assert mixture.apply(documents).where("source = 'tiny'").count() == 2


def test_shards_contain_fixed_size_blocks_proportional_to_source_weights(spark):
    texts = [corpus.generate_text(n, n % 90) for n in range(600)]
    sources = ["hot" if n % 3 else f"s{n % 2}" for n in range(600)]
    documents = corpus.frame(
        spark, texts, [n // 2 or None for n in range(600)], sources
    )

    def build_mixture(df, seed):
        return plan_mixture(
            df, lambda _, rank: rank + 1, 1.2, 9, 16, blocks_per_shard=60, seed=seed
        )

    mixture = build_mixture(documents, seed=1)
    quotas = mixture.quotas().collect()
    full_shard_quotas = [
        row for row in quotas if row.shard < max(row.shard for row in quotas)
    ]
    assert {(row.source, row.blocks) for row in full_shard_quotas} == {
        ("hot", 10),
        ("s0", 20),
        ("s1", 30),
    }
    blocks = (
        mixture.excerpts()
        .groupBy("source", "block")
        .agg(F.sum("length").alias("words"))
    )
    blocks = sorted(blocks.collect())
    assert len(blocks) == sum(row.blocks for row in quotas)
    for source in mixture.sources.collect():
        *full_block_sizes, last_block_size = (
            row.words for row in blocks if row.source == source.source
        )
        assert set(full_block_sizes) == {16} and 0 < last_block_size <= 16
        assert abs(sum(full_block_sizes) + last_block_size - source.target) < 1

    def collect_allocations(plan):
        return sorted(plan.documents.select("identity", "taken").collect())

    assert collect_allocations(mixture) == collect_allocations(
        build_mixture(documents.repartition(5), seed=1)
    )
    assert collect_allocations(mixture) != collect_allocations(
        build_mixture(documents, seed=2)
    )
    mixed = mixture.apply(documents)
    word_counts = Counter(
        row.source for row in mixed.collect() for _ in corpus.words(row.text)
    )
    assert mixed.columns == documents.columns
    assert word_counts == pytest.approx(
        {row.source: row.target for row in mixture.sources.collect()}, abs=60
    )


@pytest.mark.parametrize(
    "texts, taken", [([], []), ([None, ""], [0, 0]), (["a b"] * 2, [2, 4])]
)
def test_mixture_handles_empty_and_duplicate_rows(spark, texts, taken):
    mixture = queries.build_source_mixture(
        corpus.frame(spark, texts, ids=[1] * len(texts))
    )
    assert sorted(row.taken for row in mixture.documents.collect()) == taken
