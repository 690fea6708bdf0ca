"""Tests comparing the skew-safe operators with the single-task implementations they replace."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import label_connected_components
from tests.support import assert_results_equal, rows, settings
from wickline.operators.components import connected_components
from wickline.operators.long_series import TimeSeriesPartitioner
from wickline.operators.ranking import exact_medians, with_position, with_rank
from wickline.operators.similarity import find_similar_pairs_lsh, cluster_by_similarity


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: most rows are in one group, and many of those share a value."""
    rng = random.Random(0)
    edge_values = [None, 0.0, -0.0, 1.5, 1.5, 1.5, 1e250, math.inf]
    records = [
        {
            "id": row_id,
            "group": rng.choice("aaaaaaabbc"),
            "value": rng.choice([rng.choice(edge_values), round(rng.gauss(0, 5), 2)]),
        }
        for row_id in range(3001)
    ]
    records.append({"id": -1, "group": "only nulls", "value": None})
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize("piece_rows", [1, 40, 10_000])
def test_with_rank_matches_window_rank(lopsided, piece_rows):
    window_rank = F.rank().over(
        Window.partitionBy("group").orderBy(F.desc_nulls_last("value"))
    )
    expected_df = lopsided.withColumn("rank", window_rank.cast("long"))
    assert_results_equal(
        with_rank(lopsided, "group", "value", "rank", "id", piece_rows), expected_df
    )


@pytest.mark.parametrize(
    "chosen", ["true", "id < 12", "id < 13", "value not in (0, 1.5)"]
)
def test_exact_medians_match_builtin_median(lopsided, chosen):
    values_df = lopsided.where(chosen).where("value < 1e300")
    expected_df = values_df.groupBy("group").agg(F.median("value").alias("median"))
    assert_results_equal(
        exact_medians(values_df, "group", "value", "median"), expected_df
    )


def test_with_position_matches_row_number_across_partitions(spark, lopsided):
    order_by = [F.desc("value"), "id"]
    group_window = Window.partitionBy("group")
    expected_df = lopsided.withColumns(
        {
            "position": F.row_number()
            .over(group_window.orderBy(*order_by))
            .cast("long")
            - 1,
            "group_size": F.count("*").over(group_window),
        }
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_results_equal(with_position(lopsided, ["group"], order_by), expected_df)


@pytest.mark.parametrize(("before", "after"), [(1, 0), (5, 0), (2, 3)])
def test_sliding_window_over_dense_sparse_and_empty_blocks(lopsided, before, after):
    def with_neighbour_ids(df, window):
        neighbour_ids = F.collect_list("id").over(window.rowsBetween(-before, after))
        return df.withColumn("near", neighbour_ids)

    partitioner = TimeSeriesPartitioner(["group"], "id", F.floor(F.col("id") / 20))
    expected_df = with_neighbour_ids(
        lopsided, Window.partitionBy("group").orderBy("id")
    )
    assert_results_equal(
        partitioner.slide(lopsided, with_neighbour_ids, before, after), expected_df
    )


def test_first_values_and_running_counts_span_blocks(lopsided):
    partitioner = TimeSeriesPartitioner(["group"], "id", F.floor(F.col("id") / 20))
    flagged_df = lopsided.withColumn("flag", F.col("value") > 0)
    group_window = Window.partitionBy("group").orderBy("id")
    expected_df = flagged_df.withColumns(
        {
            "first": F.first("value").over(group_window),
            "count": F.count_if("flag").over(group_window),
        }
    )
    actual_df = partitioner.with_running_count(
        partitioner.with_first(flagged_df, "value", "first"), "flag", "count"
    )
    assert_results_equal(actual_df, expected_df)


def test_connected_components_on_long_random_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 50)),
        (7, 7),
        (900, 900),
    ]
    edge_table = pa.table(dict(zip(("one", "other"), zip(*edges))))
    expected = {node: 100 for node in range(101, 160)} | {
        node: 1 for node in range(2, 51)
    }
    actual_df = connected_components(spark.createDataFrame(edge_table))
    assert sorted(rows(actual_df)) == sorted(expected.items())


@pytest.fixture
def cloud(monkeypatch):
    """Return IDs and unit vectors: random, near and exact duplicates, and a chain with distant ends."""
    monkeypatch.setattr("wickline.operators.similarity._PRODUCTS_PER_SLAB", 300)
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((700, 8))
    near_duplicates = random_vectors[0] + 0.1 * rng.standard_normal((250, 8))
    angles = np.arange(0, 3, 0.4)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 6)))
    matrix = np.vstack(
        [random_vectors, near_duplicates, np.tile(random_vectors[1], (100, 1)), chain]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return [f"v{i:04d}" for i in range(len(matrix))], matrix


def make_vectors_df(spark, ids, matrix):
    return spark.createDataFrame(pa.table({"id": ids, "vector": matrix.tolist()}))


def test_similarity_clustering_finds_all_pairs_across_blocks(spark, cloud):
    ids, matrix = cloud
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    cluster_ids = [ids[root] for root in label_connected_components(adjacency)]
    actual_df = cluster_by_similarity(
        make_vectors_df(spark, ids, matrix), 0.9, block_size=40
    )
    assert rows(actual_df) == list(zip(ids, cluster_ids, adjacency.sum(axis=1)))


def test_lsh_returns_correct_distinct_pairs_with_high_recall(spark, cloud):
    ids, matrix = cloud
    similarities = matrix @ matrix.T
    expected_pairs = {
        (ids[a], ids[b]): similarities[a, b]
        for a, b in np.argwhere(np.triu(similarities >= 0.9, 1))
    }
    actual_rows = rows(
        find_similar_pairs_lsh(make_vectors_df(spark, ids, matrix), 0.9, block_size=60)
    )
    actual_pairs = {
        (left_id, right_id): similarity for left_id, right_id, similarity in actual_rows
    }
    assert len(actual_pairs) == len(actual_rows)
    assert all(
        abs(expected_pairs[pair] - similarity) < 1e-12
        for pair, similarity in actual_pairs.items()
    )
    near_threshold_pairs = {
        pair for pair, similarity in expected_pairs.items() if similarity < 0.92
    }
    assert len(near_threshold_pairs - actual_pairs.keys()) <= 0.02 * len(
        near_threshold_pairs
    )
