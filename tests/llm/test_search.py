"""Test top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import assert_results_equal, run_sql
from wickline.errors import DataError
from wickline.llm import queries, sql
from wickline.llm.search import top_inner_products


def frame(spark, rows, element_type="long"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("norm", "block", "score"))
    )


@pytest.mark.parametrize("number", ["long", "double"])
def test_search_matches_brute_force(spark, number):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(900, 12))
        * np.linspace(4, 0.5, 12)
        * rng.lognormal(size=(900, 1))
    )
    matrix = matrix.astype(int) if number == "long" else np.round(matrix * 8) / 8
    matrix[::3], matrix[20], matrix[40] = matrix[7] * 5, 0, -matrix[7]
    vectors_df = frame(spark, list(enumerate(matrix.tolist())), number)

    expected = []
    for query_id in range(0, 900, 10):
        scores = matrix @ matrix[query_id]
        top_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    query_df = vectors_df.where("vec_id % 10 = 0")
    result_df = top_inner_products(
        query_df, vectors_df, 7, block_vectors=100, block_queries=16
    )
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [-3]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = frame(spark, [*rows, (5, [1, 1, 8]), (5, [1, 1, 8])])
    result_df = top_inner_products(
        vectors_df.where("vec_id IN (0, 3)"), vectors_df, 20, block_vectors=2
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 5, 3),
        (0, 2, 5, 3),
        (0, 3, 2, 0),
        (0, 4, 1, -3),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_raises_when_inner_products_could_overflow(spark):
    vectors_df = frame(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(DataError):
        top_inner_products(vectors_df, vectors_df, 1)


def test_nearest_vectors_query_matches_reference_sql(spark, tiny_dir, tmp_path):
    sample_table = pq.read_table(
        f"{tiny_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_vectors = [
        None,
        *([value] + [1.0] * 63 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    invalid_table = pa.table(
        {"vec_id": range(10_000, 10_100, 20), "embedding": invalid_vectors},
        sample_table.schema,
    )
    data_dir = corpus.folder(
        tmp_path, embeddings=pa.concat_tables([sample_table, invalid_table])
    )
    expected = run_sql(sql.TOP_INNER_PRODUCTS, data_dir)
    assert_results_equal(queries.nearest_vectors(spark, data_dir), expected)
