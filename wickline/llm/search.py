"""Exact top-k maximum inner product search over vectors sorted by norm (Li et al., 2017).

Two Cauchy-Schwarz bounds prune most pairs. A score cannot exceed the product of the two norms, so a
scan in descending norm order can terminate early. After rotation onto the singular vectors, the
leading dimensions account for most of an inner product, and the residual norms bound the remainder.
Only pairs that pass both bounds are scored, using their original components.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wickline.errors import DataError
from wickline.llm.arrays import find_equal_runs, lengths_to_run_ids, concat_ranges
from wickline.operators.ranking import with_position
from wickline.session import checkpoint_to_parquet

_ENERGY_THRESHOLD = 0.85
_MAX_STEP_SIZE = 512
_PAIR_BATCH_SIZE = 2**15
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_same_id: bool = True,
    block_vectors: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query, breaking ties by ascending id.

    Both inputs need ``vec_id`` and an ``embedding`` array; other columns are ignored. The result
    has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is an exact integer if
    both inputs are integral. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Shorter vectors are zero-padded. Duplicate vectors are ranked separately, while queries
    are deduplicated. Each task compares one block of queries with one block of vectors.
    """
    is_integer = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integer else "double"
    vectors = with_position(
        _prepare_vectors(vectors, element_type), [], [F.desc("norm"), "vec_id"]
    )
    vectors = vectors.selectExpr(
        "vec_id", "embedding", "norm", f"position DIV {block_vectors} block"
    )
    queries = checkpoint_to_parquet(_prepare_vectors(queries, element_type).distinct())

    stats = F.count("*"), F.max(F.size("embedding")), F.max("norm")
    n_queries, query_dim, max_query_norm = (
        stat or 0 for stat in queries.agg(*stats).first()
    )
    n_vectors, vector_dim, max_vector_norm = (
        stat or 0 for stat in vectors.agg(*stats).first()
    )
    if is_integer and max_vector_norm * max_query_norm * (1 + _TOLERANCE) >= 2**63:
        raise DataError(
            "Inner products of vectors this long may not fit 64-bit integers"
        )
    rotation, n_components = _principal_axes(vectors, max(vector_dim, query_dim, 1))
    n_batches = max(math.ceil(n_queries / block_queries), 1)

    def search_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(
            query_batch, block, k, rotation, n_components, skip_same_id
        )

    def find_candidates(blocks: DataFrame, query_df: DataFrame) -> DataFrame:
        # Pair a block with a query batch only if its max norm could reach some query's threshold.
        min_norm = F.coalesce(
            F.try_divide("floor", F.col("norm") * (1 + _TOLERANCE)), F.lit(0)
        )
        batch_norms = query_df.groupBy("batch").agg(F.min(min_norm).alias("needed"))
        batch = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_batches - 1))
        ).alias("batch")
        block_norms = (
            blocks.groupBy("block")
            .agg(F.max("norm").alias("longest"))
            .select("*", batch)
        )
        tiles = block_norms.join(batch_norms, "batch").where("longest >= needed")
        tiles = checkpoint_to_parquet(
            tiles.select("batch", "block", F.struct("batch", "block").alias("tile"))
        )
        left = query_df.join(
            tiles.select("batch", F.col("tile").alias("wanted")), "batch"
        )
        right = blocks.join(tiles.select("block", "tile"), "block")
        schema = f"query_id long, key long, vec_id long, score {element_type}"
        return (
            left.groupBy("wanted")
            .cogroup(right.groupBy("tile"))
            .applyInArrow(search_tile, schema)
        )

    # The highest-norm block gives each query a score threshold (``floor``), which is then used to
    # prune all other blocks in parallel.
    query_df = queries.withColumn("key", F.xxhash64("vec_id", "embedding"))
    query_df = query_df.withColumns(
        {"batch": F.pmod("key", F.lit(n_batches)), "floor": F.lit(-math.inf)}
    )
    candidates = find_candidates(vectors.where("block = 0"), query_df)
    if n_vectors > block_vectors:
        candidates = checkpoint_to_parquet(candidates)
        kth_score = F.when(F.count("*") == k, F.min("score").cast("double"))
        thresholds = candidates.groupBy("key").agg(kth_score.alias("kth"))
        query_df = query_df.join(thresholds, "key", "left").withColumn(
            "floor", F.coalesce("kth", "floor")
        )
        candidates = candidates.union(
            find_candidates(vectors.where("block > 0"), query_df)
        )

    rank_window = Window.partitionBy("query_id", "key").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window)
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    norm = F.sqrt(F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x))
    return df.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>"),
        norm.alias("norm"),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _principal_axes(vectors: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and how many are needed to reach the energy threshold."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["embedding"], dim).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partials = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(dim, dim))
    n_components = (
        np.searchsorted(np.cumsum(eigvals[::-1]), _ENERGY_THRESHOLD * eigvals.sum()) + 1
    )
    return eigvecs[:, ::-1].copy(), int(n_components)


def _to_upper_bound_vectors(
    matrix: np.ndarray, rotation: np.ndarray, n_components: int
) -> np.ndarray:
    """Return reduced vectors whose inner products are upper bounds on the exact scores.

    Each bound is the partial product over the leading components, plus a residual bound and slack.
    """
    rotated = matrix @ rotation
    residual_norms = np.linalg.norm(rotated[:, n_components:], axis=1)
    slack = np.linalg.norm(rotated, axis=1) * math.sqrt(_TOLERANCE)
    return np.column_stack([rotated[:, :n_components], residual_norms, slack])


def _search_block(
    query_batch: pa.Table,
    block: pa.Table,
    k: int,
    rotation: np.ndarray,
    n_components: int,
    skip_same_id: bool,
) -> pa.Table:
    """Return each query's top ``k`` vectors in a block that score at least its ``floor``."""
    block = block.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    queries, vectors = (
        _to_matrix(table["embedding"], len(rotation)) for table in (query_batch, block)
    )
    query_ids, vec_ids = (table["vec_id"].to_numpy() for table in (query_batch, block))
    query_norms, norms = (table["norm"].to_numpy() for table in (query_batch, block))
    query_bounds = _to_upper_bound_vectors(queries, rotation, n_components)
    thresholds = query_batch["floor"].to_numpy().copy()

    query_idx, match_ids, scores = (
        np.zeros(0, int),
        np.zeros(0, int),
        np.zeros(0, vectors.dtype),
    )
    offset = 0
    while offset < len(vec_ids):
        active = np.flatnonzero(
            query_norms * norms[offset] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        # Start with small steps so the thresholds tighten before many pairs are scored.
        step = min(max(offset, k), _MAX_STEP_SIZE)
        next_bounds = _to_upper_bound_vectors(
            vectors[offset : offset + step], rotation, n_components
        )
        bounds = query_bounds[active] @ next_bounds.T
        rows, columns = np.nonzero(bounds >= thresholds[active, None])
        rows = active[rows]
        columns = columns + offset
        offset = offset + step

        exact_scores = np.empty(len(rows), vectors.dtype)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            exact_scores[chunk] = np.einsum(
                "ij,ij->i", queries[rows[chunk]], vectors[columns[chunk]]
            )
        mask = exact_scores >= thresholds[rows]
        if skip_same_id:
            mask &= query_ids[rows] != vec_ids[columns]
        query_idx, match_ids = np.append(query_idx, rows[mask]), np.append(
            match_ids, vec_ids[columns[mask]]
        )
        scores = np.append(scores, exact_scores[mask])

        order = np.lexsort((match_ids, -scores, query_idx))
        ranks = concat_ranges(1, find_equal_runs(query_idx[order])[1])
        thresholds[query_idx[order[ranks == k]]] = scores[order[ranks == k]]
        query_idx, match_ids, scores = (
            arr[order[ranks <= k]] for arr in (query_idx, match_ids, scores)
        )
    keys = query_batch["key"].to_numpy()[query_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "key": keys,
            "vec_id": match_ids,
            "score": scores,
        }
    )
