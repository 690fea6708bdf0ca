"""Finding unit vectors whose dot product reaches a threshold.

Input rows are ``(id, vector)``. Vectors that could be close are routed to the same *tile*: two
blocks of about ``block_size`` vectors, which one task compares by a matrix product. Candidate
pairs never become rows, and a crowd of alike vectors is spread over many tiles.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.vectors import dot
from wickline.operators.components import connected_components
from wickline.operators.matrices import as_matrix, gram_matrix
from wickline.session import checkpoint_to_parquet

# Larger blocks mean fewer copies of each vector in the shuffle; slabs keep their products small.
BLOCK_SIZE = 8192
_PRODUCTS_PER_SLAB = 2**21

# Far more than single precision can take off a bound.
_TOLERANCE = 1e-4

_RINGS_PER_RADIUS = 4
_BUCKET_SIZE = 256


def cluster_by_similarity(
    vectors: DataFrame, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Exactly, per ``id``: its number of ``links`` and the smallest id it is connected to.

    A tile reports link counts and a spanning forest rather than the links themselves, so a large
    group of near copies yields rows in proportion to its size, not to its square. Within a
    tile, a cheap upper bound rules out nearly all pairs before any full product is formed.
    """
    vectors = checkpoint_to_parquet(vectors)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = np.linalg.eigh(gram_matrix(vectors, "vector", width)).eigenvectors[:, ::-1]
    tiles = _assign_ring_blocks(vectors, axes[:, 0], threshold, block_size)

    def forest(tile: pa.Table) -> Iterator[pa.Table]:
        matrix = as_matrix(tile["vector"])
        links = np.zeros(len(tile), dtype=np.int64)
        roots = np.arange(len(tile))
        for lows, highs, bounds in _iter_product_batches(
            tile, _to_upper_bound_vectors(matrix @ axes)
        ):
            left, right = np.divmod(
                np.flatnonzero(bounds >= threshold - _TOLERANCE), len(highs) or 1
            )
            is_close = (
                _selected_dot_products(matrix, lows, highs, left, right) >= threshold
            )
            left = lows[left[is_close]]
            right = highs[right[is_close]]
            links += np.bincount(np.append(left, right), minlength=len(tile))
            roots = _merge_components(roots, left, right)
        ids = tile["id"]
        yield pa.table({"id": ids, "root": ids.take(roots), "links": links}).filter(
            links > 0
        )

    forests = checkpoint_to_parquet(
        _apply_per_tile(tiles, forest, "id string, root string, links long")
    )
    facts = (
        tiles.select("id", F.col("id").alias("component"), F.lit(0).alias("links"))
        .unionByName(forests.select("id", "links"), allowMissingColumns=True)
        .unionByName(
            connected_components(forests.select("id", "root")), allowMissingColumns=True
        )
    )
    return facts.groupBy("id").agg(
        F.min("component").alias("group_id"), F.sum("links").alias("links")
    )


def find_similar_pairs_lsh(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.001,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Pairs ``id_a < id_b`` with their exact ``similarity``, each missed at most at ``miss_rate``.

    Vectors are bucketed by their sides of random hyperplanes (Charikar, 2002). Signatures lengthen
    as the input grows, to keep buckets small, and more are drawn to keep the miss rate.
    """
    vectors = checkpoint_to_parquet(vectors)
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    bits = max(math.ceil(math.log2(max(count, 1) / _BUCKET_SIZE)), 2)
    collision = (1 - math.acos(threshold) / math.pi) ** bits
    draws = math.ceil(math.log(miss_rate) / math.log1p(-min(collision, 1 - miss_rate)))
    planes = np.random.default_rng(seed).standard_normal((draws, width or 1, bits))

    def signatures(matrix: np.ndarray, first_draws: int = draws) -> np.ndarray:
        return ((matrix @ planes[:first_draws] > 0) @ (1 << np.arange(bits))).T

    @F.pandas_udf("array<long>")
    def sign(batch: pd.Series) -> pd.Series:
        return pd.Series(list(signatures(np.stack(batch.to_list()))))

    def new_pairs(tile: pa.Table) -> Iterator[pa.Table]:
        """Only the first draw in which two vectors meet reports them, so no pair repeats."""
        matrix = as_matrix(tile["vector"])
        ids = tile["id"]
        earlier_draws = signatures(matrix, tile["cell"][0].as_py() >> bits).T
        for lows, highs, products in _iter_product_batches(tile, matrix):
            left, right = np.nonzero(products >= threshold)
            for earlier in earlier_draws:
                is_new = earlier[lows[left]] != earlier[highs[right]]
                left, right = left[is_new], right[is_new]
            ends = {"one": ids.take(lows[left]), "other": ids.take(highs[right])}
            yield pa.table({**ends, "similarity": products[left, right]})

    signed = checkpoint_to_parquet(vectors.withColumn("signatures", sign("vector")))
    bucketed = signed.select(
        "*", F.posexplode("signatures").alias("draw", "signature")
    ).select(
        "id",
        "vector",
        (F.col("draw").cast("long") * 2**bits + F.col("signature")).alias("cell"),
    )
    # Few buckets exceed a block. Once written they have a measured size, and while that is small
    # the vectors are shuffled only into their tiles.
    crowds = checkpoint_to_parquet(
        bucketed.groupBy("cell").count().where(F.col("count") > block_size)
    )
    blocks = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    tiles = bucketed.join(crowds, "cell", "left").withColumns(
        {
            "block": F.pmod(F.xxhash64("id"), blocks),
            "first_partner": F.lit(0),
            "last_partner": blocks - 1,
        }
    )
    return _apply_per_tile(
        tiles, new_pairs, "one string, other string, similarity double"
    ).select(
        F.least("one", "other").alias("id_a"),
        F.greatest("one", "other").alias("id_b"),
        "similarity",
    )


def _to_upper_bound_vectors(rotated: np.ndarray) -> np.ndarray:
    """The leading quarter of the coordinates, and the length of the rest.

    By the Cauchy-Schwarz inequality, the product of two such rows is at least that of the vectors.
    """
    leading = rotated.shape[1] // 4
    rest = np.linalg.norm(rotated[:, leading:], axis=1)
    return np.column_stack([rotated[:, :leading], rest]).astype(np.float32)


def _selected_dot_products(
    matrix: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Chosen products of a slab. Where they are many, forming all of them is faster."""
    if len(left) * matrix.shape[1] > len(lows) * len(highs):
        return (matrix[lows] @ matrix[highs].T)[left, right]
    return np.einsum("ij,ij->i", matrix[lows[left]], matrix[highs[right]])


def _assign_ring_blocks(
    vectors: DataFrame, axis: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Give each vector a block, and the range of blocks in which all its links must lie.

    Two linked vectors' angles to any axis differ by no more than the angle between them. So the
    vectors are cut into rings around the axis along which they spread most, rings are split into
    blocks by their size, and rings too far apart are never compared.
    """
    ring_width = (math.acos(threshold) + 1e-3) / _RINGS_PER_RADIUS
    cosine = F.greatest(F.least(dot("vector", axis), F.lit(1.0)), F.lit(-1.0))
    ringed = vectors.withColumn(
        "ring", F.floor(F.acos(cosine) / ring_width).cast("int")
    )

    sizes = dict(ringed.groupBy("ring").count().collect())
    rings = range(-_RINGS_PER_RADIUS, max(sizes, default=0) + _RINGS_PER_RADIUS + 1)
    block_counts = [math.ceil(sizes.get(ring, 0) / block_size) for ring in rings]
    starts = F.lit(list(accumulate(block_counts, initial=0)))

    def first_block(rings_ahead: int) -> Column:
        return F.get(starts, F.col("ring") + (_RINGS_PER_RADIUS + rings_ahead))

    # Every vector is about to be copied once per partner, so a task starts with one block's worth.
    return ringed.repartition(sum(block_counts) or 1).withColumns(
        {
            "cell": F.lit(0),
            "block": first_block(0)
            + F.pmod(F.xxhash64("id"), first_block(1) - first_block(0)),
            "first_partner": first_block(-_RINGS_PER_RADIUS),
            "last_partner": first_block(_RINGS_PER_RADIUS + 1) - 1,
        }
    )


def _apply_per_tile(
    blocked: DataFrame, compare: Callable[[pa.Table], Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Send each vector to its block's tile with each partner block, and ``compare`` every tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compare(pa.Table.from_batches(batches).sort_by("id")):
            yield from found.to_batches()

    partners = F.explode(F.sequence("first_partner", "last_partner"))
    routed = blocked.withColumn("partner", partners).select(
        "id",
        "vector",
        "cell",
        "block",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )
    return routed.groupBy("cell", "low_block", "high_block").applyInArrow(run, schema)


def _iter_product_batches(
    tile: pa.Table, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Row numbers from each of a tile's two blocks, with their dot products; each pair once."""
    blocks = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    all_lows = np.flatnonzero(blocks == low)
    highs = np.flatnonzero(blocks == high)
    partners = matrix[highs].T
    height = _PRODUCTS_PER_SLAB // (len(highs) + 1) + 1
    for start in range(0, len(all_lows), height):
        lows = all_lows[start : start + height]
        products = matrix[lows] @ partners
        if low == high:
            products[lows[:, None] >= highs] = -np.inf
        yield lows, highs, products


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each row's first connected row within a tile, after adding the links ``left``-``right``."""
    while (is_split := roots[left] != roots[right]).any():
        left = roots[left[is_split]]
        right = roots[right[is_split]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
