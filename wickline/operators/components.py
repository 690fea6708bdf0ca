"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import skew_join
from wickline.session import checkpoint_to_parquet


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex except the minimum id of each component.

    Each iteration shortens all paths by a constant factor, so the iteration count is logarithmic
    in path length. It uses only min aggregates and joins, never collecting an adjacency list.
    """
    ordered_pairs = id_pairs.select(
        F.greatest(*id_pairs.columns).alias("high"),
        F.least(*id_pairs.columns).alias("low"),
    )
    edges = checkpoint_to_parquet(
        ordered_pairs.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that vertex's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _min_neighbours(edges), ["high"], "left")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
