"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm.steps import join_skewed_aggregate, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum ID among each ``node`` and its neighbours, without collecting adjacency lists."""
    return join_skewed_aggregate(
        edges,
        edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least")),
        "node",
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from higher to lower ID, drop self-loops and duplicates, and materialize the result."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    return materialize(oriented.filter(F.col("node") != F.col("other")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower-ID neighbour has degree 1."""
    is_inner = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum reachable node ID.

    The minimum node of each component is omitted. The iteration count is logarithmic in the length of
    the longest chain, and a node's neighbours are never collected into a single task.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            F.col("other") > F.col("node")
        )
        edges = _canonicalize_edges(larger_neighbours.select("other", "least"))
        if not _is_star_forest(edges):
            edges = _canonicalize_edges(
                _with_min_neighbour(edges).select(
                    F.explode(F.array("node", "other")), "least"
                )
            )
    return edges.withColumnRenamed("other", "component")
