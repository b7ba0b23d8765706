"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import IterationState
from tallyhouse.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no row of their own. The iteration count grows with the logarithm of component
    size rather than with diameter, and no step collects a node's neighbours into a list.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    state = IterationState(edges.sparkSession)
    while True:
        edges = state.advance(edges.filter("node != root").distinct())
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    has_extra_edges = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
