"""Compute connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes grows
logarithmically with component size, and no pass increases the number of edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import named
from fleetmeter.operators.joins import with_group_aggregates
from fleetmeter.session import truncate_lineage


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``vertex`` to its ``root``, the smallest vertex in its connected component.

    ``edges`` holds undirected edges between ``a`` and ``b``. Roots have no row of their own in the output. Vertices
    in different scopes are never connected.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        *scope, "greatest(a, b) AS vertex", "least(a, b) AS other"
    )
    oriented_edges = truncate_lineage(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges, scope):
        oriented_edges = truncate_lineage(
            _small_star(_large_star(oriented_edges, scope), scope)
        )
    return oriented_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope, "stack(2, vertex, other, other, vertex) AS (vertex, other)"
    )


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return with_group_aggregates(
        edges, [*scope, "vertex"], ["other"], hub="least(vertex, min(other))"
    )


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    neighbours_df = _with_min_neighbour(_symmetrize_edges(edges, scope), scope)
    return (
        neighbours_df.filter("other > vertex")
        .selectExpr(*scope, "other AS vertex", "hub AS other")
        .distinct()
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    neighbours_df = _with_min_neighbour(edges, scope)
    return neighbours_df.selectExpr(
        *scope, "IF(other = hub, vertex, other) AS vertex", "hub AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    grouped = _symmetrize_edges(edges, scope).groupBy(*scope, "vertex")
    return (
        grouped.agg(*named(unsettled="count(*) > 1 AND min(other) < vertex"))
        .filter("unsettled")
        .isEmpty()
    )
