"""Connected components of one large graph, or of many graphs keyed by a scope column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.batches import map_group_batches, number_nodes
from matchmart.operators.groups import apply_by_group_size
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import IterationCheckpointer


def connected_components(
    edges: DataFrame, scope: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``.

    ``edges`` has the scope column and endpoints ``a`` and ``b``. Only nodes with an edge to another
    node are returned. Scopes in ``hot_keys`` are solved across the cluster, others within a task.
    """
    canonical_edges = edges.filter("a <> b").selectExpr(
        scope, "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return apply_by_group_size(
        canonical_edges.distinct(),
        hot_keys,
        lambda cold_edges: _local_connected_components(cold_edges, scope),
        lambda hot_edges: distributed_connected_components(hot_edges, scope),
    )


def _local_connected_components(edges: DataFrame, scope: str) -> DataFrame:
    def label_components(batch: pa.Table) -> pa.Table:
        graph = number_nodes(batch, scope, "a", "b")
        parent = np.arange(graph.size)
        while not np.array_equal(
            left := parent[graph.first], right := parent[graph.second]
        ):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        return pa.table(
            {
                scope: graph.scopes,
                "node": graph.names,
                "component": graph.names.take(parent),
            }
        )

    dtypes = dict(edges.dtypes)
    schema = f"{scope} {dtypes[scope]}, node {dtypes['a']}, component {dtypes['a']}"
    return map_group_batches(edges, [scope], label_components, schema)


def distributed_connected_components(edges: DataFrame, *scope: str) -> DataFrame:
    """Label each node with its component's smallest node, without loading the graph in one task.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until only stars remain. Edges
    point from the larger node ``a`` to the smaller ``b``. The number of iterations grows with the
    logarithm of a component's size, not with its diameter.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    canonical_edges = edges.filter("a <> b").selectExpr(
        *scope, "greatest(a, b) AS a", "least(a, b) AS b"
    )
    canonical_edges = checkpointer.advance(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges, scope):
        canonical_edges = checkpointer.advance(
            _small_star(_large_star(canonical_edges, scope), scope)
        )
    leaves = canonical_edges.selectExpr(*scope, "a AS node", "b AS component")
    return leaves.union(
        canonical_edges.selectExpr(*scope, "b AS node", "b AS component").distinct()
    )


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(*scope, "a").agg(F.min("b").alias("least"))
    joined = lookup(
        edges, min_neighbours, {**{name: name for name in scope}, "b": "a"}, "left"
    )
    return joined.selectExpr(*scope, "a", "coalesce(least, b) AS b").distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*scope, "a").agg(F.min("b").alias("least"))
    joined = lookup(edges, min_neighbours, [*scope, "a"])
    return joined.selectExpr(
        *scope, "IF(b = least, a, b) AS a", "least AS b"
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, a, true, b, false) AS (node, points)"
    )
    nodes = endpoints.groupBy(*scope, "node").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
