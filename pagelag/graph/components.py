"""Weakly and strongly connected components of the link graph."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.graph.edges import (
    Graph,
    add_reverse_edges,
    compute_degrees,
    join_endpoint_labels,
    assign_group_ids,
    reverse_edges,
)
from pagelag.graph.propagation import (
    aggregate_messages,
    shortest_path_lengths,
    propagate,
    propagate_steps,
)
from pagelag.operators.joins import salted_join
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize, materialize_with_count, release

# Number of hops to propagate labels before contracting the graph.
CONTRACTION_RADIUS = 4

# Number of hops to trim from the graph's sources and sinks before searching for cycles.
TRIM_STEPS = 6


def connected_components(graph: Graph) -> DataFrame:
    """Return each page with the id and size of its weakly connected component."""
    return assign_group_ids(
        graph.nodes, compute_component_labels(graph.edges), "component"
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return a scratch table of each ``node`` that has an edge, with a ``label`` unique to its component.

    Each node takes the minimum hash in its neighbourhood, and nodes with the same hash are merged. The graph
    shrinks geometrically, so even a very long chain takes few passes, and only the first pass is large. The hash
    is collision-free on 64-bit integers, so it serves as the merged node's id.
    """
    levels, to_release, n_edges = [], [], None
    while n_edges != 0:
        levels.append(materialize(_propagate_min_hash(add_reverse_edges(edges))))
        cross_edges = join_endpoint_labels(edges, levels[-1]).filter(
            "source_label <> target_label"
        )
        endpoints = F.least("source_label", "target_label"), F.greatest(
            "source_label", "target_label"
        )
        edges, n_edges = materialize_with_count(
            cross_edges.select(*endpoints).toDF("source", "target").distinct()
        )
        to_release.append(edges)

    # Ids are only unique within a level, so identify each component by its final id and that id's level.
    resolved_labels = None
    for level, level_labels in reversed(list(enumerate(levels))):
        label = F.struct("value", F.lit(level).alias("level"))
        if resolved_labels is not None:
            level_labels = salted_join(
                level_labels, resolved_labels.toDF("value", "label"), "value", "left"
            )
            label = F.coalesce("label", label)
        resolved_labels = level_labels.select("node", label.alias("label"))
    labels = materialize(resolved_labels)
    release(*levels, *to_release)
    return labels


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return each page with the id and size of its strongly connected component.

    A wiki has one giant component, which is found cheaply by a forward-backward search from its best-connected
    page. Each remaining node is labelled with the minimum hash among its ancestors and among its descendants.
    If the two match, the node is in the same component as the node with that hash. An edge whose endpoints
    differ in either label cannot be on a cycle and is dropped, so the remaining graph decomposes quickly.
    """
    pivot = materialize(
        compute_degrees(graph.edges)
        .orderBy(F.desc(F.least("n_in", "n_out")), "node")
        .limit(1)
    )
    giant_component = materialize(
        _search_forward_backward(
            partial(shortest_path_lengths, start=pivot), graph.edges
        ).select("node")
    )
    edges, n_edges = materialize_with_count(
        _filter_edges_by_endpoints(graph.edges, giant_component, "left_anti")
    )

    component_labels = [
        giant_component.select(
            "node", pivot.select(F.xxhash64("node")).scalar().alias("label")
        )
    ]
    on_cycle = F.col("label.forward") == F.col("label.backward")
    while n_edges:
        seeds = materialize(
            _find_cycle_candidates(edges).withColumn("value", F.xxhash64("node"))
        )
        edges = _filter_edges_by_endpoints(edges, seeds, "left_semi")
        labels = _search_forward_backward(
            partial(propagate, seeds=seeds, combine=F.min), edges
        )
        component_labels.append(labels.filter(on_cycle).select("node", "label.forward"))
        remaining_edges = join_endpoint_labels(edges, labels.filter(~on_cycle)).filter(
            "source_label = target_label"
        )
        edges, n_edges = materialize_with_count(
            remaining_edges.select("source", "target")
        )
    return assign_group_ids(
        graph.nodes, materialize(reduce(DataFrame.union, component_labels)), "component"
    )


def _search_forward_backward(
    search: Callable[[DataFrame], DataFrame], edges: DataFrame
) -> DataFrame:
    """Return the nodes ``search`` reaches on both the original and reversed edges, with both values as ``label``."""
    forward, backward = run_in_parallel(
        edges.sparkSession,
        [
            partial(search, directed_edges)
            for directed_edges in (edges, reverse_edges(edges))
        ],
    )
    intersection = forward.toDF("node", "forward").join(
        backward.toDF("node", "backward"), "node"
    )
    return intersection.select("node", F.struct("forward", "backward").alias("label"))


def _filter_edges_by_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str
) -> DataFrame:
    """Keep edges with both endpoints in ``nodes`` (``left_semi``) or with neither (``left_anti``)."""
    filtered_edges = edges
    for endpoint in ("source", "target"):
        filtered_edges = salted_join(
            filtered_edges,
            nodes.select(F.col("node").alias(endpoint)),
            endpoint,
            how,
            like=edges,
        )
    return filtered_edges


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return the nodes that both start and end a walk longer than ``TRIM_STEPS``. No other node can be on a cycle."""

    def find_walk_endpoints(directed_edges: DataFrame) -> DataFrame:
        return propagate_steps(
            directed_edges,
            directed_edges.selectExpr("target AS node", "0 AS value").distinct(),
            F.min,
            TRIM_STEPS,
        )

    return (
        find_walk_endpoints(edges)
        .join(find_walk_endpoints(reverse_edges(edges)), "node")
        .select("node")
    )


def _propagate_min_hash(undirected_edges: DataFrame) -> DataFrame:
    min_endpoint_hash = F.least(F.xxhash64("source"), F.xxhash64("target"))
    labels = aggregate_messages(
        undirected_edges.select("target", min_endpoint_hash).toDF("node", "value"),
        F.min,
    )
    return propagate_steps(undirected_edges, labels, F.min, CONTRACTION_RADIUS - 1)
