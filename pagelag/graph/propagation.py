"""Message passing along graph edges. Node values are DataFrames with the columns ``node`` and ``value``."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.graph.blocks import cut_into_blocks, walk_blocks
from pagelag.operators.joins import salted_join
from pagelag.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

Aggregate = Callable[[Column], Column]

# Number of steps planned as a single query. They share one shuffle of the edges and one write of the state.
STEPS_PER_PASS = 9

# Prune edges into settled nodes once a pass reaches at least one new node per this many edges.
EDGES_PER_SETTLED_NODE = 50

# Maximum in-degree at which a node can be bypassed with shortcut edges. Two covers a bidirectional chain.
LOW_IN_DEGREE_THRESHOLD = 2


def send_messages(
    edges: DataFrame, values: DataFrame, message: Column | str = "value"
) -> DataFrame:
    """Return one row per outgoing edge of a node in ``values``: its ``source``, target ``node`` and message ``value``."""
    # Spark infers this filter for every step but the last. Add it explicitly so the last step can reuse the shuffle.
    non_null_edges = edges.filter("target IS NOT NULL")
    joined = salted_join(
        non_null_edges,
        values.selectExpr("node AS source", "value"),
        "source",
        like=edges,
    )
    return joined.select("source", "target", message).toDF("source", "node", "value")


def aggregate_messages(messages: DataFrame, combine: Aggregate) -> DataFrame:
    """Aggregate messages into one value per node. With map-side aggregation, a hub receives one message per task."""
    return messages.groupBy("node").agg(combine(F.col("value")).alias("value"))


def propagate_steps(
    edges: DataFrame,
    values: DataFrame,
    combine: Aggregate,
    steps: int = 1,
    message: Column | str = "value",
) -> DataFrame:
    """Aggregate the values that reach each node along walks of exactly ``steps`` edges."""
    for _ in range(steps):
        values = aggregate_messages(send_messages(edges, values, message), combine)
    return values


def propagate(edges: DataFrame, seeds: DataFrame, combine: Aggregate) -> DataFrame:
    """Aggregate all ``seeds`` that reach each node at any distance using ``combine``, such as ``min`` or ``bit_or``."""
    return _run_until_convergence(edges, seeds, combine, F.col("value"))


def shortest_path_lengths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return each reachable node's shortest distance in hops from any node in ``start``. Node ids must be integers.

    The first steps reach nearly all of a wiki and traverse every edge, so they run on blocks. The search then
    continues only on edges into unvisited nodes.
    """
    blocks = cut_into_blocks(edges.select("source", "target"), start.select("node"))
    seeds = start.select("node", F.lit(0.0).alias("value"))
    distances = walk_blocks(
        blocks,
        seeds,
        STEPS_PER_PASS,
        lambda hops, _: hops + 1,
        lambda hops: hops,
        np.minimum,
        np.inf,
    )
    reached = distances.filter(F.col("value") <= STEPS_PER_PASS).withColumn(
        "value", F.col("value").cast("int")
    )
    on_frontier = F.col("value") == STEPS_PER_PASS
    visited, n_frontier = materialize_with_count(reached, on_frontier)
    blocks.release()
    if not n_frontier:
        return visited
    remaining_edges = materialize(
        salted_join(edges, visited.selectExpr("node AS target"), "target", "left_anti")
    )
    remaining_distances = _run_until_convergence(
        remaining_edges,
        visited.filter(on_frontier),
        F.min,
        F.col("value") + F.col("length"),
        nearest_first=True,
    )
    release(remaining_edges)
    return visited.filter(~on_frontier).union(remaining_distances)


def longest_path_lengths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return each node's longest path length from any node in ``start``. The graph must be acyclic."""
    seeds = start.select("node", F.lit(0).alias("value"))
    return _run_until_convergence(
        edges, seeds, F.max, F.col("value") + F.col("length"), of_parallel_edges=F.max
    )


def _run_until_convergence(
    edges: DataFrame,
    seeds: DataFrame,
    combine: Aggregate,
    message: Column,
    of_parallel_edges: Aggregate = F.min,
    nearest_first: bool = False,
) -> DataFrame:
    """Run passes until no value changes. Only active nodes, whose value has yet to be propagated, start the next pass.

    Two optimizations keep long chains cheap in a graph of any size. Shortcutting doubles the distance that chain
    edges span on each pass. With ``nearest_first``, edges into settled nodes, whose value can no longer improve,
    are also pruned, so traversing a chain does not rescan the whole graph.
    """
    # A zero-length self-loop carries each node's value over to the next step.
    self_loops = edges.selectExpr(
        "target AS source", "target", "0 AS length"
    ).distinct()
    edges, n_edges = materialize_with_count(
        self_loops.union(edges.select("source", "target", F.lit(1)))
    )
    state = seeds.withColumn("active", F.lit(True))
    for n_passes in count(1):
        previous_state = state
        state, metrics = materialize_with_metrics(
            _run_pass(edges, previous_state, combine, message),
            n_active=F.count_if("active"),
            n_new=F.count_if("is_new"),
            lowest=F.expr("min(if(active, value, NULL))"),
        )
        release(previous_state)
        if not metrics["n_active"]:
            release(edges)
            return state.select("node", "value")
        if nearest_first and metrics["n_new"] * EDGES_PER_SETTLED_NODE >= n_edges:
            settled_nodes = state.filter(F.col("value") <= metrics["lowest"]).select(
                F.col("node").alias("target")
            )
            edges, n_edges = _replace_pinned_edges(
                edges, salted_join(edges, settled_nodes, "target", "left_anti")
            )
        if n_passes > 1:
            edges, n_edges = _shortcut_low_degree_nodes(
                edges, state.filter("active"), of_parallel_edges
            )


def _run_pass(
    edges: DataFrame, state: DataFrame, combine: Aggregate, message: Column
) -> DataFrame:
    last_step_messages = send_messages(
        edges,
        propagate_steps(
            edges, state.filter("active"), combine, STEPS_PER_PASS - 1, message
        ),
        message,
    )
    received = last_step_messages.unionByName(
        state.select("node", "value"), allowMissingColumns=True
    )
    # Only values received from a neighbour in the last step have yet to be propagated.
    propagated_value = combine(F.expr("if(source <> node, NULL, value)"))
    value = combine(F.col("value"))
    return received.groupBy("node").agg(
        value.alias("value"),
        (~value.eqNullSafe(propagated_value)).alias("active"),
        F.every(F.col("source").isNotNull()).alias("is_new"),
    )


def _shortcut_low_degree_nodes(
    edges: DataFrame, active_nodes: DataFrame, of_parallel_edges: Aggregate
) -> tuple[DataFrame, int]:
    """Replace each edge between two low in-degree nodes with shortcut edges from its source's predecessors.

    Only inactive sources are bypassed: they have already propagated their value, and any later update comes from
    those predecessors. This gives a node at most ``LOW_IN_DEGREE_THRESHOLD`` squared incoming edges.
    """
    non_loop_edges = edges.filter("source <> target")
    low_degree_nodes = (
        non_loop_edges.groupBy("target")
        .count()
        .filter(F.col("count") <= LOW_IN_DEGREE_THRESHOLD)
    )
    flagged_edges = materialize(salted_join(edges, low_degree_nodes, "target", "left"))
    has_low_degree_target = F.expr("count IS NOT NULL AND source <> target")
    candidate_edges = flagged_edges.filter(has_low_degree_target)

    predecessors = candidate_edges.selectExpr(
        "source AS origin", "target AS source", "length AS approach"
    )
    bypassable = predecessors.join(
        active_nodes.selectExpr("node AS source"), "source", "left_anti"
    )
    extended_edges = salted_join(candidate_edges, bypassable, "source", "left")
    length = of_parallel_edges(F.col("length") + F.zeroifnull("approach")).alias(
        "length"
    )
    shortcuts = extended_edges.groupBy(
        F.coalesce("origin", "source").alias("source"), "target"
    ).agg(length)
    edges_and_count = _replace_pinned_edges(
        edges,
        shortcuts.unionByName(
            flagged_edges.filter(~has_low_degree_target).drop("count")
        ),
    )
    release(flagged_edges)
    return edges_and_count


def _replace_pinned_edges(
    old_edges: DataFrame, new_edges: DataFrame
) -> tuple[DataFrame, int]:
    edges_and_count = materialize_with_count(
        new_edges.select("source", "target", "length")
    )
    release(old_edges)
    return edges_and_count
