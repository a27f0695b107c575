"""Community detection on the link graph using a parallel variant of the Louvain method (Blondel et al., 2008)."""

import logging
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.hashing import uniform_hash
from pagelag.graph.blocks import (
    Arrays,
    Blocks,
    cut_into_blocks,
    map_blocks,
    share_labels,
)
from pagelag.graph.edges import Graph, assign_group_ids, symmetrize_edges
from pagelag.operators.joins import salted_join
from pagelag.sources.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

# Convergence threshold: stop when the relative modularity gain per sweep, or per level, falls below this.
TOLERANCE = 0.02

# Fraction of nodes allowed to move in a sweep. If all moved at once, neighbours would swap communities indefinitely.
MOVE_FRACTION = 0.8

_MOVES_SCHEMA = "node bigint, degree bigint, best bigint, own bigint, inside bigint, own_volume bigint"
_COMMUNITY_WEIGHTS_SCHEMA = "node bigint, degree bigint, community bigint, volume bigint, weight bigint, inside bigint"


def detect_communities(graph: Graph, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each page with its community's id (the smallest page id) and size. The result is deterministic."""
    return assign_group_ids(
        graph.nodes, compute_community_labels(graph.edges, tolerance), "community"
    )


def compute_community_labels(
    edges: DataFrame, tolerance: float = TOLERANCE, merge: bool = True
) -> DataFrame:
    """Return ``node`` and ``community`` for every node that has an edge.

    In each sweep, nodes move to the neighbouring community with the highest modularity gain. Modularity discounts
    an edge by the degrees of its endpoints, so a hub that most pages link to does not merge them into one community.
    With ``merge``, communities become the nodes of the next level until the gain falls within ``tolerance``.
    """
    weighted_edges = symmetrize_edges(edges).withColumn(
        "weight", F.lit(1).cast("bigint")
    )
    labels = None
    blocks, degrees, total_weight = _build_blocks_and_degrees(weighted_edges)
    for level in count():
        level_labels, initial_modularity, final_modularity = _optimize_modularity(
            blocks, degrees, total_weight, level, tolerance
        )
        to_release = [degrees]
        if labels is None:
            labels = level_labels
        else:
            to_release += [labels, level_labels]
            relabelled = salted_join(
                labels.toDF("node", "merged"),
                level_labels.toDF("merged", "community"),
                "merged",
            )
            labels = materialize(relabelled.drop("merged"))
        if not merge or final_modularity - initial_modularity <= tolerance * abs(
            final_modularity
        ):
            blocks.release()
            release(*to_release)
            return labels
        community_edges = map_blocks(
            blocks,
            share_labels(blocks, level_labels),
            _aggregate_community_edges,
            "source bigint, target bigint, weight bigint",
        )
        coarsened_blocks, degrees, _ = _build_blocks_and_degrees(
            community_edges.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            )
        )
        blocks.release()
        release(*to_release)
        blocks = coarsened_blocks


def _build_blocks_and_degrees(
    weighted_edges: DataFrame,
) -> tuple[Blocks, DataFrame, int]:
    """Return the edges partitioned into blocks, a scratch table of ``node`` and ``degree``, and the total weight."""
    materialized_edges, metrics = materialize_with_metrics(
        weighted_edges, total=F.sum("weight")
    )
    degrees = materialize(
        materialized_edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
    )
    blocks = cut_into_blocks(materialized_edges, degrees)
    release(materialized_edges)
    return blocks, degrees, metrics["total"] or 0


def _optimize_modularity(
    blocks: Blocks, degrees: DataFrame, total_weight: int, level: int, tolerance: float
) -> tuple[DataFrame, float, float]:
    """Sweep from singleton communities to convergence. Return the best labels and the initial and best modularity.

    Simultaneous moves can cancel each other's gain within a sweep, so convergence is measured over two sweeps.
    """
    state = degrees.selectExpr("node", "node AS community", "degree")
    history = []
    for sweep in count():
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        assignments = salted_join(state, volumes, "community").select(
            "node", "degree", "community", "volume"
        )
        previous_state = state
        can_move = uniform_hash("node", F.lit(level), seed=sweep) < MOVE_FRACTION
        next_community = F.when(can_move, F.col("best")).otherwise(F.col("own"))
        state, metrics = materialize_with_metrics(
            _find_best_moves(blocks, assignments, total_weight).withColumn(
                "community", next_community
            ),
            *("best", "own", "inside", "own_volume"),
            restless=F.expr("count_if(best <> own)"),
            surplus=F.expr(
                f"double(sum(inside * {total_weight}BD - cast(degree AS decimal(19)) * own_volume))"
            ),
        )
        modularity = (metrics["surplus"] or 0) / max(total_weight, 1) ** 2
        history.append((modularity, previous_state))
        if not metrics["restless"] or (
            sweep >= 2
            and modularity - history[-3][0] <= 2 * tolerance * abs(modularity)
        ):
            break
    best_modularity, best_state = max(history, key=lambda entry: entry[0])
    scores = [score for score, _ in history]
    log.info(
        "Level %s ends with %s restless nodes; modularity by sweep: %s",
        level,
        metrics["restless"],
        scores,
    )
    labels = materialize(best_state.select("node", "community"))
    release(state, *(table for _, table in history))
    return labels, scores[0], best_modularity


def _find_best_moves(
    blocks: Blocks, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current community (``own``), its edge weight within it (``inside``) and its ``best`` community.

    A node's block holds all its edges, so its move is computed locally. Only hub edges are aggregated across blocks.
    All sums are over integers, so the result is deterministic.
    """
    block_labels = share_labels(
        blocks, assignments.select("node", "community", "volume")
    )
    moves = map_blocks(
        blocks, block_labels, partial(_find_moves_in_block, total_weight), _MOVES_SCHEMA
    )
    if not blocks.hubs:
        return moves
    is_hub = F.col("node").isin(blocks.hubs)
    hub_weights = map_blocks(
        blocks,
        block_labels,
        partial(_compute_hub_community_weights, blocks.hubs),
        _COMMUNITY_WEIGHTS_SCHEMA,
    )
    return moves.filter(~is_hub).union(
        _find_moves_across_blocks(hub_weights, assignments.filter(is_hub), total_weight)
    )


def _find_moves_in_block(
    total_weight: int, nodes: Arrays, edges: Arrays, targets: Arrays
) -> Arrays:
    node_indices = np.arange(len(nodes["node"]))
    n_nodes = len(nodes["node"])
    community_ids, node_community_idx, target_community_idx = _index_communities(
        nodes, targets
    )
    volumes = np.zeros_like(community_ids)
    volumes[node_community_idx], volumes[target_community_idx] = (
        nodes["volume"],
        targets["volume"],
    )

    # Each candidate pairs a node with its current community or a neighbour's community.
    keys = np.concatenate(
        [
            node_indices * len(community_ids) + node_community_idx,
            edges["source"] * len(community_ids)
            + target_community_idx[edges["target"]],
        ]
    )
    candidates, inverse = np.unique(keys, return_inverse=True)
    (node, community), current_idx = (
        np.divmod(candidates, len(community_ids)),
        inverse[:n_nodes],
    )
    internal_weight = np.bincount(inverse[n_nodes:], edges["weight"], len(candidates))[
        current_idx
    ]
    weight = np.bincount(
        inverse[n_nodes:], _weights_without_self_loops(edges), len(candidates)
    )
    volume_excluding_node = volumes[community]
    volume_excluding_node[current_idx] -= nodes["degree"]
    gain = (
        weight
        - nodes["degree"][node].astype(float) * volume_excluding_node / total_weight
    )

    # Break ties in favour of the current community, then the highest community id.
    offsets = np.searchsorted(node, node_indices)
    max_gain = np.maximum.reduceat(gain, offsets)
    best_community_idx = np.maximum.reduceat(
        np.where(gain == max_gain[node], community, -1), offsets
    )
    return {
        "node": nodes["node"],
        "degree": nodes["degree"],
        "best": community_ids[
            np.where(
                gain[current_idx] == max_gain, node_community_idx, best_community_idx
            )
        ],
        "own": community_ids[node_community_idx],
        "inside": internal_weight.astype(np.int64),
        "own_volume": nodes["volume"],
    }


def _compute_hub_community_weights(
    hubs: list[int], nodes: Arrays, edges: Arrays, targets: Arrays
) -> Arrays:
    is_hub_edge = np.isin(nodes["node"], hubs)[edges["source"]]
    source = edges["source"][is_hub_edge]
    target = edges["target"][is_hub_edge]
    return {
        "node": nodes["node"][source],
        "degree": nodes["degree"][source],
        "community": targets["community"][target].astype(np.int64),
        "volume": targets["volume"][target],
        "weight": _weights_without_self_loops(edges)[is_hub_edge],
        "inside": edges["weight"][is_hub_edge],
    }


def _find_moves_across_blocks(
    hub_weights: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    current_communities = assignments.selectExpr(
        "*", "0L AS weight", "0L AS inside", "1 AS is_own"
    )
    by_candidate = current_communities.union(hub_weights.selectExpr("*", "0")).groupBy(
        "node", "degree", "community", "volume"
    )
    candidates = by_candidate.agg(
        *(F.sum(column).alias(column) for column in ("weight", "inside", "is_own"))
    )
    gain = f"weight - double(degree) * (volume - is_own * degree) / {total_weight}"
    return candidates.groupBy("node", "degree").agg(
        F.expr(f"max(struct({gain}, is_own, community)).community AS best"),
        F.expr("max(if(is_own = 1, community, NULL)) AS own"),
        F.expr("sum(is_own * inside) AS inside"),
        F.expr("sum(is_own * volume) AS own_volume"),
    )


def _aggregate_community_edges(nodes: Arrays, edges: Arrays, targets: Arrays) -> Arrays:
    """Sum a block's edge weights by source and target community."""
    community_ids, node_community_idx, target_community_idx = _index_communities(
        nodes, targets
    )
    pairs, inverse = np.unique(
        node_community_idx[edges["source"]] * len(community_ids)
        + target_community_idx[edges["target"]],
        return_inverse=True,
    )
    weight = np.bincount(inverse, edges["weight"]).astype(np.int64)
    return {
        "source": community_ids[pairs // len(community_ids)],
        "target": community_ids[pairs % len(community_ids)],
        "weight": weight,
    }


def _index_communities(
    nodes: Arrays, targets: Arrays
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct community ids, and the index into them for each node and each target."""
    community_ids, inverse = np.unique(
        np.concatenate([nodes["community"], targets["community"]]), return_inverse=True
    )
    return community_ids.astype(np.int64), *np.split(inverse, [len(nodes["node"])])


def _weights_without_self_loops(edges: Arrays) -> np.ndarray:
    """Zero out self-loop weights. A self-loop is internal to any community its node joins, so it cannot affect the choice."""
    return np.where(edges["is_loop"], 0, edges["weight"])
