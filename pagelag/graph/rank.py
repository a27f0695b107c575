"""PageRank: score each page by the importance of the pages that link to it."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.graph.blocks import Arrays, cut_into_blocks, settle_blocks
from pagelag.graph.edges import Graph, build_link_graph
from pagelag.plans.links import rename_link_columns
from pagelag.plans.pages import select_dated_pages
from pagelag.plans.staleness import compute_staleness_with_cause
from pagelag.sources.tables import Wiki

# Number of iterations combined into one query plan. Scores are materialized once per pass.
STEPS_PER_PASS = 8


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute each page's ``score``. Scores sum to 1, and dangling nodes distribute theirs across all pages.

    Iteration stops when the estimated relative error of every page is below ``tolerance``. The error
    contracts by a known factor per pass, so the remaining error can be estimated from the last change.

    The rank of dangling nodes (pages without outgoing links) is distributed uniformly, like teleportation.
    This only scales the solution, so it is omitted from the iterations and restored by a final normalization.
    """
    blocks = cut_into_blocks(graph.edges, graph.nodes.select("node"))
    contraction_factor = damping**STEPS_PER_PASS

    def compute_edge_weights(nodes: Arrays) -> np.ndarray:
        return damping / np.maximum(nodes["n_out"], 1)

    def has_converged(delta: float) -> bool:
        return delta * contraction_factor / (1 - contraction_factor) <= tolerance

    scores, total_score = settle_blocks(
        blocks, 1 - damping, compute_edge_weights, STEPS_PER_PASS, has_converged
    )
    blocks.release()
    return scores.select(
        F.col("node").alias("page_id"), (F.col("value") / total_score).alias("score")
    )


def compute_update_priorities(wiki: Wiki) -> DataFrame:
    """Return each outdated page with its PageRank ``score`` and ``priority`` (score times days outdated).

    The score is the page's share of a random surfer's visits, so the priority measures how much updating
    the page reduces the expected staleness per visit.
    """
    outdated_pages = compute_staleness_with_cause(
        rename_link_columns(wiki.pagelinks), select_dated_pages(wiki.page)
    )
    scored_pages = outdated_pages.join(page_rank(build_link_graph(wiki)), "page_id")
    return scored_pages.withColumn("priority", F.col("score") * F.col("days_outdated"))
