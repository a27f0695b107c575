"""Page embeddings in which pages with similar links and categories have high cosine similarity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.graph.blocks import Blocks, cut_into_blocks, walk_blocks
from pagelag.graph.edges import symmetrize_edges
from pagelag.operators.joins import salted_join
from pagelag.plans.links import build_page_edges
from pagelag.plans.pages import select_memberships
from pagelag.session import apply_default_settings
from pagelag.sources.scratch import materialize, release
from pagelag.sources.tables import Wiki

# Added to every degree so that small components and chains do not dominate the spectrum.
DEGREE_SMOOTHING = 5

# Fraction of its own vector that a node retains in each iteration.
RETENTION_FACTOR = 0.3

# Dimensions are independent, so they are computed in batches of this size to limit shuffle files on disk.
DIMENSIONS_PER_PASS = 8

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def compute_page_embeddings(
    wiki: Wiki, dimensions: int = 32, steps: int = 4
) -> DataFrame:
    """Return ``page_id`` and a unit-length ``embedding``. The dot product of two embeddings measures similarity.

    Pages and categories form one graph. Random vectors are multiplied ``steps`` times by its
    degree-normalised adjacency matrix, yielding a random projection of the leading eigenvectors (Chen
    et al., 2019). Each step shuffles partial sums between blocks once. A page without links or categories
    keeps its random vector, which is nearly orthogonal to all others.
    """
    # Hash page ids and category titles into a shared node id space.
    pages = wiki.page.select("page_id", F.xxhash64("page_id").alias("node"))
    link_edges = build_page_edges(wiki.page, wiki.pagelinks).select(
        F.xxhash64("source"), F.xxhash64("target")
    )
    valid_memberships = salted_join(
        select_memberships(wiki.categorylinks), pages, "page_id"
    )
    category_edges = valid_memberships.select("node", F.xxhash64("category_title"))
    dim_cols = [f"x{i}" for i in range(dimensions)]
    with apply_default_settings(wiki.page.sparkSession, _SHUFFLE_CLEANUP_CONF):
        edges = materialize(
            symmetrize_edges(link_edges.union(category_edges).toDF("source", "target"))
        )
        node_occurrences = pages.select("node").union(edges.select("source"))
        degrees = materialize(
            node_occurrences.groupBy("node").agg(
                (F.count("*") + DEGREE_SMOOTHING).alias("degree")
            )
        )
        blocks = cut_into_blocks(edges, degrees)
        release(edges)
        dim_batches = (
            dim_cols[i : i + DIMENSIONS_PER_PASS]
            for i in range(0, dimensions, DIMENSIONS_PER_PASS)
        )
        projections = [
            materialize(_project(blocks, degrees, batch_cols, steps))
            for batch_cols in dim_batches
        ]
        blocks.release()
        release(degrees)

        vectors = reduce(
            lambda acc, projection: acc.join(projection, "node"), projections, pages
        )
        l2_norm = F.expr(f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})")
        normalized_sql = ", ".join(
            f"float(coalesce(try_divide({dim}, length), 0))" for dim in dim_cols
        )
        result = materialize(
            vectors.withColumn("length", l2_norm).selectExpr(
                "page_id", f"array({normalized_sql}) AS embedding"
            )
        )
    release(*projections)
    return result


def _project(
    blocks: Blocks, degrees: DataFrame, dim_cols: list[str], steps: int
) -> DataFrame:
    """Compute the given dimensions of each node's vector, scaled by the square root of its degree.

    Scaling preserves direction and reduces each edge weight to 1 / source degree, so edges need no weight column.
    """
    initial_vectors = degrees.selectExpr(
        "node",
        *(f"sign(xxhash64(node, '{dim}')) * sqrt(degree) AS {dim}" for dim in dim_cols),
    )
    return walk_blocks(
        blocks,
        initial_vectors,
        steps,
        lambda x, nodes: x / nodes["degree"],
        lambda x: RETENTION_FACTOR * x,
    )
