"""The link graph: pages are nodes, and the distinct links between two different pages are edges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.operators.joins import salted_join
from pagelag.plans.links import build_page_edges
from pagelag.session import get_shuffle_partitions
from pagelag.sources.scratch import materialize
from pagelag.sources.tables import Wiki


@dataclass(frozen=True)
class Graph:
    """A directed graph. ``nodes`` has a ``node`` column; ``edges`` has ``source`` and ``target`` and is cheap to rescan."""

    nodes: DataFrame
    edges: DataFrame


def build_link_graph(wiki: Wiki) -> Graph:
    """Resolve all links to page ids once, so iterative algorithms process two integers per edge instead of titles."""
    edges = materialize(build_page_edges(wiki.page, wiki.pagelinks).distinct())
    return Graph(wiki.page.select(F.col("page_id").alias("node")), edges)


def repartition_edges(edges: DataFrame) -> DataFrame:
    """Repartition edges evenly. They are small but expensive to process, so sizing by bytes would give too few partitions."""
    return edges.repartition(
        get_shuffle_partitions(edges.sparkSession), F.xxhash64("source", "target")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("target", "source").toDF("source", "target")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions. Reciprocal links produce duplicate rows."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated result of :func:`add_reverse_edges` while shuffling only half as many rows."""
    pairs = (
        edges.select(F.least("source", "target"), F.greatest("source", "target"))
        .toDF("low", "high")
        .distinct()
    )
    return pairs.selectExpr(
        "stack(2, low, high, nullif(high, low), low) AS (source, target)"
    ).dropna()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree (``n_out``) and in-degree (``n_in``) of every node that has an edge."""
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, n_out, n_in)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in")
    )


def join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label`` from a (node, label) table, dropping edges with an unlabelled endpoint."""
    labelled_edges = edges
    for endpoint in ("source", "target"):
        labelled_edges = salted_join(
            labelled_edges,
            labels.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            like=edges,
        )
    return labelled_edges


def assign_group_ids(nodes: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Return each page with its group's id (the smallest page id) and size. Unlabelled pages form singleton groups."""
    labels = labels.toDF("node", "label")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return nodes.join(salted_join(labels, groups, "label"), "node", "left").select(
        F.col("node").alias("page_id"),
        F.coalesce("first", "node").alias(f"{prefix}_id"),
        F.coalesce("size", F.lit(1)).alias(f"{prefix}_size"),
    )
