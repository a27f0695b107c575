"""Tests that jobs over the full link table limit shuffle volume, and that these optimizations preserve results."""

from dataclasses import replace

import numpy as np
import pytest
from pagelag.graph.communities import compute_community_labels
from pagelag.graph.components import strongly_connected_components
from pagelag.graph.edges import build_link_graph
from pagelag.graph.rank import page_rank
from pagelag.learning import embeddings
from pagelag.learning.links import suggest_links
from pagelag.plans.links import page_links
from pagelag.serving.sql import ReadOnlySql
from pagelag.sources.tables import read_wiki
from tests import support


def test_embeddings_do_not_shuffle_vectors(spark, sample_dir, shuffle_bytes):
    n_pages = len(
        support.collect_sorted_rows(
            embeddings.compute_page_embeddings(read_wiki(spark, sample_dir))
        )
    )
    assert shuffle_bytes() / n_pages < 32 * 8


def test_giant_component_search_limits_shuffle_bytes_per_edge(
    dense_graph, shuffle_bytes
):
    subgraph = replace(dense_graph, edges=dense_graph.edges.filter("source % 2 = 0"))
    expected = [(node, node, 1) if node % 2 else (node, 0, 500) for node in range(1000)]
    assert (
        support.collect_sorted_rows(strongly_connected_components(subgraph)) == expected
    )
    assert shuffle_bytes() / subgraph.edges.count() < 30


def test_community_detection_iterations_do_not_shuffle_edges(
    dense_graph, shuffle_bytes
):
    assert compute_community_labels(dense_graph.edges, merge=False).count() == 1000
    assert shuffle_bytes() / dense_graph.edges.count() < 60


def test_link_suggestions_do_not_shuffle_one_row_per_candidate(
    dense_graph, shuffle_bytes
):
    suggestions_df = suggest_links(dense_graph)
    training_bytes = shuffle_bytes()
    assert len(suggestions_df.collect()) == 10_000
    assert (shuffle_bytes() - training_bytes) / dense_graph.edges.count() < 15


def test_link_suggestions_are_unchanged_when_pages_exceed_list_limit(
    spark, awkward_dir, monkeypatch
):
    graph = build_link_graph(read_wiki(spark, awkward_dir))
    expected = support.collect_sorted_rows(suggest_links(graph))
    monkeypatch.setattr("pagelag.learning.links.LISTED_PLACES", 13)
    assert support.collect_sorted_rows(suggest_links(graph)) == expected


@pytest.mark.parametrize(
    ("operator", "expected"), [("EXCEPT", [3, 4]), ("INTERSECT", [0, 1, 2])]
)
def test_set_operations_deduplicate_before_shuffle(
    spark, shuffle_bytes, operator, expected
):
    set_operation_sql = f"SELECT id FROM range(5) {operator} SELECT pmod(xxhash64(id), 3) FROM range(500000)"
    result_df = ReadOnlySql(spark).query(
        f"WITH kept AS ({set_operation_sql}) SELECT id FROM kept ORDER BY id"
    )
    assert [row.id for row in result_df.collect()] == expected
    assert shuffle_bytes() < 50_000


@pytest.mark.parametrize(
    "operator", ["EXCEPT", "EXCEPT ALL", "INTERSECT", "INTERSECT ALL"]
)
def test_set_operations_preserve_duplicate_and_null_semantics(spark, operator):
    numbers_cte = "WITH t AS (SELECT id, nullif(id % 4, 0) AS n FROM range(12))"
    query = f"{numbers_cte} SELECT n FROM t {operator} SELECT n FROM t WHERE id IN (0, 1, 5)"
    assert support.collect_sorted_rows(
        ReadOnlySql(spark).query(query)
    ) == support.collect_sorted_rows(spark.sql(query))


def test_page_rank_limits_shuffle_bytes_per_edge(dense_graph, shuffle_bytes):
    assert sum(row.score for row in page_rank(dense_graph).collect()) == pytest.approx(
        1
    )
    assert shuffle_bytes() / dense_graph.edges.count() < 30


def test_links_are_deduplicated_and_numbered_in_one_shuffle(
    spark, shuffle_bytes, monkeypatch
):
    monkeypatch.setattr("pagelag.operators.numbering.MIN_ROWS_TO_CUT", 0)
    title_expr = "md5(string(if(id < 500, 0, id))) AS pl_title"
    unique_links_df = spark.range(50_000).selectExpr(
        "id AS pl_from", "0 AS pl_from_namespace", "0 AS pl_namespace", title_expr
    )
    numbered_df = page_links(
        unique_links_df.union(unique_links_df.filter("pl_from % 10 = 0"))
    ).select("source_page_id", "link_position")
    assert support.collect_sorted_rows(numbered_df) == [
        (i, i + 1 if i < 500 else 1) for i in range(50_000)
    ]
    assert shuffle_bytes() / 50_000 < 65
