"""Tests for the graph jobs, checked against SQL where possible and brute-force implementations otherwise."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from pagelag.graph import propagation
from pagelag.graph import duckdb_sql as sql
from pagelag.sources.tables import create_small_dataframe
from tests import wikis
from tests.support import fetch_duckdb_rows, collect_sorted_rows, override_settings


@pytest.fixture(scope="module")
def stringy_dir(tmp_path_factory):
    """Write a graph with a hub whose long path ends in a cycle, a chain of two-page cycles, and isolated pages."""
    page_ids = random.Random(0).sample(range(-50, 2**40), 120)
    hub_edges = [(leaf, page_ids[0]) for leaf in page_ids[100:115]]
    path_to_cycle_edges = [*pairwise(page_ids[:45]), (page_ids[44], page_ids[30])]
    cycle_chain_edges = [
        *pairwise(page_ids[50:80]),
        *((page_ids[i + 1], page_ids[i]) for i in range(50, 80, 2)),
    ]
    tables = wikis.make_graph_wiki(
        [
            *hub_edges,
            *path_to_cycle_edges,
            *cycle_chain_edges,
            (page_ids[90], page_ids[90]),
        ],
        extra_pages=page_ids[115:],
    )
    return wikis.write_data_dir(tmp_path_factory.mktemp("stringy"), **tables)


@pytest.fixture(params=["sample", "awkward", "stringy", "empty"])
def graph_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def load_nodes_and_edges(folder):
    return sorted(
        page_id
        for (page_id,) in fetch_duckdb_rows(folder, "SELECT page_id FROM wiki_page")
    ), fetch_duckdb_rows(folder, sql.EDGES)


def build_adjacency_list(edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def compute_shortest_distances(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def find_strongly_connected_components(nodes, edges):
    """Return ``(node, smallest node in its component, component size)`` for each of the sorted ``nodes``."""
    forward, backward, components = (
        build_adjacency_list(edges),
        build_adjacency_list(edge[::-1] for edge in edges),
        {},
    )
    for node in nodes:
        if node not in components:
            component = (
                compute_shortest_distances(forward, node).keys()
                & compute_shortest_distances(backward, node).keys()
            )
            components |= dict.fromkeys(component, (node, len(component)))
    return [(node, *components[node]) for node in nodes]


def compute_modularity(edges, community_by_node):
    undirected_edges = {frozenset(edge) for edge in edges}
    n_internal_edges = sum(
        len({community_by_node[node] for node in edge}) == 1
        for edge in undirected_edges
    )
    degree_sums = Counter(
        community_by_node[node] for edge in undirected_edges for node in edge
    )
    return n_internal_edges / len(undirected_edges) - sum(
        (n / (2 * len(undirected_edges))) ** 2 for n in degree_sums.values()
    )


def test_shortcut_edges_preserve_shortest_distances(spark):
    """Shortcut edges let the chain reach node 60 in fewer iterations than the shorter, densely layered path."""
    layers = [[0], *([1000 + 3 * i + j for j in range(3)] for i in range(45)), [60]]
    edges = [
        *pairwise(range(90)),
        *(
            (a, b)
            for layer, next_layer in pairwise(layers)
            for a in layer
            for b in next_layer
        ),
    ]
    edges_df = create_small_dataframe(
        spark, edges, {"source": "bigint", "target": "bigint"}
    )
    assert dict(
        propagation.shortest_path_lengths(
            edges_df, spark.range(1).toDF("node")
        ).collect()
    ) == compute_shortest_distances(build_adjacency_list(edges), 0)
