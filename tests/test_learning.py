"""Tests for the ML models: held-out accuracy and no leakage of held-out labels into predictions."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagelag.graph.duckdb_sql import EDGES
from pagelag.learning import embeddings
from pagelag.plans.duckdb_sql import PAGE_METADATA
from pagelag.plans.links import build_page_edges
from pagelag.sources.tables import read_wiki
from tests.support import fetch_duckdb_rows, collect_sorted_rows


def compute_roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    n_positive = labels.sum()
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def split_edges(folder):
    train_adjacency = defaultdict(set)
    held_out_edges = set()
    for source, target in fetch_duckdb_rows(folder, EDGES):
        if (source + target) % 10:
            train_adjacency[source].add(target)
        else:
            held_out_edges.add((source, target))
    return train_adjacency, held_out_edges


def test_embeddings_distinguish_held_out_links_from_random_pairs(spark, sample_dir):
    wiki = read_wiki(spark, sample_dir)
    is_held_out = F.expr("pmod(xxhash64(pl_from, pl_title), 10) = 0")
    vectors = dict(
        embeddings.compute_page_embeddings(
            wiki.with_tables(pagelinks=wiki.pagelinks.where(~is_held_out))
        ).collect()
    )
    sources, targets = zip(
        *collect_sorted_rows(
            build_page_edges(wiki.page, wiki.pagelinks.where(is_held_out))
        ),
        strict=True
    )
    pairs = zip(
        sources * 2,
        [*targets, *np.random.default_rng(0).permutation(targets)],
        strict=True,
    )
    similarities = [
        np.dot(vectors[source], vectors[target]) for source, target in pairs
    ]
    assert (
        compute_roc_auc([True] * len(sources) + [False] * len(sources), similarities)
        > 0.7
    )
