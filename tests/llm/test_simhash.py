"""Tests for SimHash fingerprints, ball hashing and near-duplicate clustering."""

import random

import pytest
import xxhash

from pagelag.llm import jobs
from pagelag.llm.simhash import drop_near_duplicates, find_spanning_edges
from pagelag.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    make_corpus,
    make_document,
    generate_prose,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plans


def compute_reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def test_clusters_match_all_pairs_comparison(spark, corpus_dir):
    docs = [
        (row["doc_id"], compute_reference_fingerprint(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = []
    for doc_id, fingerprint in docs:
        member_ids = [
            other_id
            for other_id, other_fingerprint in docs
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 1000), (1, 3), (3, 1000), (4, 1000), (4, 20)]
)
def test_spanning_edges_preserve_connected_components(spark, max_distance, cell_size):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(250):
        flipped_bits = rng.sample(
            rng.choice([range(64), [0, 1, 11, 22, 31, 32, 62, 63]]), rng.randint(1, 6)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], {"fingerprint": "bigint"}
    )
    edges = [
        tuple(sorted(edge))
        for edge in find_spanning_edges(
            fingerprints_df, max_distance, cell_size
        ).collect()
    ]
    pairs = find_near_duplicate_pairs(fingerprints, max_distance)
    assert len(set(edges)) == len(edges) and set(edges) <= set(pairs)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = [(1 << i | 1 << j,) for i in range(40) for j in range(i + 1)]
    edges = find_spanning_edges(
        create_small_dataframe(spark, fingerprints, {"fingerprint": "bigint"})
    ).collect()
    assert (
        len(
            set(
                find_connected_components(
                    [value for value, in fingerprints], edges
                ).values()
            )
        )
        == 1
    )
    assert len(edges) < 25 * len(fingerprints)


def test_keeps_one_row_per_cluster(spark, as_if_large):
    long_text = generate_prose(1, 5000)
    short_text = generate_prose(2, 100)
    expected = [
        make_document(1, long_text),
        make_document(2, short_text),
        make_document(2, generate_prose(3, 100)),
        make_document(7, None),
        make_document(None, "x"),
    ]
    duplicates = [
        make_document(3, f"{long_text} postscript"),
        make_document(None, short_text),
        expected[1],
        make_document(8, ""),
    ]
    duplicates += [
        make_document(i, short_text.replace("the", "THE")) for i in range(10, 300)
    ]
    result = drop_near_duplicates(make_corpus(spark, duplicates + expected))
    assert get_physical_plans([result]).count("Exchange") == 2
    assert_same_rows(result.collect(), expected)
