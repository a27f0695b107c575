"""Tests for substring deduplication with partitioned suffix trees."""

import random

import pytest

from pagelag.llm import duckdb_sql, jobs, suffix_tree
from pagelag.llm.substrings import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    split_words,
)
from tests.support import assert_matches_sql


def deduplicate_by_brute_force(texts, window):
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def generate_overlapping_texts(seed):
    """Generate texts from overlapping slices of a few base sequences. The small vocabulary makes near matches common."""
    rng = random.Random(seed)
    base_sequences = [rng.choices(["a", "ab", "b", "é"], k=120) for _ in range(3)] + [
        ["a"] * 120,
        ["a", "b"] * 60,
    ]

    def sample_slice():
        start = rng.randrange(100)
        return rng.choice(base_sequences)[start : start + rng.randrange(60)]

    return [
        " ".join(word for _ in range(rng.randrange(4)) for word in sample_slice())
        for _ in range(150)
    ]


def test_report_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, corpus_dir),
        corpus_dir,
        duckdb_sql.REPEATED_PASSAGES,
    )


@pytest.mark.parametrize(
    ("window", "max_subtree_bytes"), [(1, 1 << 20), (12, 6000), (30, 1 << 20)]
)
def test_deduplication_matches_brute_force_on_overlapping_texts(
    spark, window, max_subtree_bytes
):
    texts = generate_overlapping_texts(window)
    result = collect_by_doc_id(
        remove_duplicate_substrings(
            make_corpus(spark, texts), window, max_subtree_bytes
        )
    )
    assert [
        split_words(result[i].text) for i in range(len(texts))
    ] == deduplicate_by_brute_force(texts, window)


def test_frequent_passage_does_not_exceed_subtree_size_limit(spark, monkeypatch):
    passage = generate_prose("hot", 90).split()
    texts = [
        f"{generate_prose(i, 5)} {' '.join(passage[: 90 - i % 3 * 15])} {generate_prose(-i, 5)}"
        for i in range(300)
    ]
    original_build_subtree = suffix_tree.build_subtree

    def build_subtree_with_size_limit(suffixes):
        suffixes = list(suffixes)
        if sum(len(suffix[-1]) for suffix in suffixes) > 20_000:
            raise MemoryError
        return original_build_subtree(suffixes)

    monkeypatch.setattr(suffix_tree, "build_subtree", build_subtree_with_size_limit)
    result = collect_by_doc_id(
        remove_duplicate_substrings(make_corpus(spark, texts), max_subtree_bytes=20_000)
    )
    assert [
        split_words(result[i].text) for i in range(len(texts))
    ] == deduplicate_by_brute_force(texts, 50)


def test_removes_maximal_repeat_and_preserves_surrounding_whitespace(spark):
    passage = generate_prose(1, 400)
    docs = make_corpus(
        spark,
        [
            f"x {passage} y",
            f" One\ttwo\n{passage}\n\nthree  four",
            " ".join(passage.split()[:49]),
        ],
    )
    result = collect_by_doc_id(remove_duplicate_substrings(docs))
    assert (result[1].text, result[1].removed_spans) == (
        " One\ttwo\nthree  four",
        [(2, 402)],
    )
    assert (result[0].n_removed, result[2].n_removed) == (0, 0)
    duplicates = find_duplicate_substrings(docs).collect()
    assert {(row.doc_id, row.first_doc_id) for row in duplicates} == {(1, 0)}
    assert len(duplicates) < 40 and max(row.n_words for row in duplicates) > 350


def test_creates_internal_nodes_at_branch_points():
    suffixes = [
        (3, 0, 0, b"a b c "),
        (2, 0, 0, b"a b cd "),
        (5, 0, 0, b"a b cd e "),
        (1, 0, 0, b"a x "),
    ]

    def to_nested_tuple(node):
        return (
            (node.depth, node.first_doc_id, *map(to_nested_tuple, node.children))
            if node.children
            else node.first_doc_id
        )

    assert to_nested_tuple(suffix_tree.build_subtree(suffixes)) == (
        0,
        1,
        (1, 1, (2, 2, 3, (3, 2, 2, 5)), 1),
    )
