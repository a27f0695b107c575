"""A distributed word-level suffix tree, built as independent subtrees.

Suffixes are partitioned into subtrees by prefix. Prefixes start as single words and are extended whenever a
subtree would not fit in a task's memory, so frequent prefixes end up long and rare ones short.
An internal node represents the longest common prefix of all the leaves below it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelag.llm.tasks import map_partitions
from pagelag.operators.joins import dimension_join
from pagelag.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_cleanup,
)

_SUFFIX = ("doc_id", "content", "start", "words")
_REPEATS = "doc_id bigint, content bigint, start int, n_words int, first_doc_id bigint"


@materialize_and_cleanup
def find_cross_document_repeats(
    suffixes: DataFrame, min_words: int, max_subtree_bytes: int, n_tasks: int
) -> DataFrame:
    """Find each suffix's deepest ancestor of depth at least ``min_words`` that has a leaf with a smaller ``doc_id``.

    Returns a scratch table with the suffix's ``doc_id``, ``content`` and ``start``, the ancestor's depth as
    ``n_words``, and the smallest id below it as ``first_doc_id``.
    """
    pending = suffixes.withColumn("prefix", _prefix_hash(F.lit(1)))
    within_limit_dfs, repeat_dfs = [], []
    while True:
        subtree_sizes = pending.groupBy("prefix").agg(
            F.sum(F.length("words")).alias("n_bytes"),
            F.min(_sampling_hash()).alias("draw"),
        )
        oversized, n_oversized = materialize_with_count(
            subtree_sizes.filter(F.col("n_bytes") > max_subtree_bytes).drop("n_bytes")
        )
        if not n_oversized:
            break
        within_limit_dfs.append(
            dimension_join(pending, oversized, "prefix", "left_anti")
        )
        with_depth = _add_trunk_depth(dimension_join(pending, oversized, "prefix"))
        repeat_dfs.append(_find_trunk_repeats(with_depth, min_words))
        diverging = with_depth.filter(
            _first_words(F.col("depth")) != F.rtrim(F.col("words").cast("string"))
        )
        pending = diverging.select(
            *_SUFFIX, _prefix_hash(F.col("depth") + 1).alias("prefix")
        )

    partitioned = (
        reduce(DataFrame.unionByName, within_limit_dfs, pending)
        .select("prefix", *_SUFFIX)
        .repartition(n_tasks, "prefix")
    )
    search_fn = partial(_search_subtrees, min_words=min_words)
    repeat_dfs.append(
        map_partitions(
            partitioned.sortWithinPartitions("prefix", "words"), search_fn, _REPEATS
        )
    )
    return reduce(DataFrame.unionByName, repeat_dfs)


def _add_trunk_depth(oversized: DataFrame) -> DataFrame:
    """Add the ``depth`` at which each suffix of an oversized subtree diverges from the subtree's *trunk*.

    The trunk is the path of a pivot suffix sampled by hash. Every other suffix is then re-keyed by its words up to
    the point of divergence. A heavily skewed passage, such as one on a third of all pages, is likely to become the
    trunk, so its copies are resolved by an aggregation and never shuffled to a single task. As in quicksort, the
    expected number of iterations is small.
    """
    pivots = materialize(
        oversized.filter(F.col("draw") == _sampling_hash())
        .groupBy("prefix")
        .agg(F.min("words").alias("guide"))
    )
    return materialize(
        dimension_join(oversized, pivots, "prefix").select(
            *_SUFFIX, "prefix", _common_prefix_depth()
        )
    )


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", "content", "start", "prefix")


def _first_words(n: Column) -> Column:
    return F.call_function(
        "substring_index", F.col("words").cast("string"), F.lit(" "), n
    )


def _prefix_hash(n_words: Column) -> Column:
    # Hash collisions only put prefixes in the same task: nodes are built by comparing the actual words.
    return F.xxhash64(_first_words(n_words))


def _common_prefix_depth() -> Column:
    # The pivot (the "guide" column) can be very long, so truncate it to the suffix's length before splitting.
    words = F.col("words")
    truncated_pivot = F.expr("substring(guide, 1, length(words))")
    suffix_tokens, pivot_tokens = (
        F.split(text.cast("string"), " ") for text in (words, truncated_pivot)
    )
    first_mismatch = F.array_position(
        F.zip_with(suffix_tokens, pivot_tokens, lambda a, b: a.eqNullSafe(b)), False
    )
    # The trailing space leaves an empty last element in each array.
    return (
        (
            F.when(words == truncated_pivot, F.size(suffix_tokens)).otherwise(
                first_mismatch
            )
            - 1
        )
        .cast("int")
        .alias("depth")
    )


def _find_trunk_repeats(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find repeats along each trunk. A trunk has a node wherever suffixes diverge from it, so at most one per word."""
    candidates = suffixes.filter(F.col("depth") >= min_words).drop("words")
    branch_points = candidates.groupBy("prefix", "depth").agg(
        F.min("doc_id").alias("doc_id")
    )
    min_descendant_id = F.min("doc_id").over(
        Window.partitionBy("prefix").orderBy(F.desc("depth"))
    )
    nodes = branch_points.select(
        "prefix",
        F.col("depth").alias("n_words"),
        min_descendant_id.alias("first_doc_id"),
    )
    paths = nodes.groupBy("prefix").agg(
        F.collect_list(F.struct("n_words", "first_doc_id")).alias("nodes")
    )
    deepest_node = F.expr(
        "array_max(filter(nodes, node -> node.n_words <= depth AND node.first_doc_id < doc_id)) AS node"
    )
    matched = dimension_join(candidates, materialize(paths), "prefix").select(
        "doc_id", "content", "start", deepest_node
    )
    return matched.filter("node IS NOT NULL").select(
        "doc_id", "content", "start", "node.*"
    )


class Node:
    """A suffix tree node ``depth`` words from the root. Leaves have infinite depth and a suffix location in ``place``."""

    __slots__ = ("children", "depth", "first_doc_id", "place")

    def __init__(
        self,
        depth: float,
        first_doc_id: float,
        children: list["Node"],
        place: tuple | None = None,
    ):
        self.depth = depth
        self.first_doc_id = first_doc_id
        self.children = children
        self.place = place


def build_subtree(suffixes: Iterable[tuple]) -> Node:
    """Build a compressed trie from ``(doc_id, content, start, words)`` sorted by words, extending its rightmost path."""
    path = [Node(0, math.inf, [])]
    previous_words = b""
    for doc_id, content, start, words in suffixes:
        depth = _count_common_prefix_words(previous_words, words)
        _pop_to_depth(path, depth)
        if path[-1].depth < depth:
            last_child = path[-1].children[-1]
            path[-1].children[-1] = Node(depth, last_child.first_doc_id, [last_child])
            path.append(path[-1].children[-1])
        path[-1].children.append(Node(math.inf, doc_id, [], (doc_id, content, start)))
        path.append(path[-1].children[-1])
        previous_words = words
    _pop_to_depth(path, 0)
    return path[0]


def _pop_to_depth(path: list[Node], depth: int) -> None:
    while path[-1].depth > depth:
        child = path.pop()
        path[-1].first_doc_id = min(path[-1].first_doc_id, child.first_doc_id)


def _count_common_prefix_words(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing_bits = (int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length()
    return a.count(b" ", 0, n - (differing_bits + 7) // 8)


def _search_subtrees(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0)):
        # Pair each node with its deepest ancestor that has depth >= min_words and a smaller first_doc_id.
        stack = [(build_subtree(row[1:] for row in group), None)]
        while stack:
            node, ancestor = stack.pop()
            if node.place and ancestor:
                yield *node.place, ancestor.depth, ancestor.first_doc_id
            for child in node.children:
                has_earlier_match = (
                    node.depth >= min_words and node.first_doc_id < child.first_doc_id
                )
                stack.append((child, node if has_earlier_match else ancestor))
