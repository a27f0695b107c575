"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept.
    Each gap between anchors is aligned in the same way, since a word that repeats overall is often unique within a
    gap. A gap without anchors falls back to matching its common prefix or suffix.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        template_positions = _unique_positions(template, template_range)
        candidates = [
            (i, template_positions[word])
            for word, i in _unique_positions(text, text_range).items()
            if word in template_positions
        ]
        anchors = longest_increasing_subsequence(candidates) or _match_prefix_or_suffix(
            text, template, text_range, template_range
        )
        if anchors:
            pairs += anchors
            gap_bounds = pairwise(
                [
                    (text_range.start - 1, template_range.start - 1),
                    *anchors,
                    (text_range.stop, template_range.stop),
                ]
            )
            gaps += filter(
                all,
                ((range(i + 1, k), range(j + 1, m)) for (i, j), (k, m) in gap_bounds),
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence, indices: range) -> dict:
    counts = Counter(words[indices.start : indices.stop])
    return {words[i]: i for i in indices if counts[words[i]] == 1}


def _match_prefix_or_suffix(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[Pair]:
    for index_pairs in (
        zip(text_range, template_range),
        zip(reversed(text_range), reversed(template_range)),
    ):
        matches = []
        for i, j in index_pairs:
            if text[i] != template[j]:
                break
            matches.append((i, j))
        if matches:
            return sorted(matches)
    return []
