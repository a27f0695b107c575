"""An inverted trigram index for finding the candidate documents for a regular expression (Cox, 2012).

The index is split into *segments* of consecutive documents, which bounds the posting list size even for a trigram
that occurs in every document. Queries are evaluated per segment. A trigram is three UTF-8 bytes, with ASCII letters
lowercased.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial, reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from pagelag.llm.documents import DOC_KEY_COLUMN, let
from pagelag.llm.tasks import chunked, map_partitions, to_utf8_bytes

# A subpattern that expands to more literals than this is treated as unknown text.
MAX_EXPANSIONS = 16


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or an OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for ``pattern`` under ``re.ASCII``."""
    return _sequence_to_query(_parser.parse(pattern, re.ASCII))


def posting_id() -> Column:
    """Return the document ID used in posting lists. A hash collision only produces extra candidates."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, only: Collection[int] | None = None) -> DataFrame:
    """Build the ``postings`` for each ``segment`` and ``trigram``.

    If the queries are known in advance, pass their trigrams as ``only`` to index just those.
    Segments depend on the order in which a task reads the documents, so materialize the index before querying it.
    """
    rows = docs.select(posting_id().alias("id"), to_utf8_bytes("text").alias("text"))
    schema = "segment string, trigram int, postings array<bigint>"
    return map_partitions(
        rows,
        partial(_index_partition, only=None if only is None else list(only)),
        schema,
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc`` that satisfies any of ``queries``, with the ``names`` of the queries it satisfies.

    The queries must be selective, so ``MATCH_ALL`` is not supported.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_map = F.map_from_entries(F.collect_set(F.struct("trigram", "postings")))
    segments = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(postings_map.alias("lists"))
    )

    def evaluate_queries(postings: Column) -> Column:
        results = [_evaluate_query(query, postings) for query in queries.values()]
        return F.map_from_arrays(F.lit(list(queries)), F.array(*results)).cast(
            "map<string, array<bigint>>"
        )

    segment_results = segments.select(
        F.explode(let(F.col("lists"), evaluate_queries)).alias("name", "postings")
    )
    hits = segment_results.select("name", F.explode("postings").alias(DOC_KEY_COLUMN))
    return hits.groupBy(DOC_KEY_COLUMN).agg(F.collect_set("name").alias("names"))


def _evaluate_query(query: TrigramQuery | int, postings: Column) -> Column:
    if not isinstance(query, TrigramQuery):
        return F.coalesce(postings[query], F.array())
    operands = [_evaluate_query(part, postings) for part in query.parts]
    return (
        reduce(F.array_intersect, operands)
        if query.needs_all
        else F.array_distinct(F.concat(*operands))
    )


def _index_partition(rows: Iterator[tuple], only: list[int] | None) -> Iterator[tuple]:
    is_indexed = np.full(1 << 24, only is None)
    is_indexed[only or []] = True
    for chunk in chunked(rows, lambda row: len(row[1])):
        ids, texts = zip(*chunk)
        # A trigram that spans two texts is assigned to the first, which at worst makes it a false positive.
        data = np.frombuffer(b"\0".join(texts).lower(), np.uint8).astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(is_indexed[trigrams])
        doc_indices = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), positions, "right"
        )
        pairs = np.unique(trigrams[positions].astype(np.int64) << 32 | doc_indices)
        unique_trigrams, starts = np.unique(pairs >> 32, return_index=True)
        ids = np.array(ids, np.int64)
        segment = xxh3_128_hexdigest(ids.tobytes())
        for trigram, postings in zip(
            unique_trigrams.tolist(), np.split(ids[pairs & 0xFFFFFFFF], starts[1:])
        ):
            yield segment, trigram, postings


def _sequence_to_query(items: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of regex nodes into at most ``MAX_EXPANSIONS`` literals each, and require one literal per run."""
    clauses, literals = [], {b""}
    for operator, argument in items:
        node_literals = _expand_literals([(operator, argument)])
        if extended := _cross_concat(literals, node_literals):
            literals = extended
            continue
        clauses.append(_literals_to_query(literals))
        literals = node_literals or {b""}
        if not node_literals:
            clauses.append(_operator_to_query(operator, argument))
    return _combine_queries(True, [*clauses, _literals_to_query(literals)])


def _operator_to_query(operator, argument) -> TrigramQuery:
    if operator is syntax.BRANCH:
        return _combine_queries(False, map(_sequence_to_query, argument[1]))
    if operator is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _sequence_to_query(argument[3])
    if (
        operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and argument[0] > 0
    ):
        return _sequence_to_query(argument[2])
    return MATCH_ALL


def _expand_literals(items: Iterable[tuple]) -> set[bytes] | None:
    """Return all case-folded literals that a sequence can match, or None if they are unknown or too many."""
    literals = {b""}
    for operator, argument in items:
        alternatives = [None]
        if operator is syntax.LITERAL:
            alternatives = [{_fold(argument)}]
        elif operator is syntax.RANGE and argument[1] - argument[0] < MAX_EXPANSIONS:
            alternatives = [set(map(_fold, range(argument[0], argument[1] + 1)))]
        elif operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{b""}]
        elif operator is syntax.IN:
            alternatives = [_expand_literals([member]) for member in argument]
        elif operator is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in argument[1]]
        elif operator is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
            alternatives = [_expand_literals(argument[3])]
        elif (
            operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and argument[1] <= MAX_EXPANSIONS
        ):
            alternatives = [
                _expand_literals(list(argument[2]) * n)
                for n in range(argument[0], argument[1] + 1)
            ]
        literals = _cross_concat(
            literals, set().union(*alternatives) if all(alternatives) else None
        )
    return literals


def _cross_concat(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _fold(code_point: int) -> bytes:
    return chr(code_point).encode(errors="surrogatepass").lower()


def _literals_to_query(literals: set[bytes]) -> TrigramQuery:
    trigram_sets = (
        {int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2)}
        for text in literals
    )
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in trigram_sets]
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | int]
) -> TrigramQuery:
    flattened = set()
    for part in parts:
        flattened |= (
            part.parts
            if isinstance(part, TrigramQuery) and part.needs_all == needs_all
            else {part}
        )
    if len(flattened) == 1 and isinstance(
        subquery := next(iter(flattened)), TrigramQuery
    ):
        return subquery
    return (
        MATCH_ALL
        if MATCH_ALL in flattened
        else TrigramQuery(needs_all, frozenset(flattened))
    )
