"""Detect benchmark passages in a corpus to prevent test data from leaking into training data."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pagelag.llm.documents import (
    DOC_KEY_COLUMN,
    add_columns,
    enrich_documents,
    document_key,
    filter_by_annotation,
)
from pagelag.llm.tasks import apply_text_udf, chunked, merge_spans, to_utf8_bytes
from pagelag.llm.wu_manber import WindowMatcher, WordStream
from pagelag.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum size of benchmark text per broadcast. Its lookup tables are about eight times larger.
MAX_BLOCK_BYTES = 16 << 20
_BYTES_PER_ITEM = 64

_HITS_SCHEMA = "n_words bigint, n_hit bigint, hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document covered by an n-gram of ``window`` words from a benchmark item.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. An item shorter than
    ``window`` is matched as a whole. Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end
    exclusive) and ``item_ids`` (distinct, sorted as strings).

    Null or empty text has no words in either input, and an empty benchmark matches nothing. Items that share an
    ``item_id`` count as one. Items with a null id are matched but omitted from ``item_ids``. Long texts are not
    truncated. Duplicate rows get identical results, empty input returns no rows, and output columns overwrite
    those of the same name.

    The lookup tables are broadcast, so the corpus is scanned once without a shuffle. A benchmark larger than
    ``max_block_bytes`` requires an extra scan per additional block, and one join to merge the hits.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = _iter_benchmark_blocks(benchmark, max_block_bytes)
    first_block, hit_dfs = next(blocks, []), []
    for block in blocks:
        hits = add_columns(
            docs.select(document_key(), "text"), _search_block(block, window)
        )
        hit_dfs.append(
            materialize(
                hits.filter("n_hit > 0").select(
                    DOC_KEY_COLUMN, F.struct("hit_spans", "item_ids").alias("hits")
                )
            )
        )
    if not hit_dfs:
        return add_columns(docs, _search_block(first_block, window))
    prior_hits = (
        reduce(DataFrame.union, hit_dfs)
        .distinct()
        .groupBy(DOC_KEY_COLUMN)
        .agg(F.collect_list("hits").alias("hits"))
    )
    return enrich_documents(
        docs,
        prior_hits,
        lambda annotation: _search_block(first_block, window, annotation["hits"]),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, unchanged."""
    return filter_by_annotation(
        docs, lambda df: find_contamination(df, benchmark, window), F.col("n_hit") == 0
    )


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    return chunked(
        items.toLocalIterator(),
        lambda item: len(item.text) + _BYTES_PER_ITEM,
        max_bytes,
        math.inf,
    )


def _search_block(
    items: list[Row], window: int, prior_hits: Column | None = None
) -> Column:
    """Match one block of benchmark items against ``text`` and merge in the ``prior_hits`` from other blocks."""
    matcher = WindowMatcher([bytes(item.text) for item in items], window)
    item_ids = [item.item_id for item in items]

    def find_hits(
        texts: list[bytes], prior_hits_batch: list[list[dict] | None]
    ) -> list[tuple]:
        stream = WordStream(texts)
        spans = [[] for _ in texts]
        item_groups = [set() for _ in texts]
        for text_index, start, end, item_indices in matcher.find(stream):
            spans[text_index].append((start, end))
            item_groups[text_index].add(item_indices)
        matched_ids = [
            {item_ids[i] for item_indices in groups for i in item_indices}
            for groups in item_groups
        ]
        word_counts = (stream.bounds[1:] - stream.bounds[:-1]).tolist()
        return list(
            map(_summarize_hits, word_counts, spans, matched_ids, prior_hits_batch)
        )

    return apply_text_udf(
        find_hits,
        _HITS_SCHEMA,
        "text",
        F.lit(None) if prior_hits is None else prior_hits,
    )


def _summarize_hits(
    n_words: int,
    spans: list[tuple[int, int]],
    item_ids: set[str],
    prior_hits: list[dict] | None,
) -> tuple:
    for hits in prior_hits or []:
        spans += [(span["start"], span["end"]) for span in hits["hit_spans"]]
        item_ids.update(hits["item_ids"])
    merged = merge_spans(spans)
    return (
        n_words,
        sum(end - start for start, end in merged),
        merged,
        sorted(item_ids - {None}),
    )
