"""Exact substring deduplication: remove long passages that also appear in an earlier document."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.llm.documents import DOC_KEY_COLUMN, enrich_documents, let
from pagelag.llm.suffix_tree import find_cross_document_repeats
from pagelag.llm.suffixes import find_branching_suffixes
from pagelag.llm.tasks import apply_text_udf, merge_spans
from pagelag.session import apply_default_settings, get_shuffle_partitions
from pagelag.sources.scratch import materialize, release

WINDOW_WORDS = 50

# Bounds on the suffix bytes per subtree. Within them, the limit is half a task's input, which also reduces skew.
MIN_SUBTREE_BYTES = 1 << 20
MAX_SUBTREE_BYTES = 32 << 20

# Every step is materialized to a scratch table, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_WORD_PATTERN = re.compile(rb"\S+\s*")
_SPAN_REMOVAL_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_subtree_bytes: int = MAX_SUBTREE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also appears under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, before
    any removal. Each word is removed with its trailing whitespace; other formatting is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, the maximal duplicate passages as zero-based word offsets.

    Null texts stay null and have zero words. Duplicates within a document, or across rows with the same id, are
    kept. Rows with a null id are neither modified nor matched against. Long texts are not truncated, empty input
    gives empty output, and existing columns with the same names as the added ones are overwritten.
    """
    duplicates = find_duplicate_substrings(docs, window, max_subtree_bytes)
    span = F.array("start", F.col("start") + F.col("n_words"))
    spans = materialize(
        duplicates.groupBy(F.struct("doc_id", "content").alias(DOC_KEY_COLUMN)).agg(
            F.collect_set(span).alias("spans")
        )
    )
    release(duplicates)
    return enrich_documents(
        docs, spans, lambda annotation: _remove_spans(annotation["spans"])
    )


def find_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_subtree_bytes: int = MAX_SUBTREE_BYTES,
) -> DataFrame:
    """Find passages duplicated from an earlier document: ``n_words`` words from ``start`` also occur in ``first_doc_id``.

    A duplicate is reported as several overlapping spans where other duplicates may begin inside it.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    with apply_default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        suffixes, n_bytes = find_branching_suffixes(docs, window)
        n_tasks = max(get_shuffle_partitions(spark), n_bytes // (2 * MAX_SUBTREE_BYTES))
        target_subtree_bytes = max(n_bytes // (2 * n_tasks), MIN_SUBTREE_BYTES)
        duplicates = find_cross_document_repeats(
            suffixes, window, min(target_subtree_bytes, max_subtree_bytes), n_tasks
        )
    release(suffixes)
    return duplicates


def _remove_spans(spans: Column) -> Column:
    cleaned = apply_text_udf(
        lambda *columns: list(map(_remove_spans_from_text, *columns)),
        _SPAN_REMOVAL_SCHEMA,
        "text",
        spans,
    )
    return let(
        cleaned,
        lambda result: result.withField(
            "text", F.coalesce(result["text"].cast("string"), "text")
        ),
    )


def _remove_spans_from_text(text: bytes, spans: list[list[int]] | None) -> tuple:
    """Remove the given word spans. An unchanged text is returned as None to avoid sending it back to the JVM."""
    if not spans:
        return None, len(text.split()), 0, []
    words = _WORD_PATTERN.findall(text)
    removed_spans = merge_spans(spans)
    for start, end in removed_spans:
        words[start:end] = [b""] * (end - start)
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        leading_whitespace + b"".join(words),
        len(words),
        sum(end - start for start, end in removed_spans),
        removed_spans,
    )
