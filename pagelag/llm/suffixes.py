"""Select the suffixes that a suffix tree needs to find all long repeats in a corpus.

Shuffling every suffix with its first ``window`` words would multiply the corpus size by ``window``. Two kinds of
suffix can be pruned without missing a repeat: those that share no window with another document, and those that
start inside a repeat, which the suffix at the start of the repeat already covers.

Both are detected by minimizer sampling. Each window selects an *anchor*, its n-gram with the smallest hash, so
identical windows select identical anchors. Consecutive windows usually select the same anchor and form a *run*.
An anchor that occurs in only one document is not in any shared window. If every occurrence of an anchor is
preceded by the same words, no repeat can begin inside its runs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pagelag.llm.documents import DOC_KEY_COLUMN, document_key
from pagelag.llm.tasks import (
    apply_text_udf,
    concat_ranges,
    map_partitions,
    to_utf8_bytes,
)
from pagelag.operators.joins import dimension_join
from pagelag.sources.scratch import materialize, materialize_with_metrics, release

# Longer anchors produce more runs to compare; shorter ones prune fewer suffixes.
ANCHOR_WINDOW_RATIO = 2 / 3

_HASH_BASE = 0x9E3779B97F4A7C15
_RUNS_SCHEMA = "array<struct<anchor: bigint, lead: bigint, start: int, end: int>>"


def find_branching_suffixes(docs: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return a scratch table of the suffixes where a repeat of ``window`` words may begin, and their total bytes.

    The columns are ``doc_id`` and ``content`` (the document key), ``start`` and ``words``, with each word followed
    by a space. A suffix is truncated where the shared text ends, or where the next selected suffix covers the rest.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(document_key(), "text")
    runs = materialize(
        texts.select(
            DOC_KEY_COLUMN,
            F.inline(
                apply_text_udf(
                    partial(_compute_anchor_runs, window=window), _RUNS_SCHEMA, "text"
                )
            ),
        )
    )
    anchors = materialize(_find_shared_anchors(runs))
    sorted_runs = F.sort_array(
        F.collect_set(F.array("start", "end", F.col("branches").cast("int")))
    )
    shared_runs = materialize(
        dimension_join(runs, anchors, "anchor")
        .groupBy(DOC_KEY_COLUMN)
        .agg(sorted_runs.alias("runs"))
    )
    release(runs, anchors)

    texts_with_runs = texts.join(shared_runs, DOC_KEY_COLUMN).select(
        f"{DOC_KEY_COLUMN}.*", "runs", to_utf8_bytes("text").alias("text")
    )
    schema = "doc_id bigint, content bigint, start int, words binary"
    extracted_suffixes = map_partitions(
        texts_with_runs, partial(_materialize_suffixes, window=window), schema
    )
    suffixes, metrics = materialize_with_metrics(
        extracted_suffixes, n_bytes=F.sum(F.length("words"))
    )
    release(shared_runs)
    return suffixes, metrics["n_bytes"] or 0


def _find_shared_anchors(runs: DataFrame) -> DataFrame:
    anchors = runs.groupBy("anchor").agg(
        F.expr(
            f"min({DOC_KEY_COLUMN}.doc_id) < max({DOC_KEY_COLUMN}.doc_id) AS is_shared"
        ),
        F.expr("min(lead) < max(lead) OR min(start) = 0 AS branches"),
    )
    return anchors.filter("is_shared").drop("is_shared")


def _compute_anchor_runs(texts: list[bytes], window: int) -> pa.Array:
    """Return each text's runs: the anchor hash, the hash of the preceding words, and the range of window starts."""
    words = [text.split() for text in texts]
    text_bounds = np.cumsum([0, *map(len, words)])
    rolling_hash = _RollingHash(
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            text_bounds[-1],
        )
    )
    anchor_words = max(1, int(window * ANCHOR_WINDOW_RATIO))
    positions = np.arange(max(0, text_bounds[-1] - anchor_words + 1))
    anchor_hashes = rolling_hash.between(positions, positions + anchor_words)

    window_starts = concat_ranges(
        text_bounds[:-1], np.maximum(np.diff(text_bounds) - window + 1, 0)
    )
    window_anchors = _sliding_window_argmin(anchor_hashes, window - anchor_words + 1)[
        window_starts
    ]
    run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    anchors = window_anchors[run_bounds]
    starts = window_starts[run_bounds]
    lengths = np.diff(run_bounds, append=len(window_starts))

    offsets = np.searchsorted(starts, text_bounds)
    relative_starts = starts - np.repeat(text_bounds[:-1], np.diff(offsets))
    columns = {
        "anchor": anchor_hashes[anchors].view(np.int64),
        "lead": rolling_hash.between(starts - (relative_starts > 0), anchors).view(
            np.int64
        ),
        "start": relative_starts.astype(np.int32),
        "end": (relative_starts + lengths).astype(np.int32),
    }
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )


class _RollingHash:
    """Polynomial hashes of arbitrary slices of a sequence, computed from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        weighted = symbols * np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._inverse_powers = np.cumprod(
            np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _materialize_suffixes(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    for doc_id, content, runs, text in rows:
        words = text.split()
        for start, last_window_start in _suffix_extents(runs):
            yield doc_id, content, start, b" ".join(
                words[start : last_window_start + window]
            ) + b" "


def _suffix_extents(runs: list[list[int]]) -> list[list[int]]:
    """Return each suffix's first and last window start. A non-branching run extends the adjacent preceding suffix."""
    extents = []
    for start, end, is_branching in runs:
        if is_branching:
            extents += [[position, position] for position in range(start, end)]
        elif extents and extents[-1][1] == start - 1:
            extents[-1][1] = end - 1
    return extents
