"""Quality filtering for documents that do not look like prose.

Two fixed rules reject very short or repetitive texts. The rest are compared with per-language reference profiles
using two histograms: character classes, which detect all-caps text, tables and symbol-heavy text, and the
language's most frequent words, which detect keyword lists.
"""

import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pagelag.llm.documents import add_columns, filter_by_annotation
from pagelag.llm.tasks import (
    apply_text_udf,
    chunked,
    merge_spans,
    map_partitions,
    to_utf8_bytes,
)
from pagelag.sources.scratch import materialize, release

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Common words are grouped into bins starting at these ranks. Per-word counts would be too noisy in short texts.
WORD_RANK_BOUNDARIES = (0, 1, 3, 7, 15)
NUM_COMMON_WORDS = 31

# Profiles are sent to every task, so only this many of the largest languages get one.
# Documents in other languages are not dropped for lacking a profile: see :func:`assess_quality`.
MAX_LANGUAGES = 512

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MAX_COUNTER_BYTES = 16 << 20

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "nearest_lang string, class_distance double, word_distance double, divergent boolean"
)


class LanguageProfile(NamedTuple):
    """Reference distributions for a language. ``word_shares`` has a final extra entry for words not in ``words``."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[bytes]
    word_shares: Sequence[float]


class QualityThresholds(NamedTuple):
    """Maximum Jensen-Shannon distances for long texts, and the minimum word counts at which each check applies.

    Short texts deviate from their language profile through sampling noise alone, so the thresholds are relaxed by
    ``noise_factor`` times the expected divergence for a sample of that size.
    """

    max_class_distance: float = 0.16
    max_word_distance: float = 0.2
    min_words_for_classes: int = 10
    min_words_for_words: int = 40
    noise_factor: float = 1.5

    def allowed(
        self,
        histograms: np.ndarray,
        n_words: np.ndarray,
        max_distance: float,
        min_words: int,
    ) -> np.ndarray:
        """Return each text's maximum divergence. Sampling noise for n words in k bins is (k - 1) / (8 n ln 2)."""
        sampling_noise = (histograms.shape[1] - 1) / (
            8 * np.log(2) * np.maximum(n_words, 1)
        )
        return np.where(
            n_words >= min_words,
            max_distance**2 + self.noise_factor * sampling_noise,
            np.inf,
        )


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. If omitted, ``references`` are fitted on ``docs``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one) and ``n_repeat_words`` (words covered by a repeated n-gram); ``base_failed`` applies the fixed
    rules to them. ``class_distance`` and ``word_distance`` are measured against ``nearest_lang``, the best-matching
    profile, so a wrong or null ``lang`` is not penalized. A document is ``divergent`` if even that profile exceeds
    the thresholds. A document whose ``lang`` has no profile cannot be expected to use another language's common
    words, so only its character classes are checked. This exemption does not apply to a null or missing ``lang``.

    Null or empty texts have zero counts and null distances, and are not kept. With no profiles, no document is
    divergent. Ties go to the first profile. Long texts are not truncated. Duplicate rows get identical results,
    empty input gives empty output, and existing columns with the same names as the added ones are overwritten.
    """
    references = fit_language_profiles(docs) if references is None else references
    metrics_fn = partial(_compute_metrics, references=references, limits=limits)
    with_metrics = add_columns(
        docs,
        apply_text_udf(metrics_fn, _METRICS_SCHEMA, "text", _declared_language(docs)),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    flagged = with_metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & ~F.col("divergent"))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    references = fit_language_profiles(docs) if references is None else references
    assess_fn = partial(assess_quality, references=references, limits=limits)
    return filter_by_annotation(
        docs, assess_fn, F.col("kept"), _declared_language(docs)
    )


def fit_language_profiles(
    docs: DataFrame, n_words: int = NUM_COMMON_WORDS, min_corpus_words: int = 2000
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all its documents, ordered by descending word count.

    Each character class uses its median share across documents, so low-quality outliers do not skew the profile.
    Languages with fewer than ``min_corpus_words`` get no profile, since it would overfit their few documents.
    A null ``lang`` is treated as a separate language. Ties in word frequency are broken by byte order.
    """
    texts = docs.select(_declared_language(docs), to_utf8_bytes("text").alias("text"))
    partial_counts = map_partitions(
        texts,
        _count_partition_histograms,
        "lang string, class int, share double, n bigint, word binary",
    )
    counts = materialize(
        partial_counts.groupBy(
            F.struct("lang").alias("of"), "class", "share", "word"
        ).agg(F.sum("n").alias("n"))
    )

    medians = (
        counts.filter("class >= 0")
        .groupBy("of", "class")
        .agg(F.expr("percentile(share, 0.5, n) AS share"))
    )
    class_shares = medians.groupBy("of").agg(
        F.expr("sort_array(collect_list(struct(class, share))).share AS shares")
    )

    word_counts = counts.filter("class IS NULL")
    corpus_sizes = (
        word_counts.groupBy("of")
        .agg(F.sum("n").alias("size"))
        .filter(F.col("size") >= min_corpus_words)
    )
    # Spark also applies the rank limit before the shuffle, so no task receives an entire vocabulary.
    ranked = word_counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("of").orderBy(F.desc("n"), "word")),
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word", "n")))
    top_words = (
        ranked.filter(F.col("rank") <= n_words)
        .groupBy("of")
        .agg(words_by_rank.alias("words"))
    )

    top_languages = (
        corpus_sizes.join(class_shares, "of")
        .join(top_words, "of")
        .orderBy(F.desc("size"), "of")
        .take(MAX_LANGUAGES)
    )
    release(counts)
    return [_build_language_profile(row) for row in top_languages]


def jensen_shannon_divergence(
    counts: np.ndarray, shares: Sequence[float]
) -> np.ndarray:
    """Return the divergence in bits of each row of ``counts`` from ``shares``. Its square root is the distance."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.array([shares])

    def entropy(rows: np.ndarray) -> np.ndarray:
        return -(rows * np.log2(np.where(rows > 0, rows, 1))).sum(axis=1)

    return np.maximum(
        entropy((observed + expected) / 2)
        - (entropy(observed) + entropy(expected)) / 2,
        0,
    )


def _declared_language(docs: DataFrame) -> Column:
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def _build_language_profile(row: Row) -> LanguageProfile:
    class_shares = [share / (sum(row.shares) or 1) for share in row.shares]
    counts = [entry.n for entry in row.words]
    word_shares = [n / row.size for n in [*counts, row.size - sum(counts)]]
    return LanguageProfile(
        row.of.lang,
        class_shares,
        [bytes(entry.word) for entry in row.words],
        word_shares,
    )


def _count_partition_histograms(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield per-language word counts, and document counts by character class and rounded share."""
    for batch in chunked(
        rows, lambda row: len(row[1]), _MAX_COUNTER_BYTES, max_items=1 << 16
    ):
        share_counts, word_counts = Counter(), defaultdict(Counter)
        for chunk in chunked(
            (row for row in batch if row[1].strip()), lambda row: len(row[1])
        ):
            texts = [text.decode(errors="replace") for _, text in chunk]
            for (lang, _), text, class_counts in zip(
                chunk, texts, _count_character_classes(texts).tolist()
            ):
                share_counts.update(
                    (lang, class_id, round(n / len(text), 3))
                    for class_id, n in enumerate(class_counts)
                )
                word_counts[lang].update(_tokenize(text))
        yield from ((*key, n, b"") for key, n in share_counts.items())
        yield from (
            (lang, None, None, n, word)
            for lang in word_counts
            for word, n in word_counts[lang].items()
        )


def _compute_metrics(
    texts: list[bytes],
    langs: list[str | None],
    references: Sequence[LanguageProfile],
    limits: QualityThresholds,
) -> list[tuple]:
    decoded = [text.decode(errors="replace") for text in texts]
    no_match = None, None, None, False
    matches = (
        _find_nearest_profiles(decoded, langs, references, limits)
        if references
        else [no_match] * len(texts)
    )
    return [
        (*counts, *(match if counts[0] else no_match))
        for counts, match in zip(map(_compute_text_counts, texts, decoded), matches)
    ]


def _compute_text_counts(text: bytes, decoded: str) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_spaces = len(text) - len(text.translate(None, string.whitespace.encode()))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        len(decoded) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    spans = (
        (start, start + REPEAT_WINDOW_WORDS)
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
    )
    return sum(end - start for start, end in merge_spans(spans))


def _find_nearest_profiles(
    texts: list[str],
    langs: list[str | None],
    references: Sequence[LanguageProfile],
    limits: QualityThresholds,
) -> list[tuple]:
    """Return ``(lang, class_distance, word_distance, divergent)`` per text, preferring profiles within ``limits``."""
    vocabulary = {
        word: i
        for i, word in enumerate(
            {word for profile in references for word in profile.words}
        )
    }
    class_counts = _count_character_classes(texts)
    word_counts = np.zeros((len(texts), len(vocabulary) + 1), np.int32)
    for row, text in zip(word_counts, texts):
        tokens = _tokenize(text)
        token_ids = [
            vocabulary[word] for word in filter(vocabulary.__contains__, tokens)
        ]
        row[:] = np.bincount(np.array(token_ids, np.int64), minlength=len(row))
        row[-1] = len(tokens)

    word_check_langs = {None, *(profile.lang for profile in references)}
    word_check_mask = np.array([lang in word_check_langs for lang in langs])
    n_tokens = word_counts[:, -1]
    distances = []
    limit_ratios = []
    for profile in references:
        common_counts = word_counts[:, [vocabulary[word] for word in profile.words]]
        bin_starts = [
            *(rank for rank in WORD_RANK_BOUNDARIES if rank < len(profile.words)),
            len(profile.words),
        ]
        histogram = np.add.reduceat(
            np.column_stack([common_counts, n_tokens - common_counts.sum(axis=1)]),
            bin_starts,
            axis=1,
        )
        class_divergence = jensen_shannon_divergence(class_counts, profile.class_shares)
        word_divergence = jensen_shannon_divergence(
            histogram, np.add.reduceat(profile.word_shares, bin_starts)
        )
        class_limit = limits.allowed(
            class_counts,
            n_tokens,
            limits.max_class_distance,
            limits.min_words_for_classes,
        )
        word_limit = limits.allowed(
            histogram, n_tokens, limits.max_word_distance, limits.min_words_for_words
        )
        distances.append(np.sqrt([class_divergence, word_divergence]).T.tolist())
        limit_ratios.append(
            [
                class_divergence / class_limit,
                word_check_mask * word_divergence / word_limit,
            ]
        )

    divergent = np.max(limit_ratios, axis=1) > 1
    nearest = np.lexsort((np.sum(distances, axis=2), divergent), axis=0)[0].tolist()
    return [
        (references[best].lang, *distances[best][i], bool(divergent[best, i]))
        for i, best in enumerate(nearest)
    ]


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _count_character_classes(texts: list[str]) -> np.ndarray:
    """Return a count matrix with one row per text and one column per character class."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_codes = np.flatnonzero(class_lookup)
    class_lookup[distinct_codes] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code)))
        for code in distinct_codes.tolist()
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum([len(text) for text in texts])[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category[0] in "LM":
        return "capital" if category == "Lu" else "letter"
    if category[0] == "P" and (
        character in _PROSE_PUNCTUATION or not character.isascii()
    ):
        return "punctuation"
    return {"N": "digit", "C": "control"}.get(category[0], "symbol")
