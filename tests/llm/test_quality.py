"""Tests for quality metrics and filtering. The low-quality texts are intentionally synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from pagelag.llm import jobs
from pagelag.llm.documents import read_corpus
from pagelag.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_divergence,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    make_document,
    generate_prose,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, corpus_dir):
    rows = jobs.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (row["doc_id"], *compute_reference_metrics(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(row.kept is False for row in rows if row.base_failed)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    labels = read_corpus(spark, sample_dir, "labels")
    profiles = fit_language_profiles(docs.join(labels, "doc_id", "left_anti"))
    rows = (
        assess_quality(docs.join(labels, "doc_id"), profiles)
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.15


def test_each_histogram_detects_outliers_with_higher_tolerance_for_short_texts(spark):
    to_cyrillic = str.maketrans("abdefhiklmnorstuvwzé", "абдефхиклмнорстувшзэ")
    clean_docs = [make_document(i, generate_prose(i, 300)) for i in range(20)]
    clean_docs += [
        make_document(20 + i, generate_prose(i, 300).translate(to_cyrillic), lang="ru")
        for i in range(10)
    ]
    clean_docs += [
        make_document(40, generate_prose(40, 300), lang=None),
        make_document(41, generate_prose(41, 300).translate(to_cyrillic), lang="en"),
    ]
    keywords = [word for word in generate_prose(50, 600).split() if len(word) > 4]
    clean_docs.append(make_document(42, " ".join(keywords[:25])))
    low_quality_docs = [
        make_document(51, generate_prose(51, 300).upper(), lang="xx"),
        make_document(52, generate_prose(52, 300).replace(" ", " ### ")),
    ]
    docs = make_corpus(
        spark, [*clean_docs, make_document(50, " ".join(keywords)), *low_quality_docs]
    )
    profiles = fit_language_profiles(docs)
    assert [profile.lang for profile in profiles] == ["en", "ru"]
    assert (
        sum(profiles[0].word_shares) == pytest.approx(1) and b"the" in profiles[0].words
    )
    assert_same_rows(drop_low_quality(docs, profiles).collect(), clean_docs)
    rows = collect_by_doc_id(assess_quality(docs, profiles))
    assert (rows[40].nearest_lang, rows[41].nearest_lang) == ("en", "ru")
    assert rows[50].class_distance < 0.1 < 0.3 < rows[50].word_distance
    assert rows[51].word_distance < 0.2 < 0.5 < rows[51].class_distance


def test_keeps_clean_text_in_rare_language_without_profile(spark):
    to_rare_language = str.maketrans("aeiouhtn", "eiouakrl")
    common_docs = [make_document(i, generate_prose(i, 300)) for i in range(20)]
    rare_text = generate_prose(30, 300).translate(to_rare_language)
    clean_docs = [*common_docs, make_document(30, rare_text, lang="rare")]
    low_quality_docs = [
        make_document(31, rare_text.upper(), lang="rare"),
        make_document(32, rare_text, lang="en"),
        make_document(33, rare_text, lang=None),
    ]
    docs = make_corpus(spark, [*clean_docs, *low_quality_docs])
    profiles = fit_language_profiles(docs)
    assert [profile.lang for profile in profiles] == ["en"]
    assert_same_rows(drop_low_quality(docs, profiles).collect(), clean_docs)
    assert sorted(
        collect_by_doc_id(drop_low_quality(docs.drop("lang"), profiles))
    ) == list(range(20))


def test_applies_only_base_rules_without_profiles(spark):
    rows = collect_by_doc_id(
        assess_quality(
            make_corpus(
                spark, [generate_prose(1, 20).upper(), generate_prose(2, 19), None]
            )
        )
    )
    assert [(row.kept, row.class_distance) for _, row in sorted(rows.items())] == [
        (True, None),
        *[(False, None)] * 2,
    ]


def test_jensen_shannon_divergence_is_in_bits():
    divergence = jensen_shannon_divergence(
        np.array([[5, 5, 0], [0, 0, 3], [1, 0, 0]]), [0.5, 0.5, 0]
    )
    assert divergence == pytest.approx([0, 1, 0.311278])
