"""Tests for patience alignment and license detection. The modified license texts are synthetic test data."""

from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from pagelag.llm import jobs
from pagelag.llm.license_texts import TEMPLATES, Template
from pagelag.llm.licenses import find_licenses
from pagelag.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import collect_by_doc_id, make_corpus, generate_prose, read_rows
from tests.support import assert_same_rows

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def test_detects_corpus_notices_without_false_positives(spark, corpus_dir):
    expected = [
        (
            row["doc_id"],
            ",".join(
                license_id
                for notice, license_id in LICENSE_NOTICES.items()
                if notice in (row["text"] or "")
            ),
        )
        for row in read_rows(corpus_dir)
    ]
    assert_same_rows(
        jobs.license_findings(spark, corpus_dir).select("doc_id", "licenses").collect(),
        expected,
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows = collect_by_doc_id(
        find_licenses(
            make_corpus(
                spark,
                [
                    f"{generate_prose(1, 99)} {template.text} {generate_prose(2, 99)}"
                    for template in TEMPLATES
                ],
            )
        )
    )
    assert [(rows[i].licenses, rows[i].license_coverage) for i in sorted(rows)] == [
        ([template.license], 1.0) for template in TEMPLATES
    ]


def test_handles_edited_repeated_and_reordered_license_text(spark):
    mit_text = TEMPLATES[0].text
    edited_text = (
        mit_text.replace("\n", "\n * ")
        .replace("free of charge", "gratis")
        .replace("person", "natural or legal person")
    )
    texts = [
        edited_text,
        f"{mit_text} {mit_text}",
        " ".join(sorted(mit_text.split())),
        mit_text[:250],
        "😀 All rights reserved. " * 3,
    ]
    texts += [
        "Sie kam mit der Bahn, the license.",
        "Distributed under the terms of the MIT license",
        None,
        "",
    ]
    rows = collect_by_doc_id(find_licenses(make_corpus(spark, texts)))
    assert [len(rows[i].license_matches) for i in range(len(texts))] == [
        1,
        2,
        0,
        0,
        3,
        0,
        1,
        0,
        0,
    ]
    assert rows[0].licenses == ["MIT"] and 0.9 < rows[0].license_coverage < 1
    assert [texts[4][match.start : match.end] for match in rows[4].license_matches] == [
        "All rights reserved"
    ] * 3


def test_detects_licenses_from_spdx_tags(spark):
    expected_by_tag = {
        "MIT": ["MIT"],
        "GPL-2.0-or-later": ["GPL-2.0"],
        "CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"],
        "Zlib": [],
    }
    rows = collect_by_doc_id(
        find_licenses(
            make_corpus(
                spark,
                [
                    f"// SPDX-License-Identifier: {tag}\nint main();"
                    for tag in expected_by_tag
                ],
            )
        )
    )
    assert [rows[i].licenses for i in sorted(rows)] == list(expected_by_tag.values())


def test_first_custom_template_wins_ties(spark):
    templates = [
        Template("empty", "?"),
        Template("first", "use at will"),
        Template("second", "Use at will"),
    ]
    assert find_licenses(
        make_corpus(spark, ["USE, AT WILL"]), templates
    ).first().licenses == ["first"]


def test_aligns_gaps_on_locally_unique_words():
    assert align("pxqAsxtB", "uxvAwxyB") == [(1, 1), (3, 3), (5, 5), (7, 7)]
    assert align("cab", "abc") == [(1, 0), (2, 1)]


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_is_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )
