"""Tests for the trigram index and secret scanning. All credentials are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pagelag.llm import jobs
from pagelag.llm.secret_scan import RULES, SecretRule, find_secrets
from pagelag.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    posting_id,
    search_index,
    build_trigram_query,
)
from pagelag.sources.scratch import materialize
from tests.llm.corpora import collect_by_doc_id, make_corpus, read_rows
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

EXAMPLE_SECRETS = {
    "github": "ghp_" + "Z" * 36,
    "gitlab": "glpat-" + "Z" * 20,
    "google": "AIza" + "Z" * 35,
    "slack": "xoxb-" + "Z" * 12,
    "stripe": "sk_live_" + "Z" * 24,
    "jwt": ".".join(["eyJ" + "Z" * 9] * 3),
    "bearer": "Authorization: Bearer " + "Z" * 20,
    "url_password": "ftp://nobody:madeup@example.com",
    "private_key": "-----BEGIN {0}-----\nZZZZ\n-----END {0}-----".format(
        "RSA PRIVATE KEY"
    ),
}

REGEX_PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "abc",
            "cab",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\w",
            r"\b",
            "(?!b)",
            "",
        ]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?i:{}){}".format,
            inner,
            st.sampled_from(["", "?", "*", "+", "{2}", "{1,3}", "++"]),
        ),
    ),
    max_leaves=7,
)


def matches_trigram_query(text, query):
    if isinstance(query, TrigramQuery):
        return (all if query.needs_all else any)(
            matches_trigram_query(text, subquery) for subquery in query.parts
        )
    return query.to_bytes(3) in text.encode().lower()


def compute_reference_findings(text):
    spans = sorted(
        (
            match.start(),
            rule_index,
            *(
                f"{kind}:{match.start(group)}:{match.end(group)}"
                for group in (0, value_group)
            ),
        )
        for rule_index, (kind, pattern, value_group, min_length) in enumerate(
            REFERENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[value_group]) >= min_length
    )
    match_spans = ",".join(match_span for *_, match_span, _ in spans)
    value_spans = ",".join(value_span for *_, value_span in spans)
    counts = [sum(rule_index == i for _, rule_index, *_ in spans) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(match_spans.encode()).hexdigest(),
        match_spans,
        value_spans,
    )


def test_findings_match_full_regex_scan(spark, corpus_dir):
    expected = [
        (row["doc_id"], *compute_reference_findings(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    assert_same_rows(jobs.secret_findings(spark, corpus_dir).collect(), expected)


@settings(max_examples=500, deadline=None)
@given(
    REGEX_PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "é", "abc", "CAB", "cab"]), max_size=4),
        min_size=10,
    ),
)
@example("(?i:((a|a)|[a-c]))++", [["abc"]])
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    # Python's re can crash on a capturing group inside a possessive quantifier. Non-capturing groups match the same texts.
    non_capturing_pattern = re.sub(r"\((?!\?)", "(?:", pattern)
    assert all(
        matches_trigram_query(text, query)
        for text in map("".join, texts)
        if re.search(non_capturing_pattern, text, re.ASCII)
    )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_search_intersects_and_unions_posting_lists(spark):
    docs = make_corpus(
        spark, ["API_KEY", "an apikey", "api key", "tok ken", "ok", None, "a TOKEN"]
    )
    candidates = search_index(
        materialize(build_index(docs)), {"q": build_trigram_query("api_?key|token")}
    )
    assert sorted(
        collect_by_doc_id(docs.join(candidates, posting_id() == candidates.doc))
    ) == [0, 1, 6]


@pytest.mark.parametrize("stored", [False, True], ids=["own index", "stored index"])
def test_detects_each_secret_kind_with_code_point_offsets(spark, stored):
    texts = [
        "😀 PassWD' : 'madeup",
        "token=token :madeup",
        "ſecret=madeup",
        "secret=short",
        *EXAMPLE_SECRETS.values(),
    ]
    docs = make_corpus(spark, texts)
    rows = collect_by_doc_id(
        find_secrets(docs, index=materialize(build_index(docs)) if stored else None)
    )
    assert [rows[i].secrets for i in range(4)] == [
        [("assign", 2, 19, 13, 19)],
        [],
        [],
        [],
    ]
    assert [
        [secret.kind for secret in rows[i].secrets] for i in range(4, len(texts))
    ] == [[kind] for kind in EXAMPLE_SECRETS]


def test_supports_rules_without_trigrams(spark):
    result = find_secrets(
        make_corpus(spark, ["pin 1234"]), [SecretRule("pin", r"\d{4}")]
    )
    assert result.first().secrets == [("pin", 4, 8, 4, 8)]
