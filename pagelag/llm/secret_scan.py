"""Secret scanning: detect passwords, keys and tokens in a corpus."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.llm.documents import enrich_documents
from pagelag.llm.tasks import apply_text_udf
from pagelag.llm.trigrams import (
    MATCH_ALL,
    build_index,
    posting_id,
    search_index,
    build_trigram_query,
)
from pagelag.sources.scratch import materialize, release


class SecretRule(NamedTuple):
    """A regex rule. Capture ``group`` of ``pattern`` is the secret; values shorter than ``min_length`` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
SERVICE_RULES = (
    SecretRule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/-]{16,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 4),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+(?:-----END [A-Z ]{11,31}-----)?",
    ),
)

RULES = BASE_RULES + SERVICE_RULES

_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, value_end: bigint>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match.

    Offsets are in code points, and matches are sorted by start, then rule order. A match includes its identifying
    context, such as ``password =``. The secret value to mask spans ``value_start`` to ``value_end``.

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap. A rule runs only
    on its candidate documents from the trigram index, or on all documents if its pattern has no required trigrams.
    Pass a precomputed ``index`` of the same documents to skip building one.

    Null or empty texts have no secrets. Invalid UTF-8 is decoded as replacement characters. Long texts are not
    truncated. Duplicate rows get identical results, empty input gives empty output, and an existing ``secrets``
    column is overwritten.
    """
    queries = {
        rule.pattern: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = materialize(build_index(docs, trigrams)) if index is None else index
    query_ids = {pattern: str(i) for i, pattern in enumerate(queries)}
    candidates = materialize(
        search_index(
            postings, {query_ids[pattern]: query for pattern, query in queries.items()}
        )
    )
    if index is None:
        release(postings)

    match_fn = partial(
        _match_rules, rules=[(rule, query_ids.get(rule.pattern)) for rule in rules]
    )

    def build_secrets_struct(candidate):
        return F.struct(
            apply_text_udf(match_fn, _SECRETS_SCHEMA, "text", candidate["names"]).alias(
                "secrets"
            )
        )

    return enrich_documents(docs, candidates, build_secrets_struct, posting_id())


def _match_rules(
    texts: list[bytes],
    matched_queries: list[list[str] | None],
    rules: list[tuple[SecretRule, str | None]],
) -> list[list]:
    """Return each text's matches. Each rule is paired with its trigram query id, or None to run on every text."""
    compiled_rules = [
        (rule, query_id, re.compile(rule.pattern, re.ASCII)) for rule, query_id in rules
    ]
    results = []
    for raw_text, query_ids in zip(texts, matched_queries):
        text = raw_text.decode(errors="replace")
        secrets = [
            (rule.kind, *match.span(), *match.span(rule.group))
            for rule, query_id, pattern in compiled_rules
            if query_id is None or query_id in (query_ids or ())
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        results.append(sorted(secrets, key=lambda secret: secret[1]))
    return results
