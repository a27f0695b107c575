"""Detect license texts and notices in documents, even when reflowed, commented out or lightly edited."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.llm.documents import add_columns
from pagelag.llm.license_texts import TEMPLATES, Template
from pagelag.llm.patience import Pair, align
from pagelag.llm.tasks import apply_text_udf

MIN_COVERAGE = 0.8

# Number of inserted words allowed in a match, as a fraction of the template's length.
MAX_INSERTED_SHARE = 0.5

_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_WORD = re.compile("[A-Za-z0-9]+")
_MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, coverage: double>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Align each text with the templates and report spans that match at least ``min_coverage`` of a template's words.

    Words are case-insensitive runs of ASCII letters and digits. Adds ``license_matches`` (structs of ``license``,
    ``start`` and ``end`` in code points, and ``coverage``), ``licenses`` (the distinct license names, sorted) and
    ``license_coverage`` (the maximum coverage, or 0).

    When matches overlap, the one with the highest score (aligned words minus missing words) is kept, and ties go to
    the earlier template. Null or empty texts have no matches, and a template without words matches nothing. Long
    texts are not truncated. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with the same names as the added ones are overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1.")
    scan = partial(
        _scan,
        wordings=[_CompiledTemplate(template, min_coverage) for template in templates],
    )
    with_matches = add_columns(
        docs,
        F.struct(
            apply_text_udf(scan, _MATCHES_SCHEMA, "text").alias("license_matches")
        ),
    )
    return with_matches.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct("license_matches.license")),
            "license_coverage": F.coalesce(
                F.array_max("license_matches.coverage"), F.lit(0.0)
            ),
        }
    )


class _Match(NamedTuple):
    license: str
    first_word: int
    last_word: int
    coverage: float
    score: int


class _CompiledTemplate:
    """A tokenized template with precomputed match thresholds."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = _tokenize(template.text.encode())
        self._required = set(_tokenize(template.required.encode()))
        self._n_needed = math.ceil(round(min_coverage * len(self.words), 9))
        self._n_inserted = int(MAX_INSERTED_SHARE * len(self.words))

    def cues(self) -> list[int]:
        """Return the template positions that seed an alignment. Every match contains at least one of them.

        These are either the positions of one required word, or more positions than a match is allowed to miss.
        """
        longest_first = sorted(
            range(len(self.words)), key=lambda position: -len(self.words[position])
        )
        if self._required:
            seed_word = max(sorted(self._required), key=len)
            return [
                position
                for position in longest_first
                if self.words[position] == seed_word
            ]
        return longest_first[: len(self.words) - self._n_needed + 1]

    def could_be_among(self, vocabulary: set[bytes]) -> bool:
        return (
            self._required <= vocabulary
            and sum(map(vocabulary.__contains__, self.words)) >= self._n_needed
        )

    def match_around(
        self, words: list[bytes], text_pos: int, seed_pos: int
    ) -> _Match | None:
        """Extend an alignment in both directions from ``words[text_pos]``, paired with template word ``seed_pos``.

        Only a window around the seed is aligned. Otherwise a second copy of the license elsewhere in the document
        would make the words non-unique, and so unusable as anchors.
        """
        start = max(0, text_pos - seed_pos - self._n_inserted)
        end = text_pos + len(self.words) - seed_pos + self._n_inserted
        if not self.could_be_among(set(words[start:end])):
            return None
        before = [
            (text_pos - 1 - i, seed_pos - 1 - j)
            for i, j in _align_from_cue(
                words[start:text_pos][::-1], self.words[:seed_pos][::-1]
            )
        ]
        after = [
            (text_pos + 1 + i, seed_pos + 1 + j)
            for i, j in _align_from_cue(
                words[text_pos + 1 : end], self.words[seed_pos + 1 :]
            )
        ]
        pairs = _trim_alignment([*reversed(before), (text_pos, seed_pos), *after])
        if len(pairs) < self._n_needed or not self._required <= {
            words[i] for i, _ in pairs
        }:
            return None
        score = 2 * len(pairs) - len(self.words)
        return _Match(
            self.license, pairs[0][0], pairs[-1][0], len(pairs) / len(self.words), score
        )


def _align_from_cue(text: list[bytes], template: list[bytes]) -> list[Pair]:
    """Align two sequences ordered outward from the seed. Their common prefix is matched without anchors."""
    n = next(
        (i for i, (a, b) in enumerate(zip(text, template)) if a != b),
        min(len(text), len(template)),
    )
    return [(i, i) for i in range(n)] + [
        (n + i, n + j) for i, j in align(text[n:], template[n:])
    ]


def _trim_alignment(pairs: list[Pair]) -> list[Pair]:
    """Trim outliers at both ends by keeping the maximum-score subarray: +4 per pair, -1 per unmatched text word."""
    best, first, score = (0, 0, 0), 0, 0
    for last, (position, _) in enumerate(pairs):
        score -= position - pairs[last - 1][0] - 1 if last else 0
        if score <= 0:
            first, score = last, 0
        score += 4
        best = max(best, (score, first, last))
    return pairs[best[1] : best[2] + 1]


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _scan(texts: list[bytes], wordings: list[_CompiledTemplate]) -> list[list[tuple]]:
    seed_index = defaultdict(list)
    for template_id, template in enumerate(wordings):
        for seed_pos in template.cues():
            seed_index[template.words[seed_pos]].append((template_id, seed_pos))
    return [
        _format_matches(
            text, _select_best_matches(_tokenize(text), wordings, seed_index)
        )
        for text in texts
    ]


def _select_best_matches(
    words: list[bytes],
    wordings: list[_CompiledTemplate],
    seed_index: dict[bytes, list[Pair]],
) -> list[_Match]:
    covered, selected = bytearray(len(words)), []
    for _, match in sorted(
        _iter_matches(words, wordings, seed_index),
        key=lambda item: (-item[1].score, item),
    ):
        span = slice(match.first_word, match.last_word + 1)
        if not any(covered[span]):
            covered[span] = b"\1" * (span.stop - span.start)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _iter_matches(
    words: list[bytes],
    wordings: list[_CompiledTemplate],
    seed_index: dict[bytes, list[Pair]],
) -> Iterator[tuple[int, _Match]]:
    vocabulary = set(words)
    candidate_ids = {
        template_id
        for word in vocabulary & seed_index.keys()
        for template_id, _ in seed_index[word]
    }
    matched_up_to = {
        template_id: -1
        for template_id in candidate_ids
        if wordings[template_id].could_be_among(vocabulary)
    }
    for text_pos, word in enumerate(words if matched_up_to else ()):
        for template_id, seed_pos in seed_index.get(word, ()):
            if text_pos > matched_up_to.get(template_id, text_pos) and (
                match := wordings[template_id].match_around(words, text_pos, seed_pos)
            ):
                # Skip the remaining seeds inside a full-coverage match, since they would only find it again.
                matched_up_to[template_id] = (
                    match.last_word if match.coverage == 1 else -1
                )
                yield template_id, match


def _format_matches(text: bytes, matches: list[_Match]) -> list[tuple]:
    spans = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if matches
        else []
    )
    return [
        (
            match.license,
            spans[match.first_word][0],
            spans[match.last_word][1],
            match.coverage,
        )
        for match in matches
    ]
