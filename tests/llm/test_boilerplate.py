"""Tests for removing boilerplate lines shared across many sites."""

import pytest
from pyspark.sql import functions as F

from pagelag.llm import duckdb_sql, jobs
from pagelag.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import collect_by_doc_id, make_corpus, make_document
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("without_python")


def test_removal_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.boilerplate_removal(spark, corpus_dir),
        corpus_dir,
        duckdb_sql.WITHOUT_BOILERPLATE,
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark, as_if_large):
    rows = [make_document(i, "own footer\nMenu\n\nMenu", "big") for i in range(1, 200)]
    rows += [
        make_document(200, "Menu", None),
        make_document(None, " Menu\t\nrest", "other"),
        make_document(201, "own footer", None),
    ]
    result = collect_by_doc_id(
        remove_boilerplate(make_corpus(spark, rows), min_sites=3, keep_first=True)
    )
    assert [result[i].text for i in (1, 2, 200, None)] == [
        "own footer\nMenu\n\nMenu",
        "own footer\n",
        "",
        "rest",
    ]
    assert (result[2].n_lines, result[2].n_removed_lines) == (4, 2)


def test_result_is_exact_with_low_precision_sketches(spark):
    """Line n appears on n sites. With 256 registers, estimates near the threshold often fall on the wrong side."""
    line_site_pairs = spark.range(1, 301).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("site")
    )
    docs = line_site_pairs.selectExpr(
        "id AS doc_id", "concat('line ', id) AS text", "concat(id, '/', site) AS source"
    )
    boilerplate_rows = find_boilerplate_lines(
        extract_line_occurrences(docs), min_sites=120, sketch_bits=8
    ).collect()
    assert sorted(row.first_doc_id for row in boilerplate_rows) == list(range(120, 301))
    exact_rows = [row for row in boilerplate_rows if row.is_exact]
    assert all(row.n_sites == row.first_doc_id for row in exact_rows)
    assert 10 < len(exact_rows) < 100
