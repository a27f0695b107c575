"""End-to-end pipeline tests and checks that every operator preserves passthrough columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagelag.llm.boilerplate import remove_boilerplate
from pagelag.llm.decontamination import find_contamination
from pagelag.llm.documents import read_corpus
from pagelag.llm.licenses import find_licenses
from pagelag.llm.pseudonyms import pseudonymise
from pagelag.llm.quality import assess_quality
from pagelag.llm.secret_scan import find_secrets
from pagelag.llm.substrings import remove_duplicate_substrings
from pagelag.sources.scratch import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    read_rows,
    split_words,
)
from tests.support import collect_sorted_rows

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "_doc",
    "_DOC_",
    "_fact",
    "_fields",
    "_route",
    "original",
    "size",
    "line",
    "position",
    "a.b",
    "a b",
]


def add_conflicting_columns(docs, *extra_columns):
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, odd_corpus_dir):
    result_columns = ["kept", "n_words", "n_hit", "n_lines", "fingerprint"]
    docs = add_conflicting_columns(read_corpus(spark, odd_corpus_dir), *result_columns)
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus_dir))
        rows_by_stage[name] = sorted(
            docs.collect(), key=lambda row: row.doc_id if row.doc_id is not None else -9
        )
        assert docs.dtypes == input_dtypes
        assert all(
            row[column] == column
            for row in rows_by_stage[name]
            for column in (*CONFLICTING_COLUMNS, *result_columns)
        )
        assert all(row.n_chars == len(row.text) for row in rows_by_stage[name])

    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    }
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == [None, -5, *range(12), 24, 26, 26, 26, 27, 27, 28, 2**40]
    )
    assert [
        row.doc_id for row in rows_by_stage["line_dedup"] if "cookies" in row.text
    ] == [0]
    assert ids_by_stage["simhash_near_dedup"] == [
        None,
        -5,
        *range(12),
        24,
        26,
        27,
        27,
        2**40,
    ]
    assert set(ids_by_stage["simhash_near_dedup"]) - set(
        ids_by_stage["benchmark_decontamination"]
    ) == {3, 26}

    chunks = corpus_pipeline.mix_sources(spark, docs, odd_corpus_dir).collect()
    n_words = sum(
        len(split_words(row.text)) for row in rows_by_stage["benchmark_decontamination"]
    )
    assert sum(len(split_words(chunk.text)) for chunk in chunks) == pytest.approx(
        1.5 * n_words, rel=0.01
    )
    assert all(
        chunk[column] == column for chunk in chunks for column in CONFLICTING_COLUMNS
    )


def test_drops_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    high_quality_ids, low_quality_ids = (
        {
            row["doc_id"]
            for row in read_rows(sample_dir, "labels")
            if row["quality"] == label
        }
        for label in (1, 0)
    )
    assert len(high_quality_ids & output_ids) > 0.7 * len(high_quality_ids) and len(
        low_quality_ids & output_ids
    ) < 0.1 * len(low_quality_ids)


def test_failed_run_resumes_from_last_completed_stage(
    spark, odd_corpus_dir, sample_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", F.raise_error("made-up outage").cast("string"))

    def patch_stages(quality_stage, mixing_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("quality", quality_stage), ("mixing", mixing_stage)],
        )

    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "mix")
    patch_stages(corpus_pipeline.filter_quality, failing_stage)
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.main([odd_corpus_dir, output_dir, "--work", work_dir])
    patch_stages(failing_stage, corpus_pipeline.mix_sources)
    corpus_pipeline.main([odd_corpus_dir, output_dir, "--work", work_dir])

    stage_totals_df = (
        corpus_pipeline.funnel(spark, odd_corpus_dir, work_dir)
        .groupBy("step", "stage")
        .sum("n_rows", "n_words")
    )
    input_totals, filtered_totals, mixed_totals = collect_sorted_rows(stage_totals_df)
    word_counts = [len(split_words(row["text"])) for row in read_rows(odd_corpus_dir)]
    assert (input_totals, filtered_totals[:3]) == (
        (0, "input", len(word_counts), sum(word_counts)),
        (1, "quality", 22),
    )
    assert mixed_totals[2:] == (
        spark.read.parquet(output_dir).count(),
        pytest.approx(1.5 * filtered_totals[3], rel=0.01),
    )
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.resume(spark, sample_dir, work_dir)
    with pytest.raises(SystemExit):
        corpus_pipeline.main([odd_corpus_dir, output_dir])


def test_empty_corpus_produces_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(("stage", "n_rows"), [(1, 29), (3, 25)])
def test_downstream_stages_handle_unfiltered_input(
    spark, odd_corpus_dir, stage, n_rows
):
    result = corpus_pipeline.STAGES[stage][1](
        spark, read_corpus(spark, odd_corpus_dir), odd_corpus_dir
    )
    assert len(rows := result.collect()) == n_rows
    assert [row.text for row in rows if row.doc_id in (20, 21)] in (
        [None, ""],
        ["", None],
    )


@pytest.mark.parametrize(
    ("operator", "result_column"),
    [
        (
            lambda docs: find_contamination(
                docs, docs.withColumnRenamed("doc_id", "item_id")
            ),
            "n_hit",
        ),
        (remove_boilerplate, "n_lines"),
        (remove_duplicate_substrings, "n_removed"),
        (lambda docs: pseudonymise(docs, "key"), "n_replaced"),
        (find_secrets, "secrets"),
        (assess_quality, "kept"),
        (find_licenses, "licenses"),
    ],
)
def test_other_columns_pass_through_and_result_columns_are_replaced(
    spark, operator, result_column
):
    result = operator(
        add_conflicting_columns(
            make_corpus(spark, [generate_prose(1, 60)] * 2), result_column
        )
    )
    assert result.columns.count(result_column) == 1
    for row in collect_by_doc_id(result).values():
        assert [
            row[name] for name in CONFLICTING_COLUMNS
        ] == CONFLICTING_COLUMNS and row[result_column] != result_column
