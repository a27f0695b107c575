"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_FOLDER OUT_FOLDER [--work FOLDER]``.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns. See the operators' docstrings for how they handle nulls, ties and duplicates.
"""

import argparse
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.llm.boilerplate import remove_boilerplate
from pagelag.llm.decontamination import drop_contaminated
from pagelag.llm.documents import read_corpus, word_count
from pagelag.llm.jobs import TRAINING_RECIPE
from pagelag.llm.mixing import build_mixed_texts, plan_mix
from pagelag.llm.quality import drop_low_quality
from pagelag.llm.simhash import drop_near_duplicates
from pagelag.session import build_session
from pagelag.sources.files import Folder
from pagelag.sources.scratch import (
    release,
    materialize_and_cleanup,
    track_temporary_tables,
)
from pagelag.sources.warehouse import Warehouse

_INPUT_MARK = "corpus_input"


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or do not match any language in the corpus."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars``.

    The first document containing a line keeps it, so one copy of a widely duplicated article is retained. A document
    is dropped only if removing lines leaves it with no words.
    """
    wrapped = docs.select(
        "doc_id",
        "source",
        "text",
        F.struct("*").withField("text", F.lit("")).alias("original"),
    )
    stripped = remove_boilerplate(wrapped, keep_first=True)
    is_modified = F.col("n_removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("original.n_chars"))
    updated = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        stripped.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(updated.alias("updated"))
        .select("updated.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in the data directory."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the text segments for each shard of the mix. A document may be omitted or sampled more than once."""
    return build_mixed_texts(docs, plan_mix(docs, TRAINING_RECIPE))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(stage)(spark, docs, data_dir)
        release(previous_docs)
    return docs


def resume(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``work_dir`` and skip completed stages.

    Each stage commits atomically, so a crash loses only the stage in progress. The work directory is tied to one
    input: a ``ValueError`` is raised if the input's paths, file count or size in bytes have changed.
    """
    warehouse = Warehouse(spark, work_dir)
    input_fingerprint = _serialize_input_sizes(spark, data_dir)
    snapshot = warehouse.snapshot()
    if snapshot.marks.get(_INPUT_MARK, input_fingerprint) != input_fingerprint:
        raise ValueError(
            f"{warehouse.root} holds the stages of another input. Name a new work folder."
        )
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        if name not in snapshot:
            with track_temporary_tables(), warehouse.transaction() as transaction:
                transaction.replace(name, stage(spark, docs, data_dir))
                transaction.marks[_INPUT_MARK] = input_fingerprint
        docs = warehouse.read(name)
    return docs


def funnel(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Return ``n_rows`` and ``n_words`` per ``source`` for the input (``step`` 0) and each completed stage.

    Use this to see which stage removed a source's data. Sources with no remaining rows are omitted.
    """
    snapshot = Warehouse(spark, work_dir).snapshot()
    tables = {"input": read_corpus(spark, data_dir)}
    tables |= {name: snapshot.read(name) for name, _ in STAGES if name in snapshot}
    word_counts = (
        docs.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            "source",
            word_count("text").alias("size"),
        )
        for step, (name, docs) in enumerate(tables.items())
    )
    by_source = reduce(DataFrame.union, word_counts).groupBy("step", "stage", "source")
    return by_source.agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_words"))


def _serialize_input_sizes(spark: SparkSession, data_dir: str) -> str:
    tables = (
        Folder(spark, f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    return json.dumps({table.path: table.size() for table in tables})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the mix")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a rerun continues from there",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Folder(spark, args.out).exists():
        parser.error(f"{args.out} exists already")
    mix = resume(spark, args.data, args.work) if args.work else run(spark, args.data)
    sort_cols = "shard", "source", "block", "epoch", "doc_id", "first_word"
    mix.repartition("shard").sortWithinPartitions(*sort_cols).write.parquet(args.out)
    if args.work:
        by_stage = funnel(spark, args.data, args.work).groupBy("step", "stage")
        by_stage.agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_words"))
        ).orderBy("step").show(truncate=False)


if __name__ == "__main__":
    main()
