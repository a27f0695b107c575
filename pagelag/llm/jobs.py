"""Jobs that run each operator on the full corpus in a data directory: ``documents``, ``benchmark`` and ``pages``."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.llm.archive_reader import read_records, resolve_revisits
from pagelag.llm.archive_writer import PAGE_ID_HEADER, write_packages
from pagelag.llm.boilerplate import remove_boilerplate
from pagelag.llm.decontamination import find_contamination
from pagelag.llm.documents import read_corpus
from pagelag.llm.licenses import find_licenses
from pagelag.llm.mixing import Recipe, plan_mix, compute_word_allocation
from pagelag.llm.pseudonyms import pseudonymise
from pagelag.llm.quality import assess_quality
from pagelag.llm.secret_scan import BASE_RULES, find_secrets
from pagelag.llm.simhash import find_near_duplicate_groups
from pagelag.llm.substrings import remove_duplicate_substrings
from pagelag.sources.scratch import materialize, create_scratch_folder

TRAINING_RECIPE = Recipe(weights=(3, 1, 2), total_epochs=1.5, max_epochs=2)

SECRET_CONF_KEY = "spark.pagelag.pseudonym.secret"
_DEMO_KEY = "pagelag"


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` or a scratch folder, then read the packages back and summarize each page."""
    packages = write_packages(
        read_corpus(spark, data_dir, "pages"),
        folder or create_scratch_folder(spark, "archive").path,
    )
    records = read_records(packages).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        *("record_id", "record_type", "refers_to"),
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its boilerplate (lines shared by many sources) removed."""
    return remove_boilerplate(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")
    )
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document, using ``key`` or the session's ``SECRET_CONF_KEY`` setting."""
    key = key or spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    kinds = F.array_join("pseudonyms.kind", ",").alias("kinds")
    return pseudonymise(read_corpus(spark, data_dir), key or _DEMO_KEY).select(
        "doc_id", "n_replaced", kinds, "text"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the base rules.

    ``spans`` covers the full matches, and ``value_spans`` only the secret values within them.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_secrets(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
        _format_spans(F.col("secrets"), "kind", "value_start", "value_end").alias(
            "value_spans"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter for training."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("nearest_lang", "class_distance", "word_distance"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their spans as ``license:start:end``."""
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.size("license_matches").cast("bigint").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.col("license_coverage").alias("coverage"),
        _format_spans(F.col("license_matches"), "license").alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: Recipe = TRAINING_RECIPE
) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return compute_word_allocation(plan_mix(read_corpus(spark, data_dir), recipe))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _format_spans(
    spans: Column, label: str, start: str = "start", end: str = "end"
) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[label], span[start], span[end])
        ),
        ",",
    )
