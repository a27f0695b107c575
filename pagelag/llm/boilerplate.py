"""Remove lines that recur across many sites, such as cookie notices and menus.

Boilerplate is identified by the number of distinct sites that contain a line, regardless of how often any
single site repeats it. The implementation uses only built-in Spark functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.llm.documents import DOC_KEY_COLUMN, enrich_documents, document_key, let
from pagelag.operators.joins import dimension_join
from pagelag.sources.scratch import materialize, release

MIN_SITES = 10

# A HyperLogLog sketch has up to 2 ** SKETCH_BITS registers, and takes only a few bytes at low cardinality.
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold, plus one site, are replaced by exact counts.
SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` sites.

    Text is split on line feeds, and lines are matched exactly after trimming whitespace. Blank lines are kept.
    With ``keep_first``, a line is also kept in the lowest-id document that contains it, so one copy of a widely
    syndicated article is preserved. Adds ``n_lines`` and ``n_removed_lines``.

    Null text stays null and has zero lines; text with all lines removed becomes empty. Null sites count as one
    site. Duplicate rows do not affect site counts and get identical results. A null id is never the lowest. Long
    texts are not truncated, empty input returns no rows, and output columns overwrite those of the same name.
    """
    lines = materialize(extract_line_occurrences(docs, site))
    boilerplate_lines = find_boilerplate_lines(lines, min_sites)
    lines_to_remove = dimension_join(lines, boilerplate_lines, "line")
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            f"({DOC_KEY_COLUMN}.doc_id = first_doc_id) IS NOT TRUE"
        )
    removals = materialize(
        lines_to_remove.groupBy(DOC_KEY_COLUMN).agg(
            F.collect_set("position").alias("positions")
        )
    )
    release(lines, boilerplate_lines)
    return enrich_documents(
        docs,
        removals,
        lambda annotation: _remove_lines(
            F.coalesce(annotation["positions"], F.array())
        ),
    )


def extract_line_occurrences(
    docs: DataFrame, site: Column | str = "source"
) -> DataFrame:
    """Return one row per non-blank line, with ``doc``, ``position``, and hashed ``site`` and ``line`` columns."""
    keyed_docs = docs.select(document_key(), F.xxhash64(site).alias("site"), "text")
    lines = keyed_docs.select(
        DOC_KEY_COLUMN,
        "site",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r"))).filter(
        "line <> ''"
    )
    return trimmed.withColumn("line", F.unhex(F.md5("line")))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines from :func:`extract_line_occurrences` that occur on at least ``min_sites`` distinct sites.

    HyperLogLog sketches are built map-side and merged after the shuffle, so even a line on every page
    shuffles only one small row per task. Only lines with an estimate near the threshold are recounted exactly.
    Returns ``line``, ``first_doc_id``, ``n_sites`` and ``is_exact``.
    """
    if min_sites < 2:
        raise ValueError("Every line is on one site, so min_sites must be at least 2.")
    margin = 1 + math.ceil(
        min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_counts = lines.groupBy("line").agg(
        F.min(f"{DOC_KEY_COLUMN}.doc_id").alias("first_doc_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
    )
    candidates = materialize(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin

    borderline = dimension_join(lines, candidates.filter(~is_above_margin), "line")
    exact_counts = borderline.groupBy("line", "first_doc_id").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    boilerplate_lines = materialize(
        confirmed.unionByName(
            candidates.filter(is_above_margin).withColumn("is_exact", F.lit(False))
        )
    )
    release(candidates)
    return boilerplate_lines


def _remove_lines(positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
            lambda i: lines[i],
        )
        return F.struct(
            F.when(F.size(positions) > 0, F.array_join(retained_lines, "\n"))
            .otherwise(F.col("text"))
            .alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.size(positions).cast("bigint").alias("n_removed_lines"),
        )

    return let(F.split("text", "\n"), build_result)
