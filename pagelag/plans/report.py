"""Transformations that build the report: the most outdated page in each in-scope category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.operators.joins import skew_join
from pagelag.operators.numbering import replicate_rows, add_row_numbers
from pagelag.operators.ranking import top_per_group, top_rows
from pagelag.plans.links import rename_link_columns
from pagelag.plans.pages import (
    CATEGORY_COLUMNS,
    category_size_order,
    get_dated_memberships,
    deduplicate_pages,
    is_small_top_n,
    join_categories,
    get_pages_in_scope,
)
from pagelag.plans.rules import STANDARD_RULES, ReportRules
from pagelag.plans.staleness import (
    compute_staleness_with_tie_counts,
    explode_ties,
    compute_page_staleness,
)
from pagelag.sources.scratch import materialize, materialize_with_count
from pagelag.sources.tables import Wiki


def join_category_size(
    metadata: DataFrame, category: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Add ``category_num_pages`` to each membership. This is the stored page count, never a recomputed one."""
    return join_categories(
        metadata, category, ["category_id", "category_title"], rules.top_n
    )


def build_category_candidates(
    memberships: DataFrame, staleness: DataFrame
) -> DataFrame:
    """Return the memberships of outdated pages, with page title and date gap. The input must include category size."""
    outdated_pages = staleness.withColumnsRenamed(
        {"source_page_id": "page_id", "source_page_title": "page_title"}
    )
    candidates = skew_join(
        memberships.select("page_id", *CATEGORY_COLUMNS), outdated_pages, "page_id"
    )
    return candidates.select(*CATEGORY_COLUMNS, *outdated_pages.columns)


def most_outdated_per_category(candidates: DataFrame) -> DataFrame:
    """Return the candidate with the largest date gap in each category, breaking ties by highest page id."""
    return top_per_group(
        candidates, ["category_id"], [F.desc("days_outdated"), F.desc("page_id")], 1
    )


def category_report(
    candidates: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return each category's most outdated page, ranked from 1 by category size.

    Ranks are assigned last, so they stay consecutive when a category has no outdated pages. With
    ``rules.repeat_ties``, a category gets one consecutive rank per candidate row of its most outdated page,
    or ``n_tied`` ranks if that column is present.
    """
    if rules.repeat_ties:
        if "n_tied" not in candidates.columns:
            candidates = candidates.groupBy(*candidates.columns).agg(
                F.count("*").alias("n_tied")
            )
        replicated = replicate_rows(
            most_outdated_per_category(candidates), F.col("n_tied"), "copy"
        )
        ranked = _rank_unbounded(replicated, [*category_size_order(), F.col("copy")])
    elif is_small_top_n(rules.top_n):
        ranked = top_rows(
            most_outdated_per_category(candidates),
            category_size_order(),
            rules.top_n,
            "category_rank",
        )
    else:
        ranked = _rank_unbounded(
            most_outdated_per_category(candidates), category_size_order()
        )
    return ranked.select(
        *CATEGORY_COLUMNS,
        "category_rank",
        F.col("page_id").alias("most_outdated_page_id"),
        F.col("page_title").alias("most_outdated_page_title"),
        "days_outdated",
    )


def staleness_from_wiki(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Compute the staleness of in-scope pages directly from the base tables."""
    return compute_page_staleness(
        rename_link_columns(wiki.pagelinks),
        materialize(get_pages_in_scope(wiki, rules)),
        rules,
    )


def counted_candidates_from_wiki(
    wiki: Wiki, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Build the candidates with tie counts in ``n_tied`` directly from the base tables, scanning each table once."""
    memberships = materialize(get_dated_memberships(wiki, rules))
    return build_category_candidates(
        memberships,
        compute_staleness_with_tie_counts(
            rename_link_columns(wiki.pagelinks), deduplicate_pages(memberships), rules
        ),
    )


def candidates_from_wiki(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Compute the output of :func:`build_category_candidates` directly from the base tables."""
    return explode_ties(counted_candidates_from_wiki(wiki, rules))


def report_from_wiki(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Compute the output of :func:`category_report` directly from the base tables."""
    return category_report(counted_candidates_from_wiki(wiki, rules), rules)


def _rank_unbounded(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``category_rank`` to a DataFrame whose row count is not known in advance."""
    materialized_df, n_rows = materialize_with_count(df)
    if is_small_top_n(n_rows):
        return top_rows(materialized_df, order, n_rows, "category_rank")
    return add_row_numbers(materialized_df, [], order, "category_rank", n_rows)
