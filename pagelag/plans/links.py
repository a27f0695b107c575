"""Page link transformations. A link references its source by page id and its target by namespace and title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelag.operators.joins import dimension_join, shared_sample
from pagelag.operators.numbering import add_row_numbers
from pagelag.operators.ranking import first_distinct_rows
from pagelag.plans.pages import PAGE_COLUMNS, select_dated_pages
from pagelag.plans.rules import AS_WRITTEN_RULES, STANDARD_RULES, ReportRules

_LINK_COLUMN_MAPPING = {
    "pl_from": "source_page_id",
    "pl_from_namespace": "source_namespace",
    "pl_title": "target_page_title",
    "pl_namespace": "target_namespace",
}
_ORDER_WITHIN_TARGET = ["source_page_id", "target_namespace"]


def rename_link_columns(pagelinks: DataFrame) -> DataFrame:
    """Select the link columns under descriptive names, without deduplicating."""
    return pagelinks.select(*_LINK_COLUMN_MAPPING).withColumnsRenamed(
        _LINK_COLUMN_MAPPING
    )


def deduplicate_links(
    links: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the distinct source-target pairs."""
    return links.select("source_page_id", *rules.target_key).distinct()


def alias_as_source_pages(pages: DataFrame) -> DataFrame:
    """Rename the ``PAGE_COLUMNS`` to their ``source_*`` equivalents for joining to links."""
    source_columns = (
        "source_page_id",
        "source_page_title",
        "source_page_namespace",
        "source_last_modified",
    )
    return pages.select(*PAGE_COLUMNS).toDF(*source_columns)


def join_link_source(
    links: DataFrame,
    pages: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the source page's title, namespace and last-modified date. Unmatched links are dropped by default.

    If ``links`` is more than a table scan, pass the raw links as ``like`` to sample them for hot source keys.
    """
    return dimension_join(
        links,
        alias_as_source_pages(pages),
        "source_page_id",
        how,
        _sample_link_keys(like or links),
    )


def join_link_target(
    links: DataFrame,
    pages: DataFrame,
    rules: ReportRules = STANDARD_RULES,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the target page's id and last-modified date. Unmatched links are dropped by default.

    If ``links`` is more than a table scan, pass the raw links as ``like`` to sample them for hot target keys.
    """
    targets = pages.select(*PAGE_COLUMNS).toDF(
        "target_page_id",
        "target_page_title",
        "target_namespace" if rules.match_namespace else "found_namespace",
        "target_last_modified",
    )
    return dimension_join(
        links, targets, rules.target_key, how, _sample_link_keys(like or links)
    )


def join_link_endpoints(
    links: DataFrame,
    pages: DataFrame,
    rules: ReportRules = STANDARD_RULES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add source and target page attributes, keeping only links with both endpoints in ``pages``."""
    return join_link_source(
        join_link_target(links, pages, rules, like=like), pages, like=like or links
    )


def build_page_edges(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Return ``source`` and ``target`` ids for links between existing pages, without self-links. Keeps duplicates."""
    resolved_links = join_link_endpoints(
        rename_link_columns(pagelinks), select_dated_pages(page)
    )
    return (
        resolved_links.select("source_page_id", "target_page_id")
        .toDF("source", "target")
        .filter("source <> target")
    )


def page_links(pagelinks: DataFrame, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Deduplicate links and add ``link_position``, which numbers each target's *inbound* links by source id."""
    links = rename_link_columns(pagelinks)
    order = [F.col(column) for column in _ORDER_WITHIN_TARGET]
    return add_row_numbers(
        links,
        rules.target_key,
        order,
        "link_position",
        max_rows=pagelinks.count(),
        distinct=True,
    )


def limit_page_links(
    pagelinks: DataFrame, n: int, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the first ``n`` rows of :func:`page_links` by title, source and namespace.

    No stored table is built from this subset.
    """
    # The limit keeps a prefix of each target's links, so numbering afterwards matches the full table's positions.
    limited_links = first_distinct_rows(
        rename_link_columns(pagelinks), ["target_page_title", *_ORDER_WITHIN_TARGET], n
    )
    target_window = Window.partitionBy(*rules.target_key).orderBy(*_ORDER_WITHIN_TARGET)
    return limited_links.withColumn(
        "link_position", F.row_number().over(target_window).cast("bigint")
    )


def _sample_link_keys(links: DataFrame) -> DataFrame:
    return shared_sample(
        links,
        ["source_page_id"],
        STANDARD_RULES.target_key,
        AS_WRITTEN_RULES.target_key,
    )
