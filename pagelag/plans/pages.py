"""Transformations for pages, their last-modified dates and their category memberships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.functions.dates import parse_touched_date
from pagelag.operators.joins import dimension_join, salted_join, skew_join
from pagelag.operators.ranking import descending_sort_key
from pagelag.plans.rules import STANDARD_RULES, ReportRules
from pagelag.sources.tables import Wiki

PAGE_COLUMNS = ["page_id", "page_title", "page_namespace", "page_last_modified"]
CATEGORY_COLUMNS = ["category_id", "category_title", "category_num_pages"]

# Titles are at most 255 bytes, so broadcasting this many categories takes only a few megabytes.
MAX_BROADCAST_CATEGORIES = 10_000


def page_day() -> Column:
    """Return the last-modified date parsed from ``page_touched``, or null if it is missing or invalid."""
    return parse_touched_date(F.col("page_touched"))


def select_dated_pages(page: DataFrame) -> DataFrame:
    """Select the id, title, namespace and last-modified date of every page."""
    return page.select(
        "page_id",
        "page_title",
        "page_namespace",
        page_day().alias("page_last_modified"),
    )


def category_size_order() -> list[Column]:
    """Return the category sort keys: stored page count descending, then id ascending."""
    return [descending_sort_key("category_num_pages"), F.col("category_id")]


def get_largest_categories(
    category: DataFrame, top_n: int | None = STANDARD_RULES.top_n
) -> DataFrame:
    """Return the id, title and stored page count of the ``top_n`` largest categories, or of all if ``None``."""
    categories = category.select(
        F.col("cat_id").alias("category_id"),
        F.col("cat_title").alias("category_title"),
        F.col("cat_pages").alias("category_num_pages"),
    )
    return (
        categories
        if top_n is None
        else categories.orderBy(*category_size_order()).limit(top_n)
    )


def is_small_top_n(top_n: int | None) -> bool:
    """Return whether ``top_n`` categories are few enough to broadcast or to rank in a single task."""
    return top_n is not None and top_n <= MAX_BROADCAST_CATEGORIES


def join_categories(
    rows: DataFrame,
    category: DataFrame,
    join_keys: list[str],
    top_n: int | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the ``top_n`` largest categories, adding the ``CATEGORY_COLUMNS`` that are not join keys."""
    categories = get_largest_categories(category, top_n)
    if is_small_top_n(top_n):
        return rows.join(F.broadcast(categories), join_keys, how)
    return dimension_join(rows, categories, join_keys, how)


def select_memberships(categorylinks: DataFrame) -> DataFrame:
    """Select memberships as ``page_id`` and ``category_title``, including duplicates and orphaned rows."""
    return categorylinks.select(
        F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category_title")
    )


def get_distinct_memberships(wiki: Wiki, top_n: int | None) -> DataFrame:
    """Return distinct memberships of the ``top_n`` largest categories as ``page_id`` and the ``CATEGORY_COLUMNS``."""
    memberships = join_categories(
        select_memberships(wiki.categorylinks), wiki.category, ["category_title"], top_n
    )
    return memberships.select("page_id", *CATEGORY_COLUMNS).distinct()


def join_member_pages(
    memberships: DataFrame,
    pages: DataFrame,
    categorylinks: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``memberships``, derived from ``categorylinks``, to ``pages`` on ``page_id``, salting hot keys."""
    return salted_join(
        memberships, pages, "page_id", how, like=select_memberships(categorylinks)
    )


def get_dated_memberships(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Return the in-scope memberships of existing pages, with the ``PAGE_COLUMNS`` and ``CATEGORY_COLUMNS``."""
    memberships = get_distinct_memberships(wiki, rules.top_n)
    pages = select_dated_pages(wiki.page)
    if is_small_top_n(rules.top_n):
        # A page has at most one row per category, so there is no hot key to sample for.
        return skew_join(memberships, pages, "page_id")
    return join_member_pages(memberships, pages, wiki.categorylinks)


def page_metadata(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Return one row per existing page and in-scope category that it belongs to."""
    return get_dated_memberships(wiki, rules).select(
        *PAGE_COLUMNS, "category_id", "category_title"
    )


def deduplicate_pages(metadata: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`page_metadata` to one row per page."""
    return metadata.select(*PAGE_COLUMNS).distinct()


def get_pages_in_scope(wiki: Wiki, rules: ReportRules = STANDARD_RULES) -> DataFrame:
    """Return the same rows as :func:`deduplicate_pages`, saving a shuffle when no metadata table is available."""
    memberships = select_memberships(wiki.categorylinks)
    memberships = join_categories(
        memberships, wiki.category, ["category_title"], rules.top_n, "left_semi"
    )
    return select_dated_pages(wiki.page).join(
        memberships.select("page_id").distinct(), "page_id", "left_semi"
    )
