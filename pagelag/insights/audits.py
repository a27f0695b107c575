"""Data quality checks for input rows that the report silently drops or could join incorrectly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.operators.edit_distance import edit_distance_join
from pagelag.operators.joins import dimension_join, salted_join
from pagelag.plans.links import (
    deduplicate_links,
    join_link_source,
    join_link_target,
    rename_link_columns,
)
from pagelag.plans.pages import (
    select_dated_pages,
    get_largest_categories,
    select_memberships,
)
from pagelag.plans.rules import STANDARD_RULES
from pagelag.sources.scratch import materialize, materialize_and_cleanup
from pagelag.sources.tables import Wiki


def audit_integrity(wiki: Wiki) -> DataFrame:
    """Return checked and failed row counts for nine integrity checks, using one pass per table."""
    return _check_pages(wiki).union(_check_links(wiki)).union(_check_memberships(wiki))


def audit_category_sizes(wiki: Wiki) -> DataFrame:
    """Compare each category's stored page count with its actual member count, and flag the top ten by each."""
    memberships = select_memberships(wiki.categorylinks)
    members = salted_join(
        memberships.distinct(), _get_page_ids(wiki), "page_id", "left", like=memberships
    )
    actual_sizes = members.groupBy("category_title").agg(
        F.count("has_page").alias("actual_pages")
    )
    stored_sizes = get_largest_categories(wiki.category, None).withColumnRenamed(
        "category_num_pages", "stored_pages"
    )
    sizes = materialize(
        stored_sizes.join(actual_sizes, "category_title", "full").fillna(
            0, "actual_pages"
        )
    )

    audit = sizes.withColumn("drift", F.col("stored_pages") - F.col("actual_pages"))
    for size_col, flag_col in [
        ("stored_pages", "in_stored_top"),
        ("actual_pages", "in_actual_top"),
    ]:
        top_categories = (
            sizes.dropna(subset="category_id")
            .orderBy(F.desc(size_col), "category_id")
            .limit(STANDARD_RULES.top_n)
        )
        top_flags = top_categories.select("category_title", F.lit(True).alias(flag_col))
        audit = audit.join(F.broadcast(top_flags), "category_title", "left").fillna(
            False, flag_col
        )
    return audit


def find_wanted_pages(wiki: Wiki) -> DataFrame:
    """Return missing link targets, with counts of linking pages and of same-title pages in other namespaces."""
    links = rename_link_columns(wiki.pagelinks)
    pages = select_dated_pages(wiki.page)
    broken_links = join_link_source(
        join_link_target(links, pages, how="left_anti"), pages, like=links
    )
    missing_targets = (
        deduplicate_links(broken_links)
        .groupBy(*STANDARD_RULES.target_key)
        .agg(F.count("*").alias("n_sources"))
    )
    title_counts = pages.groupBy(F.col("page_title").alias("target_page_title")).agg(
        F.count("*").alias("n_namesakes")
    )
    with_title_counts = missing_targets.join(
        title_counts, "target_page_title", "left"
    ).fillna(0, "n_namesakes")
    return with_title_counts.select(
        "target_namespace", "target_page_title", "n_sources", "n_namesakes"
    )


@materialize_and_cleanup
def suggest_link_repairs(wiki: Wiki) -> DataFrame:
    """Match each missing link target to the closest title in its namespace, within an edit distance of two.

    ``n_tied`` counts the pages at the minimum distance. Ties are broken by highest page ID.
    """
    missing_targets = materialize(
        find_wanted_pages(wiki).drop("n_namesakes").toDF("scope", "query", "n_sources")
    )
    titles = wiki.page.select("page_namespace", "page_title", "page_id").toDF(
        "scope", "text", "page_id"
    )
    matches = dimension_join(
        edit_distance_join(missing_targets.withColumnRenamed("query", "text"), titles),
        titles,
        ["scope", "text"],
    )
    max_id_page = F.max(F.struct("page_id", "text")).alias("page")
    by_distance = matches.groupBy("scope", "query", "distance").agg(
        max_id_page, F.count("*").alias("n_tied")
    )
    best_matches = by_distance.groupBy("scope", "query").agg(
        F.min(F.struct("distance", "page", "n_tied")).alias("best")
    )
    return best_matches.join(missing_targets, ["scope", "query"]).selectExpr(
        "scope AS target_namespace",
        "query AS target_page_title",
        "best.page.page_id",
        "best.page.text AS page_title",
        "best.distance",
        "best.n_tied",
        "n_sources",
    )


def _check_pages(wiki: Wiki) -> DataFrame:
    null_date_count = F.count_if(F.col("page_last_modified").isNull())
    title_counts = (
        select_dated_pages(wiki.page)
        .groupBy("page_title")
        .agg(F.count("*").alias("n"), null_date_count.alias("undated"))
    )
    return _run_checks(
        title_counts,
        page_bad_day=(F.sum("n"), F.sum("undated")),
        page_shared_title=(F.sum("n"), F.sum(F.when(F.col("n") > 1, F.col("n")))),
    )


def _check_links(wiki: Wiki) -> DataFrame:
    links = rename_link_columns(wiki.pagelinks)
    pages = select_dated_pages(wiki.page)
    with_targets = join_link_target(
        _count_row_occurrences(links), pages, how="left", like=links
    )
    return _run_checks(
        join_link_source(with_targets, pages, how="left", like=links),
        link_no_source=_condition_check("source_page_namespace IS NULL"),
        link_no_target=_condition_check("target_page_id IS NULL"),
        link_wrong_namespace=_condition_check(
            "source_page_namespace <> source_namespace"
        ),
        link_repeated=_duplicate_check(),
    )


def _check_memberships(wiki: Wiki) -> DataFrame:
    memberships = select_memberships(wiki.categorylinks)
    with_pages = salted_join(
        _count_row_occurrences(memberships),
        _get_page_ids(wiki),
        "page_id",
        "left",
        like=memberships,
    )
    return _run_checks(
        dimension_join(
            with_pages,
            get_largest_categories(wiki.category, None),
            "category_title",
            "left",
            like=memberships,
        ),
        member_no_page=_condition_check("has_page IS NULL"),
        member_no_category=_condition_check("category_id IS NULL"),
        member_repeated=_duplicate_check(),
    )


def _run_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per named check, each given as a pair of aggregates: (rows checked, rows failed)."""
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(n_checked, F.lit(0)).alias("n_checked"),
            F.coalesce(n_failed, F.lit(0)).alias("n_failed"),
        )
        for name, (n_checked, n_failed) in checks.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _condition_check(failure_condition: str) -> tuple[Column, Column]:
    return F.count("*"), F.count_if(F.expr(failure_condition))


def _duplicate_check() -> tuple[Column, Column]:
    return F.sum("copies"), F.sum("copies") - F.count("*")


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _get_page_ids(wiki: Wiki) -> DataFrame:
    return wiki.page.select("page_id", F.lit(True).alias("has_page"))
