"""Path and reachability queries on the link graph and the category tree."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pagelag.functions.dates import calendar_gap
from pagelag.graph.edges import (
    Graph,
    join_endpoint_labels,
    build_link_graph,
    reverse_edges,
)
from pagelag.graph.propagation import (
    shortest_path_lengths,
    longest_path_lengths,
    propagate,
    propagate_steps,
)
from pagelag.operators.joins import salted_join
from pagelag.operators.ranking import top_rows
from pagelag.plans.links import rename_link_columns
from pagelag.plans.pages import (
    category_size_order,
    select_dated_pages,
    get_largest_categories,
    select_memberships,
)
from pagelag.plans.rules import STANDARD_RULES
from pagelag.plans.staleness import compute_link_gaps, compute_wiki_staleness
from pagelag.schemas import CATEGORY_NAMESPACE
from pagelag.sources.scratch import materialize, materialize_and_cleanup
from pagelag.sources.tables import Wiki


def find_most_linked_node(edges: DataFrame) -> DataFrame:
    """Return the node with the highest in-degree, breaking ties by lowest id. The result is empty if there are no edges."""
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return in_degrees.orderBy(F.desc("count"), "node").limit(1)


def compute_link_distance(graph: Graph) -> DataFrame:
    """Return each page's distance in ``hops`` from the most linked page, and its predecessor on a shortest path."""
    fallback_start = graph.nodes.orderBy("node").limit(1).withColumn("count", F.lit(0))
    start = (
        find_most_linked_node(graph.edges)
        .union(fallback_start)
        .orderBy(F.desc("count"))
        .limit(1)
    )
    hops = shortest_path_lengths(graph.edges, materialize(start))
    shortest_path_edges = join_endpoint_labels(graph.edges, hops).filter(
        "target_label = source_label + 1"
    )
    predecessors = shortest_path_edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source")
    )
    return (
        graph.nodes.join(hops, "node", "left")
        .join(predecessors, "node", "left")
        .toDF("page_id", "hops", "via_page_id")
    )


def compute_indirect_staleness(wiki: Wiki, max_links: int = 3) -> DataFrame:
    """Return how many days each dated page lags behind the newest page within 1 to ``max_links`` hops."""
    backlinks = reverse_edges(build_link_graph(wiki).edges)
    dates = (
        select_dated_pages(wiki.page)
        .select("page_id", "page_last_modified")
        .toDF("node", "value")
        .dropna()
    )
    dates_by_step = dates.withColumn("step", F.lit(0))
    for step in range(1, max_links + 1):
        # Propagate only the latest date, so the cost scales with the number of links rather than paths.
        dates = propagate_steps(backlinks, dates, F.max)
        dates_by_step = dates_by_step.union(dates.withColumn("step", F.lit(step)))
    page_date, *latest_dates = (
        F.max(F.when(F.col("step") <= k, F.col("value"))) for k in range(max_links + 1)
    )
    lags = (
        calendar_gap(latest_date, page_date).alias(f"days_within_{k}")
        for k, latest_date in enumerate(latest_dates, 1)
    )
    return dates_by_step.groupBy(F.col("node").alias("page_id")).agg(*lags).dropna()


@materialize_and_cleanup
def compute_update_order(wiki: Wiki) -> DataFrame:
    """Assign each outdated page an update ``wave``, one later than its last prerequisite.

    A prerequisite is a newer link target that is itself outdated. Such links always point to a later date, so
    they form a DAG, and the wave is a longest-path length. ``after_page_id`` is the prerequisite in the latest
    wave, with ties broken by highest id.
    """
    gaps = compute_link_gaps(
        rename_link_columns(wiki.pagelinks), select_dated_pages(wiki.page)
    )
    dependencies = materialize(
        gaps.selectExpr("target_page_id AS source", "source_page_id AS target")
    )
    outdated_pages = materialize(dependencies.selectExpr("target AS node").distinct())
    edges = materialize(
        salted_join(dependencies, outdated_pages.toDF("source"), "source", "left_semi")
    )
    first_wave = outdated_pages.join(
        edges.selectExpr("target AS node").distinct(), "node", "left_anti"
    )
    waves = longest_path_lengths(edges, materialize(first_wave)).selectExpr(
        "node AS source", "value + 1 AS wave"
    )
    by_page = salted_join(edges, waves, "source").groupBy(F.col("target").alias("node"))
    prerequisite_stats = by_page.agg(
        F.count("*").alias("n"), F.max(F.struct("wave", "source")).alias("last")
    )
    return outdated_pages.join(prerequisite_stats, "node", "left").selectExpr(
        "node AS page_id",
        "coalesce(last.wave, 0) + 1 AS wave",
        "coalesce(n, 0) AS n_prerequisites",
        "last.source AS after_page_id",
    )


def build_category_tree_report(wiki: Wiki) -> DataFrame:
    """Report the size and most outdated page of each of the ten largest categories, including all nested subcategories.

    Each root category is assigned one bit of a bitmask, which is propagated to subcategories and their members.
    This traverses all ten trees at once, and overlaps and cycles produce no duplicate rows.
    """
    roots = materialize(
        top_rows(
            get_largest_categories(wiki.category),
            category_size_order(),
            STANDARD_RULES.top_n,
            "bit",
        )
    )
    members = select_memberships(wiki.categorylinks).withColumnRenamed(
        "category_title", "source"
    )
    category_pages = wiki.page.filter(F.col("page_namespace") == CATEGORY_NAMESPACE)
    subcategories = salted_join(
        members, category_pages.selectExpr("page_id", "page_title AS target"), "page_id"
    )
    seeds = roots.selectExpr(
        "category_title AS node", "shiftleft(1L, int(bit)) AS value"
    )
    category_masks = propagate(
        materialize(subcategories.select("source", "target").distinct()),
        seeds,
        F.bit_or,
    )

    page_masks = propagate_steps(
        members.withColumnRenamed("page_id", "target"), category_masks, F.bit_or
    ).toDF("page_id", "value")
    existing_pages = page_masks.join(wiki.page, "page_id", "left_semi")
    with_staleness = existing_pages.join(
        compute_wiki_staleness(wiki.page, wiki.pagelinks), "page_id", "left"
    )
    most_outdated = F.max(
        F.when(F.col("days_outdated").isNotNull(), F.struct("days_outdated", "page_id"))
    )
    page_stats = _group_by_bit(with_staleness).agg(
        F.count("*").alias("n_pages"), most_outdated.alias("worst")
    )
    category_counts = _group_by_bit(category_masks).agg(
        F.count("*").alias("n_categories")
    )
    return (
        roots.join(category_counts, "bit")
        .join(page_stats, "bit", "left")
        .fillna(0, "n_pages")
        .select(
            "category_id",
            "category_title",
            "n_categories",
            "n_pages",
            F.col("worst.page_id").alias("most_outdated_page_id"),
            "worst.days_outdated",
        )
    )


def _group_by_bit(bitmasks: DataFrame) -> GroupedData:
    exploded = bitmasks.withColumn(
        "bit", F.expr(f"explode(sequence(1L, {STANDARD_RULES.top_n}))")
    )
    return exploded.filter("bit_get(value, int(bit)) = 1").groupBy("bit")
