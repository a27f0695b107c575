"""Link recommendation based on the targets that other pages in the same topic link to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.graph.communities import compute_community_labels
from pagelag.graph.edges import Graph, compute_degrees
from pagelag.operators.joins import salted_join
from pagelag.operators.numbering import replicate_rows, add_row_numbers
from pagelag.operators.ranking import descending_sort_key, top_per_group
from pagelag.sources.scratch import materialize, materialize_with_count

# Minimum number of pages in a topic that must link to a target for it to enter the topic's ranking.
MIN_SUPPORT = 2

# Number of top entries per ranking collected into an array. Pages that need more join on one row per rank.
LISTED_PLACES = 1000


def suggest_links(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` new link targets for each page with at least one outgoing link.

    Topics are communities in the link graph. Candidates are the topic's frequent targets, ordered by link
    count, followed by all pages, ordered by in-degree. A page with d links excludes at most d + 1
    entries of a ranking, so reading the first d + 1 + k gives its exact top k over all pages.
    """
    # Merged communities score higher in modularity but mix topics.
    topics = compute_community_labels(graph.edges, merge=False)
    pages = materialize(
        graph.nodes.join(compute_degrees(graph.edges), "node", "left")
        .fillna(0)
        .join(topics, "node", "left")
    )
    entries, n_entries = materialize_with_count(
        _build_ranking_entries(graph.edges, pages)
    )
    ranked = materialize(
        add_row_numbers(
            entries,
            ["ranking"],
            [descending_sort_key("count"), F.col("target")],
            "place",
            n_entries,
        )
    )
    sources = pages.filter("n_out > 0").select(
        F.col("node").alias("source"),
        _topic_ranking_key(),
        (F.col("n_out") + 1 + k).alias("depth"),
    )
    hubs = sources.filter(F.col("depth") > LISTED_PLACES)
    hub_ids, n_hubs = materialize_with_count(hubs.select("source"))
    if not n_hubs:
        return _top_k_from_arrays(sources, graph.edges, ranked, k)
    non_hub_edges = salted_join(graph.edges, hub_ids, "source", "left_anti")
    hub_edges = salted_join(graph.edges, hub_ids, "source", "left_semi")
    non_hub_suggestions = _top_k_from_arrays(
        sources.filter(F.col("depth") <= LISTED_PLACES), non_hub_edges, ranked, k
    )
    return non_hub_suggestions.union(
        _top_k_from_rank_rows(hubs, hub_edges, ranked, n_entries, k)
    )


def _top_k_from_arrays(
    sources: DataFrame, edges: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` unlinked targets from the topic and global ranking arrays, shuffling one row per page."""
    sorted_targets = F.expr(
        "sort_array(collect_list(struct(place, target))).target AS head"
    )
    top_entries = ranked.filter(F.col("place") <= LISTED_PLACES)
    global_targets = (
        top_entries.filter(F.col("ranking") == _global_ranking_key())
        .agg(sorted_targets)
        .scalar()
    )
    adjacency_lists = sources.join(
        edges.groupBy("source").agg(F.collect_list("target").alias("targets")), "source"
    )
    candidates = salted_join(
        adjacency_lists,
        top_entries.groupBy("ranking").agg(sorted_targets),
        "ranking",
        "left",
        like=sources,
    )
    prefixes = (
        F.slice(targets, 1, F.col("depth").cast("int"))
        for targets in (F.coalesce("head", F.array()), global_targets)
    )
    top_k = F.slice(
        F.array_except(F.concat(*prefixes), F.array_append("targets", F.col("source"))),
        1,
        k,
    )
    exploded = candidates.select("source", top_k.alias("best")).select(
        "source", F.posexplode("best")
    )
    return exploded.selectExpr(
        "source AS page_id", "pos + 1 AS position", "col AS suggested_page_id"
    )


def _top_k_from_rank_rows(
    sources: DataFrame, edges: DataFrame, ranked: DataFrame, n_entries: int, k: int
) -> DataFrame:
    """Select the top ``k`` unlinked targets using one row per rank, for pages with too many links to collect."""
    # Spark estimates the size of exploded rows from their input and might broadcast them, so hint a sort-merge join.
    ranked_targets = salted_join(
        _get_required_ranks(sources, ranked).hint("merge"), ranked, ["ranking", "place"]
    )
    new_links = ranked_targets.filter("source <> target").join(
        edges, ["source", "target"], "left_anti"
    )
    priority = F.col("place") + F.when(
        F.col("ranking") == _global_ranking_key(), n_entries
    ).otherwise(0)
    candidates = new_links.groupBy("source", "target").agg(
        F.min(priority).alias("priority")
    )
    top_k = top_per_group(candidates, ["source"], ["priority"], k, "position")
    return top_k.selectExpr(
        "source AS page_id", "int(position) AS position", "target AS suggested_page_id"
    )


def _build_ranking_entries(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``ranking``, ``target`` and link ``count`` for each topic's frequent targets and for all pages globally."""
    topic_links = salted_join(
        edges,
        pages.select(F.col("node").alias("source"), _topic_ranking_key()),
        "source",
    )
    frequent_targets = (
        topic_links.groupBy("ranking", "target")
        .count()
        .filter(F.col("count") >= MIN_SUPPORT)
    )
    return frequent_targets.union(pages.select(_global_ranking_key(), "node", "n_in"))


def _get_required_ranks(sources: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ranks each ``source`` needs per ``ranking``, adding global ranks only if its topic's is too short."""
    with_ranking_size = salted_join(
        sources, entries.groupBy("ranking").count(), "ranking", "left"
    )
    topic_only = F.array("ranking")
    topic_and_global = F.array("ranking", _global_ranking_key())
    rankings = F.explode(
        F.when(F.col("count") >= F.col("depth"), topic_only).otherwise(topic_and_global)
    )
    return replicate_rows(
        with_ranking_size.select("source", "depth", rankings.alias("ranking")),
        F.col("depth"),
        "place",
    )


def _topic_ranking_key() -> Column:
    return F.struct("community").alias("ranking")


def _global_ranking_key() -> Column:
    """Return the global ranking's key: a null community, wrapped in a struct to make it a null-safe join key."""
    return F.struct(F.lit(None).cast("bigint").alias("community"))
