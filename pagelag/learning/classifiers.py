"""Binary classifiers for pages.

``is_holdout`` is a predicate on ``page_id``. Models train on the remaining pages and score the holdout
set, whose true labels are returned alongside the scores but never used to compute them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.graph.edges import build_link_graph
from pagelag.learning.features import PAGE_FEATURES, build_page_features
from pagelag.learning.logistic import fit_logistic
from pagelag.operators.joins import salted_join
from pagelag.plans.links import build_page_edges
from pagelag.plans.pages import (
    get_largest_categories,
    get_distinct_memberships,
    page_day,
)
from pagelag.plans.rules import STANDARD_RULES
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize
from pagelag.sources.tables import Wiki, create_small_dataframe

_SUGGESTION_COLUMNS = {
    "page_id": "bigint",
    "category_id": "bigint",
    "is_member": "boolean",
    "score": "double",
}
_DIRECTIONS = {"targets": "outgoing", "sources": "NOT outgoing"}


def predict_touch(
    wiki: Wiki, next_snapshot: DataFrame, is_holdout: Column
) -> DataFrame:
    """Return the ``probability`` that a page's date advances in the next snapshot, with the label ``was_touched``."""
    features = build_page_features(
        wiki.page, build_page_edges(wiki.page, wiki.pagelinks).distinct()
    )
    with_next_day = features.join(
        next_snapshot.select("page_id", page_day().alias("later_day")), "page_id"
    )
    examples = materialize(
        with_next_day.withColumn(
            "was_touched", F.col("later_day") > F.col("page_day")
        ).dropna()
    )
    model = fit_logistic(
        examples.filter(~is_holdout), list(PAGE_FEATURES), F.col("was_touched")
    )
    return examples.filter(is_holdout).select(
        "page_id", "was_touched", model.probability().alias("probability")
    )


def suggest_categories(wiki: Wiki, is_holdout: Column) -> DataFrame:
    """Return a ``score`` and the label ``is_member`` for each holdout page and each of the ten largest categories.

    Trains a one-vs-rest model per category. Its inputs are the page features and the category's share of
    the page's outgoing and incoming neighbours in the training set.
    """
    spark = wiki.page.sparkSession
    category_ids = [
        row.category_id
        for row in get_largest_categories(wiki.category, STANDARD_RULES.top_n).collect()
    ]
    if not category_ids:
        return create_small_dataframe(spark, [], _SUGGESTION_COLUMNS)
    label_exprs = [
        f"coalesce(array_contains(categories, {category_id}L), false)"
        for category_id in category_ids
    ]
    by_page = get_distinct_memberships(wiki, STANDARD_RULES.top_n).groupBy("page_id")
    ground_truth = wiki.page.select("page_id").join(
        by_page.agg(F.collect_list("category_id").alias("categories")),
        "page_id",
        "left",
    )

    edges = build_link_graph(wiki).edges
    neighbour_shares = _compute_neighbour_shares(
        edges, ground_truth.filter(~is_holdout), label_exprs
    )
    examples = materialize(
        build_page_features(wiki.page, edges)
        .join(neighbour_shares, "page_id", "left")
        .fillna(0.0)
        .join(ground_truth, "page_id")
    )
    fit_tasks = [
        partial(
            fit_logistic,
            examples.filter(~is_holdout),
            [*PAGE_FEATURES, *_share_column_names(i)],
            F.expr(label),
        )
        for i, label in enumerate(label_exprs)
    ]
    suggestions = (
        F.struct(
            F.lit(category_id).cast("bigint").alias("category_id"),
            F.expr(label).alias("is_member"),
            model.probability().alias("score"),
        )
        for category_id, label, model in zip(
            category_ids, label_exprs, run_in_parallel(spark, fit_tasks), strict=True
        )
    )
    return examples.filter(is_holdout).select(
        "page_id", F.inline(F.array(*suggestions))
    )


def _share_column_names(category_index: int) -> list[str]:
    return [
        f"share_{category_index}_of_{neighbour_type}" for neighbour_type in _DIRECTIONS
    ]


def _compute_neighbour_shares(
    edges: DataFrame, train_labels: DataFrame, label_exprs: list[str]
) -> DataFrame:
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (page_id, other, outgoing)"
    )
    neighbours = salted_join(
        bidirectional_edges, train_labels.toDF("other", "categories"), "other"
    )
    # Smooth by adding 1 to the denominator, so a single neighbour is weaker evidence than many that agree.
    share_columns = (
        F.expr(
            f"count_if({direction} AND {label}) / (count_if({direction}) + 1) AS {name}"
        )
        for i, label in enumerate(label_exprs)
        for name, direction in zip(
            _share_column_names(i), _DIRECTIONS.values(), strict=True
        )
    )
    return neighbours.groupBy("page_id").agg(*share_columns)
