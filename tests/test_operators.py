"""Tests for the generic operators on skewed inputs, where one key holds at least a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagelag.operators import cooccurrence, edit_distance, joins, numbering
from pagelag.operators.changes import (
    apply_changes,
    build_changeset,
    compare_by_key,
    symmetric_difference,
)
from pagelag.operators.joins import dimension_join, salted_join, skew_join
from pagelag.operators.ranking import (
    first_distinct_rows,
    filter_max_per_group,
    top_per_group,
)
from pagelag.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    bounded_edit_distance,
    get_executed_plan,
    get_largest_partition_share,
    collect_sorted_rows,
    override_settings,
    spy,
)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 15 = 1 THEN NULL ELSE string(id % 1999) END AS key"
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        key_expr, "xxhash64(id) AS value", "id % 7 AS score"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("max_rows", [1, 60_000, 10**12])
def test_row_numbers_match_window_function_for_any_sample_size(
    as_if_large, skewed, keys, max_rows
):
    order = [F.col("score"), F.col("value")]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert_same_rows(
        numbering.add_row_numbers(skewed, keys, order, "n", max_rows).collect(),
        expected_df.collect(),
    )


def test_row_numbering_splits_hot_key_across_partitions(as_if_large, skewed):
    assert (
        get_largest_partition_share(
            numbering.add_row_numbers(skewed, ["key"], [F.col("value")], "n", 60_000)
        )
        < 0.08
    )


def test_row_numbering_plan_stays_small_with_many_shuffle_partitions(
    spark, as_if_large, skewed, capsys
):
    with override_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        numbering.add_row_numbers(
            skewed, ["key"], [F.col("value")], "n", 10**12
        ).explain()
    assert len(capsys.readouterr().out) < 50_000


def test_replicate_rows_splits_large_count_across_partitions(spark):
    replicated_df = numbering.replicate_rows(
        create_small_dataframe(spark, [(1,), (10_000,), (95_001,)], {"n": "int"}),
        F.col("n"),
        "i",
    )
    assert collect_sorted_rows(replicated_df) == [
        (n, i) for n in (1, 10_000, 95_001) for i in range(1, n + 1)
    ]
    assert get_largest_partition_share(replicated_df) < 0.5


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(as_if_large, skewed):
    key_counts_df = skewed.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").max("value", "count")
        for joined_df in (
            skewed.join(key_counts_df, "key"),
            skew_join(skewed, key_counts_df, "key"),
        )
    )
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_same_rows(skew_join_df.collect(), plain_join_df.collect())
    assert get_largest_partition_share(skew_join(skewed, key_counts_df, "key")) < 0.1


@pytest.mark.parametrize(
    "columns", [["key", "value"], ["key"]], ids=["hot_key", "identical_rows"]
)
def test_salted_join_splits_hot_key_without_adaptive_execution(
    spark, as_if_large, skewed, columns
):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_largest_partition_share(
                salted_join(
                    skewed.select(columns), skewed.groupBy("key").count(), "key"
                )
            )
            < 0.12
        )


@pytest.mark.parametrize("join", [skew_join, salted_join, dimension_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_match_plain_join(as_if_large, skewed, join, how):
    lookup_df = (
        skewed.filter("(key IS NULL OR length(key) < 4) AND score < 2")
        .selectExpr("key", "score AS n")
        .distinct()
    )
    assert_same_rows(
        join(skewed, lookup_df, "key", how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(("n_keys", "is_broadcast"), [(100, True), (50_000, False)])
def test_dimension_join_broadcasts_only_within_threshold(spark, n_keys, is_broadcast):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_executed_plan(
            dimension_join(spark.range(60_000), spark.range(n_keys), "id")
        )
    assert ("Broadcast" in plan) == is_broadcast


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("order", [["key", "value"], ["key", "score"], ["key"]])
def test_first_distinct_rows_match_full_sort(skewed, order):
    df = skewed.select(*order)
    assert first_distinct_rows(df, order, 5000).collect() == df.distinct().orderBy(
        *order
    ).take(5000)


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(skewed, ["key"], ["value"], 3, "position")
    )


def test_filter_max_per_group_matches_anti_self_join(skewed):
    df = skewed.dropna().filter("pmod(value, 20) = 0")
    has_lower_score = F.expr("a.key = b.key AND a.score < b.score")
    max_score_rows = (
        df.alias("a").join(df.alias("b"), has_lower_score, "left_anti").collect()
    )
    tie_counts = Counter(row.key for row in max_score_rows)
    assert_same_rows(
        filter_max_per_group(df, ["key"], "score").collect(),
        [(*row, tie_counts[row.key]) for row in max_score_rows],
    )


def make_random_groups(spark, seed, sizes):
    rng = random.Random(seed)
    groups = [sorted(rng.sample(range(max(sizes) + 20), size)) for size in sizes]
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    return (
        create_small_dataframe(spark, members, {"group": "int", "item": "bigint"}),
        pair_counts,
    )


def test_shared_counts_handles_groups_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 3)
    members_df, pair_counts = make_random_groups(spark, 0, [150, 40, 4, 4, 3, 2, 1])
    assert_same_rows(
        cooccurrence.shared_counts(members_df).collect(),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


@pytest.mark.parametrize(
    "sizes",
    [[400, 300, 90, 30, 30, 9, *[4] * 40, 1], [500], [20] * 5 + [6] * 90],
    ids=len,
)
def test_top_cooccurring_items_are_exact_without_pairing_large_groups(spark, sizes):
    members_df, pair_counts = make_random_groups(spark, 1, sizes)
    candidates_by_item = defaultdict(list)
    for (item, other), n in pair_counts.items():
        candidates_by_item[item].append((-n, other))
        candidates_by_item[other].append((-n, item))
    expected = [
        (item, other, -negated_count, rank)
        for item, candidates in candidates_by_item.items()
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_same_rows(
        cooccurrence.top_cooccurring_items(members_df, 3, small_group=8).collect(),
        expected,
    )


def test_shared_counts_skips_pairs_without_a_query_item(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 3)
    members_df, pair_counts = make_random_groups(spark, 0, [150, 40, 4, 2, 1])
    expected = [
        (a, b, n) for (a, b), n in pair_counts.items() if a % 10 == 0 or b % 10 == 0
    ]
    assert_same_rows(
        cooccurrence.shared_counts(
            members_df.selectExpr("*", "item % 10 = 0 AS asks")
        ).collect(),
        expected,
    )


def test_large_groups_are_not_paired_when_small_groups_determine_ranking(
    spark, monkeypatch
):
    """Every item is in five cliques of four, and in two large groups that overlap irregularly."""
    rng = random.Random(2)
    members = [
        (100 + item // 4 * 5 + copy, item) for item in range(400) for copy in range(5)
    ]
    members += [
        (group, item) for item in range(400) for group in rng.sample(range(12), 2)
    ]
    n_pairs = spy(
        monkeypatch, cooccurrence, "shared_counts", lambda pairs_df: pairs_df.count()
    )
    top_items = cooccurrence.top_cooccurring_items(
        create_small_dataframe(spark, members, {"group": "int", "item": "int"}), 3, 8
    ).collect()
    assert len(top_items) == 1200 and all(
        row.item // 4 == row.other // 4 for row in top_items
    )
    assert n_pairs == [600]


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark, as_if_large):
    with override_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = joins._get_hot_keys(
            spark.range(80_000).selectExpr("id % 800 AS key"), ["key"]
        )
    assert {n_salts: len(keys) for n_salts, keys in hot_keys.items()} == {512: 800}


@pytest.mark.parametrize("pairs_per_text", [1000, 2])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, pairs_per_text):
    monkeypatch.setattr(edit_distance, "PAIRS_PER_TEXT", pairs_per_text)
    rng = random.Random(3)

    def make_random_title():
        letters = "".join(rng.choices("aAé😀", k=rng.randrange(6)))
        return rng.choice(["{}", "List_of_{}", "{}_in_art"]).format(letters)

    queries, texts = (
        {(rng.randrange(2), make_random_title()) for _ in range(250)} for _ in range(2)
    )
    input_dfs = (
        create_small_dataframe(spark, rows, {"scope": "int", "text": "string"})
        for rows in (queries, texts)
    )
    expected = [
        (s, a, b, n)
        for s, a in queries
        for scope, b in texts
        if s == scope and (n := bounded_edit_distance(a, b, 2)) <= 2
    ]
    assert_same_rows(edit_distance.edit_distance_join(*input_dfs).collect(), expected)


def test_applying_changeset_produces_new_state(spark):
    schema = {"id": "int", "text": "string"}
    old_df = create_small_dataframe(
        spark, [(1, "same"), (2, None), (3, None), (4, "a"), (5, None)], schema
    )
    new_df = create_small_dataframe(
        spark, [(1, "same"), (2, None), (3, ""), (4, "A"), (6, None)], schema
    )
    comparison_df = compare_by_key(old_df, new_df, ["id"])
    actions = [
        action
        for _, action in collect_sorted_rows(comparison_df.select("id", "action"))
    ]
    assert actions == ["keep", "keep", "update", "update", "delete", "insert"]
    assert collect_sorted_rows(
        apply_changes(old_df, build_changeset(comparison_df, ["id"]), ["id"])
    ) == collect_sorted_rows(new_df)
    assert collect_sorted_rows(
        symmetric_difference(old_df.union(old_df), new_df).filter("id > 4")
    ) == [(5, None, "removed"), (6, None, "added")]
