"""Co-occurrence counts: the number of groups that two items share.

``members`` holds distinct (``group``, ``item``) rows. It is read several times, so materialize it if it is
expensive to compute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.hashing import set_fingerprint
from pagelag.operators.joins import salted_join
from pagelag.operators.ranking import top_per_group
from pagelag.session import get_shuffle_partitions
from pagelag.sources.scratch import materialize, materialize_with_count

# Approximate number of items collected into one block, regardless of the group's size.
BLOCK_SIZE = 256

# In a top-k search, groups with more items than this are pruned before pairs are generated.
SMALL_GROUP = 128


def shared_counts(members: DataFrame) -> DataFrame:
    """Return ``n_shared`` for each pair ``item`` < ``other`` that shares a group. Use only if all pairs are needed.

    Each group is split into blocks, and each pair of blocks (a tile) is a bounded unit of work that can run in any
    task. Counts are partially aggregated before the shuffle. If ``members`` has an ``asks`` column, it marks the
    query items and must be constant per item. Only pairs with at least one query item are then generated.
    """
    flagged = (
        members
        if "asks" in members.columns
        else members.withColumn("asks", F.lit(True))
    )
    # Blocks of query items are numbered first. Non-query blocks are never paired with each other.
    group_sizes = flagged.groupBy("group").agg(
        F.count("*").alias("count"),
        F.ceil(F.count_if("asks") / BLOCK_SIZE).alias("n_asking"),
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_SIZE).alias("n_silent"),
    )
    with_sizes = salted_join(
        flagged, group_sizes.filter("count > 1 AND n_asking > 0"), "group", like=members
    )
    block = F.expr(
        "if(asks, pmod(xxhash64(item), n_asking), n_asking + pmod(xxhash64(item), n_silent)) AS block"
    )
    n_replicas = F.expr("n_asking + if(asks, n_silent, 0) AS n")
    blocks = with_sizes.groupBy("group", n_replicas, block).agg(
        F.collect_list("item").alias("items")
    )
    replicas = blocks.withColumn("to", F.expr("explode(sequence(0, n - 1))")).select(
        "group",
        F.least("block", "to").alias("low"),
        F.greatest("block", "to").alias("high"),
        "items",
    )
    # Tiles are small but expand into many pairs, so set the partition count explicitly rather than by input size.
    repartitioned = replicas.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "low", "high"
    )
    tiles = repartitioned.groupBy("group", "low", "high").agg(
        F.collect_list("items").alias("sides")
    )
    # Hashing can leave a block empty, in which case its off-diagonal tiles produce no pairs.
    tiles = tiles.filter("low = high OR size(sides) = 2")
    pairs = tiles.selectExpr(
        "low < high AS across",
        "explode(sides[0]) AS one",
        "element_at(sides, -1) AS others",
    )
    pairs = pairs.selectExpr("across", "one", "explode(others) AS another").filter(
        "across OR one < another"
    )
    pair_key = F.least("one", "another").alias("item"), F.greatest(
        "one", "another"
    ).alias("other")
    return pairs.groupBy(*pair_key).agg(F.count("*").alias("n_shared"))


def top_cooccurring_items(
    members: DataFrame, k: int, small_group: int = SMALL_GROUP
) -> DataFrame:
    """Return the exact top ``k`` ``other`` items per ``item`` by ``n_shared``, breaking ties by lowest ``other``.

    Large groups count fully towards ``n_shared`` but are never expanded into all pairs. Items in the same set of
    large groups form an equivalence class (the ``kind`` column), so only the ``k + 1`` lowest items of each class,
    its representatives, can reach the top k through large groups alone. These are searched recursively. Every
    other result shares a small group with the item.

    An item's number of large groups is an upper bound on the count of any pair that shares only large groups. If
    its ``k``-th best count from the small-group pairs exceeds that bound, the item is resolved. Within a large
    group, only one item of each unresolved class is therefore paired, and only with the representatives.
    """
    flagged = (
        members
        if "asks" in members.columns
        else members.withColumn("asks", F.lit(True))
    )
    large_groups, n_large = materialize_with_count(
        members.groupBy("group").count().filter(F.col("count") > small_group)
    )
    if not n_large:
        return _top_k_per_item(_symmetrize_pairs(shared_counts(members)), k)

    large_members = materialize(
        salted_join(flagged, large_groups, "group", "left_semi", like=members)
    )
    class_key = F.struct(F.count("*").alias("n"), set_fingerprint("group")).alias(
        "kind"
    )
    items = materialize(
        large_members.groupBy("item").agg(class_key, F.max("asks").alias("asks"))
    )
    item_classes = items.drop("asks")
    representatives = materialize(
        top_per_group(item_classes, ["kind"], ["item"], k + 1, "place")
    )
    leaders = representatives.filter("place = 1").drop("place")

    small_group_counts = shared_counts(
        salted_join(members, large_groups, "group", "left_anti")
    )
    class_groups = salted_join(large_members, leaders, "item").select("kind", "group")
    total_counts = _add_large_group_counts(
        small_group_counts, members, item_classes, class_groups
    )
    small_group_top_k = materialize(_top_k_per_item(_symmetrize_pairs(total_counts), k))

    kth_counts = small_group_top_k.filter(F.col("position") == k).select(
        "item", "n_shared"
    )
    query_items = items.filter("asks").join(kth_counts, "item", "left")
    unresolved, n_unresolved = materialize_with_count(
        query_items.filter("kind.n >= coalesce(n_shared, 0)").select("item", "kind")
    )
    if not n_unresolved:
        return small_group_top_k

    unresolved_classes = unresolved.select(
        "kind", F.lit(1).alias("place"), F.lit(True).alias("asks")
    ).distinct()
    query_flags = (
        representatives.join(unresolved_classes, ["kind", "place"], "left")
        .fillna(False, "asks")
        .select("item", "asks")
    )
    pruned = materialize(salted_join(large_members.drop("asks"), query_flags, "item"))
    leader_top_k = (
        top_cooccurring_items(pruned, k, small_group * 4)
        .join(leaders, "item")
        .select("kind", "other", "n_shared")
    )
    class_candidates = leader_top_k.union(leaders.select("kind", "item", "kind.n"))
    large_group_candidates = (
        salted_join(unresolved, class_candidates, "kind")
        .filter("item <> other")
        .drop("kind")
    )
    candidates = small_group_top_k.drop("position").unionByName(large_group_candidates)
    return _top_k_per_item(
        candidates.groupBy("item", "other").agg(F.max("n_shared").alias("n_shared")), k
    )


def _add_large_group_counts(
    pairs: DataFrame,
    members: DataFrame,
    item_classes: DataFrame,
    class_groups: DataFrame,
) -> DataFrame:
    """Add the number of shared large groups to each pair's count, computing it once per pair of classes."""
    for side in ("item", "other"):
        # An item in many pairs is also in many groups, so sample the cheaper membership table for hot keys.
        pairs = salted_join(
            pairs,
            item_classes.toDF(side, f"{side}_kind"),
            side,
            "left",
            like=members.select("item").toDF(side),
        )
    # Class keys sort by group count, so the side with fewer groups is the one that is expanded.
    ordered_expr = "struct(least(item_kind, other_kind) AS fewer, greatest(item_kind, other_kind) AS more)"
    class_pair_expr = (
        f"if(item_kind IS NULL OR other_kind IS NULL, NULL, {ordered_expr}) AS kinds"
    )
    pairs = materialize(pairs.selectExpr("item", "other", "n_shared", class_pair_expr))
    affected = pairs.dropna()
    unaffected = pairs.filter("kinds IS NULL").drop("kinds")
    class_pairs = materialize(
        affected.select("kinds").distinct().withColumn("kind", F.col("kinds.fewer"))
    )
    expanded = materialize(
        salted_join(class_pairs, class_groups, "kind").withColumn(
            "kind", F.col("kinds.more")
        )
    )
    shared_groups = salted_join(expanded, class_groups, ["kind", "group"])
    with_counts = salted_join(
        affected, shared_groups.groupBy("kinds").count(), "kinds", "left"
    )
    return unaffected.union(
        with_counts.selectExpr("item", "other", "n_shared + coalesce(count, 0)")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "n_shared"
    )


def _top_k_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [F.desc("n_shared"), "other"], k, "position")
