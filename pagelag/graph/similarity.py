"""Page similarity by co-citation or shared link targets, and category similarity by shared members."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.functions.hashing import set_fingerprint
from pagelag.graph.edges import build_link_graph
from pagelag.operators.cooccurrence import shared_counts, top_cooccurring_items
from pagelag.operators.joins import salted_join
from pagelag.operators.numbering import add_row_numbers
from pagelag.plans.pages import get_distinct_memberships
from pagelag.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_cleanup,
)
from pagelag.sources.tables import Wiki

# Blocking uses one hash bucket for every this many targets that similar sets must share.
TARGETS_PER_CLASS = 6


@materialize_and_cleanup
def find_related_pages(wiki: Wiki, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-cited pages for each page, ranked by the number of sources linking to both."""
    related_pages = top_cooccurring_items(
        build_link_graph(wiki).edges.toDF("group", "item"), k
    )
    return related_pages.selectExpr(
        "item AS page_id", "position", "other AS related_page_id", "n_shared"
    )


@materialize_and_cleanup
def compute_category_overlap(wiki: Wiki) -> DataFrame:
    """Compute the shared member count and Jaccard similarity for each pair of overlapping categories."""
    memberships = materialize(
        get_distinct_memberships(wiki, None)
        .select("page_id", "category_id")
        .toDF("group", "item")
    )
    category_sizes = memberships.groupBy("item").count()
    pairs = pair_counts = materialize(shared_counts(memberships))
    for side in ("item", "other"):
        pairs = salted_join(
            pairs, category_sizes.toDF(side, f"{side}_size"), side, like=pair_counts
        )
    overlap = pairs.select(
        "item", "other", "n_shared", _jaccard("item_size", "other_size")
    )
    return overlap.withColumnsRenamed(
        {"item": "category_id", "other": "other_category_id"}
    )


@materialize_and_cleanup
def find_similar_pages(
    pagelinks: DataFrame, threshold: Fraction = Fraction(4, 5), min_targets: int = 5
) -> DataFrame:
    """Find all pairs of source pages whose target sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before the search. Candidates come from prefix filtering (Bayardo et al.,
    2007), which has no false negatives and keeps high-frequency targets out of the search. Overlap is then
    counted with joins, so a source's full target set is never collected into one row.
    """
    if threshold * min_targets <= 1:
        raise ValueError(
            "The threshold and min_targets must together demand at least two shared targets."
        )
    target_hash = F.xxhash64("pl_namespace", "pl_title").alias("target")
    links = materialize(
        pagelinks.select(F.col("pl_from").alias("page"), target_hash).distinct()
    )
    target_sets = materialize(_summarize_target_sets(links, min_targets))
    representative_links, n_links = materialize_with_count(
        salted_join(links, target_sets.filter("page = leader").drop("leader"), "page")
    )
    similar_pairs = verified_pairs = materialize(
        _verify_candidates(
            _generate_candidate_pairs(representative_links, n_links, threshold),
            representative_links,
            threshold,
        )
    )

    for side in ("page", "other"):
        similar_pairs = salted_join(
            similar_pairs,
            target_sets.select("leader", "page").toDF(side, f"{side}_copy"),
            side,
            like=verified_pairs,
        )
    near_duplicates = similar_pairs.select(
        F.least("page_copy", "other_copy").alias("page_id"),
        F.greatest("page_copy", "other_copy").alias("other_page_id"),
        "n_shared",
        _jaccard("size", "other_size"),
    )
    exact_duplicates = shared_counts(
        target_sets.select("leader", F.struct("size", "page")).toDF("group", "item")
    )
    return near_duplicates.union(
        exact_duplicates.select("item.page", "other.page", "item.size", F.lit(1.0))
    )


def _summarize_target_sets(links: DataFrame, min_targets: int) -> DataFrame:
    """Return each source's set ``size``, representative (``leader``) and 64-bit signature (``parity``).

    Sources with identical sets share a representative. Each target flips one bit of the signature, so the
    Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    target_sets = links.groupBy("page").agg(
        F.count("*").alias("size"),
        F.expr("bit_xor(shiftleft(1L, int(target & 63))) AS parity"),
        set_fingerprint("target").alias("fingerprint"),
    )
    target_sets = materialize(target_sets.filter(F.col("size") >= min_targets))
    representatives = target_sets.groupBy("fingerprint").agg(
        F.min("page").alias("leader")
    )
    return salted_join(target_sets, representatives, "fingerprint").drop("fingerprint")


def _generate_candidate_pairs(
    links: DataFrame, n_links: int, threshold: Fraction
) -> DataFrame:
    """Return pairs of sets that share a blocking key and pass the size and signature filters, smaller set first."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    pairs = shared_counts(materialize(_assign_blocking_keys(links, n_links, threshold)))
    min_differences = (
        "greatest(other.size - item.size, bit_count(item.parity ^ other.parity))"
    )
    candidates = pairs.filter(
        f"{min_differences} * {denominator + numerator} <= (item.size + other.size) * {denominator - numerator}"
    )
    return candidates.selectExpr(
        "item.page", "item.size", "other.page AS other", "other.size AS other_size"
    )


def _assign_blocking_keys(
    links: DataFrame, n_links: int, threshold: Fraction
) -> DataFrame:
    """Assign each set (``item``) a blocking key (``group``) per pair of prefix targets and compatible size band.

    A set of n targets shares at least ``threshold * n`` with any similar set. With targets ordered rarest first,
    the first m + 1 shared targets therefore fall within a prefix of length ``(1 - threshold) * n + m + 1`` in both
    sets. If targets are hashed into m buckets, two of those must share a bucket, so only pairs within a bucket are
    needed. The bucket count grows with the band, which keeps the number of keys per set proportional to its size.
    """
    target_frequencies = links.groupBy("target").agg(F.count("*").alias("popularity"))
    links_with_frequency = materialize(salted_join(links, target_frequencies, "target"))
    ranked_links = add_row_numbers(
        links_with_frequency,
        ["page"],
        [F.col("popularity"), F.col("target")],
        "place",
        n_links,
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    # A pair is matched in the size band of its smaller set, defined as the bit length of that set's size.
    bands = F.expr(f"explode(sequence(length(bin({min_overlap})), length(bin(size))))")
    n_buckets = f"greatest(1, shiftleft(1L, band - 1) * {numerator} div {denominator * TARGETS_PER_CLASS})"
    banded_links = ranked_links.filter("popularity > 1").withColumn("band", bands)
    prefix_links = banded_links.filter(
        f"place <= size - {min_overlap} + {n_buckets} + 1"
    )
    item = F.struct("size", "page", "parity").alias("item")
    buckets = prefix_links.groupBy(
        item, "band", F.expr(f"pmod(target, {n_buckets})")
    ).agg(F.sort_array(F.collect_list("target")).alias("targets"))
    first_targets = buckets.select(
        "item", "band", "targets", F.posexplode("targets").alias("i", "first")
    )
    target_pairs = first_targets.withColumn(
        "second", F.explode(F.slice("targets", F.col("i") + 2, F.size("targets")))
    )
    return target_pairs.select(
        F.xxhash64("band", "first", "second").alias("group"), "item"
    )


def _verify_candidates(
    candidates: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact overlap as ``n_shared``."""
    links = links.select("page", "target")
    smaller_set_links = salted_join(links, candidates, "page")
    shared_targets = salted_join(
        materialize(smaller_set_links),
        links.toDF("other", "target"),
        ["other", "target"],
    )
    overlaps = shared_targets.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_shared")
    )
    union_size = F.col("size") + F.col("other_size") - F.col("n_shared")
    return overlaps.filter(
        F.col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )


def _jaccard(size_col: str, other_size_col: str) -> Column:
    return (
        F.col("n_shared")
        / (F.col(size_col) + F.col(other_size_col) - F.col("n_shared"))
    ).alias("jaccard")
