"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint therefore emits every variant in its ball, and fingerprints that share a
variant are compared.

A ball of radius 2 has 2,081 variants, which would take more space than the document, so variants are expanded only
after the shuffle. The shuffle key, called a *cell*, is the variant XOR-folded into a few bits. Folding is linear, so
a ball maps to few cells, and each cell can derive the variants that belong to it from the fingerprint alone.
"""

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagelag.graph.components import compute_component_labels
from pagelag.llm.documents import DOC_KEY_COLUMN, document_key, select_documents
from pagelag.llm.tasks import apply_text_udf, concat_ranges
from pagelag.operators.joins import dimension_join
from pagelag.session import get_shuffle_partitions
from pagelag.sources.scratch import materialize, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The cell key is widened until the largest cell receives at most this many fingerprints.
MAX_CELL_FINGERPRINTS = 100_000
MIN_CELL_BITS = 11

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with only ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the smallest
    id in the connected component. Null and empty texts have fingerprint 0, which is matched like any other.
    Duplicate rows are each returned and counted. Null ids sort last, so ``component_id`` is null only if the group
    has no other id. Long texts are not truncated, empty input gives empty output, and other columns are ignored
    regardless of their names.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    members = dimension_join(fingerprints, groups, "fingerprint")
    return members.select(
        f"{DOC_KEY_COLUMN}.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`find_near_duplicate_groups`: the one with the smallest id."""
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    release(fingerprints)
    return select_documents(
        docs, groups.select(F.col("first").alias(DOC_KEY_COLUMN)).distinct()
    )


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Words are
    split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    return apply_text_udf(
        lambda texts: [_simhash(raw_text, shingle_words) for raw_text in texts],
        "bigint",
        text,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_fingerprints: int = MAX_CELL_FINGERPRINTS,
) -> DataFrame:
    """Return verified ``source``, ``target`` edges between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. Fingerprints that
    share a variant are connected to one representative rather than pairwise, and no edge is emitted twice.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "Ball hashing suits distances from 0 to 6; beyond them a ball has over 600,000 variants."
        )
    ball = _HammingBall(
        max_distance,
        max(
            MIN_CELL_BITS,
            get_shuffle_partitions(fingerprints.sparkSession).bit_length() + 2,
        ),
    )
    while (
        ball.cell_bits < 64
        and (load_ratio := _max_cell_load(fingerprints, ball) / max_cell_fingerprints)
        > 1
    ):
        ball = _HammingBall(
            max_distance, min(64, ball.cell_bits + math.ceil(math.log2(load_ratio)) + 1)
        )
    with_home_cell = fingerprints.select("fingerprint", ball.home_cell("fingerprint"))
    exploded = with_home_cell.select("fingerprint", ball.cells_around("home"))
    return exploded.groupBy("cell").applyInArrow(
        lambda cell: ball.links(cell), "source bigint, target bigint"
    )


class _HammingBall:
    """The XOR masks that generate a fingerprint's variants, sorted by the cell offset each one produces."""

    def __init__(self, max_distance: int, cell_bits: int):
        self.max_distance = max_distance
        self.cell_bits = cell_bits
        bit_combinations = (
            bits
            for n in range(math.ceil(max_distance / 2) + 1)
            for bits in combinations(range(64), n)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self._flips = flip_masks[np.argsort(self._fold(flip_masks))]
        self._steps = self._fold(self._flips)

    def home_cell(self, column: str) -> Column:
        parts = (
            F.shiftrightunsigned(column, shift)
            for shift in range(0, 64, self.cell_bits)
        )
        mask = F.shiftrightunsigned(F.lit(-1).cast("bigint"), 64 - self.cell_bits)
        return (
            reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(mask).alias("home")
        )

    def cells_around(self, home_column: str) -> Column:
        offsets_sql = ", ".join(
            f"{offset}L" for offset in np.unique(self._steps).view(np.int64)
        )
        return F.expr(
            f"explode(transform(array({offsets_sql}), step -> {home_column} ^ step)) AS cell"
        )

    def links(self, cell: pa.Table) -> pa.Table:
        """Connect the fingerprints that share a variant to the smallest one close enough to all of them.

        A close pair collides at several variants and is emitted only at one canonical variant. If a smaller
        fingerprint is the representative there, both are close to it and, by induction, connected through it.
        """
        variants, fingerprints = self._collisions(cell)
        is_far = np.bitwise_count(variants ^ fingerprints) > self.max_distance // 2
        order = np.lexsort((fingerprints, is_far, variants))
        variants = variants[order]
        fingerprints = fingerprints[order]
        representatives = fingerprints[np.searchsorted(variants, variants)]
        is_close = np.bitwise_count(representatives ^ fingerprints) <= self.max_distance
        is_edge = (
            (representatives < fingerprints)
            & is_close
            & (variants == self._meeting_point(representatives, fingerprints))
        )
        return pa.table(
            {
                "source": representatives[is_edge].view(np.int64),
                "target": fingerprints[is_edge].view(np.int64),
            }
        )

    def _collisions(self, cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of variants and fingerprints for the cell's variants emitted more than once."""
        fingerprints, cell_ids = (
            cell[name].to_numpy().view(np.uint64) for name in ("fingerprint", "cell")
        )
        cell_offsets = self._fold(fingerprints) ^ cell_ids
        starts = np.searchsorted(self._steps, cell_offsets, "left")
        counts = np.searchsorted(self._steps, cell_offsets, "right") - starts
        source_fingerprints = np.repeat(fingerprints, counts)
        variants = source_fingerprints ^ self._flips[concat_ranges(starts, counts)]
        sorted_variants = np.sort(variants)
        duplicates = np.unique(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        if not len(duplicates):
            return duplicates, duplicates
        is_collision = (
            duplicates.take(np.searchsorted(duplicates, variants), mode="clip")
            == variants
        )
        return variants[is_collision], source_fingerprints[is_collision]

    def _meeting_point(
        self, representatives: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        """Return each pair's canonical variant: the representative with the lowest differing bits flipped."""
        differing_bits = representatives ^ fingerprints
        for _ in range(self.max_distance // 2):
            differing_bits &= differing_bits - 1
        return fingerprints ^ differing_bits

    def _fold(self, values: np.ndarray) -> np.ndarray:
        parts = [values >> shift for shift in range(0, 64, self.cell_bits)]
        return np.bitwise_xor.reduce(parts) & np.uint64((1 << self.cell_bits) - 1)


def _max_cell_load(fingerprints: DataFrame, ball: _HammingBall) -> int:
    home_cell_counts = fingerprints.groupBy(ball.home_cell("fingerprint")).count()
    cell_loads = (
        home_cell_counts.select("count", ball.cells_around("home"))
        .groupBy("cell")
        .agg(F.sum("count").alias("load"))
    )
    return cell_loads.agg(F.max("load")).first()[0] or 0


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints, and each distinct fingerprint with its group's ``first`` document and size."""
    fingerprints = materialize(
        docs.select(
            document_key(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    nulls_last_key = F.struct(
        F.isnull(f"{DOC_KEY_COLUMN}.doc_id").alias("is_unnamed"), DOC_KEY_COLUMN
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("n_docs")
        )
    )
    edges = materialize(find_spanning_edges(nodes, max_distance))
    labels = compute_component_labels(edges)

    fingerprint_labels = labels.withColumnRenamed("node", "fingerprint")
    labeled_nodes = materialize(nodes.join(fingerprint_labels, "fingerprint"))
    component_stats = labeled_nodes.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("n_docs").alias("n_docs")
    )
    connected_nodes = dimension_join(
        labeled_nodes.select("fingerprint", "label"), component_stats, "label"
    ).drop("label")
    all_nodes = connected_nodes.unionByName(
        nodes.join(fingerprint_labels, "fingerprint", "left_anti")
    )
    groups = materialize(
        all_nodes.selectExpr(
            "fingerprint",
            f"first.{DOC_KEY_COLUMN} AS first",
            "n_docs AS component_size",
        )
    )
    release(nodes, edges, labels, labeled_nodes)
    return fingerprints, groups


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()
