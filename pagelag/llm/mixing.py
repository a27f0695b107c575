"""Mix sources according to target weights, producing shards of fixed-size token blocks.

Each source's documents are concatenated in a seeded random order, once per epoch, and split into blocks. Blocks are
apportioned by the Sainte-Laguë method: the next one goes to the source with the highest quotient
``target / (2 * allocated_blocks + 1)``. Every prefix of that sequence is a proportional apportionment, so splitting
it into shards gives each shard integer quotas close to the weights. Seeded sampling then selects the blocks that
fill the quotas.

Tokens are words. Only built-in Spark functions are used, and no step sorts a whole source, or all sources, in a
single task.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelag.functions.hashing import uniform_hash
from pagelag.llm.documents import (
    DOC_KEY_COLUMN,
    document_key,
    let,
    select_documents,
    word_count,
)
from pagelag.operators.joins import dimension_join
from pagelag.operators.numbering import add_row_numbers
from pagelag.session import get_shuffle_partitions
from pagelag.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

MAX_BLOCK_TOKENS = 2048
BLOCKS_PER_SHARD = 1024

# Unless set explicitly, the block size is halved until the smallest target spans this many blocks ...
MIN_BLOCKS_PER_SOURCE = 128
# ... or until the block count would exceed both this multiple of the document count and MIN_BLOCK_BUDGET.
MAX_BLOCKS_PER_DOCUMENT = 8
MIN_BLOCK_BUDGET = 1 << 16

_SLICES_PER_TASK = 8


class Recipe(NamedTuple):
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list that is assigned
    round-robin to the sources sorted by name, nulls last. A budget of ``total_epochs`` times the corpus size is
    divided by weight. Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed
    among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_epochs: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    block_tokens: int | None = None
    blocks_per_shard: int = BLOCKS_PER_SHARD


class MixPlan(NamedTuple):
    """The plan for a source mix. None of its DataFrames contains document text.

    ``sources``: ``source_no``, ``source``, ``source_size``, ``weight`` and ``target``.
    ``documents``: each input row's ``doc``, ``source_no``, ``size`` and word ``offset`` within its source.
    ``quotas``: ``n_blocks`` for each ``shard`` and ``source_no``.
    ``pieces``: word ranges (``first_word``, ``n_words``) of a ``doc``, with their ``epoch``, ``shard`` and ``block``.
    """

    block_tokens: int
    sources: DataFrame
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, recipe: Recipe) -> MixPlan:
    """Assign word ranges of documents to shards. The plan is deterministic for the same rows and recipe.

    A null text has size 0 and contributes nothing. A null source is treated like any other source. Duplicate rows
    are counted separately. A source with weight 0 contributes nothing, and if the others cannot fill the budget
    within their caps, the mix is smaller. Ties between quotients go to the earlier source. A long text spans
    multiple blocks. Empty input gives an empty plan, and columns other than ``doc_id``, ``text`` and ``source`` are
    ignored regardless of their names.
    """
    weight = _source_weight(recipe.weights)
    doc_sizes = materialize(
        docs.select(
            _key(), F.struct("source").alias("of"), word_count("text").alias("size")
        )
    )
    weighted_sources = _aggregate_weighted_sources(doc_sizes, weight)
    source_cap = F.col("source_size") * float(recipe.max_epochs)
    sources, totals = materialize_with_metrics(
        weighted_sources.withColumn(
            "target",
            F.least(
                source_cap,
                F.col("weight") * _solve_words_per_weight(weighted_sources, recipe),
            ),
        ),
        tokens=F.sum(F.round("target").cast("bigint")),
        smallest=F.min(F.nullif(F.col("target"), F.lit(0.0))),
        n_docs=F.sum("n_docs"),
    )
    block_tokens = recipe.block_tokens or _compute_block_size(**totals)

    with_source_no = dimension_join(
        doc_sizes, sources.select(F.struct("source").alias("of"), "source_no"), "of"
    ).drop("of")
    with_position = with_source_no.withColumn(
        "position", uniform_hash(DOC_KEY_COLUMN, seed=recipe.seed)
    )
    documents = materialize(
        _exclusive_prefix_sum(
            with_position, ["source_no"], DOC_KEY_COLUMN, F.col("size"), "offset"
        )
    )
    release(doc_sizes, weighted_sources)

    available_blocks = F.floor(F.col("source_size") * recipe.max_epochs / block_tokens)
    block_counts = sources.withColumns(
        {"ideal_blocks": F.col("target") / block_tokens, "n_blocks": available_blocks}
    )
    # A capped source cannot supply its final partial block, and that shortfall must not be reallocated to the others.
    (total_blocks,) = block_counts.agg(
        F.expr("sum(cast(least(ideal_blocks, n_blocks) AS decimal(28, 9)))")
    ).first()
    blocks = _enumerate_blocks(block_counts)
    quotas = materialize(
        _apportion_shard_quotas(
            blocks, round(total_blocks or 0), recipe.blocks_per_shard
        )
    )
    sampled_blocks = _sample_blocks(blocks, quotas, block_tokens, recipe)
    pieces = _split_into_blocks(
        documents, sources, recipe.max_epochs, block_tokens
    ).join(sampled_blocks, ["source_no", "block"])
    return MixPlan(block_tokens, sources.drop("n_docs"), documents, quotas, pieces)


def compute_word_allocation(plan: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    ``taken`` is the number of words sampled from the row, including repeats across epochs.
    """
    join_keys = ["source_no", "offset", "size", DOC_KEY_COLUMN]
    sampled_counts = plan.pieces.groupBy(*join_keys).agg(
        F.sum("n_words").alias("taken")
    )
    joined = dimension_join(
        plan.documents.join(sampled_counts, join_keys, "left"),
        plan.sources,
        "source_no",
        like=plan.documents,
    )
    return joined.select(
        f"{DOC_KEY_COLUMN}.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def build_mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed dataset: one row per piece, with its document's columns and its slice of the ``text``.

    Adds ``shard``, ``block`` (numbered within the source), ``epoch``, ``first_word`` and ``n_words``.
    """
    piece_struct = F.struct("shard", "block", "epoch", "first_word", "n_words")
    # Duplicate rows have distinct offsets, so each collected list is bounded by the pieces of a single text.
    pieces_by_row = (
        plan.pieces.groupBy(DOC_KEY_COLUMN, "offset")
        .agg(F.collect_list(piece_struct).alias("shard"))
        .drop("offset")
    )
    selected_docs = select_documents(docs, pieces_by_row, _key())

    def add_piece_texts(words: Column) -> Column:
        def slice_text(piece: Column) -> Column:
            return F.array_join(
                F.slice(
                    words,
                    (piece["first_word"] + 1).cast("int"),
                    piece["n_words"].cast("int"),
                ),
                "",
            )

        return F.transform(
            "shard", lambda piece: piece.withField("text", slice_text(piece))
        )

    # The pieces column is named after one of its own fields, so it cannot collide with a pass-through column.
    exploded = selected_docs.withColumn(
        "shard",
        F.explode(
            let(F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), add_piece_texts)
        ),
    )
    return exploded.withColumns(
        {name: F.col("shard")[name] for name in exploded.schema["shard"].dataType.names}
    )


def _key() -> Column:
    return document_key("source")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A recipe needs weights, and none may be negative.")
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_no") % len(values)]
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in zip(weights, values)
    )
    return F.coalesce(*cases, F.lit(0.0))


def _aggregate_weighted_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    source_sizes, n_sources = materialize_with_count(
        doc_sizes.groupBy("of.source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
    )
    numbered = add_row_numbers(
        source_sizes, [], [F.isnull("source"), F.col("source")], "source_no", n_sources
    )
    weighted = materialize(
        numbered.withColumn("source_no", F.col("source_no") - 1).withColumn(
            "weight", weight
        )
    )
    release(source_sizes)
    return weighted


def _solve_words_per_weight(sources: DataFrame, recipe: Recipe) -> float:
    """Find the words per unit of weight by water-filling: raise it until uncapped sources use the remaining budget."""
    level = 0.0
    while True:
        is_capped = (
            F.col("source_size") * float(recipe.max_epochs) <= F.col("weight") * level
        ).alias("is_full")
        groups = (
            sources.groupBy("weight", is_capped)
            .agg(F.count("*"), F.sum("source_size"))
            .collect()
        )
        uncapped_weight = math.fsum(
            weight * n for weight, capped, n, _ in groups if not capped
        )
        remaining_words = recipe.total_epochs * sum(size for *_, size in groups)
        remaining_words -= recipe.max_epochs * sum(
            size for weight, capped, _, size in groups if capped and weight
        )
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            return level
        level = remaining_words / uncapped_weight


def _compute_block_size(
    tokens: int | None, smallest: float | None, n_docs: int | None
) -> int:
    size = MAX_BLOCK_TOKENS
    while smallest and size > 1 and size * MIN_BLOCKS_PER_SOURCE > smallest:
        if 2 * tokens > size * max(MAX_BLOCKS_PER_DOCUMENT * n_docs, MIN_BLOCK_BUDGET):
            break
        size //= 2
    return size


def _enumerate_blocks(sources: DataFrame) -> DataFrame:
    """Return one row per full ``block`` a source can supply. Block ranges are repartitioned before being exploded."""
    n_partitions = get_shuffle_partitions(sources.sparkSession)
    active_sources = sources.filter("target > 0 AND n_blocks > 0")
    step = F.least(
        F.ceil(F.col("n_blocks") / (_SLICES_PER_TASK * n_partitions)), F.lit(100_000)
    )
    ranges = active_sources.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1, step))
    )
    block = F.explode(
        F.sequence("first", F.least(F.col("first") + step, "n_blocks") - 1)
    ).alias("block")
    return ranges.repartition(n_partitions, "source_no", "first").select(
        "source_no", "source_size", "ideal_blocks", block
    )


def _apportion_shard_quotas(
    blocks: DataFrame, total_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate ``total_blocks`` blocks to the highest quotients, and count them per shard and source."""
    quotient = F.col("ideal_blocks") / (2 * F.col("block") + 1)
    # The position decreases as the quotient increases, and spreads the allocated blocks fairly evenly below 2/3.
    candidates = blocks.select(
        "source_no", "block", (1 / (1 + quotient)).alias("position")
    )
    allocated = _exclusive_prefix_sum(
        candidates, [], "source_no", F.lit(1), "seat"
    ).filter(F.col("seat") < total_blocks)
    shard = F.floor(F.col("seat") / blocks_per_shard).alias("shard")
    return allocated.groupBy(shard, "source_no").agg(
        F.count("*").alias("n_blocks"), F.min("block").alias("n_earlier")
    )


def _sample_blocks(
    blocks: DataFrame, quotas: DataFrame, block_tokens: int, recipe: Recipe
) -> DataFrame:
    """Fill the quotas with each source's blocks in a seeded random order, exhausting one epoch before the next."""
    epoch = F.floor(F.col("block") * block_tokens / F.col("source_size"))
    position = (
        epoch + uniform_hash("source_no", "block", seed=recipe.seed)
    ) / math.ceil(recipe.max_epochs)
    candidates = blocks.select("source_no", "block", position.alias("position"))
    slot_rank = F.explode(
        F.sequence("n_earlier", F.col("n_earlier") + F.col("n_blocks") - 1)
    ).alias("turn")
    ranked_blocks = _exclusive_prefix_sum(
        candidates, ["source_no"], "block", F.lit(1), "turn"
    )
    # Spark estimates the size of exploded rows from their input and might broadcast them, so hint a sort-merge join.
    quota_slots = quotas.select("shard", "source_no", slot_rank).hint("merge")
    return (
        ranked_blocks.join(quota_slots, ["source_no", "turn"])
        .drop("turn")
        .hint("merge")
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, max_epochs: float, block_tokens: int
) -> DataFrame:
    with_source_size = dimension_join(
        documents.filter("size > 0"),
        sources.select("source_no", "source_size"),
        "source_no",
    )
    doc_epochs = with_source_size.withColumn(
        "epoch", F.explode(F.lit(list(range(max(1, math.ceil(max_epochs))))))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    first_block, last_block = (
        F.floor(word_offset / block_tokens)
        for word_offset in (start, start + F.col("size") - 1)
    )
    pieces = doc_epochs.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    first_word = F.greatest(F.col("block") * block_tokens - start, F.lit(0))
    end_word = F.least((F.col("block") + 1) * block_tokens - start, F.col("size"))
    return pieces.withColumns(
        {"first_word": first_word, "n_words": end_word - first_word}
    ).drop("source_size")


def _exclusive_prefix_sum(
    df: DataFrame, keys: list[str], tiebreaker: str, value: Column, output_col: str
) -> DataFrame:
    """Replace ``position`` (from 0 to 1) with the sum of ``value`` over the preceding rows in the same group.

    Positions are bucketed into slices. Each slice is summed independently and then offset by the total of the
    preceding slices.
    """
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumn("slice", F.floor(F.col("position") * n_slices))

    def sum_preceding(
        column: Column, partition_cols: list[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(column).over(window))

    slice_totals = sliced.groupBy(*keys, "slice").agg(F.sum(value).alias("total"))
    slice_offsets = slice_totals.select(
        *keys, "slice", sum_preceding(F.col("total"), keys, "slice").alias("shift")
    )
    local_sums = sliced.withColumn(
        output_col, sum_preceding(value, [*keys, "slice"], "position", tiebreaker)
    )
    global_sums = local_sums.join(
        slice_offsets.hint("merge"), [*keys, "slice"]
    ).withColumn(output_col, F.col(output_col) + F.col("shift"))
    return global_sums.drop("position", "slice", "shift")
