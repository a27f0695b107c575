"""Tests for per-source targets, block apportionment and source mixing."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from pagelag.llm import jobs
from pagelag.llm.mixing import (
    Recipe,
    build_mixed_texts,
    plan_mix,
    compute_word_allocation,
)
from tests.llm.corpora import (
    make_corpus,
    make_document,
    generate_prose,
    read_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_largest_partition_share,
    collect_sorted_rows,
    override_settings,
)

pytestmark = pytest.mark.usefixtures("without_python")


def compute_reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def make_three_source_corpus(spark):
    return make_corpus(
        spark,
        [
            make_document(
                i, generate_prose(i, 20 + i % 7).replace(" a ", "\na  "), "abc"[i % 3]
            )
            for i in range(90)
        ],
    )


def test_source_allocations_are_within_tolerance_of_targets(spark, corpus_dir):
    docs = read_rows(corpus_dir)
    source_sizes = Counter()
    allocated_words = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = compute_reference_targets(source_sizes)
    rows = jobs.source_mix(spark, corpus_dir).collect()
    expected = [
        (
            doc["doc_id"],
            len(split_words(doc["text"])),
            source_sizes[doc["source"]],
            float(targets[doc["source"]]),
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        allocated_words[row.source] += row.taken
    assert all(
        allocated_words[source] == pytest.approx(target, rel=0.01, abs=32)
        for source, target in targets.items()
    )


def test_quotas_match_sainte_lague_and_blocks_have_equal_size(spark):
    docs = make_three_source_corpus(spark)
    mix = plan_mix(
        docs,
        Recipe(
            (3, 1, 3),
            total_epochs=1.1,
            max_epochs=2,
            block_tokens=16,
            blocks_per_shard=10,
        ),
    )
    targets = [row.target for row in mix.sources.orderBy("source_no").collect()]
    block_counts, expected = [0, 0, 0], Counter()
    for block_index in range(round(sum(targets) / 16)):
        selected_source = max(
            range(3),
            key=lambda source: (
                round(targets[source] / (2 * block_counts[source] + 1), 9),
                -source,
            ),
        )
        block_counts[selected_source] += 1
        expected[block_index // 10, selected_source] += 1
    assert {
        (row.shard, row.source_no): row.n_blocks for row in mix.quotas.collect()
    } == expected

    texts = dict(docs.select("doc_id", "text").collect())
    blocks = defaultdict(list)
    position_counts = Counter()
    for chunk in build_mixed_texts(docs, mix).collect():
        positions = range(chunk.first_word, chunk.first_word + chunk.n_words)
        assert (
            split_words(chunk.text)
            == split_words(texts[chunk.doc_id])[positions.start : positions.stop]
        )
        assert chunk.text in texts[chunk.doc_id]
        blocks[chunk.shard, "abc".index(chunk.source), chunk.block] += split_words(
            chunk.text
        )
        position_counts.update(
            (chunk.source, chunk.doc_id, position) for position in positions
        )
    assert {len(words) for words in blocks.values()} == {16}
    assert Counter(key[:2] for key in blocks) == expected
    assert {(key[0], n) for key, n in position_counts.items()} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("c", 2),
    }


def test_duplicate_rows_each_produce_chunks(spark):
    docs = make_corpus(spark, [make_document(None, "a b c d e")] * 40)
    chunks = build_mixed_texts(
        docs, plan_mix(docs, Recipe((1,), block_tokens=4))
    ).collect()
    assert Counter(
        word for chunk in chunks for word in split_words(chunk.text)
    ) == dict.fromkeys("abcde", 40)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_three_source_corpus(spark)
    recipe = Recipe({"a": 1, "c": 1, None: 5}, total_epochs=0.3, block_tokens=8)
    baseline = collect_sorted_rows(compute_word_allocation(plan_mix(docs, recipe)))
    with override_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            collect_sorted_rows(
                compute_word_allocation(plan_mix(docs.repartition(5), recipe))
            )
            == baseline
        )
    assert (
        collect_sorted_rows(
            compute_word_allocation(plan_mix(docs, recipe._replace(seed=1)))
        )
        != baseline
    )
    assert not any(taken for *_, taken, source in baseline if source == "b")


def test_skewed_source_offsets_are_computed_across_partitions(
    spark, as_if_large, written, monkeypatch
):
    monkeypatch.setattr("pagelag.llm.mixing.release", lambda *_: None)
    source_expr = "if(id % 3 = 0, 'hot', string(id)) AS source"
    docs = spark.range(6000).selectExpr("id AS doc_id", "'a b c' AS text", source_expr)
    mix = plan_mix(docs, Recipe((3, 1, 2), block_tokens=3))
    offsets = [
        row.offset for row in mix.documents.filter("doc.source = 'hot'").collect()
    ]
    assert sorted(offsets) == list(range(0, 6000, 3))
    assert (
        get_largest_partition_share(
            next(df for df in written if "offset" in df.columns)
        )
        < 0.1
    )
