"""Tests for Wu-Manber search and the benchmark contamination report."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pagelag.llm import duckdb_sql, jobs
from pagelag.llm.decontamination import drop_contaminated, find_contamination
from pagelag.llm.documents import read_corpus
from pagelag.llm.wu_manber import WindowMatcher, WordStream
from pagelag.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
)
from tests.support import assert_matches_sql, get_physical_plans

# The two long words share their length, prefix and suffix, so their hashes collide.
WORD_LISTS = st.lists(
    st.sampled_from(["a", "b", "é", "12345678x12345678", "12345678y12345678"]),
    max_size=14,
)


def test_report_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, corpus_dir),
        corpus_dir,
        duckdb_sql.BENCHMARK_CONTAMINATION,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(WORD_LISTS, max_size=5),
    st.lists(WORD_LISTS, max_size=30),
    st.integers(1, 7),
)
def test_search_matches_brute_force(items, texts, window):
    expected = {
        (text_index, start, start + n, item_index)
        for item_index, words in enumerate(items)
        if (n := min(window, len(words)))
        for item_start in range(len(words) - n + 1)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + n] == words[item_start : item_start + n]
    }
    matcher = WindowMatcher([" ".join(words).encode() for words in items], window)
    matches = matcher.find(WordStream([", ".join(words).encode() for words in texts]))
    assert {
        (text_index, start, end, item_index)
        for text_index, start, end, item_indices in matches
        for item_index in item_indices
    } == expected


def test_search_skips_most_positions(monkeypatch):
    matcher = WindowMatcher([generate_prose(1, 500).encode()], 10)
    stream = WordStream([generate_prose(2, 20_000).encode()])
    probe_counts = []
    original_hash = stream.hash
    monkeypatch.setattr(
        stream,
        "hash",
        lambda starts, n: probe_counts.append(len(starts)) or original_hash(starts, n),
    )
    assert list(matcher.find(stream)) == []
    assert sum(probe_counts) < 20_000 / 5


def test_reports_spans_and_item_ids_and_drops_contaminated_documents(spark):
    item = generate_prose(1, 12)
    docs = make_corpus(
        spark,
        [
            f"Zero one: {item.upper().replace('É', 'é')}!",
            " ".join(item.split()[:9]),
            None,
        ],
    )
    benchmark = create_small_dataframe(spark, [(9, item), (10, item)], BENCHMARK_SCHEMA)
    result = find_contamination(docs, benchmark)
    assert "Exchange" not in get_physical_plans([result])
    rows = collect_by_doc_id(result)
    assert (rows[0].hit_spans, rows[0].item_ids, rows[1].n_hit) == (
        [(2, 14)],
        ["10", "9"],
        0,
    )
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id > 0").collect()
    )


def test_multi_block_benchmark_matches_single_block(spark, odd_corpus_dir):
    docs = read_corpus(spark, odd_corpus_dir)
    benchmark = read_corpus(spark, odd_corpus_dir, "benchmark")
    single_block_df = find_contamination(docs, benchmark)
    multi_block_df = find_contamination(docs, benchmark, max_block_bytes=300)
    assert "Join" in get_physical_plans([multi_block_df])
    assert sorted(map(repr, single_block_df.collect())) == sorted(
        map(repr, multi_block_df.collect())
    )
