"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from pagelag.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
}

_STOP_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that"]
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu", "bre", "dan"]


def generate_prose(seed, n_words):
    """Generate random prose-like text. Texts from different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, source="site", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus(spark, texts):
    """Build a documents DataFrame from row tuples or plain texts. Plain texts use their index as ``doc_id``."""
    rows = [
        text if isinstance(text, tuple) else make_document(i, text)
        for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def make_edge_case_tables():
    """Build tables with nulls in every column, empty and very long texts, unusual whitespace and duplicate rows and IDs."""
    passage = generate_prose("passage", 70)
    footer = "Accept all cookies"
    benchmark_text = generate_prose("item", 25)
    documents = [
        make_document(i, f"{generate_prose(i, 60)}\n {footer}\r\n\n", f"site{i}")
        for i in range(12)
    ]
    documents += [
        *(
            make_document(20, None),
            make_document(21, ""),
            make_document(22, " \t\n\x0b\x0c\r"),
            make_document(23, "Word"),
        ),
        make_document(
            24, f"{generate_prose(24, 30)} {passage}", source=None, lang=None
        ),
        make_document(
            -5,
            f"\n{passage}\t{generate_prose(25, 9)} non breaking İ 😀\x1c\x85 nul\0byte",
        ),
        *[
            make_document(
                26, f"{generate_prose(26, 80)} {benchmark_text.title()}, Short item!"
            )
        ]
        * 3,
        *(
            make_document(27, generate_prose(27, 55)),
            make_document(27, f"{generate_prose(28, 55)} {passage}"),
            make_document(28, generate_prose(27, 55)),
        ),
        *(
            make_document(None, f"{passage} {generate_prose(29, 40)}"),
            make_document(None, None, None, None),
        ),
        make_document(2**40, f"{generate_prose(30, 12_000)} {passage}\n{footer}"),
        make_document(31, "spam " * 300),
        make_document(
            32,
            "spam " * 120
            + f'😀 Token = "{"ab12" * 8}" AKIA{"Z" * 16} <b>|</b>\nx\nx\n \n ',
        ),
    ]
    benchmark = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, "short ITEM"),
        (None, generate_prose(3, 12)),
        (4, None),
        (5, "?!"),
        (10, benchmark_text),
    ]
    large_html = "<p>é</p>" * 111 + "x"
    larger_html = "<p>" + generate_prose(1, 50_000)
    pages = [(i, f"https://example.com/{i}", large_html) for i in (3, 9, 5)] + [
        (9, "https://example.com/9", large_html)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (6, "http://[bad/ x\r\nWARC-Type: y", large_html[:-1]),
        (7, "é", large_html[:-1]),
    ]
    pages += [
        (None, None, large_html),
        (8, "https://example.com/8", larger_html),
        (4, "u", "WARC/1.1\r\n\r\nPK\x05\x06"),
    ]
    return {"documents": documents, "benchmark": benchmark, "pages": pages}


def write_tables(folder, **tables):
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, "int64" if data_type == "bigint" else data_type)
            for column, data_type in columns.items()
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), os.path.join(folder, f"{name}.parquet")
        )
    return str(folder)


def read_rows(folder, table="documents"):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
