"""Builders for small test wikis. All pages, dumps, index pages and requests here are synthetic."""

import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagelag.schemas import BASE_TABLES, DEFAULT_WIKI, INPUT_TABLES

LOOKUP_PARAMETERS = ("category_id", "category_title", "category_rank", "days_outdated")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    INPUT_TABLES["lookup_requests"]["params"]: pa.struct(
        [(name, pa.string()) for name in LOOKUP_PARAMETERS]
    ),
}
_MYSQL_TYPES = {
    "bigint": "bigint(20) unsigned NOT NULL",
    "int": "int(11) NOT NULL DEFAULT 0",
    "double": "double",
    "string": "varbinary(255) DEFAULT NULL",
    "binary": "varbinary(230)",
    "timestamp_ntz": "timestamp NOT NULL",
}
_ESCAPES = str.maketrans(
    {"\\": r"\\", "'": r"\'", "\0": r"\0", "\n": r"\n", "\r": r"\r", "\x1a": r"\Z"}
)


def page(
    page_id, title, touched="20200101000000", namespace=0, redirect=0, length=1000
):
    return (
        page_id,
        namespace,
        title,
        touched,
        redirect,
        1.2e-05,
        None,
        length,
        "wikitext",
    )


def make_pagelink(source_id, title, namespace=0, source_namespace=0):
    return (source_id, source_namespace, namespace, title)


def category(category_id, title, page_count):
    return (category_id, title, page_count, 0, 0)


def make_categorylink(
    page_id, title, sort_key=b"KEY", added_at=datetime(2020, 1, 1), link_type="page"
):
    return (page_id, title, sort_key, added_at, link_type)


def write_table(path, table, rows):
    columns = INPUT_TABLES[table]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_dir(folder, **tables):
    """Write the input tables as Parquet files. Omitted tables are written empty; those set to ``None`` are skipped."""
    for table in INPUT_TABLES:
        if (rows := tables.get(table, [])) is not None:
            write_table(Path(folder) / f"{table}.parquet", table, rows)
    return str(folder)


def make_graph_wiki(edges, extra_pages=(), redirect_ids=()):
    """Build page and pagelink rows from a list of ``(source id, target id)`` edges."""
    page_ids = sorted({node for edge in edges for node in edge} | set(extra_pages))
    return {
        "wiki_page": [
            page(i, f"P{i}", redirect=int(i in redirect_ids)) for i in page_ids
        ],
        "wiki_pagelinks": [
            make_pagelink(source_id, f"P{target_id}") for source_id, target_id in edges
        ],
    }


def to_sql_literal(value):
    if value is None:
        return "NULL"
    if isinstance(value, bytes):
        return f"0x{value.hex().upper()}" if value else "''"
    if isinstance(value, str | datetime):
        return f"'{str(value).translate(_ESCAPES)}'"
    return repr(value)


def make_dump_lines(table, rows, columns=None, per_line=7):
    """Return the lines of a SQL dump of a base table. ``columns`` selects the columns and their order."""
    schema_columns = list(BASE_TABLES[table])
    columns = columns or schema_columns
    tuples = [
        "("
        + ",".join(to_sql_literal(row[schema_columns.index(name)]) for name in columns)
        + ")"
        for row in rows
    ]
    return [
        "-- a dump made up for the tests",
        f"DROP TABLE IF EXISTS `{table}`;",
        f"CREATE TABLE `{table}` (",
        *(f"  `{name}` {_MYSQL_TYPES[BASE_TABLES[table][name]]}," for name in columns),
        f"  PRIMARY KEY (`{schema_columns[0]}`)",
        ") DEFAULT CHARSET=binary;",
        "",
        *(
            f"INSERT INTO `{table}` VALUES {','.join(tuples[start : start + per_line])};"
            for start in range(0, len(tuples), per_line)
        ),
    ]


def cut_short(lines):
    """Truncate the last line of a dump to simulate an interrupted download."""
    return [*lines[:-1], lines[-1][:-9]]


def make_archive_rows(table, dump_date, lines, wiki=DEFAULT_WIKI):
    """Convert a dump to rows of the ``dump_lines`` archive table."""
    return [
        (f"{wiki}-latest-{table}.sql.gz", dump_date, 10 * line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def write_landing_dump(landing_dir, table, dump_date, lines, wiki=DEFAULT_WIKI):
    """Write a dump as a gzipped file in the landing directory. Lines may be text or raw bytes."""
    path = Path(landing_dir) / dump_date.isoformat() / f"{wiki}-latest-{table}.sql.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    encoded_lines = (
        line if isinstance(line, bytes) else line.encode() for line in lines
    )
    path.write_bytes(gzip.compress(b"".join(line + b"\n" for line in encoded_lines)))
    return str(path)


def make_index_page(wiki=DEFAULT_WIKI, **dump_dates):
    """Build an HTML directory listing of table dumps, each with a date or arbitrary text in its place.

    Each entry is preceded by a similarly named RSS entry that the parser should not match.
    """
    entries = []
    for table, dump_date in dump_dates.items():
        file_name = f"{wiki}-latest-{table}.sql.gz"
        date_text = (
            dump_date.strftime("%d-%b-%Y") if isinstance(dump_date, date) else dump_date
        )
        entries.append(
            f'<a href="{file_name}-rss.xml">{file_name}-rss.xml</a> 28-Dec-2030 10:11   700'
        )
        entries.append(
            f'<a href="{file_name}">{file_name}</a>   {date_text} 10:11   4096'
        )
    return "<html><pre>\n" + "\n".join(entries) + "\n</pre></html>"


def make_golden_wiki():
    pages = [
        (1, 0, "Atom", "20191231235959", ["Science"]),
        (2, 0, "Boson", "20200101000000", ["Science"]),
        (3, 0, "Cell", "20200301120000", ["Science", "Quiet"]),
        (4, 0, "Dynasty", "20200110080000", ["History"]),
        (5, 0, "Empire", "20200120010000", ["History"]),
        (6, 0, "Feudalism", "20200120230000", ["History"]),
        (7, 0, "Gouache", "20200201000000", ["Art"]),
        (8, 0, "L'été_(1890)", "20200201120000", ["Art"]),
        (9, 0, "Ink", "20200206000000", ["Art"]),
        (10, 0, "Jazz", "20200401000000", ["Music"]),
        (11, 0, "Key", "20200403000000", ["Music"]),
        (12, 1, "Key", "20200421000000", ["Quiet"]),
        (13, 0, "Lost", "20200701000000", ["Tiny"]),
        (14, 0, "Nowhere", "20100101000000", []),
    ]
    link_targets = {
        1: ["Boson", "Lost", "Missing"],
        2: ["Cell", "Dynasty"],
        3: ["Atom"],
        4: ["Empire", "Feudalism"],
        5: ["Feudalism"],
        7: ["Ink"],
        8: ["Ink"],
        9: ["Ink"],
        10: ["Key"],
        14: ["Cell"],
    }
    category_sizes = {
        "Science": 500,
        "Quiet": 400,
        "History": 300,
        "Art": 200,
        "Music": 100,
    }
    category_sizes |= {f"Empty_{i}": 100 - i for i in range(6, 11)} | {"Tiny": 1}
    pagelinks = [
        make_pagelink(source_id, title)
        for source_id, titles in link_targets.items()
        for title in titles
    ]
    return {
        "wiki_page": [
            page(i, title, touched, namespace)
            for i, namespace, title, touched, _ in pages
        ],
        "wiki_pagelinks": [*pagelinks, make_pagelink(3, "Atom", namespace=1)],
        "wiki_category": [
            category(i, title, size)
            for i, (title, size) in enumerate(category_sizes.items(), 1)
        ],
        "wiki_categorylinks": [
            make_categorylink(row[0], title) for row in pages for title in row[-1]
        ],
    }


EDGE_CASE_TITLES = [
    "Hub",
    "hub",
    "é",
    "e\u0301",
    "a),(b",
    "x');",
    "NULL",
    "",
    "it's",
    "b\\",
    "c\\n",
    "東京",
    "𐍈",
    "～",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "202306",
    "00000000000000",
    "00000101000000",
    "20230230120000",
    "2023-05-01 10:",
]
EDGE_CASE_SORT_KEYS = [
    None,
    b"",
    b"A\x00\n\t\x1a'\"\\",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    "\u2028é𐍈".encode(),
    b"NULL",
]
EDGE_CASE_NUMBERS = [
    "",
    " 2 ",
    "03",
    "+1",
    "-1",
    "2abc",
    "3.4",
    "3.0",
    "9" * 25,
    "0" * 30 + "2",
    "1\n",
    "\t1",
    "٣",
]


def make_edge_case_wiki(seed, n_pages=120):
    rng = random.Random(seed)
    base_tables = _make_edge_case_tables(rng, n_pages)
    return {
        **{f"wiki_{table}": rows for table, rows in base_tables.items()},
        "wiki_pagelinks": _add_skewed_duplicates(rng, base_tables["pagelinks"]),
        "wiki_categorylinks": _add_skewed_duplicates(rng, base_tables["categorylinks"]),
        "table_dates": [
            ("page", date(2024, 2, 1)),
            ("page", date(2024, 3, 1)),
            ("page", None),
            ("pagelinks", None),
            ("categorylinks", date(2024, 4, 1)),
            ("Category", date(2030, 1, 1)),
        ],
        "dump_lines": _add_skewed_duplicates(
            rng, _make_edge_case_dumps(rng, base_tables)
        ),
        "dump_index": _add_skewed_duplicates(rng, _make_edge_case_polls(rng)),
        "lookup_requests": _add_skewed_duplicates(rng, _make_edge_case_lookups(rng)),
    }


def _add_skewed_duplicates(rng, rows):
    """Add duplicates and shuffle the rows. One row makes up about a third of the result to simulate data skew."""
    rows_with_duplicates = [
        *rows,
        *rng.choices(rows, k=len(rows) // 5),
        *[rng.choice(rows)] * (len(rows) // 2),
    ]
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_page_touched(rng):
    touched_date = date(2023, 12, 20) + timedelta(
        days=rng.choice([0, 11, 12, 12, 40, 71, 72])
    )
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.12
        else f"{touched_date:%Y%m%d}{rng.choice(['', '996100'])}"
    )


def _make_edge_case_tables(rng, n_pages):
    titles = [*EDGE_CASE_TITLES, *(f"T{i}" for i in range(n_pages // 3))]
    page_keys = [(namespace, title) for title in titles for namespace in (0, 1, 14)]
    page_ids = rng.sample(
        [*range(1, 2 * n_pages), *range(2**33, 2**33 + 20)], n_pages + 5
    )
    pages = [
        page(
            i,
            title,
            _random_page_touched(rng),
            namespace,
            int(rng.random() < 0.3),
            rng.choice([0, 250, 2**40]),
        )
        for i, (namespace, title) in zip(
            page_ids,
            [page_keys[0], *rng.sample(page_keys[1:], n_pages - 1)],
            strict=False,
        )
    ]
    pages[0] = page(page_ids[0], "Hub", "20240101000000")
    redirect_ids = {row[0] for row in pages if row[4]}
    pagelinks = []
    for source_id in page_ids:
        n_links = rng.choice(
            [0, 1, 1, 1, 1, 2] if source_id in redirect_ids else [0, 2, 5, 9]
        )
        targets = (
            page_keys
            if source_id == page_ids[0]
            else rng.sample(page_keys[1:], n_links)
        )
        hub_targets = [page_keys[0]] if 2 < len(targets) < len(page_keys) else []
        pagelinks += [
            make_pagelink(source_id, title, namespace, source_id % 2)
            for namespace, title in targets + hub_targets
        ]
    categorylinks = [
        make_categorylink(
            page_id,
            title,
            rng.choice(EDGE_CASE_SORT_KEYS),
            datetime(2024, 1, 31, 23, 59, 59)
            + timedelta(seconds=rng.choice([0, 1, 3_292_201])),
            rng.choice(["page", "subcat", "file"]),
        )
        for page_id in page_ids
        for title in dict.fromkeys(
            rng.sample(["Hub"] * 6 + titles[:22], rng.choice([0, 1, 1, 2, 4]))
        )
    ]
    category_sizes = [70, *rng.choices([-2, 0, 5, 5, 30], k=18)]
    categories = [
        category(i + 1, title, category_sizes[i])
        for i, title in enumerate([*titles[:18], "Unused"])
    ]
    return {
        "page": pages,
        "pagelinks": pagelinks,
        "category": categories,
        "categorylinks": categorylinks,
    }


def _make_edge_case_dumps(rng, base_tables):
    def sample_rows(rows):
        return [row for row in rows if rng.random() < 0.9]

    def make_updated_pages():
        touched_pages = [
            (*row[:3], _random_page_touched(rng), *row[4:]) if row[0] % 3 == 0 else row
            for row in base_tables["page"]
        ]
        renamed_pages = [
            (*row[:2], f"Moved_{row[0]}", *row[3:]) if rng.random() < 0.05 else row
            for row in touched_pages
        ]
        return [*sample_rows(renamed_pages), page(2**34, "Brand_new", "20240330000000")]

    march_date = date(2024, 3, 20)
    april_date = date(2024, 4, 1)
    corrupt_date = date(2024, 4, 20)
    pagelinks = [
        *sample_rows(base_tables["pagelinks"]),
        *(make_pagelink(row[0], "Brand_new") for row in base_tables["page"][:9]),
    ]
    categories = [
        category(row[0], row[1], rng.randrange(-1, 9))
        for row in sample_rows(base_tables["category"])
    ]
    # The 20 April dumps are intentionally corrupt: truncated file, missing CREATE TABLE, wrong column count.
    malformed_inserts = [
        "INSERT INTO `category` VALUES (1,'a',1,1,1),(2,'b');",
        "INSERT INTO `category` VALUES (1,'a');",
    ]
    return [
        *make_archive_rows(
            "page", date(2024, 2, 1), make_dump_lines("page", make_updated_pages())
        ),
        *make_archive_rows(
            "page",
            date(2024, 3, 10),
            make_dump_lines("page", make_updated_pages(), per_line=500),
        ),
        *make_archive_rows(
            "page",
            march_date,
            make_dump_lines(
                "page", make_updated_pages(), list(BASE_TABLES["page"])[:5]
            ),
        ),
        *make_archive_rows(
            "page",
            april_date,
            make_dump_lines(
                "page", make_updated_pages(), list(BASE_TABLES["page"])[::-1]
            ),
        ),
        *make_archive_rows(
            "page",
            corrupt_date,
            cut_short(make_dump_lines("page", make_updated_pages()[:30])),
        ),
        *make_archive_rows(
            "page",
            date(2024, 4, 21),
            make_dump_lines("page", make_updated_pages(), ["page_id", "page_title"]),
        ),
        *make_archive_rows("pagelinks", march_date, make_dump_lines("pagelinks", [])),
        *make_archive_rows(
            "pagelinks",
            april_date,
            make_dump_lines("pagelinks", pagelinks, per_line=40),
        ),
        *make_archive_rows(
            "pagelinks", corrupt_date, make_dump_lines("pagelinks", pagelinks[:20])[3:]
        ),
        *make_archive_rows(
            "category",
            april_date,
            make_dump_lines(
                "category", categories, ["cat_pages", "cat_id", "cat_title"]
            ),
        ),
        *make_archive_rows(
            "category",
            corrupt_date,
            make_dump_lines("category", categories) + malformed_inserts,
        ),
        *make_archive_rows(
            "category",
            date(2024, 4, 25),
            make_dump_lines("category", categories[:2]),
            wiki="olddemowiki",
        ),
        *make_archive_rows(
            "categorylinks",
            april_date,
            make_dump_lines("categorylinks", sample_rows(base_tables["categorylinks"])),
        ),
    ]


def _make_edge_case_polls(rng):
    date_values = [
        date(2024, 3, 1),
        date(2024, 3, 20),
        date(2024, 4, 20),
        "01-APR-2024",
        "31-Feb-2024",
        "-",
        "25-apr-2024",
    ]
    polls = []
    for fetch_id in range(1, 41):
        wiki = rng.choice([DEFAULT_WIKI, DEFAULT_WIKI, "olddemowiki", "demo.iki"])
        dump_dates = {
            table: rng.choice(date_values)
            for table in BASE_TABLES
            if rng.random() < 0.8
        }
        concatenated_html = make_index_page(wiki, **dump_dates) + make_index_page(
            page=date(2024, 4, 22)
        )
        html = rng.choice(
            [
                None,
                "<h1>503</h1>",
                concatenated_html,
                *[make_index_page(wiki, **dump_dates)] * 5,
            ]
        )
        polls.append(
            (
                fetch_id,
                wiki,
                datetime(2024, 3, 1) + timedelta(days=rng.randrange(20)),
                html,
            )
        )
    last_fetched_at = datetime(2024, 4, 30, 2, 30, 0, 123456)
    return [
        *polls,
        (41, DEFAULT_WIKI, last_fetched_at, None),
        (
            2**33,
            DEFAULT_WIKI,
            last_fetched_at,
            make_index_page(**dict.fromkeys(BASE_TABLES, date(2024, 4, 1))),
        ),
    ]


def _make_edge_case_lookups(rng):
    def random_numeric_param():
        return rng.choice(
            [None, None, None, str(rng.randrange(12)), rng.choice(EDGE_CASE_NUMBERS)]
        )

    def random_params():
        # The last title simulates a SQL injection attempt.
        title = rng.choice(
            [None] * 20 + EDGE_CASE_TITLES + ["Hub ", "%", "x' OR '1'='1"]
        )
        params = dict(
            zip(
                LOOKUP_PARAMETERS,
                [
                    random_numeric_param(),
                    title,
                    random_numeric_param(),
                    random_numeric_param(),
                ],
                strict=True,
            )
        )
        return None if rng.random() < 0.1 else params

    start_time = datetime(2024, 3, 9, 22)
    return [
        (i, start_time + timedelta(minutes=rng.randrange(600)), random_params())
        for i in range(300)
    ]
