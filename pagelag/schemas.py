"""Names and schemas of the tables that the jobs read and write."""

from collections.abc import Mapping

DEFAULT_WIKI = "demowiki"

# Schemas of the four tracked tables, keyed by the names used in dumps, index pages and the ledger.
BASE_TABLES = {
    "page": {
        "page_id": "bigint",
        "page_namespace": "int",
        "page_title": "string",
        "page_touched": "string",
        "page_is_redirect": "int",
        "page_random": "double",
        "page_links_updated": "string",
        "page_len": "bigint",
        "page_content_model": "string",
    },
    "pagelinks": {
        "pl_from": "bigint",
        "pl_from_namespace": "int",
        "pl_namespace": "int",
        "pl_title": "string",
    },
    "category": {
        "cat_id": "bigint",
        "cat_title": "string",
        "cat_pages": "bigint",
        "cat_subcats": "bigint",
        "cat_files": "bigint",
    },
    "categorylinks": {
        "cl_from": "bigint",
        "cl_to": "string",
        "cl_sortkey": "binary",
        "cl_timestamp": "timestamp_ntz",
        "cl_type": "string",
    },
}

# Columns required to build the derived tables. A dump missing any of them cannot be loaded.
REQUIRED_COLUMNS = {
    "page": ("page_id", "page_namespace", "page_title", "page_touched"),
    "pagelinks": ("pl_from", "pl_from_namespace", "pl_namespace", "pl_title"),
    "category": ("cat_id", "cat_title", "cat_pages"),
    "categorylinks": ("cl_from", "cl_to"),
}

DERIVED_TABLES = (
    "page_metadata",
    "page_links",
    "page_staleness",
    "category_candidates",
    "category_report",
)

# The load log. ``date_inserted`` is the date of the dump, not the date it was loaded.
LEDGER_TABLE = "table_dates"

CATEGORY_NAMESPACE = 14


def public_table_name(table: str) -> str:
    """Return the table name used in data folders and SQL, where base tables are prefixed with ``wiki_``."""
    return f"wiki_{table}" if table in BASE_TABLES else table


# Schemas of all tables in a data folder, each stored as ``<name>.parquet``.
INPUT_TABLES = {
    **{public_table_name(table): columns for table, columns in BASE_TABLES.items()},
    LEDGER_TABLE: {"table_name": "string", "date_inserted": "date"},
    "dump_index": {
        "fetch_id": "bigint",
        "wiki_name": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "dump_lines": {
        "file_name": "string",
        "dump_date": "date",
        "line_no": "bigint",
        "line_text": "string",
    },
    "lookup_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "params": (
            "struct<category_id:string,category_title:string,category_rank:string,days_outdated:string>"
        ),
    },
    "sql_requests": {"request_id": "bigint", "sql_text": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
