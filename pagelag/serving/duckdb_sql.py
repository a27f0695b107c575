"""Independent DuckDB SQL reference implementations of the serving jobs, over the tables in a data folder."""

from pagelag.plans import duckdb_sql as derived
from pagelag.plans.duckdb_sql import CATEGORY_REPORT, WIKI_CTES
from pagelag.schemas import BASE_TABLES, DERIVED_TABLES, LEDGER_TABLE, public_table_name


def _numeric_filter_sql(column: str) -> str:
    return f"""(params.{column} IS NULL OR regexp_full_match(params.{column}, ' *[+-]?[0-9]+ *')
        AND TRY_CAST(params.{column} AS BIGINT) = report.{column})"""


CATEGORY_LOOKUP = f"""
SELECT DISTINCT request_id, report.* FROM lookup_requests JOIN ({CATEGORY_REPORT}) report
    ON {_numeric_filter_sql("category_id")} AND {_numeric_filter_sql("category_rank")}
   AND (params.category_title IS NULL OR params.category_title = report.category_title)"""

NAMESPACE_ROLLUP = f"""WITH {WIKI_CTES}
SELECT page_namespace, page_is_redirect, count(*) AS n_pages, count(DISTINCT page_title) AS n_titles,
       sum(page_len)::BIGINT AS total_len, count(*) - count(page_day) AS n_undated, max(page_day) AS newest_day
FROM pages GROUP BY ROLLUP (page_namespace, page_is_redirect)"""

MAINTENANCE_LISTS = f"""WITH {WIKI_CTES},
named AS (SELECT page_id, page_namespace, page_title FROM pages)
SELECT 'orphan' AS list_name, * FROM named WHERE page_id NOT IN (SELECT target_id FROM edges)
UNION ALL SELECT 'dead_end', * FROM named WHERE page_id NOT IN (SELECT source_id FROM edges)
UNION ALL SELECT 'uncategorised', * FROM named WHERE page_id NOT IN (SELECT cl_from FROM wiki_categorylinks)"""

OLDER_THAN_CATEGORY = f"""WITH {WIKI_CTES}
SELECT cl_to AS category_title, page_id, page_day,
       (sum(day) OVER category - day * count(*) OVER category) / count(*) OVER category AS days_behind
FROM (SELECT DISTINCT cl_to, page_id, page_day, date_diff('day', DATE '2000-01-01', page_day) AS day
      FROM wiki_categorylinks JOIN pages ON cl_from = page_id WHERE page_day IS NOT NULL)
WINDOW category AS (PARTITION BY cl_to) QUALIFY days_behind > 0"""

TOUCH_TREND = f"""WITH {WIKI_CTES}
SELECT page_namespace, page_day, n_pages, (sum(n_pages) OVER by_day)::BIGINT AS n_pages_so_far,
       (sum(n_pages) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS n_pages_30_days,
       date_diff('day', lag(page_day) OVER by_day, page_day) AS days_since_previous
FROM (SELECT page_namespace, page_day, count(*) AS n_pages FROM pages WHERE page_day IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY page_namespace ORDER BY page_day)"""

DERIVED_CTES = ", ".join(
    f"{table} AS ({getattr(derived, table.upper())})" for table in DERIVED_TABLES
)


def _profile_table_sql(table: str) -> str:
    source_sql = (
        getattr(derived, table.upper()) if table in DERIVED_TABLES else f"FROM {table}"
    )
    return f"""
SELECT '{table}' AS table_name, column_name, position::INTEGER AS position,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       n_rows, n_rows - filled[position] AS n_nulls, different[position] AS n_distinct
FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE {source_sql})),
     (SELECT count(*) AS n_rows FROM ({source_sql})),
     (SELECT [*COLUMNS(*)] AS filled FROM (SELECT count(COLUMNS(*)) FROM ({source_sql}))),
     (SELECT [*COLUMNS(*)] AS different FROM (SELECT count(DISTINCT COLUMNS(*)) FROM ({source_sql})))"""


SERVED_CATALOG = " UNION ALL ".join(
    _profile_table_sql(public_table_name(table))
    for table in (*BASE_TABLES, LEDGER_TABLE, *DERIVED_TABLES)
)
