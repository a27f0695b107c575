"""DuckDB batch queries that define the expected final results of the streaming jobs."""

from pagelag.dumps.duckdb_sql import DUMP_CTES, dump_rows_sql
from pagelag.plans.duckdb_sql import WIKI_CTES
from pagelag.serving.duckdb_sql import CATEGORY_LOOKUP

LATEST_PAGES = f"""WITH {DUMP_CTES}
SELECT page_id, dump_date, page_namespace, page_title, page_touched FROM ({dump_rows_sql("page")})
WHERE page_id IS NOT NULL AND list_has_all(names, ['page_id', 'page_namespace', 'page_title', 'page_touched'])
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY dump_date DESC) = 1"""

LIVE_STALENESS = f"""WITH {WIKI_CTES}
SELECT page_id, days_outdated, newer_page_id, count(*) AS n_outdated_links
FROM staleness JOIN edges ON page_id = source_id WHERE gap > 0 GROUP BY ALL"""

CATEGORY_GROWTH = """
SELECT cl_to AS category_title, date_trunc('month', cl_timestamp)::DATE AS month_start,
       count(DISTINCT cl_from) AS n_added, count(DISTINCT cl_from) FILTER (cl_type = 'subcat') AS n_subcats
FROM wiki_categorylinks GROUP BY ALL"""

LOOKUP_TRAFFIC = f"""
SELECT requested_at::DATE AS request_day, hour(requested_at)::INTEGER AS request_hour, count(*) AS n_requests,
       count(*) FILTER (coalesce(params.category_id, params.category_title, params.category_rank) IS NULL)
           AS n_unfiltered,
       count(*) FILTER (n_rows IS NULL) AS n_empty, coalesce(sum(n_rows), 0)::BIGINT AS n_rows_served
FROM (SELECT DISTINCT * FROM lookup_requests)
LEFT JOIN (SELECT request_id, count(*) AS n_rows FROM ({CATEGORY_LOOKUP}) GROUP BY ALL) USING (request_id)
GROUP BY ALL"""
