"""Independent DuckDB SQL reference implementations of the refresh jobs, over the tables in a data folder."""

from collections.abc import Callable

from pagelag.dumps.duckdb_sql import (
    DUMP_CTES,
    LISTING_CTES,
    dump_rows_sql,
    latest_valid_date_sql,
    rows_for_date_sql,
)
from pagelag.plans.duckdb_sql import CATEGORY_REPORT, LARGEST_GAPS
from pagelag.schemas import BASE_TABLES

LEDGER_DATES = (
    "SELECT table_name, max(date_inserted) AS ledger_date FROM table_dates GROUP BY ALL"
)

POLL_CTES = f"""{LISTING_CTES},
ledger AS ({LEDGER_DATES}),
tracked AS (SELECT unnest({list(BASE_TABLES)}) AS table_name),
statuses AS (
    SELECT fetch_id, table_name, listed_date, ledger_date,
           CASE WHEN listed_date IS NULL THEN 'unlisted'
                WHEN ledger_date IS NULL OR listed_date > ledger_date THEN 'stale'
                ELSE 'current' END AS status
    FROM (SELECT fetch_id, unnest({list(BASE_TABLES)}) AS table_name FROM polls WHERE wiki_name = 'demowiki')
    LEFT JOIN listing USING (fetch_id, table_name) LEFT JOIN ledger USING (table_name)),
latest AS (
    SELECT * FROM statuses WHERE fetch_id = (
        SELECT fetch_id FROM polls WHERE wiki_name = 'demowiki'
        ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1))"""


def reloaded_ctes(dump_date_sql: Callable[[str], str]) -> str:
    """Build ``new_<table>`` CTEs from the dump dated ``dump_date_sql(table)``, or else the loaded table. Requires ``DUMP_CTES``."""
    return ", ".join(
        f"""new_{table} AS ({rows_for_date_sql(table, dump_date_sql(table))}
            UNION ALL SELECT * FROM wiki_{table} WHERE {dump_date_sql(table)} IS NULL)"""
        for table in BASE_TABLES
    )


def rewrite_for_reloaded_tables(statement: str) -> str:
    """Wrap ``statement`` so that it reads the new tables instead of the loaded ones. Requires :func:`reloaded_ctes`."""
    override_ctes = ", ".join(
        f"wiki_{table} AS (SELECT * FROM new_{table})" for table in BASE_TABLES
    )
    return f"WITH {override_ctes} SELECT * FROM ({statement})"


_WITH_LATEST_DUMPS = f"WITH {DUMP_CTES}, {reloaded_ctes(latest_valid_date_sql)}"

STALE_TABLES = f"WITH {POLL_CTES} SELECT * FROM statuses"

DUMP_INVENTORY = f"""WITH {DUMP_CTES}, {POLL_CTES},
listed AS (
    SELECT table_name, listed_date AS dump_date, count(*) AS n
    FROM statuses WHERE listed_date IS NOT NULL GROUP BY ALL),
landed AS (SELECT * FROM verdicts JOIN tracked ON file_name = 'demowiki-latest-' || table_name || '.sql.gz')
SELECT table_name, dump_date, coalesce(n, 0) AS n_polls, coalesce(status, 'absent') AS condition,
       ledger_date IS NULL OR dump_date > ledger_date AS is_pending
FROM listed FULL JOIN landed USING (table_name, dump_date) LEFT JOIN ledger USING (table_name)"""

UPDATED_LEDGER = f"""WITH {POLL_CTES}
SELECT table_name, ledger.ledger_date AS previous_date,
       coalesce(listed_date, ledger.ledger_date) AS date_inserted, listed_date IS NOT NULL AS updated
FROM ledger FULL JOIN (SELECT * FROM latest WHERE status = 'stale') USING (table_name)"""

LEDGER_HISTORY = f"""WITH {LISTING_CTES},
versions AS (
    SELECT * FROM listing WHERE table_name IS NOT NULL AND listed_date IS NOT NULL
    QUALIFY coalesce(listed_date > max(listed_date) OVER (
        PARTITION BY wiki_name, table_name ORDER BY fetched_at, fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT wiki_name, table_name, listed_date AS dump_date, fetch_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY wiki_name, table_name ORDER BY listed_date) AS valid_to
FROM versions"""

PAGE_MERGE = f"""{_WITH_LATEST_DUMPS}
SELECT page_id,
       CASE WHEN o.page_id IS NULL THEN 'insert' WHEN n.page_id IS NULL THEN 'delete'
            WHEN o.page_namespace IS DISTINCT FROM n.page_namespace
              OR o.page_title IS DISTINCT FROM n.page_title
              OR o.page_touched IS DISTINCT FROM n.page_touched THEN 'update' ELSE 'keep' END AS action,
       if(n.page_id IS NULL, o.page_namespace, n.page_namespace) AS page_namespace,
       if(n.page_id IS NULL, o.page_title, n.page_title) AS page_title,
       if(n.page_id IS NULL, o.page_touched, n.page_touched) AS page_touched,
       CASE WHEN n.page_id IS NOT NULL AND o.page_title IS DISTINCT FROM n.page_title
            THEN o.page_title END AS old_title
FROM wiki_page o FULL JOIN new_page n USING (page_id)"""

PAGE_HISTORY = f"""WITH {DUMP_CTES},
loaded AS (
    SELECT coalesce(max(date_inserted), DATE '1970-01-01') AS day FROM table_dates WHERE table_name = 'page'),
snapshots AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT day FROM loaded UNION ALL
          SELECT dump_date FROM verdicts WHERE file_name = 'demowiki-latest-page.sql.gz'
             AND status = 'sound' AND dump_date > (SELECT day FROM loaded))),
seen AS (
    SELECT (SELECT day FROM loaded) AS day, page_id, page_namespace, page_title, page_touched FROM wiki_page
    UNION ALL
    SELECT dump_date, page_id, page_namespace, page_title, page_touched FROM ({dump_rows_sql("page")})
    WHERE dump_date > (SELECT day FROM loaded)),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY page_id, page_namespace, page_title, page_touched ORDER BY day) AS run
    FROM seen JOIN snapshots USING (day))
SELECT page_id, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to,
       page_namespace, page_title, page_touched
FROM runs GROUP BY page_id, page_namespace, page_title, page_touched, run"""

LINK_CHANGES = f"""{_WITH_LATEST_DUMPS},
old_links AS (SELECT pl_from, pl_namespace, pl_title FROM wiki_pagelinks),
new_links AS (SELECT pl_from, pl_namespace, pl_title FROM new_pagelinks)
SELECT *, 'added' AS change FROM (SELECT * FROM new_links EXCEPT SELECT * FROM old_links)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM old_links EXCEPT SELECT * FROM new_links)"""

STALENESS_CHANGES = f"""{_WITH_LATEST_DUMPS}
SELECT page_id, o.days_outdated AS old_days, n.days_outdated AS new_days,
       CASE WHEN old_days IS NULL THEN 'insert' WHEN new_days IS NULL THEN 'delete'
            WHEN old_days <> new_days THEN 'update' ELSE 'keep' END AS action
FROM ({LARGEST_GAPS}) o FULL JOIN ({rewrite_for_reloaded_tables(LARGEST_GAPS)}) n USING (page_id)"""

REPORT_CHANGES = f"""{_WITH_LATEST_DUMPS}
SELECT category_id,
       CASE WHEN o.category_id IS NULL THEN 'entered' WHEN n.category_id IS NULL THEN 'left'
            WHEN o.most_outdated_page_id <> n.most_outdated_page_id THEN 'new_winner'
            ELSE 'same_winner' END AS change,
       o.category_rank AS old_rank, n.category_rank AS new_rank, o.most_outdated_page_id AS old_page_id,
       n.most_outdated_page_id AS new_page_id, o.days_outdated AS old_days, n.days_outdated AS new_days
FROM ({CATEGORY_REPORT}) o FULL JOIN ({rewrite_for_reloaded_tables(CATEGORY_REPORT)}) n USING (category_id)"""
