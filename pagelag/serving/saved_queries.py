"""Common analyst queries in Spark SQL. They use the same read-only entry point as user-submitted SQL."""

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT_BUCKET = 1_000_000

# Hot keys are detected by sampling. The list is broadcast, so it is limited to the most frequent keys.
MAX_HOT_KEYS = 100_000
SAMPLED_ROWS_PER_SALT_BUCKET = 100

_PAGE_DAY_SQL = """CASE WHEN page_touched RLIKE '^(?!0000)[0-9]{8}'
                    THEN try_to_date(left(page_touched, 8), 'yyyyMMdd') END"""

NAMESPACE_ROLLUP = f"""
SELECT page_namespace, page_is_redirect,
       count(*) AS n_pages,
       count(DISTINCT page_title) AS n_titles,
       sum(page_len) AS total_len,
       count_if(page_day IS NULL) AS n_undated,
       max(page_day) AS newest_day
FROM (SELECT *, {_PAGE_DAY_SQL} AS page_day FROM wiki_page)
GROUP BY ROLLUP (page_namespace, page_is_redirect)
-- Over no rows at all, Spark's ROLLUP leaves out the grand total.
UNION ALL SELECT NULL, NULL, 0, 0, NULL, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM wiki_page)
"""

TOUCH_TREND = f"""
WITH daily AS (
    SELECT page_namespace, {_PAGE_DAY_SQL} AS page_day, count(*) AS n_pages FROM wiki_page GROUP BY ALL)
-- The windows run over one row per day, however many pages a namespace has.
SELECT page_namespace, page_day, n_pages,
       sum(n_pages) OVER by_day AS n_pages_so_far,
       sum(n_pages) OVER (PARTITION BY page_namespace ORDER BY unix_date(page_day)
                          RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS n_pages_30_days,
       CAST(datediff(page_day, lag(page_day) OVER by_day) AS BIGINT) AS days_since_previous
FROM daily
WHERE page_day IS NOT NULL
WINDOW by_day AS (PARTITION BY page_namespace ORDER BY unix_date(page_day))
"""

REPORT_WITH_BACKLOG = """
SELECT category_rank, category_title, most_outdated_page_title, days_outdated, n_outdated, mean_days
FROM category_report JOIN (
    SELECT category_id, count(*) AS n_outdated, CAST(avg(days_outdated) AS DECIMAL(12, 1)) AS mean_days
    FROM category_candidates GROUP BY category_id) USING (category_id)
ORDER BY category_rank
"""


def build_maintenance_lists_sql(rows_per_slice: int = ROWS_PER_SALT_BUCKET) -> str:
    """Build the query that lists orphan, dead-end and uncategorised pages."""
    return f"""
WITH targets AS (SELECT page_title AS pl_title, page_namespace AS pl_namespace, page_id AS target_id FROM wiki_page),
sources AS (SELECT page_id AS pl_from FROM wiki_page),
to_pages AS ({_build_salted_join_sql("wiki_pagelinks", "targets", "pl_title, pl_namespace", "pl_from", rows_per_slice)}),
edges AS ({_build_salted_join_sql("to_pages", "sources", "pl_from", "target_id", rows_per_slice, like="wiki_pagelinks")}),
-- Each fact clears a page of one list. Both ends of an edge come from a single pass over the links.
cleared AS (
    SELECT stack(2, 'dead_end', pl_from, 'orphan', target_id) AS (list_name, page_id)
    FROM edges WHERE pl_from <> target_id
    UNION
    SELECT 'uncategorised', cl_from FROM wiki_categorylinks),
suspects AS (
    SELECT explode(array('orphan', 'dead_end', 'uncategorised')) AS list_name,
           page_id, page_namespace, page_title
    FROM wiki_page)
SELECT * FROM suspects LEFT ANTI JOIN cleared USING (list_name, page_id)
"""


def build_older_than_category_sql(rows_per_slice: int = ROWS_PER_SALT_BUCKET) -> str:
    """Build the query that lists pages last modified before their category's mean date."""
    return f"""
WITH dated_members AS (
    SELECT DISTINCT cl_to, page_id, page_day
    FROM wiki_categorylinks JOIN (SELECT page_id, {_PAGE_DAY_SQL} AS page_day FROM wiki_page) ON cl_from = page_id
    WHERE page_day IS NOT NULL),
totals AS (SELECT cl_to, count(*) AS n, sum(unix_date(page_day)) AS total FROM dated_members GROUP BY cl_to),
compared AS ({_build_salted_join_sql("dated_members", "totals", "cl_to", "page_id", rows_per_slice, like="wiki_categorylinks")})
-- Whole numbers keep the comparison with the mean exact.
SELECT cl_to AS category_title, page_id, page_day, (total - n * unix_date(page_day)) / n AS days_behind
FROM compared WHERE n * unix_date(page_day) < total
"""


def _build_salted_join_sql(
    left: str,
    right: str,
    join_keys: str,
    salt_column: str,
    rows_per_slice: int,
    like: str | None = None,
) -> str:
    """Build ``left JOIN right USING (join_keys)``, salting the hot keys sampled from ``like`` (default: ``left``)."""
    sample_percent = min(100, 100 * SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_slice)
    return f"""
    WITH hot AS (
        SELECT xxhash64({join_keys}) AS hot_key, ceil(count(*) / {rows_per_slice * sample_percent / 100:f}D) AS n_slices
        FROM {like or left} TABLESAMPLE ({sample_percent:f} PERCENT) REPEATABLE (0)
        GROUP BY ALL HAVING n_slices > 1 ORDER BY n_slices DESC, hot_key LIMIT {MAX_HOT_KEYS}),
    dealt AS (
        SELECT /*+ BROADCAST(hot) */ {left}.*,
               pmod(xxhash64(spark_partition_id(), {salt_column}), coalesce(n_slices, 1)) AS slice
        FROM {left} LEFT JOIN hot ON xxhash64({join_keys}) = hot_key),
    copied AS (
        SELECT /*+ BROADCAST(hot) */ {right}.*, explode(sequence(0, coalesce(n_slices, 1) - 1)) AS slice
        FROM {right} LEFT JOIN hot ON xxhash64({join_keys}) = hot_key)
    SELECT * EXCEPT (slice) FROM dealt JOIN copied USING ({join_keys}, slice)"""
