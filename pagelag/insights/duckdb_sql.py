"""Independent DuckDB SQL reference queries for the insight jobs, run against the tables in a data directory."""

from pagelag.plans.duckdb_sql import WIKI_CTES

INTEGRITY_AUDIT = f"""WITH {WIKI_CTES},
memberships AS (SELECT DISTINCT * FROM wiki_categorylinks)
SELECT 'page_bad_day' AS check_name, count(*) AS n_checked, count(*) - count(page_day) AS n_failed FROM pages
UNION ALL SELECT 'page_shared_title', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY page_title) AS n FROM pages)
UNION ALL SELECT 'link_no_source', count(*), count(*) - count(page_id)
    FROM links LEFT JOIN pages ON pl_from = page_id
UNION ALL SELECT 'link_no_target', count(*), count(*) - count(page_id)
    FROM links LEFT JOIN pages ON pl_title = page_title AND pl_namespace = page_namespace
UNION ALL SELECT 'link_wrong_namespace', count(*), count(*) FILTER (pl_from_namespace <> page_namespace)
    FROM links LEFT JOIN pages ON pl_from = page_id
UNION ALL SELECT 'member_no_page', count(*), count(*) - count(page_id)
    FROM memberships LEFT JOIN pages ON cl_from = page_id
UNION ALL SELECT 'member_no_category', count(*), count(*) - count(cat_id)
    FROM memberships LEFT JOIN wiki_category ON cl_to = cat_title
UNION ALL SELECT 'link_repeated', count(*), count(*) - (SELECT count(*) FROM links) FROM wiki_pagelinks
UNION ALL SELECT 'member_repeated', count(*), count(*) - (SELECT count(*) FROM memberships)
    FROM wiki_categorylinks"""

CATEGORY_SIZE_AUDIT = """
WITH sizes AS (
    SELECT coalesce(cat_title, cl_to) AS category_title, cat_id AS category_id, cat_pages AS stored_pages,
           count(DISTINCT page_id) AS actual_pages
    FROM wiki_categorylinks LEFT JOIN wiki_page ON cl_from = page_id FULL JOIN wiki_category ON cl_to = cat_title
    GROUP BY ALL)
SELECT *, stored_pages - actual_pages AS drift,
       category_id IS NOT NULL AND row_number() OVER (
           ORDER BY category_id IS NULL, stored_pages DESC, category_id) <= 10 AS in_stored_top,
       category_id IS NOT NULL AND row_number() OVER (
           ORDER BY category_id IS NULL, actual_pages DESC, category_id) <= 10 AS in_actual_top
FROM sizes"""

WANTED_PAGES = """
SELECT pl_namespace AS target_namespace, pl_title AS target_page_title, count(DISTINCT pl_from) AS n_sources,
       (SELECT count(*) FROM wiki_page WHERE page_title = pl_title) AS n_namesakes
FROM wiki_pagelinks ANTI JOIN wiki_page ON pl_title = page_title AND pl_namespace = page_namespace
WHERE pl_from IN (SELECT page_id FROM wiki_page) GROUP BY pl_namespace, pl_title"""

PAGE_CATALOG = f"""WITH {WIKI_CTES},
broken AS (SELECT * FROM links ANTI JOIN pages ON pl_title = page_title AND pl_namespace = page_namespace)
SELECT page_id, page_namespace, page_title, page_day AS page_last_modified,
       coalesce((SELECT list_sort(list(DISTINCT cl_to)) FROM wiki_categorylinks WHERE cl_from = page_id), [])
           AS categories,
       (SELECT count(*) FROM links WHERE pl_from = page_id) AS n_links_out,
       (SELECT count(*) FROM broken WHERE pl_from = page_id) AS n_links_broken,
       (SELECT count(*) FROM title_matches WHERE same_namespace AND target_id = page_id) AS n_links_in
FROM pages"""

WORST_LINKS = f"""WITH {WIKI_CTES}
SELECT source_id AS source_page_id, target_id AS target_page_id, target_title AS target_page_title,
       gap AS days_outdated, count(*) OVER (PARTITION BY source_id) AS n_tied
FROM edges JOIN staleness ON source_id = page_id AND gap = staleness.days_outdated"""

STALENESS_CAUSES = f"""WITH {WIKI_CTES}
SELECT target_id AS target_page_id, target_title AS target_page_title, count(*) AS n_sources,
       count(*) FILTER (n = 1) AS n_sole_cause, sum(gap)::BIGINT AS total_days, max(gap) AS max_days
FROM (SELECT *, count(*) OVER (PARTITION BY source_id) AS n FROM edges WHERE gap > 0) GROUP BY ALL"""

RULE_IMPACT = f"""WITH {WIKI_CTES}
SELECT source_id AS page_id, max(gap) FILTER (same_namespace) AS calendar_strict, max(gap) AS calendar_loose,
       max(numeric_gap) FILTER (same_namespace) AS numeric_strict, max(numeric_gap) AS numeric_loose
FROM top_matches GROUP BY ALL"""

CATEGORY_WORKLIST = f"""WITH {WIKI_CTES}
SELECT cat_id AS category_id,
       row_number() OVER (PARTITION BY cat_id ORDER BY days_outdated DESC, page_id DESC) AS position,
       page_id, page_title, days_outdated, newer_page_id
FROM members JOIN staleness USING (page_id) QUALIFY position <= 5"""

CATEGORY_STALENESS_SUMMARY = f"""WITH {WIKI_CTES}
SELECT cat_id AS category_id, wiki_category.cat_title AS category_title, count(page_id) AS n_pages,
       count(days_outdated) AS n_outdated, n_outdated / nullif(n_pages, 0) AS outdated_share,
       avg(days_outdated) AS mean_days, median(days_outdated)::DOUBLE AS median_days,
       max(days_outdated) AS max_days
FROM wiki_category LEFT JOIN (SELECT * FROM members SEMI JOIN pages USING (page_id)) USING (cat_id)
LEFT JOIN staleness USING (page_id) GROUP BY 1, 2"""

CATEGORY_LINK_FLOW = f"""WITH {WIKI_CTES}
SELECT s.cat_id AS source_category_id, t.cat_id AS target_category_id, count(*) AS n_links,
       count(*) FILTER (gap > 0) AS n_outdated, avg(gap) FILTER (gap > 0) AS mean_days
FROM edges JOIN top_members s ON source_id = s.page_id JOIN top_members t ON target_id = t.page_id
GROUP BY ALL"""

# Exact results used to validate the estimates.
EXACT_CATEGORY_REACH = f"""WITH {WIKI_CTES}
SELECT cat_id, cat_title, count(DISTINCT source_id) FROM edges JOIN members ON target_id = page_id GROUP BY ALL"""

SORTED_GAPS = f"""WITH {WIKI_CTES}
SELECT source_namespace, list(gap ORDER BY gap) FROM edges WHERE gap > 0 GROUP BY ALL"""

TARGET_COUNTS = (
    "SELECT pl_namespace, pl_title, count(*) FROM wiki_pagelinks GROUP BY ALL"
)
