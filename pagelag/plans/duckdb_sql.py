"""Independent DuckDB SQL reference queries for the report jobs, run against the tables in a data directory."""

# Common table expressions shared by the queries in this module and in other packages.
WIKI_CTES = """
pages AS (
    SELECT page_id, page_title, page_namespace, page_is_redirect, page_len,
           CASE WHEN regexp_matches(page_touched, '^[0-9]{8}') AND left(page_touched, 4) <> '0000'
                THEN try_strptime(left(page_touched, 8), '%Y%m%d')::DATE END AS page_day
    FROM wiki_page),
links AS (SELECT DISTINCT pl_from, pl_from_namespace, pl_namespace, pl_title FROM wiki_pagelinks),
members AS (
    SELECT DISTINCT cl_from AS page_id, cat_id, cat_title, cat_pages
    FROM wiki_categorylinks JOIN wiki_category ON cl_to = cat_title),
top_ten AS (SELECT cat_id, cat_title, cat_pages FROM wiki_category ORDER BY cat_pages DESC, cat_id LIMIT 10),
top_members AS (SELECT * FROM members WHERE cat_id IN (SELECT cat_id FROM top_ten)),
title_matches AS (
    SELECT s.page_id AS source_id, s.page_title AS source_title, s.page_namespace AS source_namespace,
           s.page_day AS source_day, t.page_id AS target_id, t.page_title AS target_title,
           t.page_day AS target_day, date_diff('day', s.page_day, t.page_day) AS gap,
           strftime(t.page_day, '%Y%m%d')::BIGINT - strftime(s.page_day, '%Y%m%d')::BIGINT AS numeric_gap,
           bool_or(pl_namespace = t.page_namespace) AS same_namespace
    FROM links JOIN pages s ON pl_from = s.page_id JOIN pages t ON pl_title = t.page_title
    GROUP BY ALL),
edges AS (SELECT * FROM title_matches WHERE same_namespace AND source_id <> target_id),
staleness AS (
    SELECT source_id AS page_id, source_title AS page_title, gap AS days_outdated, target_id AS newer_page_id
    FROM edges WHERE gap > 0
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY gap DESC, target_id DESC) = 1),
top_matches AS (
    SELECT * FROM title_matches
    WHERE gap > 0 AND source_id IN (SELECT page_id FROM top_members)
      AND target_id IN (SELECT page_id FROM top_members)),
top_staleness AS (
    SELECT source_id AS page_id, source_title AS page_title, max(gap) AS days_outdated
    FROM top_matches WHERE same_namespace GROUP BY ALL),
tied_staleness AS (
    SELECT source_id AS page_id, source_title AS page_title, numeric_gap AS days_outdated FROM top_matches
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY numeric_gap DESC) = 1)"""

_BOTH_ENDS = """
source_id AS source_page_id, source_title AS source_page_title, source_day AS source_last_modified,
target_id AS target_page_id, target_title AS target_page_title, target_day AS target_last_modified"""


def _numbered_links_sql(target_key: str) -> str:
    return f"""
SELECT pl_from AS source_page_id, pl_from_namespace AS source_namespace, pl_title AS target_page_title,
       pl_namespace AS target_namespace,
       row_number() OVER (PARTITION BY {target_key} ORDER BY pl_from, pl_namespace) AS link_position
FROM (SELECT DISTINCT * FROM wiki_pagelinks)"""


def _candidates_sql(staleness_cte: str) -> str:
    return f"""
SELECT cat_id AS category_id, cat_title AS category_title, cat_pages AS category_num_pages,
       page_id, page_title, days_outdated
FROM top_members JOIN {staleness_cte} USING (page_id)"""


def _report_sql(members_cte: str, staleness_cte: str) -> str:
    return f"""
SELECT cat_id AS category_id, cat_title AS category_title, cat_pages AS category_num_pages,
       row_number() OVER (ORDER BY cat_pages DESC, cat_id) AS category_rank,
       page_id AS most_outdated_page_id, page_title AS most_outdated_page_title, days_outdated
FROM (SELECT * FROM {members_cte} JOIN {staleness_cte} USING (page_id)
      QUALIFY rank() OVER (PARTITION BY cat_id ORDER BY days_outdated DESC, page_id DESC) = 1)"""


TOP_CATEGORIES = f"""WITH {WIKI_CTES}
SELECT *, row_number() OVER (ORDER BY cat_pages DESC, cat_id) AS size_rank FROM top_ten"""

PAGE_METADATA = f"""WITH {WIKI_CTES}
SELECT page_id, page_title, page_namespace, page_day AS page_last_modified,
       cat_id AS category_id, cat_title AS category_title
FROM pages JOIN top_members USING (page_id)"""

PAGE_LINKS = _numbered_links_sql("pl_namespace, pl_title")

PAGE_LINKS_AS_WRITTEN = _numbered_links_sql("pl_title")

CAPPED_LINKS = f"""{PAGE_LINKS_AS_WRITTEN}
ORDER BY target_page_title, source_page_id, target_namespace LIMIT 100000"""

OUTDATED_LINKS = f"""WITH {WIKI_CTES}
SELECT {_BOTH_ENDS}, gap AS days_outdated FROM top_matches WHERE same_namespace"""

PAGE_STALENESS = f"""WITH {WIKI_CTES}
SELECT page_id AS source_page_id, page_title AS source_page_title, days_outdated FROM top_staleness"""

PAGE_STALENESS_AS_WRITTEN = f"""WITH {WIKI_CTES}
SELECT page_id AS source_page_id, page_title AS source_page_title, days_outdated FROM tied_staleness"""

STALENESS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY days_outdated DESC, source_page_id DESC) AS position, *
FROM ({PAGE_STALENESS}) ORDER BY 1 LIMIT 10"""

CATEGORY_CANDIDATES = f"WITH {WIKI_CTES} {_candidates_sql('top_staleness')}"

CATEGORY_REPORT = f"WITH {WIKI_CTES} {_report_sql('top_members', 'top_staleness')}"

CATEGORY_REPORT_AS_WRITTEN = (
    f"WITH {WIKI_CTES} {_report_sql('top_members', 'tied_staleness')}"
)

CATEGORY_REPORT_ALL = f"""WITH {WIKI_CTES},
member_staleness AS (
    SELECT source_id AS page_id, source_title AS page_title, max(gap) AS days_outdated FROM edges
    WHERE gap > 0 AND source_id IN (SELECT page_id FROM members)
      AND target_id IN (SELECT page_id FROM members)
    GROUP BY ALL)
{_report_sql("members", "member_staleness")}"""

CONTROL_TOTALS = f"""
SELECT 'page_metadata' AS table_name, count(*) AS n_rows, count(DISTINCT page_id) AS n_pages,
       NULL::BIGINT AS total_days
FROM ({PAGE_METADATA})
UNION ALL SELECT 'page_links', count(*), count(DISTINCT source_page_id), NULL FROM ({PAGE_LINKS})
UNION ALL SELECT 'page_staleness', count(*), count(DISTINCT source_page_id), sum(days_outdated)::BIGINT
FROM ({PAGE_STALENESS})
UNION ALL SELECT 'category_candidates', count(*), count(DISTINCT page_id), sum(days_outdated)::BIGINT
FROM ({CATEGORY_CANDIDATES})
UNION ALL
SELECT 'category_report', count(*), count(DISTINCT most_outdated_page_id), sum(days_outdated)::BIGINT
FROM ({CATEGORY_REPORT})"""

OUTDATED_LINKS_AS_WRITTEN = f"""WITH {WIKI_CTES}
SELECT {_BOTH_ENDS}, numeric_gap AS days_outdated FROM top_matches"""

CATEGORY_CANDIDATES_AS_WRITTEN = f"WITH {WIKI_CTES} {_candidates_sql('tied_staleness')}"

PAGE_DAYS = f"""WITH {WIKI_CTES}
SELECT page_id, page_title, page_namespace, page_day AS page_last_modified FROM pages"""

CATEGORISED_PAGES = f"""
SELECT * FROM (SELECT DISTINCT cl_from AS page_id, cl_to AS category_title FROM wiki_categorylinks)
JOIN ({PAGE_DAYS}) USING (page_id)"""

TOP_MEMBERSHIPS = f"""WITH {WIKI_CTES}
SELECT page_id, cat_id AS category_id, cat_title AS category_title, cat_pages AS category_num_pages
FROM top_members"""

SIZED_MEMBERSHIPS = f"""WITH {WIKI_CTES}
SELECT cat_id AS category_id, cat_title AS category_title, page_id, page_title, page_namespace,
       page_day AS page_last_modified, cat_pages AS category_num_pages
FROM pages JOIN top_members USING (page_id)"""

PAGES_IN_SCOPE = f"{PAGE_DAYS} WHERE page_id IN (SELECT page_id FROM top_members)"

LINK_ROWS = """
SELECT pl_from AS source_page_id, pl_from_namespace AS source_namespace, pl_title AS target_page_title,
       pl_namespace AS target_namespace
FROM wiki_pagelinks"""

DISTINCT_LINKS = f"SELECT DISTINCT * EXCLUDE (source_namespace) FROM ({LINK_ROWS})"

LINKS_FROM_SCOPE = f"""
SELECT l.*, page_title AS source_page_title, page_namespace AS source_page_namespace,
       page_last_modified AS source_last_modified
FROM ({DISTINCT_LINKS}) l JOIN ({PAGES_IN_SCOPE}) ON source_page_id = page_id"""

LINKS_INTO_SCOPE = f"""
SELECT target_page_title, target_namespace, source_page_id, page_id AS target_page_id,
       page_last_modified AS target_last_modified
FROM ({DISTINCT_LINKS}) JOIN ({PAGES_IN_SCOPE})
    ON target_page_title = page_title AND target_namespace = page_namespace"""

LINKS_TO_NEWER_PAGES = f"WITH {WIKI_CTES} SELECT {_BOTH_ENDS}, gap AS days_outdated FROM edges WHERE gap > 0"

GAPS_IN_BOTH_UNITS = f"""WITH {WIKI_CTES}
SELECT source_id AS source_page_id, target_id AS target_page_id, gap AS days_outdated, numeric_gap
FROM edges WHERE gap > 0"""

LARGEST_GAPS = f"WITH {WIKI_CTES} SELECT page_id, days_outdated FROM staleness"

OUTDATED_MEMBERSHIPS = f"WITH {WIKI_CTES} {_candidates_sql('staleness')}"

TIED_WINNERS = f"""
SELECT *, count(*) OVER (PARTITION BY category_id, days_outdated) AS n_tied FROM ({CATEGORY_CANDIDATES}) a
WHERE NOT EXISTS (SELECT 1 FROM ({CATEGORY_CANDIDATES}) b
                  WHERE b.category_id = a.category_id AND b.days_outdated > a.days_outdated)"""

WINNERS = f"""{CATEGORY_CANDIDATES}
QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY days_outdated DESC, page_id DESC) = 1"""
