"""Independent, naive DuckDB SQL reference implementations of the exact graph jobs."""

from pagelag.plans.duckdb_sql import WIKI_CTES

EDGES = f"WITH {WIKI_CTES} SELECT source_id, target_id FROM edges"

INDIRECT_STALENESS = f"""WITH {WIKI_CTES},
steps AS (SELECT source_id, target_id FROM edges UNION ALL SELECT page_id, page_id FROM pages),
one AS (SELECT source_id AS id, max(page_day) AS day FROM steps JOIN pages ON target_id = page_id GROUP BY 1),
two AS (SELECT source_id AS id, max(day) AS day FROM steps JOIN one ON target_id = one.id GROUP BY 1),
three AS (SELECT source_id AS id, max(day) AS day FROM steps JOIN two ON target_id = two.id GROUP BY 1)
SELECT page_id, date_diff('day', page_day, one.day) AS days_within_1,
       date_diff('day', page_day, two.day) AS days_within_2, date_diff('day', page_day, three.day) AS days_within_3
FROM one JOIN two USING (id) JOIN three USING (id) JOIN pages ON id = page_id WHERE page_day IS NOT NULL"""

CATEGORY_TREE_REPORT = f"""WITH RECURSIVE {WIKI_CTES},
tree(cat_id, title) AS (
    SELECT cat_id, cat_title FROM top_ten
    UNION
    SELECT cat_id, page_title FROM tree JOIN wiki_categorylinks ON cl_to = title
    JOIN wiki_page ON cl_from = page_id AND page_namespace = 14)
SELECT cat_id AS category_id, cat_title AS category_title, count(DISTINCT title) AS n_categories,
       count(DISTINCT page_id) AS n_pages,
       (max([days_outdated, page_id]) FILTER (days_outdated IS NOT NULL))[2] AS most_outdated_page_id,
       max(days_outdated) AS days_outdated
FROM top_ten JOIN tree USING (cat_id) LEFT JOIN wiki_categorylinks ON cl_to = title
LEFT JOIN pages ON cl_from = page_id LEFT JOIN staleness USING (page_id) GROUP BY 1, 2"""

_REDIRECT_CTES = f"""{WIKI_CTES},
next_steps AS (
    SELECT r.page_id AS here, any_value(t.page_id) AS there,
           CASE WHEN count(pl_from) <> 1 THEN 'unclear' WHEN there IS NULL THEN 'broken'
                WHEN any_value(t.page_is_redirect) <> 1 THEN 'resolved' END AS ending
    FROM pages r LEFT JOIN links ON pl_from = r.page_id
    LEFT JOIN pages t ON pl_title = t.page_title AND pl_namespace = t.page_namespace
    WHERE r.page_is_redirect = 1 GROUP BY 1),
walks(page_id, path, reached, status) AS (
    SELECT here, [here], there, ending FROM next_steps
    UNION ALL
    SELECT page_id, list_append(path, here), there, if(list_contains(path, here), 'loop', ending)
    FROM walks JOIN next_steps ON reached = here WHERE status IS NULL),
resolutions AS (
    SELECT page_id, status, CASE WHEN status = 'resolved' THEN reached END AS final_page_id,
           CASE WHEN status = 'resolved' THEN len(path)::INTEGER END AS hops
    FROM walks WHERE status IS NOT NULL)"""

REDIRECT_RESOLUTION = f"WITH RECURSIVE {_REDIRECT_CTES} SELECT * FROM resolutions"

STALENESS_THROUGH_REDIRECTS = f"""WITH RECURSIVE {_REDIRECT_CTES},
landed AS (
    SELECT source_id, p.page_id AS landing_id, date_diff('day', source_day, page_day) AS days, status
    FROM edges LEFT JOIN resolutions r ON target_id = r.page_id
    JOIN pages p ON p.page_id = if(status IS NULL, target_id, final_page_id)
    WHERE source_id NOT IN (SELECT page_id FROM resolutions))
SELECT source_id AS page_id, max(days) AS days_outdated, max([days, landing_id])[2] AS newer_page_id,
       max(days) FILTER (status IS NULL) AS direct_days
FROM landed WHERE days > 0 GROUP BY 1"""

RELATED_PAGES = f"""WITH {WIKI_CTES}
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY n_shared DESC, related_page_id) AS position,
       related_page_id, n_shared
FROM (SELECT a.target_id AS page_id, b.target_id AS related_page_id, count(*) AS n_shared
      FROM edges a JOIN edges b ON a.source_id = b.source_id AND a.target_id <> b.target_id GROUP BY ALL)
QUALIFY position <= 5"""

SIMILAR_PAGES = f"""WITH {WIKI_CTES},
sets AS (SELECT *, count(*) OVER (PARTITION BY pl_from) AS size FROM links QUALIFY size >= 5)
SELECT a.pl_from AS page_id, b.pl_from AS other_page_id, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.pl_namespace = b.pl_namespace AND a.pl_title = b.pl_title AND a.pl_from < b.pl_from
GROUP BY a.pl_from, b.pl_from, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

CATEGORY_OVERLAP = f"""WITH {WIKI_CTES},
sized AS (SELECT page_id, cat_id, count(*) OVER (PARTITION BY cat_id) AS size FROM members)
SELECT a.cat_id AS category_id, b.cat_id AS other_category_id, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.page_id = b.page_id AND a.cat_id < b.cat_id
GROUP BY a.cat_id, b.cat_id, a.size, b.size"""

UPDATE_ORDER = f"""WITH RECURSIVE {WIKI_CTES},
waits AS (SELECT source_id, target_id FROM edges WHERE gap > 0 AND target_id IN (SELECT page_id FROM staleness)),
paths(id, n) AS (
    SELECT page_id, 1 FROM staleness UNION SELECT source_id, n + 1 FROM paths JOIN waits ON target_id = id),
waves AS (SELECT id, max(n) AS wave FROM paths GROUP BY id)
SELECT own.id AS page_id, own.wave, count(target_id) AS n_prerequisites,
       first(target_id ORDER BY other.wave DESC, target_id DESC) AS after_page_id
FROM waves own LEFT JOIN waits ON source_id = own.id LEFT JOIN waves other ON target_id = other.id GROUP BY ALL"""
