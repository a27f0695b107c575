"""Independent DuckDB SQL reference implementations of the dump jobs, run against the tables in a data directory."""

from pagelag.schemas import BASE_TABLES

_STRING_LITERAL = r"'(?:[^'\\]|\\.|'')*'"
_VALUE = rf"(?:{_STRING_LITERAL}|0x(?:[0-9A-Fa-f][0-9A-Fa-f])+|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NULL)"
_TUPLE = rf"\({_VALUE}(?:,{_VALUE})*\)"

DUMP_CTES = rf"""
lines AS (SELECT DISTINCT * FROM dump_lines),
openings AS (
    SELECT file_name, dump_date, min(line_no) AS opening,
           regexp_extract(arg_min(line_text, line_no), '`([^`]+)`', 1) AS table_name
    FROM lines WHERE starts_with(line_text, 'CREATE TABLE') GROUP BY ALL),
spans AS (
    SELECT file_name, dump_date, table_name, opening, min(line_no) AS closing
    FROM openings JOIN lines USING (file_name, dump_date)
    WHERE line_no > opening AND starts_with(line_text, ')') GROUP BY ALL),
declared AS (
    SELECT file_name, dump_date, table_name,
           (row_number() OVER (PARTITION BY file_name, dump_date ORDER BY line_no))::INTEGER AS position,
           regexp_extract(line_text, '`([^`]+)`', 1) AS column_name,
           rtrim(regexp_extract(line_text, '`[^`]+` *([^ ]*)', 1), ',') AS declared_type,
           regexp_matches(line_text, '^ *`[^`]+` *[^ ]+ +unsigned( |,?$)') AS is_unsigned,
           NOT contains(line_text, 'NOT NULL') AS is_nullable
    FROM spans JOIN lines USING (file_name, dump_date)
    WHERE line_no BETWEEN opening AND closing AND regexp_matches(line_text, '^ *`[^`]+`')),
headers AS (
    SELECT file_name, dump_date, table_name, list(column_name ORDER BY position) AS names
    FROM declared GROUP BY ALL),
data_lines AS (
    SELECT file_name, dump_date, line_no, names,
           [regexp_extract_all(t, $$(?s){_VALUE}$$) FOR t IN regexp_extract_all(line_text, $$(?s){_TUPLE}$$)]
               AS tuples,
           regexp_full_match(line_text, $$(?s)INSERT INTO `[^`]+` VALUES {_TUPLE}(?:,{_TUPLE})*;$$)
               AND list_distinct([len(t) FOR t IN tuples]) = [coalesce(len(names), 0)] AS good
    FROM lines LEFT JOIN headers USING (file_name, dump_date) WHERE starts_with(line_text, 'INSERT')),
verdicts AS (
    SELECT file_name, dump_date, count(good) AS n_insert_lines, count(*) FILTER (NOT good) AS n_bad_lines,
           coalesce(sum(len(tuples)) FILTER (good), 0)::BIGINT AS n_rows,
           CASE WHEN h.names IS NULL THEN 'no_header'
                WHEN NOT list_has_all(h.names, CASE table_name
                    WHEN 'page' THEN ['page_id', 'page_namespace', 'page_title', 'page_touched']
                    WHEN 'pagelinks' THEN ['pl_from', 'pl_from_namespace', 'pl_namespace', 'pl_title']
                    WHEN 'category' THEN ['cat_id', 'cat_title', 'cat_pages']
                    WHEN 'categorylinks' THEN ['cl_from', 'cl_to'] ELSE [] END) THEN 'missing_column'
                WHEN n_bad_lines > 0 THEN 'bad_lines' ELSE 'sound' END AS status
    FROM (SELECT DISTINCT file_name, dump_date FROM lines)
    LEFT JOIN headers h USING (file_name, dump_date) LEFT JOIN data_lines USING (file_name, dump_date)
    GROUP BY file_name, dump_date, table_name, h.names)"""

LISTING_CTES = r"""
polls AS (SELECT DISTINCT * FROM dump_index),
anchors AS (
    SELECT fetch_id, wiki_name, fetched_at, unnest(found) AS entry, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(html, '(?is)<a(?:\s[^>]*)?>.*?</a>[^<]*') AS found FROM polls)),
listing AS (
    SELECT fetch_id, wiki_name, fetched_at, regexp_extract(entry, '(?is)>(.*)</a>', 1) AS file_name,
           try_strptime(regexp_extract(entry, '(?i)</a>\s*(\d\d-[a-z]{3}-\d{4})', 1), '%d-%b-%Y')::DATE
               AS listed_date,
           [t FOR t IN ['page', 'pagelinks', 'category', 'categorylinks']
              IF file_name = wiki_name || '-latest-' || t || '.sql.gz'][1] AS table_name
    FROM anchors QUALIFY row_number() OVER (PARTITION BY fetch_id, file_name ORDER BY place) = 1)"""


def _unquote_sql(field: str) -> str:
    return rf"""coalesce(array_to_string([
        CASE piece WHEN '\0' THEN chr(0) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                   WHEN '\Z' THEN chr(26) ELSE regexp_replace(piece, $$^[\\']$$, '') END
        FOR piece IN regexp_extract_all({field}[2:-2], $$(?s)\\.|''|[^\\']+$$)], ''), '')"""


def _cast_column_sql(name: str, data_type: str) -> str:
    field = f"nullif(tuple[list_position(names, '{name}')], 'NULL')"
    text = f"CASE WHEN {field} LIKE '''%' THEN {_unquote_sql(field)} ELSE {field} END"
    if data_type == "binary":
        return f"CASE WHEN {field} LIKE '0x%' THEN unhex({field}[3:]) ELSE encode({text}) END AS {name}"
    return f"TRY_CAST({text} AS {data_type.removesuffix('_ntz')}) AS {name}"


def dump_rows_sql(table: str) -> str:
    """Build a query for the rows of all valid lines in a table's dumps, with dump date, status and column names.

    Requires ``DUMP_CTES``.
    """
    columns = ", ".join(
        _cast_column_sql(name, data_type)
        for name, data_type in BASE_TABLES[table].items()
    )
    return f"""
SELECT dump_date, status, names, {columns}
FROM (SELECT dump_date, status, names, unnest(tuples) AS tuple
      FROM data_lines JOIN verdicts USING (file_name, dump_date)
      WHERE good AND file_name = 'demowiki-latest-{table}.sql.gz')"""


def latest_valid_date_sql(table: str) -> str:
    """Build a scalar subquery for the date of a table's latest valid dump, or null. Requires ``DUMP_CTES``."""
    return f"""(SELECT max(dump_date) FROM verdicts
    WHERE status = 'sound' AND file_name = 'demowiki-latest-{table}.sql.gz')"""


def rows_for_date_sql(table: str, date_expr: str) -> str:
    """Build a query for the rows of the dump whose date equals ``date_expr``. Requires ``DUMP_CTES``."""
    return f"SELECT * EXCLUDE (dump_date, status, names) FROM ({dump_rows_sql(table)}) WHERE dump_date = {date_expr}"


DUMP_LISTING = f"WITH {LISTING_CTES} SELECT * EXCLUDE (fetched_at) FROM listing"

TRACKED_DUMPS = (
    f"{DUMP_LISTING} WHERE table_name IS NOT NULL AND listed_date IS NOT NULL"
)

DUMP_SCHEMA = f"WITH {DUMP_CTES} SELECT * FROM declared"

DUMP_VALIDATION = f"WITH {DUMP_CTES} SELECT * FROM verdicts"

VALID_PAGE_DUMPS = f"""WITH {DUMP_CTES}
SELECT * EXCLUDE (status, names) FROM ({dump_rows_sql("page")}) WHERE status = 'sound'"""

DUMP_SCHEMA_DRIFT = f"""WITH {DUMP_CTES},
steps AS (
    SELECT file_name, dump_date, lag(dump_date) OVER (PARTITION BY file_name ORDER BY dump_date) AS previous_date
    FROM headers QUALIFY previous_date IS NOT NULL),
firsts AS (
    SELECT file_name, dump_date AS declared_on, column_name, min(position) AS position,
           arg_min(declared_type, position) AS declared_type
    FROM declared GROUP BY ALL),
sides AS (SELECT * FROM steps JOIN firsts USING (file_name))
SELECT file_name, dump_date, previous_date, column_name, o.position AS old_position,
       n.position AS new_position, o.declared_type AS old_type, n.declared_type AS new_type
FROM (SELECT * FROM sides WHERE declared_on = previous_date) o
FULL JOIN (SELECT * FROM sides WHERE declared_on = dump_date) n
    USING (file_name, dump_date, previous_date, column_name)
WHERE o.position IS DISTINCT FROM n.position OR o.declared_type IS DISTINCT FROM n.declared_type"""
