"""DuckDB SQL reference implementations of selected corpus jobs, used by the tests to validate job output."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
kept AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response_id
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM kept
"""

BENCHMARK_CONTAMINATION = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {words} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {words} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item, n, array_to_string(words[i : i + n - 1], ' ') AS phrase
    FROM items, generate_series(1, len(words) - n + 1) starts(i) WHERE n > 0),
phrases AS (
    SELECT row_no, unnest(list_transform(
        generate_series(1, len(words) - n + 1), lambda i: {{i: i, phrase: array_to_string(words[i : i + n - 1], ' ')}}
    ), recursive := true)
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT row_no, len(list_distinct(flatten(list(range(i, i + n))))) AS n_hit,
           list_sort(list_distinct(list(item))) AS items
    FROM phrases JOIN windows USING (phrase) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
""".format(
    words=r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
)

WITHOUT_BOILERPLATE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM docs)),
widespread AS (SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT [source]) >= 10),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN widespread USING (bare) GROUP BY row_no)
SELECT doc_id, coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed_lines,
       if(docs.text IS NULL, NULL, coalesce(kept_text, '')) AS text
FROM docs LEFT JOIN kept USING (row_no)
"""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents),
words AS (SELECT row_no, doc_id, len(parts) AS n, unnest(parts) AS word, generate_subscripts(parts, 1) AS i FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER fifty AS phrase FROM words
    WINDOW fifty AS (PARTITION BY row_no ORDER BY i ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)),
judged AS (
    SELECT row_no, i, word, (i + 49 <= n AND min(doc_id) OVER (PARTITION BY phrase) < doc_id) IS TRUE AS repeats
    FROM windows),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS kept_text
    FROM (FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY i ROWS 49 PRECEDING))
    GROUP BY row_no)
SELECT doc_id, len(parts) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
"""
