"""DuckDB reference SQL for the queries in ``catalog``."""

from ledgersync.plans.common_sql import (
    ARTICLE_CTES,
    BILLED_STATE,
    COMPLETED_ENTRY_CTES,
    ARTICLE_MATCH_CTES,
    is_blank_sql,
    to_money_sql,
    parse_price_sql,
    normalize_text_sql,
    similar_pairs_sql,
)

LOADED_ARTICLES = f"""WITH {ARTICLE_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS position, article_id, description, price, rest, line
FROM articles"""

FILL_OUTCOMES = f"""WITH {ARTICLE_MATCH_CTES}
SELECT request_id,
       CASE WHEN number IS NULL THEN 'bad_quantity' WHEN n_matches = 0 THEN 'no_match'
            WHEN line_no IS NULL THEN 'not_selected' WHEN dry_run THEN 'dry_run'
            ELSE 'filled' END AS status,
       f.description, f.quantity, f.action, f.income_account, f.price
FROM selections LEFT JOIN filled f USING (request_id)"""

VALIDATED_QUANTITIES = """
SELECT request_id, typed, if(is_digits, TRY_CAST(coalesce(typed, '1') AS BIGINT), NULL) AS quantity,
       CASE WHEN NOT is_digits THEN 'not_digits' WHEN quantity IS NULL THEN 'too_large' END AS error
FROM (SELECT DISTINCT request_id, quantity AS typed,
             regexp_full_match(coalesce(quantity, '1'), '[0-9]+') AS is_digits
      FROM line_requests)"""

SEARCH_HITS = f"WITH {ARTICLE_MATCH_CTES} SELECT term, line_no, article_id, description, price FROM hits"

MATCH_COUNTS = f"""WITH {ARTICLE_MATCH_CTES}
SELECT request_id, n_matches,
       CASE n_matches WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM selections"""

MATCH_CANDIDATES = f"""WITH {ARTICLE_MATCH_CTES}
SELECT term, position, line_no, line, n_matches, n_waiting
FROM hits
JOIN (SELECT term, count(*) AS n_waiting FROM selections
      WHERE n_matches > 1 AND line_no IS NULL GROUP BY term) USING (term)"""

SELECTED_ARTICLES = f"""WITH {ARTICLE_MATCH_CTES}
SELECT request_id,
       CASE WHEN n_matches = 0 THEN 'no_match' WHEN line_no IS NULL THEN 'not_selected'
            ELSE 'selected' END AS status,
       n_matches, position, line_no, article_id
FROM selections"""

AUTOCOMPLETED_LINES = f"""WITH {ARTICLE_MATCH_CTES}
SELECT request_id, f.description, f.quantity, entry_id AS source_entry_id, e.action,
       e.income_account, e.price
FROM filled f LEFT JOIN invoice_entries e ON e.description = f.description AND entry_ts < ts
WHERE autocomplete
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry_ts DESC, entry_id DESC) = 1"""

PREVIEWS = f"""WITH {ARTICLE_MATCH_CTES}
SELECT request_id,
       'would fill in: ' || concat_ws(', ', article_id, description, coalesce(quantity, '1'), price)
           AS message
FROM selections WHERE dry_run AND number IS NOT NULL AND line_no IS NOT NULL"""

APPEND_OUTCOMES = f"""WITH {ARTICLE_MATCH_CTES},
decided AS (
    SELECT f.*, CASE WHEN guid IS NULL THEN 'unknown_invoice'
                     WHEN {BILLED_STATE} = 'open' THEN 'appended' ELSE 'posted' END AS outcome
    FROM filled f LEFT JOIN invoices ON guid = invoice_guid)
SELECT request_id, invoice_guid, outcome,
       CASE WHEN outcome = 'appended'
            THEN (SELECT coalesce(max(entry_id), 0) FROM invoice_entries)
                 + row_number() OVER (PARTITION BY outcome ORDER BY request_id) END AS entry_id,
       description, quantity, price
FROM decided"""

COMPLETED_LINES = f"WITH {COMPLETED_ENTRY_CTES} FROM completed"

SEARCH_CORRECTIONS = f"""WITH {ARTICLE_MATCH_CTES},
steps AS (
    SELECT term, ts, n_matches, lead(ts) OVER w AS next_ts, lead(article_id) OVER w AS article_id
    FROM selections WHERE invoice_guid IS NOT NULL
    WINDOW w AS (PARTITION BY invoice_guid ORDER BY ts, request_id))
SELECT term, article_id, count(*) AS n_corrections, max(ts) AS last_ts
FROM steps
WHERE n_matches = 0 AND article_id IS NOT NULL AND next_ts <= ts + INTERVAL 5 MINUTE
GROUP BY ALL"""

# DuckDB's edit distance counts bytes, so first map each pair to single-byte characters.
FUZZY_SUGGESTIONS = rf"""WITH {ARTICLE_CTES},
failed AS MATERIALIZED (
    FROM (SELECT DISTINCT trim(lower(term), ' ') AS term FROM line_requests)
    WHERE regexp_full_match(term, '\p{{L}}{{6,}}')
      AND NOT EXISTS (FROM articles WHERE contains(lower(line), term))),
words AS (
    SELECT line_no, article_id, unnest(regexp_extract_all(lower(description), '\p{{L}}+')) AS word
    FROM articles),
pairs AS (
    SELECT term, word, regexp_replace(term || word, '[a-z]', '', 'g') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789' AS narrow
    FROM failed JOIN (SELECT DISTINCT word FROM words) ON abs(length(term) - length(word)) <= 2),
close AS (
    SELECT term, word,
           levenshtein(translate(term, wide, narrow), translate(word, wide, narrow)) AS edits
    FROM pairs WHERE edits <= 2)
SELECT term, line_no, article_id, CAST(min(edits) AS INTEGER) AS distance
FROM close JOIN words USING (word) GROUP BY ALL"""

FREQUENT_TERMS = """
SELECT trim(regexp_replace(lower(coalesce(term, '')), ' +', ' ', 'g'), ' ') AS term,
       count(DISTINCT request_id) AS n_requests
FROM line_requests GROUP BY 1
HAVING n_requests * 200 >= (SELECT count(DISTINCT request_id) FROM line_requests)"""

CATALOG_ISSUES = f"""WITH {ARTICLE_CTES},
checked AS (
    SELECT *, [if({is_blank_sql('article_id')}, 'missing_id', NULL),
               if({is_blank_sql('description')}, 'missing_description', NULL),
               if({parse_price_sql('price')} IS NULL, 'bad_price', NULL),
               if(line_no > min(line_no) OVER (PARTITION BY line), 'repeated_line', NULL),
               if(NOT {is_blank_sql('article_id')}
                      AND count(DISTINCT line) OVER (PARTITION BY article_id) > 1,
                  'conflicting_id', NULL)] AS issues
    FROM articles)
SELECT * FROM (SELECT line_no, unnest(issues) AS issue, article_id, line FROM checked)
WHERE issue IS NOT NULL"""

SIMILAR_ARTICLES = f"""WITH {ARTICLE_CTES},
texts AS (SELECT line_no AS member, price AS scope, {normalize_text_sql('description')} AS text FROM articles)
SELECT a AS line_no_a, b AS line_no_b, similarity
FROM {similar_pairs_sql('texts')} JOIN articles x ON x.line_no = a JOIN articles y ON y.line_no = b
WHERE x.article_id <> y.article_id"""

ARTICLE_USAGE = f"""WITH {ARTICLE_CTES}
SELECT description,
       CASE WHEN e.n IS NULL THEN 'unsold' WHEN a.n IS NULL THEN 'unlisted'
            ELSE 'sold' END AS status,
       coalesce(a.n, 0) AS n_articles, coalesce(e.n, 0) AS n_entries, last_entry_ts
FROM (SELECT label AS description, count(*) AS n FROM articles GROUP BY 1) a
FULL JOIN (SELECT description, count(*) AS n, max(entry_ts) AS last_entry_ts
           FROM invoice_entries WHERE description IS NOT NULL GROUP BY 1) e USING (description)"""

PRICE_DEVIATIONS = f"""WITH {ARTICLE_CTES},
listed AS (
    SELECT label AS description, arg_max({parse_price_sql('price')}, line_no) AS list_price
    FROM articles WHERE {parse_price_sql('price')} IS NOT NULL GROUP BY 1),
compared AS (
    SELECT description, list_price, CAST(quantity AS DECIMAL(20, 0)) AS quantity,
           {parse_price_sql('price')} - list_price AS excess
    FROM invoice_entries JOIN listed USING (description))
SELECT description, list_price, count(*) FILTER (excess < 0) AS n_below,
       count(*) FILTER (excess = 0) AS n_equal, count(*) FILTER (excess > 0) AS n_above,
       {to_money_sql('sum(quantity * excess)')} AS difference
FROM compared WHERE quantity * excess IS NOT NULL GROUP BY ALL"""
