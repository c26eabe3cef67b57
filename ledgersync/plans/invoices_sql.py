"""DuckDB SQL equivalents of the queries in ``invoices``."""

from ledgersync.plans.common_sql import (
    ADDRESS_BLOCK,
    AMOUNT,
    BILLED_STATE,
    COMPLETED_ENTRY_CTES,
    CURRENT_LINK_CTES,
    LINK_CTES,
    PARTIES,
    POSTED_CTE,
    is_blank_sql,
    to_money_sql,
    synced_ledger_sql,
)

_INVOICE_TOTALS_CTE = f"totals AS (SELECT invoice_guid, sum({AMOUNT}) AS total FROM invoice_entries GROUP BY 1)"
_N_UNKNOWN_ACCOUNTS = " + ".join(
    f"CAST({field} IS NOT NULL AND {field} NOT IN (SELECT guid FROM ledger_accounts) AS INTEGER)"
    for field in ("post_txn", "post_lot", "post_acc")
)
_ACCOUNT_TREE_CTE = """tree AS (
    SELECT guid, parent_guid IS NULL AS rooted, coalesce(name, '') AS path, [guid] AS lineage
    FROM ledger_accounts
    WHERE parent_guid IS NULL OR parent_guid NOT IN (SELECT guid FROM ledger_accounts)
    UNION ALL
    SELECT a.guid, rooted, path || ':' || coalesce(name, ''), list_append(lineage, a.guid)
    FROM tree JOIN ledger_accounts a ON a.parent_guid = tree.guid)"""

POSTED_INVOICES = f"WITH {POSTED_CTE} SELECT * EXCLUDE (posting_id) FROM posted"

PARTY_DIRECTORY = "SELECT guid, name FROM ledger_customers UNION SELECT guid, name FROM ledger_vendors"

POSTING_REPORT = f"""
SELECT i.guid AS invoice_guid, party.name, owner_type, billto_type, billto_guid,
       (SELECT name FROM ledger_accounts WHERE guid = i.post_txn) AS txn,
       (SELECT name FROM ledger_accounts WHERE guid = i.post_lot) AS lot,
       (SELECT name FROM ledger_accounts WHERE guid = i.post_acc) AS acc
FROM invoices i LEFT JOIN ({PARTY_DIRECTORY}) party ON party.guid = i.owner_guid"""

BILLED_STATES = (
    f"SELECT guid, id, owner_type, {BILLED_STATE} AS billed_state FROM invoices"
)

POSTING_OUTCOMES = f"""WITH addressed AS (
    SELECT id, owner_type, count(*) AS n, count(*) FILTER ({BILLED_STATE} = 'billed') AS billed
    FROM invoices GROUP BY ALL)
SELECT posting_id,
       CASE WHEN id IS NULL OR owner_type IS NULL THEN 'no_key'
            WHEN n IS NULL THEN 'unknown_invoice'
            WHEN row_number() OVER (PARTITION BY id, owner_type
                                    ORDER BY ts DESC, posting_id DESC) > 1
            THEN 'superseded' ELSE 'effective' END AS outcome,
       coalesce(n, 0) AS n_invoices, coalesce(billed, 0) AS n_billed,
       {_N_UNKNOWN_ACCOUNTS} AS n_unknown_accounts
FROM (SELECT DISTINCT * FROM invoice_postings) LEFT JOIN addressed USING (id, owner_type)"""

INVOICE_ISSUES = f"""WITH {PARTIES},
checked AS (
    SELECT guid, id, owner_type, [
        CASE WHEN NOT EXISTS (FROM parties p WHERE p.guid = owner_guid) THEN 'unknown_owner'
             WHEN NOT EXISTS (FROM parties p
                              WHERE p.guid = owner_guid AND p.owner_type = i.owner_type)
             THEN 'wrong_owner_type' END,
        if(billto_guid IS NOT NULL AND billto_guid NOT IN (SELECT guid FROM parties),
           'unknown_billto', NULL),
        if({_N_UNKNOWN_ACCOUNTS} > 0, 'unknown_account', NULL),
        if(count(owner_type) OVER (PARTITION BY id, owner_type) > 1, 'repeated_number', NULL),
        if(owner_type = 2 AND {BILLED_STATE} = 'billed'
           AND NOT EXISTS (FROM invoice_entries WHERE invoice_guid = i.guid),
           'billed_without_lines', NULL)] AS issues
    FROM invoices i)
SELECT * FROM (SELECT guid AS invoice_guid, unnest(issues) AS issue, id AS invoice_id, owner_type
               FROM checked)
WHERE issue IS NOT NULL"""

INVOICE_LETTERS = f"""WITH {LINK_CTES},
contents AS (
    SELECT invoice_guid, count(*) - count({AMOUNT}) AS n_unpriced, sum({AMOUNT}) AS total,
           list({{'description': description, 'quantity': quantity, 'price': price}}
                ORDER BY entry_ts, entry_id) AS lines
    FROM invoice_entries GROUP BY 1)
SELECT i.guid AS invoice_guid, i.id AS invoice_id, c.id AS customer_id,
       {ADDRESS_BLOCK} AS address_block,
       coalesce(lines, []) AS lines, coalesce(n_unpriced, 0) AS n_unpriced,
       {to_money_sql('total')} AS total
FROM invoices i
JOIN {synced_ledger_sql('customer')} c ON c.guid = owner_guid
LEFT JOIN contents ON contents.invoice_guid = i.guid
WHERE owner_type = 2"""

NEWLY_BILLED_SALES = f"""WITH {CURRENT_LINK_CTES}, {COMPLETED_ENTRY_CTES}, {POSTED_CTE},
contents AS (
    SELECT invoice_guid, count(*) AS n, count(request_id) AS added,
           count(*) - count({AMOUNT}) AS unpriced, sum({AMOUNT}) AS total
    FROM (FROM invoice_entries UNION ALL BY NAME FROM completed) GROUP BY 1)
SELECT i.guid AS invoice_guid, posting_id, c.id AS customer_id,
       if(c.guid IS NULL, NULL, {ADDRESS_BLOCK}) AS address_block, coalesce(n, 0) AS n_lines,
       coalesce(added, 0) AS n_added, coalesce(unpriced, 0) AS n_unpriced,
       {to_money_sql('total')} AS total,
       CASE WHEN c.guid IS NULL THEN 'no_customer'
            WHEN {is_blank_sql('addr_name')} OR {is_blank_sql('addr_addr1')} OR {is_blank_sql('addr_addr2')}
                THEN 'no_address'
            WHEN n IS NULL THEN 'no_lines'
            WHEN unpriced > 0 THEN 'unpriced' ELSE 'ready' END AS letter
FROM (FROM posted WHERE owner_type = 2 AND {BILLED_STATE} = 'billed') i
LEFT JOIN {synced_ledger_sql('customer')} c ON c.guid = owner_guid
LEFT JOIN contents ON contents.invoice_guid = i.guid
WHERE i.guid IN (SELECT guid FROM invoices WHERE {BILLED_STATE} <> 'billed')"""


def _missing_address_lines_sql(table: str) -> str:
    columns = ("addr_name", "addr_addr1", "addr_addr2")
    labels = ", ".join(
        f"if({is_blank_sql(f'{table}.{name}')}, '{name}', NULL)" for name in columns
    )
    return f"concat_ws(',', {labels})"


UNDELIVERABLE_INVOICES = f"""WITH {LINK_CTES}
SELECT i.guid AS invoice_guid, n.guid AS customer_guid, account_id,
       {_missing_address_lines_sql('n')} AS missing, {_missing_address_lines_sql('o')} = '' AS caused_by_sync
FROM invoices i
JOIN {synced_ledger_sql('customer')} n ON n.guid = owner_guid
JOIN ledger_customers o ON o.guid = owner_guid
WHERE owner_type = 2 AND {BILLED_STATE} = 'open' AND missing <> ''"""

BILLING_SUMMARY = f"""WITH {_INVOICE_TOTALS_CTE},
sales AS (
    SELECT owner_guid, {BILLED_STATE} AS state, total
    FROM invoices LEFT JOIN totals ON invoice_guid = guid WHERE owner_type = 2)
SELECT guid, id, name, count(*) FILTER (state = 'billed') AS n_billed,
       count(*) FILTER (state = 'partial') AS n_partial, count(*) FILTER (state = 'open') AS n_open,
       {to_money_sql("sum(total) FILTER (state = 'billed')")} AS billed_amount,
       {to_money_sql("sum(total) FILTER (state <> 'billed')")} AS unbilled_amount
FROM ledger_customers LEFT JOIN sales ON owner_guid = guid GROUP BY ALL"""

UNBILLED_AGING = f"""WITH {POSTED_CTE}, {_INVOICE_TOTALS_CTE},
aged AS (SELECT *, date_diff('day', date_opened, max(date_opened) OVER ()) AS days FROM posted)
SELECT {BILLED_STATE} AS billed_state,
       CASE WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
            WHEN days >= 0 THEN '0-30' ELSE 'undated' END AS bucket,
       count(*) AS n_invoices, {to_money_sql('sum(total)')} AS amount
FROM aged LEFT JOIN totals ON invoice_guid = guid
WHERE owner_type = 2 AND billed_state <> 'billed' GROUP BY ALL"""

NUMBER_GAPS = """
SELECT owner_type, number + 1 AS first_missing, next_number - 1 AS last_missing,
       next_number - number - 1 AS n_missing
FROM (SELECT owner_type, CAST(id AS BIGINT) AS number,
             lead(number) OVER (PARTITION BY owner_type ORDER BY number) AS next_number
      FROM invoices WHERE owner_type IS NOT NULL AND regexp_full_match(id, '[0-9]{1,18}'))
WHERE n_missing > 0"""

TOP_ARTICLES = f"""WITH sold AS (
    SELECT CAST(date_trunc('month', entry_ts) AS DATE) AS month, description,
           CAST(sum(quantity) AS BIGINT) AS quantity, {to_money_sql(f'sum({AMOUNT})')} AS amount
    FROM invoice_entries JOIN invoices ON guid = invoice_guid
    WHERE owner_type = 2 AND {BILLED_STATE} = 'billed'
      AND description IS NOT NULL AND {AMOUNT} IS NOT NULL
    GROUP BY 1, 2)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY amount DESC, description) AS INTEGER)
           AS place,
       description, quantity, amount
FROM sold QUALIFY place <= 10"""

BUYERS_BY_ARTICLE = """
SELECT description, count(*) AS n_entries, count(DISTINCT owner_guid) AS n_buyers
FROM invoice_entries JOIN invoices ON guid = invoice_guid
WHERE owner_type = 2 AND owner_guid IS NOT NULL AND description IS NOT NULL
GROUP BY description"""

ACCOUNT_PATHS = f"""WITH RECURSIVE {_ACCOUNT_TREE_CTE}
SELECT guid, CASE WHEN rooted THEN 'ok' WHEN NOT rooted THEN 'orphan' ELSE 'cycle' END AS status,
       if(rooted, path, NULL) AS path, CAST(if(rooted, len(lineage), NULL) AS INTEGER) AS depth,
       if(rooted, lineage[1], NULL) AS top_guid
FROM ledger_accounts LEFT JOIN tree USING (guid)"""

INCOME_ROLLUP = f"""WITH RECURSIVE {_ACCOUNT_TREE_CTE},
booked AS (
    SELECT guid AS owner, unnest(lineage) AS ancestor, {AMOUNT} AS amount
    FROM invoice_entries
    JOIN (FROM tree WHERE rooted QUALIFY guid = min(guid) OVER (PARTITION BY path))
      ON path = income_account)
SELECT guid, path, count(*) FILTER (owner = guid) AS own_entries,
       {to_money_sql('sum(amount) FILTER (owner = guid)')} AS own_amount,
       count(owner) AS total_entries, {to_money_sql('sum(amount)')} AS total_amount
FROM tree LEFT JOIN booked ON ancestor = guid WHERE rooted GROUP BY ALL"""
