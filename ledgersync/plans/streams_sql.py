"""DuckDB SQL equivalents of the final results in ``streams``, computed without micro-batching."""

from ledgersync.plans.common_sql import (
    BILLED_STATE,
    CURRENT_LINK_CTES,
    ARTICLE_MATCH_CTES,
    POSTED_CTE,
    SYNCED_CONTACT_CTES,
    address_columns_sql,
    is_blank_sql,
    failed_checks_sql,
    synced_ledger_sql,
)


def _refreshed_ledger_sql(role: str) -> str:
    return f"""WITH {CURRENT_LINK_CTES}
SELECT guid, account_id, {address_columns_sql(role, 'n')} FROM {synced_ledger_sql(role)} n
WHERE account_id IS NOT NULL"""


REFRESHED_CUSTOMERS = _refreshed_ledger_sql("customer")

REFRESHED_VENDORS = _refreshed_ledger_sql("vendor")

_NON_BLANK_SHIPPING_COLUMNS = ", ".join(
    f"if({is_blank_sql(name)}, NULL, {name}) AS {name}"
    for name in ("ship_street", "ship_zip", "ship_city", "ship_countrycode")
)

REFRESHED_CONTACTS = f"""WITH {CURRENT_LINK_CTES}, {SYNCED_CONTACT_CTES}
SELECT c.id, l.id AS account_id, company, street, zip, city, countrycode, {_NON_BLANK_SHIPPING_COLUMNS}
FROM cards c JOIN linked l ON l.contact_id = c.id"""

CURRENT_FINDINGS = f"""WITH {CURRENT_LINK_CTES}
SELECT role, check_no, account_id,
       ['warning', 'error', 'info', 'error'][check_no] AS message_type, ref
FROM {failed_checks_sql('links')}"""

FILLED_LINES = (
    f"WITH {ARTICLE_MATCH_CTES} SELECT * EXCLUDE (ts, autocomplete) FROM filled"
)

POSTING_STATES = f"""WITH {POSTED_CTE}
SELECT guid, posting_id, post_txn, post_lot, post_acc, {BILLED_STATE} AS billed_state FROM posted"""

AUTOCOMPLETE_INDEX = """
SELECT description, entry_id, entry_ts, action, income_account, price,
       count(*) OVER (PARTITION BY description) AS n_entries
FROM invoice_entries WHERE description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY description ORDER BY entry_ts DESC, entry_id DESC) = 1"""

DAILY_CHANGES = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_changes, count(DISTINCT id) AS n_accounts,
       count(*) FILTER (received_ts > ts + INTERVAL 1 HOUR) AS n_late,
       CAST(floor(max(epoch_us(received_ts) - epoch_us(ts)) / 1e6) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT seq, id, ts, received_ts FROM crm_account_changes)
GROUP BY 1"""

EDIT_BURSTS = """WITH
steps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) + INTERVAL 10 MINUTE AS starts
    FROM (SELECT DISTINCT seq, id, ts FROM crm_account_changes)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY ts, seq) AS burst FROM steps)
SELECT id AS account_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_changes,
       last(seq ORDER BY ts, seq) AS last_seq
FROM numbered GROUP BY id, burst"""

REQUESTS_AFTER_BILLING = f"""
SELECT DISTINCT request_id, posting_id, invoice_guid,
       (epoch_us(r.ts) - epoch_us(p.ts)) // 1000000 AS seconds_after
FROM line_requests r
JOIN invoices i ON i.guid = r.invoice_guid
JOIN (FROM invoice_postings WHERE {BILLED_STATE} = 'billed') p USING (id, owner_type)
WHERE dry_run IS NOT TRUE AND r.ts > p.ts AND r.ts <= p.ts + INTERVAL 7 DAY"""
