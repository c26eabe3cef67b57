"""DuckDB reference SQL for the queries in ``accounts``."""

from ledgersync.plans.common_sql import (
    CONNECTED_COMPONENT_CTES,
    CUSTOMER_REF,
    LINK_CTES,
    VERSIONS,
    address_columns_sql,
    is_blank_sql,
    failed_checks_sql,
    key,
    links_cte,
    changed_column_count_sql,
    normalize_text_sql,
    similar_pairs_sql,
    synced_ledger_sql,
)

_BEFORE_AND_AFTER_CTES = (
    f"{LINK_CTES}, {VERSIONS}, {links_cte('current_accounts', 'later_links')}"
)
_VERSION_WINDOW = "WINDOW in_order AS (PARTITION BY id ORDER BY ts NULLS FIRST, seq)"
_NAME_AND_ADDRESS_STRUCT = """{'name': name, 'street': billing_address_street,
    'postal_code': billing_address_postal_code, 'city': billing_address_city,
    'state': billing_address_state, 'country': billing_address_country}"""

MERGED_SNAPSHOT = f"""WITH {VERSIONS},
different AS (SELECT * EXCLUDE (ts, seq) FROM current_accounts EXCEPT FROM crm_accounts)
SELECT * EXCLUDE (ts),
       CASE WHEN id NOT IN (SELECT id FROM crm_accounts) THEN 'insert'
            WHEN id IN (SELECT id FROM different) THEN 'update' ELSE 'none' END AS change_type
FROM current_accounts"""

INCREMENTAL_UPDATES = f"""WITH {_BEFORE_AND_AFTER_CTES}, first_run AS {synced_ledger_sql('customer')}
SELECT guid, n.account_id, {address_columns_sql('customer', 'n')}
FROM {synced_ledger_sql('customer', 'first_run', 'later_links')} n JOIN first_run o USING (guid)
WHERE {changed_column_count_sql('customer', 'o', 'n')} > 0"""

ADDRESS_PERIODS = f"""WITH {VERSIONS},
starts AS (
    FROM (SELECT id, ts, seq, {_NAME_AND_ADDRESS_STRUCT} AS letterhead FROM versions) {_VERSION_WINDOW}
    QUALIFY letterhead IS DISTINCT FROM lag(letterhead) OVER in_order)
SELECT id AS account_id, CAST(row_number() OVER in_order AS INTEGER) AS period_no,
       ts AS valid_from, lead(ts) OVER in_order AS valid_to, letterhead.*
FROM starts {_VERSION_WINDOW}"""

LINK_CHANGES = f"""WITH {VERSIONS},
steps AS (
    SELECT *, lag(new_ref) OVER in_order AS old_ref
    FROM (SELECT id, ts, seq, {CUSTOMER_REF} AS new_ref FROM versions) {_VERSION_WINDOW})
SELECT seq, id AS account_id, ts,
       CASE WHEN old_ref IS NULL THEN 'linked' WHEN new_ref IS NULL THEN 'unlinked'
            ELSE 'moved' END AS event,
       old_ref, new_ref
FROM steps WHERE seq IS NOT NULL AND {key('old_ref')} IS DISTINCT FROM {key('new_ref')}"""

FINDINGS_DELTA = f"""WITH {_BEFORE_AND_AFTER_CTES}
SELECT account_id, check_no,
       CASE WHEN o.check_no IS NULL THEN 'new' WHEN n.check_no IS NULL THEN 'resolved'
            ELSE 'open' END AS state,
       (SELECT {CUSTOMER_REF} FROM crm_accounts WHERE id = coalesce(o.account_id, n.account_id))
           AS old_ref,
       (SELECT {CUSTOMER_REF} FROM current_accounts WHERE id = coalesce(o.account_id, n.account_id))
           AS new_ref
FROM {failed_checks_sql('links')} o FULL JOIN {failed_checks_sql('later_links')} n USING (role, account_id, check_no)
WHERE role = 'customer'"""

MONTHLY_LINK_HEALTH = f"""WITH {VERSIONS},
months AS (SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS month FROM crm_account_changes),
month_ends AS (
    SELECT month, k
    FROM months
    JOIN (SELECT id, ts, seq, {key(CUSTOMER_REF)} AS k FROM versions)
      ON ts IS NULL OR ts < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY ts DESC NULLS LAST, seq DESC) = 1)
SELECT month, count(*) AS n_accounts, count(known) AS n_valid,
       count(k) - count(known) AS n_dangling, count(*) - count(k) AS n_unlinked
FROM month_ends LEFT JOIN (SELECT DISTINCT {key('id')} AS known FROM ledger_customers) ON known = k
GROUP BY month"""

ADDRESSES_AT_OPENING = f"""WITH {LINK_CTES}, {VERSIONS}
SELECT i.guid AS invoice_guid, account_id, seq, letterhead.*
FROM invoices i
JOIN {synced_ledger_sql('customer')} c ON c.guid = i.owner_guid
JOIN (SELECT id, ts, seq, {_NAME_AND_ADDRESS_STRUCT} AS letterhead FROM versions) v ON v.id = account_id
WHERE owner_type = 2 AND (ts IS NULL OR ts <= date_opened)
QUALIFY row_number() OVER (PARTITION BY i.guid ORDER BY ts DESC NULLS LAST, seq DESC) = 1"""

# DuckDB's edit distance counts bytes, so check for a single-character edit explicitly.
ACCOUNT_CLUSTERS = f"""WITH RECURSIVE
members AS (
    SELECT id AS member, trim(billing_address_postal_code, ' ') AS area, {normalize_text_sql('name')} AS text
    FROM crm_accounts WHERE area <> '' AND text <> ''),
ties(a, b) AS (
    SELECT x.member, y.member
    FROM members x JOIN members y USING (area)
    WHERE length(x.text) - length(y.text) IN (0, 1)
      AND list_bool_or([
            starts_with(y.text, substr(x.text, 1, i - 1))
                AND ends_with(y.text, substr(x.text, i + 1))
            FOR i IN range(1, length(x.text) + 1)])),
{CONNECTED_COMPONENT_CTES}
SELECT member AS account_id, cluster_id, cluster_size FROM clusters WHERE cluster_size > 1"""

_NAME_AND_ADDRESS = "concat(name, billing_address_street, billing_address_postal_code, billing_address_city)"

SIMILAR_ACCOUNTS = f"""WITH texts AS (
    SELECT id AS member, '' AS scope, {normalize_text_sql(_NAME_AND_ADDRESS)} AS text
    FROM crm_accounts WHERE NOT {is_blank_sql('name')} AND NOT {is_blank_sql('billing_address_street')})
SELECT a AS account_id_a, b AS account_id_b, similarity FROM {similar_pairs_sql('texts')}"""
