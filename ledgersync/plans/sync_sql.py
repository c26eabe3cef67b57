"""DuckDB SQL equivalents of the queries in ``sync``."""

from ledgersync.plans.common_sql import (
    LINK_CTES,
    SYNCED_CONTACT_CTES,
    address_columns_sql,
    is_blank_sql,
    changed_column_count_sql,
    synced_ledger_sql,
)

SYNCED_CUSTOMERS = f"WITH {LINK_CTES} SELECT * EXCLUDE (account_id) FROM {synced_ledger_sql('customer')}"

SYNCED_VENDORS = (
    f"WITH {LINK_CTES} SELECT * EXCLUDE (account_id) FROM {synced_ledger_sql('vendor')}"
)

SYNCED_CONTACTS = f"""WITH {LINK_CTES}, {SYNCED_CONTACT_CTES}
SELECT * FROM cards WHERE id IN (SELECT id FROM contacts)"""


def _row_counts_sql(table: str, synced_table: str, join_key: str) -> str:
    return f"""
SELECT '{table}' AS target, count(o.{join_key}) AS n_before,
       count(*) FILTER (o.{join_key} IS NOT NULL AND o IS DISTINCT FROM n) AS n_updated,
       count(*) - count(o.{join_key}) AS n_inserted, count(*) AS n_after
FROM {synced_table} n LEFT JOIN {table} o ON o.{join_key} = n.{join_key}"""


SYNC_ROW_COUNTS = f"""WITH {LINK_CTES}, {SYNCED_CONTACT_CTES},
customers_after AS (SELECT * EXCLUDE (account_id) FROM {synced_ledger_sql('customer')}),
vendors_after AS (SELECT * EXCLUDE (account_id) FROM {synced_ledger_sql('vendor')})
{_row_counts_sql('ledger_customers', 'customers_after', 'guid')}
UNION ALL {_row_counts_sql('ledger_vendors', 'vendors_after', 'guid')}
UNION ALL {_row_counts_sql('contacts', 'contacts_after', 'id')}
UNION ALL {_row_counts_sql('addresses', 'addresses_after', 'id')}"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, count(*) AS n_rows,
       count(*) - count(cell.value) AS n_null,
       count(*) FILTER (trim(cell.value, ' ') = '') AS n_empty,
       CAST(max(length(cell.value)) FILTER (cell.kind = 'VARCHAR') AS INTEGER) AS max_length
FROM (SELECT {{'value': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))}} FROM {table})
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""
    for table in (
        "crm_accounts",
        "ledger_customers",
        "ledger_vendors",
        "contacts",
        "addresses",
    )
)

ADDRESS_LINES = " UNION ALL ".join(f"""
SELECT id AS account_id, '{kind}' AS kind, name, {kind}_address_street AS addr1,
       {kind}_address_postal_code || ' ' || {kind}_address_city AS addr2,
       {kind}_address_state AS addr3, {kind}_address_country AS addr4
FROM crm_accounts""" for kind in ("billing", "shipping"))

CONTACT_MATCHES = f"""WITH {LINK_CTES}
SELECT a.id AS account_id, ref,
       CASE count(d.id) WHEN 0 THEN 'missing' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       count(d.id) AS n_contacts, CASE WHEN count(d.id) = 1 THEN min(d.id) END AS contact_id
FROM links a LEFT JOIN debitors d USING (k)
WHERE role = 'customer' AND ref IS NOT NULL
GROUP BY a.id, ref"""

NEW_SHIPPING_CONTACTS = (
    f"WITH {LINK_CTES}, {SYNCED_CONTACT_CTES} SELECT * FROM new_contacts"
)


def _changed_parties_sql(role: str) -> str:
    return f"""WITH {LINK_CTES}
SELECT guid, 'update' AS change_type, {changed_column_count_sql(role, 'o', 'n')} AS n_changed,
       {address_columns_sql(role, 'n')}
FROM {synced_ledger_sql(role)} n JOIN ledger_{role}s o USING (guid)
WHERE n_changed > 0"""


CHANGED_CUSTOMERS = _changed_parties_sql("customer")

CHANGED_VENDORS = _changed_parties_sql("vendor")

CHANGED_ADDRESSES = f"""WITH {LINK_CTES}, {SYNCED_CONTACT_CTES}
SELECT CASE WHEN s.contact_id IS NOT NULL THEN 'insert_shipping'
            WHEN n.contact_id IS NOT NULL THEN 'insert' ELSE 'update' END AS change_type,
       coalesce(s.contact_id, n.contact_id, a.id) AS anchor_id, a.*
FROM (FROM addresses_after EXCEPT FROM addresses) a
LEFT JOIN new_addresses n ON n.new_address_id = a.id
LEFT JOIN new_contacts s ON s.new_contact_id = n.contact_id"""


def _drift_sql(role: str) -> str:
    unpivot_clause = (
        "UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('addr_')))"
    )
    return f"""
SELECT '{role}' AS role, column_name,
       CASE WHEN n.account_id IS NULL THEN 'unlinked'
            WHEN o.value = n.value OR ({is_blank_sql('o.value')} AND {is_blank_sql('n.value')}) THEN 'same'
            WHEN {is_blank_sql('o.value')} THEN 'filled'
            WHEN {is_blank_sql('n.value')} THEN 'erased' ELSE 'replaced' END AS effect
FROM (FROM ledger_{role}s {unpivot_clause}) o
JOIN (FROM {synced_ledger_sql(role)} {unpivot_clause}) n USING (guid, column_name)"""


SYNC_DRIFT = f"""WITH {LINK_CTES}
SELECT role, column_name,
       count(*) FILTER (effect = 'same') AS n_same, count(*) FILTER (effect = 'filled') AS n_filled,
       count(*) FILTER (effect = 'erased') AS n_erased,
       count(*) FILTER (effect = 'replaced') AS n_replaced
FROM ({_drift_sql('customer')} UNION ALL {_drift_sql('vendor')})
GROUP BY ALL"""
