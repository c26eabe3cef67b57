"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL computes results as directly as possible, using pairwise comparison if needed.
It validates the Spark queries on small datasets and is not optimized for performance.
"""

from __future__ import annotations


def key(expr: str) -> str:
    """Return SQL for a join key that ignores case, accents and trailing spaces."""
    return f"lower(strip_accents(rtrim({expr}, ' ')))"


def is_blank_sql(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses a price string as a decimal, yielding null if it is invalid."""
    return f"""(CASE WHEN regexp_full_match(trim({expr}, ' '), '-?[0-9]{{1,9}}([.,][0-9]{{1,2}})?')
        THEN CAST(replace(trim({expr}, ' '), ',', '.') AS DECIMAL(11, 2)) END)"""


def to_money_sql(amount: str) -> str:
    """Return SQL that casts an amount to ``DECIMAL(38, 2)``, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 2))"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that lowercases a string and keeps only letters and digits."""
    return rf"regexp_replace(lower({expr}), '[^\p{{L}}0-9]', '', 'g')"


def trigrams_sql(expr: str) -> str:
    """Return SQL for the distinct character trigrams of a string."""
    return (
        f"list_distinct([substr({expr}, i, 3) FOR i IN range(1, length({expr}) - 1)])"
    )


def extract_ref_sql(marker: str) -> str:
    """Return SQL for the ref after the first marker in ``description``; ``marker`` is a SQL expression."""
    return f"""(CASE WHEN contains(lower(description), lower({marker}))
        THEN trim(regexp_extract(description, '(?is)' || {marker} || '(.{{0,7}})', 1), ' ') END)"""


CUSTOMER_REF = extract_ref_sql("'Kundennummer:'")
VENDOR_REF = extract_ref_sql("'Lieferantennummer:'")

BILLED_STATE = """(CASE WHEN coalesce(post_txn, post_lot, post_acc) IS NULL THEN 'open'
    WHEN post_txn || post_lot || post_acc IS NULL THEN 'partial' ELSE 'billed' END)"""

AMOUNT = f"(CAST(quantity AS DECIMAL(20, 0)) * {parse_price_sql('price')})"

VERSIONS = """versions AS (
    SELECT * FROM crm_accounts
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_ts) FROM crm_account_changes),
current_accounts AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, seq DESC) = 1)"""

ROLES = """roles(role, marker, expected_type) AS (
    VALUES ('customer', 'Kundennummer:', 'customer'),
           ('vendor', 'Lieferantennummer:', 'partner'))"""

PARTIES = f"""parties AS (
    SELECT 'customer' AS role, 2 AS owner_type, guid, id, name, {key('id')} AS k
    FROM ledger_customers
    UNION ALL
    SELECT 'vendor', 4, guid, id, name, {key('id')} FROM ledger_vendors)"""

DEBITORS = f"""debitors AS (
    SELECT *, {key('customernumber')} AS k FROM contacts WHERE dtype = 'Debitor')"""


def links_cte(accounts_table: str = "crm_accounts", cte_name: str = "links") -> str:
    """Return a CTE with each account's ref, join key ``k`` and key conflicts, one row per role."""
    return f"""{cte_name} AS (
    SELECT *, k IS NOT NULL AND id = min(id) OVER claimants AS wins,
           CASE WHEN k IS NOT NULL THEN count(*) OVER claimants END AS n_claimants
    FROM (SELECT *, {key('ref')} AS k, coalesce({key('type')} <> expected_type, false) AS other_type
          FROM (SELECT *, if(role = 'customer', {CUSTOMER_REF}, {VENDOR_REF}) AS ref
                FROM {accounts_table}, roles))
    WINDOW claimants AS (PARTITION BY role, k))"""


def failed_checks_sql(links_table: str) -> str:
    """Return a subquery listing the failed checks for each row of a ``links`` table."""
    return f"""(SELECT role, id AS account_id, ref, check_no
    FROM {links_table} l, (VALUES (1), (2), (3), (4)) checks(check_no)
    WHERE CASE check_no
        WHEN 1 THEN ref IS NOT NULL AND other_type
        WHEN 2 THEN n_claimants > 1
        WHEN 3 THEN ref IS NULL AND description IS NOT NULL
        ELSE ref IS NOT NULL
             AND NOT EXISTS (FROM parties p WHERE p.role = l.role AND p.k = l.k) END)"""


LINK_CTES = f"{ROLES}, {PARTIES}, {DEBITORS}, {links_cte()}"
CURRENT_LINK_CTES = (
    f"{ROLES}, {PARTIES}, {DEBITORS}, {VERSIONS}, {links_cte('current_accounts')}"
)


def _address_line_exprs(target_prefix: str, address_type: str) -> dict[str, str]:
    source_prefix = f"a.{address_type}_address_"
    return {
        f"{target_prefix}name": "a.name",
        f"{target_prefix}addr1": f"{source_prefix}street",
        f"{target_prefix}addr2": f"{source_prefix}postal_code || ' ' || {source_prefix}city",
        f"{target_prefix}addr3": f"{source_prefix}state",
        f"{target_prefix}addr4": f"{source_prefix}country",
    }


_ADDRESS_EXPRS_BY_ROLE = {"vendor": _address_line_exprs("addr_", "billing")}
_ADDRESS_EXPRS_BY_ROLE["customer"] = _ADDRESS_EXPRS_BY_ROLE[
    "vendor"
] | _address_line_exprs("shipaddr_", "shipping")


def address_columns_sql(role: str, table_alias: str) -> str:
    """Return the synced columns of a role's ledger, qualified with a table alias."""
    return ", ".join(
        f"{table_alias}.{column}" for column in _ADDRESS_EXPRS_BY_ROLE[role]
    )


def changed_column_count_sql(role: str, old_alias: str, new_alias: str) -> str:
    """Return SQL that counts the synced columns that differ between two table aliases."""
    change_flags = (
        f"CAST({old_alias}.{c} IS DISTINCT FROM {new_alias}.{c} AS INTEGER)"
        for c in _ADDRESS_EXPRS_BY_ROLE[role]
    )
    return f"({' + '.join(change_flags)})"


def synced_ledger_sql(
    role: str, ledger_table: str | None = None, links_table: str = "links"
) -> str:
    """Return a subquery for a role's ledger after a sync, including the source ``account_id``."""
    select_exprs = (
        f"if(a.wins, {expr}, p.{column}) AS {column}"
        for column, expr in _ADDRESS_EXPRS_BY_ROLE[role].items()
    )
    return f"""(SELECT p.guid, p.id, p.name, {', '.join(select_exprs)}, a.id AS account_id
    FROM {ledger_table or f'ledger_{role}s'} p
    LEFT JOIN (FROM {links_table} WHERE wins AND role = '{role}') a ON a.k = {key('p.id')})"""


SYNCED_CONTACT_CTES = f"""linked AS (
    SELECT d.id AS contact_id, d.fk_alternatecontact, a.*
    FROM (FROM debitors QUALIFY count(*) OVER (PARTITION BY k) = 1) d
    JOIN links a ON a.k = d.k AND a.wins AND a.role = 'customer'),
new_contacts AS (
    SELECT contact_id, id AS account_id,
           (SELECT greatest(max(id), max(fk_alternatecontact)) FROM contacts)
               + row_number() OVER (ORDER BY contact_id) AS new_contact_id
    FROM linked
    WHERE fk_alternatecontact IS NULL
      AND NOT ({is_blank_sql('shipping_address_street')} AND {is_blank_sql('shipping_address_postal_code')}
           AND {is_blank_sql('shipping_address_city')} AND {is_blank_sql('shipping_address_country')})),
extended AS (
    SELECT c.* REPLACE (coalesce(fk_alternatecontact, new_contact_id) AS fk_alternatecontact)
    FROM contacts c LEFT JOIN new_contacts n ON n.contact_id = c.id
    UNION ALL BY NAME
    SELECT new_contact_id AS id FROM new_contacts),
writes AS (
    SELECT w.*, c.fk_address FROM (
        SELECT contact_id, id AS account_id, 2 AS turn, name, billing_address_street AS street,
               billing_address_postal_code AS zip, billing_address_city AS city,
               billing_address_country AS countrycode
        FROM linked
        UNION ALL
        SELECT e.fk_alternatecontact, l.id, 1, name, shipping_address_street,
               shipping_address_postal_code, shipping_address_city, shipping_address_country
        FROM linked l JOIN extended e ON e.id = l.contact_id) w
    JOIN extended c ON c.id = w.contact_id),
new_addresses AS (
    SELECT contact_id,
           coalesce(greatest((SELECT max(id) FROM addresses),
                             (SELECT max(fk_address) FROM contacts)), 0)
               + row_number() OVER (ORDER BY contact_id) AS new_address_id
    FROM (SELECT DISTINCT contact_id FROM writes WHERE fk_address IS NULL)),
contacts_after AS (
    SELECT c.* REPLACE (if(w.contact_id IS NULL, c.company, w.name) AS company,
                        coalesce(c.fk_address, new_address_id) AS fk_address)
    FROM extended c
    LEFT JOIN (FROM writes
               QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY account_id, turn) = 1) w
           ON w.contact_id = c.id
    LEFT JOIN new_addresses n ON n.contact_id = c.id),
written_addresses AS (
    SELECT coalesce(fk_address, new_address_id) AS id, name, street, zip, city, countrycode
    FROM writes LEFT JOIN new_addresses USING (contact_id)
    WHERE fk_address IS NULL OR fk_address IN (SELECT id FROM addresses)
    QUALIFY row_number() OVER (PARTITION BY coalesce(fk_address, new_address_id)
                               ORDER BY account_id, turn) = 1),
addresses_after AS (
    FROM written_addresses
    UNION ALL
    FROM addresses WHERE id NOT IN (SELECT id FROM written_addresses)),
cards AS (
    SELECT c.id, c.company, c.fk_address, c.fk_alternatecontact, a.* EXCLUDE (id),
           s.company AS ship_company, b.name AS ship_name, b.street AS ship_street,
           b.zip AS ship_zip, b.city AS ship_city, b.countrycode AS ship_countrycode
    FROM contacts_after c
    LEFT JOIN addresses_after a ON a.id = c.fk_address
    LEFT JOIN contacts_after s ON s.id = c.fk_alternatecontact
    LEFT JOIN addresses_after b ON b.id = s.fk_address)"""

ARTICLE_CTES = f"""articles AS (
    SELECT line_no, split_part(line, ';', 1) AS article_id, split_part(line, ';', 2) AS description,
           split_part(line, ';', 3) AS price,
           regexp_extract(line, '(?s)^[^;]*;[^;]*;[^;]*;(.*)', 1) AS rest, line,
           article_id || ' - ' || description AS label
    FROM article_lines
    WHERE line_no > (SELECT min(line_no) FROM article_lines) AND NOT {is_blank_sql('line')})"""

ARTICLE_MATCH_CTES = f"""{ARTICLE_CTES},
requests AS (SELECT DISTINCT * REPLACE (coalesce(term, '') AS term) FROM line_requests),
terms AS MATERIALIZED (
    SELECT term, split_part(trim(lower(term), ' '), ' ', 1) AS first_token,
           '%' || replace(regexp_replace(lower(term), '[!%_]', '!\\0', 'g'), ' ', '%') || '%'
               AS mask
    FROM (SELECT DISTINCT term FROM requests)),
hits AS (
    SELECT term, a.*, row_number() OVER (PARTITION BY term ORDER BY line_no) AS position,
           count(*) OVER (PARTITION BY term) AS n_matches
    FROM terms
    JOIN (SELECT *, lower(line) AS text FROM articles) a
      ON CASE WHEN contains(text, first_token) THEN text LIKE mask ESCAPE '!' END),
selections AS (
    SELECT r.*, coalesce(c.n_matches, 0) AS n_matches, h.* EXCLUDE (term, n_matches),
           CASE WHEN regexp_full_match(coalesce(quantity, '1'), '[0-9]+')
                THEN TRY_CAST(coalesce(quantity, '1') AS BIGINT) END AS number
    FROM requests r
    LEFT JOIN (SELECT DISTINCT term, n_matches FROM hits) c ON c.term = r.term
    LEFT JOIN hits h ON h.term = r.term AND h.position = if(c.n_matches = 1, 1, r.pick)),
filled AS (
    SELECT request_id, ts, autocomplete, invoice_guid, label AS description, number AS quantity,
           if(autocomplete, NULL, 'Auftrag') AS action,
           if(autocomplete, NULL, '01. Betriebliche Erträge:a) Umsatzerlöse:Umsatzerlöse 19% USt')
               AS income_account,
           if(autocomplete, NULL, price) AS price
    FROM selections
    WHERE number IS NOT NULL AND line_no IS NOT NULL AND dry_run IS NOT TRUE)"""

COMPLETED_ENTRY_CTES = f"""{ARTICLE_MATCH_CTES},
accepted AS (
    SELECT request_id,
           (SELECT coalesce(max(entry_id), 0) FROM invoice_entries)
               + row_number() OVER (ORDER BY request_id) AS entry_id,
           f.invoice_guid, f.ts AS entry_ts, f.description, f.quantity, 'Auftrag' AS action,
           '01. Betriebliche Erträge:a) Umsatzerlöse:Umsatzerlöse 19% USt' AS income_account,
           s.price, f.autocomplete IS TRUE AS flagged
    FROM filled f JOIN selections s USING (request_id) JOIN invoices ON guid = f.invoice_guid
    WHERE {BILLED_STATE} = 'open'),
precedents AS (
    SELECT *, 'entry' AS source, entry_id AS source_id FROM invoice_entries
    UNION ALL BY NAME
    SELECT *, 'request' AS source, request_id AS source_id FROM accepted WHERE NOT flagged),
completed AS (
    SELECT a.* EXCLUDE (flagged)
               REPLACE (if(source IS NULL, a.action, p.action) AS action,
                        if(source IS NULL, a.income_account, p.income_account) AS income_account,
                        if(source IS NULL, a.price, p.price) AS price),
           coalesce(source, 'catalog') AS source, source_id
    FROM accepted a
    LEFT JOIN (FROM precedents WHERE NOT {is_blank_sql('price')}) p
           ON p.description = if(a.flagged, a.description, NULL) AND p.entry_ts < a.entry_ts
    QUALIFY row_number() OVER (PARTITION BY a.request_id
                               ORDER BY p.entry_ts DESC, p.source DESC, source_id DESC) = 1)"""

ADDRESS_BLOCK = f"""coalesce(array_to_string(
    [x FOR x IN [addr_name, addr_addr1, addr_addr2, addr_addr3, addr_addr4] IF NOT {is_blank_sql('x')}],
    chr(10)), '')"""

POSTED_CTE = """posted AS (
    SELECT i.* REPLACE (if(posting_id IS NULL, i.post_txn, p.post_txn) AS post_txn,
                        if(posting_id IS NULL, i.post_lot, p.post_lot) AS post_lot,
                        if(posting_id IS NULL, i.post_acc, p.post_acc) AS post_acc), posting_id
    FROM invoices i
    LEFT JOIN invoice_postings p ON p.id = i.id AND p.owner_type = i.owner_type
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY ts DESC, posting_id DESC) = 1)"""


def similar_pairs_sql(source_table: str) -> str:
    """Return a subquery of ``(a, b, similarity)`` pairs with trigram Jaccard similarity >= 0.7.

    ``source_table`` holds ``(member, scope, text)`` rows; ``scope`` is the blocking key.
    """
    return f"""(
    WITH grams AS (
        SELECT member, scope, len(grams) AS n, unnest(grams) AS gram
        FROM (SELECT *, {trigrams_sql('text')} AS grams FROM {source_table}))
    SELECT x.member AS a, y.member AS b, count(*) / (x.n + y.n - count(*)) AS similarity
    FROM grams x JOIN grams y ON x.gram = y.gram AND x.scope = y.scope AND x.member < y.member
    GROUP BY x.member, y.member, x.n, y.n
    HAVING similarity >= 0.7)"""


CONNECTED_COMPONENT_CTES = """edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(member, via) AS (
    SELECT member, member FROM members
    UNION
    SELECT b, via FROM reached JOIN edges ON a = member WHERE via < b),
clusters AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT member, min(via) AS cluster_id FROM reached GROUP BY member))"""
