"""DuckDB SQL equivalents of the queries in ``links``."""

from ledgersync.plans.common_sql import (
    CONNECTED_COMPONENT_CTES,
    DEBITORS,
    LINK_CTES,
    key,
    normalize_text_sql,
    trigrams_sql,
)

EXTRACTED_LINKS = f"""WITH {LINK_CTES}
SELECT role, id AS account_id, name AS account_name, ref FROM links WHERE ref IS NOT NULL"""


def _link_audit_sql(role: str, target_label: str, target_relation: str) -> str:
    return f"""WITH {LINK_CTES},
audited AS (SELECT *, name || ' (' || id || ')' AS who FROM links WHERE role = '{role}')
SELECT 1 AS check_no, id AS subject, 'warning' AS message_type,
       'Reference and account type of CRM account do not match: ' || who AS message
FROM audited WHERE ref IS NOT NULL AND other_type
UNION ALL
SELECT 2, min(ref), 'error',
       count(*) || ' CRM accounts refer to the same {target_label} ' || min(ref) || ': '
       || string_agg(name, ', ' ORDER BY id) || ' (' || string_agg(id, ', ' ORDER BY id) || ')'
FROM audited WHERE n_claimants > 1 GROUP BY k
UNION ALL
SELECT 3, id, 'info', 'CRM account has no reference to a {target_label}: ' || who
FROM audited WHERE ref IS NULL AND description IS NOT NULL
UNION ALL
SELECT 4, id, 'error', 'CRM account has invalid reference to {target_label}: ' || who || ' -> ' || ref
FROM audited ANTI JOIN {target_relation} USING (k) WHERE ref IS NOT NULL"""


CUSTOMER_AUDIT = _link_audit_sql(
    "customer", "ledger customer", "(FROM parties WHERE role = 'customer')"
)

VENDOR_AUDIT = _link_audit_sql(
    "vendor", "ledger vendor", "(FROM parties WHERE role = 'vendor')"
)

CONTACT_AUDIT = _link_audit_sql("customer", "contact", "debitors")

WINNERS_BY_POLICY = f"""WITH {LINK_CTES}
SELECT policy, p.guid AS customer_guid, p.id AS customer_id, a.id AS account_id,
       a.name AS account_name, n_claimants
FROM parties p JOIN links a USING (role, k), (VALUES ('first'), ('last'), ('skip')) t(policy)
WHERE role = 'customer'
QUALIFY CASE policy WHEN 'first' THEN wins WHEN 'skip' THEN n_claimants = 1
        ELSE a.id = max(a.id) OVER (PARTITION BY p.guid) END"""

LINK_HEALTH = f"""WITH {LINK_CTES}
SELECT role,
       CASE WHEN description IS NULL THEN 'no_description' WHEN ref IS NULL THEN 'unlinked'
            WHEN known IS NULL THEN 'dangling' WHEN wins THEN 'linked'
            ELSE 'shadowed' END AS status,
       count(*) AS n_accounts, count(*) FILTER (other_type) AS n_other_type,
       count(*) / (SELECT count(*) FROM crm_accounts) AS share
FROM links LEFT JOIN (SELECT DISTINCT role, k, true AS known FROM parties) USING (role, k)
GROUP BY 1, 2"""

UNCLAIMED_PARTIES = f"""WITH {LINK_CTES}
SELECT role, p.guid, p.id, p.name, count(i.guid) AS n_invoices, max(date_opened) AS last_opened
FROM (FROM parties ANTI JOIN links USING (role, k)) p
LEFT JOIN invoices i ON i.owner_guid = p.guid AND i.owner_type = p.owner_type
GROUP BY ALL"""

DUPLICATE_NUMBERS = f"""WITH {LINK_CTES},
held AS (
    SELECT 'ledger_' || role || 's' AS source, role, k, id AS number FROM parties
    UNION ALL
    SELECT 'contacts', 'customer', k, customernumber FROM debitors)
SELECT source, min(number) AS number, count(*) AS n_rows,
       coalesce(min(n_claimants), 0) AS n_accounts
FROM held LEFT JOIN (FROM links WHERE wins) USING (role, k)
WHERE k IS NOT NULL GROUP BY source, k HAVING count(*) > 1"""

CONFLICTING_MARKERS = f"""WITH {LINK_CTES},
split AS (SELECT *, regexp_split_to_array(description, '(?i)' || marker) AS pieces FROM links),
numbered AS (SELECT *, unnest(range(1, len(pieces))) AS n FROM split),
marked AS (
    SELECT role, id AS account_id, CAST(n AS INTEGER) AS occurrence,
           trim(substr(description,
                       length(array_to_string(pieces[1:n], '')) + n * length(marker) + 1, 7), ' ')
               AS ref
    FROM numbered)
SELECT *, EXISTS (FROM parties p WHERE p.role = m.role AND p.k = {key('m.ref')}) AS known
FROM marked m
QUALIFY count(DISTINCT {key('ref')}) OVER (PARTITION BY role, account_id) > 1"""

LINK_REPAIRS = rf"""WITH {LINK_CTES},
broken AS (
    SELECT id AS account_id, ref,
           regexp_extract(description, '(?i:Kundennummer:)[ \t\xa0\r\n]*([\p{{L}}0-9]*)', 1) AS run,
           if(regexp_full_match(run, '[0-9]{{1,5}}'), lpad(run, 6, '0'), nullif(run, '')) AS meant
    FROM links ANTI JOIN parties USING (role, k)
    WHERE role = 'customer' AND ref IS NOT NULL)
SELECT account_id, b.ref, min(p.id) AS proposed_id, count(a.id) > 0 AS already_claimed
FROM broken b
LEFT JOIN parties p ON p.role = 'customer' AND p.k = {key('meant')}
LEFT JOIN links a ON a.wins AND a.role = p.role AND a.k = p.k
GROUP BY ALL"""

UNMARKED_MENTIONS = rf"""WITH {LINK_CTES},
tokens AS (
    SELECT id, name, unnest(regexp_extract_all(description, '[\p{{L}}0-9]+')) AS token
    FROM crm_accounts WHERE id NOT IN (SELECT id FROM links WHERE ref IS NOT NULL))
SELECT DISTINCT t.id AS account_id, role, guid AS party_guid, p.id AS party_id,
       p.name AS party_name, t.name AS account_name
FROM tokens t JOIN parties p ON p.k = {key('token')}"""

DISSIMILAR_LINKS = f"""WITH {LINK_CTES},
pairs AS (
    SELECT a.id AS account_id, guid AS customer_guid, a.name AS account_name,
           p.name AS customer_name, wins, {normalize_text_sql('a.name')} AS x, {normalize_text_sql('p.name')} AS y
    FROM links a JOIN parties p USING (role, k) WHERE role = 'customer')
SELECT account_id, customer_guid, account_name, customer_name,
       len(list_intersect(xs, ys)) / len(list_distinct(xs || ys)) AS similarity, wins
FROM (SELECT *, {trigrams_sql('x')} AS xs, {trigrams_sql('y')} AS ys FROM pairs)
WHERE len(xs) > 0 AND len(ys) > 0 AND similarity < 0.2"""

DUAL_ROLE_PARTIES = f"""WITH {LINK_CTES},
tied AS (SELECT role, a.id, a.name, guid FROM links a JOIN parties USING (role, k))
SELECT id AS account_id, c.guid AS customer_guid, v.guid AS vendor_guid, c.name AS account_name,
       (SELECT count(*) FROM invoices WHERE owner_type = 2 AND owner_guid = c.guid) AS n_sales,
       (SELECT count(*) FROM invoices WHERE owner_type = 4 AND owner_guid = v.guid) AS n_bills
FROM tied c JOIN tied v USING (id) WHERE c.role = 'customer' AND v.role = 'vendor'"""

RECORD_CLUSTERS = f"""WITH RECURSIVE {LINK_CTES},
members(member) AS (
    SELECT 'account:' || id FROM crm_accounts
    UNION ALL SELECT role || ':' || guid FROM parties
    UNION ALL SELECT 'contact:' || id FROM contacts),
ties(a, b) AS (
    SELECT 'account:' || l.id, role || ':' || guid FROM links l JOIN parties USING (role, k)
    UNION ALL
    SELECT 'account:' || l.id, 'contact:' || d.id
    FROM links l JOIN debitors d USING (k) WHERE role = 'customer'
    UNION ALL
    SELECT 'contact:' || c.id, 'contact:' || s.id
    FROM contacts c JOIN contacts s ON s.id = c.fk_alternatecontact),
{CONNECTED_COMPONENT_CTES}
SELECT member AS record, cluster_id, cluster_size FROM clusters"""

TARGET_RECONCILIATION = f"""WITH {DEBITORS},
in_ledger AS (
    SELECT {key('id')} AS k, min(id) AS number, count(*) AS n,
           first([addr_name, addr_addr1, addr_addr2, addr_addr4]) AS letter
    FROM ledger_customers WHERE id IS NOT NULL GROUP BY 1),
in_contacts AS (
    SELECT k, min(customernumber) AS number, count(*) AS n, count(a.id) AS n_addresses,
           first([name, street, zip || ' ' || city, countrycode]) AS letter
    FROM debitors LEFT JOIN addresses a ON a.id = fk_address WHERE k IS NOT NULL GROUP BY k)
SELECT least(l.number, c.number) AS number, coalesce(l.n, 0) AS n_customers,
       coalesce(c.n, 0) AS n_contacts,
       CASE WHEN c.n IS NULL THEN 'ledger_only' WHEN l.n IS NULL THEN 'contacts_only'
            WHEN l.n > 1 OR c.n > 1 THEN 'ambiguous' WHEN n_addresses = 0 THEN 'no_address'
            WHEN l.letter IS NOT DISTINCT FROM c.letter THEN 'same' ELSE 'different' END AS status
FROM in_ledger l FULL JOIN in_contacts c USING (k)"""

CONTACT_ISSUES = """WITH
by_address AS (
    SELECT fk_address AS subject_id, count(*) AS n_referrers, min(id) AS first_referrer
    FROM contacts WHERE fk_address IS NOT NULL GROUP BY 1),
by_shipping AS (
    SELECT fk_alternatecontact AS subject_id, count(*) AS n_referrers, min(id) AS first_referrer
    FROM contacts WHERE fk_alternatecontact IS NOT NULL GROUP BY 1)
SELECT 'missing_address' AS issue, * FROM by_address ANTI JOIN addresses ON id = subject_id
UNION ALL
SELECT 'shared_address', * FROM by_address SEMI JOIN addresses ON id = subject_id
WHERE n_referrers > 1
UNION ALL
SELECT 'unused_address', id, 0, NULL FROM addresses ANTI JOIN by_address ON id = subject_id
UNION ALL
SELECT 'missing_shipping_contact', * FROM by_shipping ANTI JOIN contacts ON id = subject_id
UNION ALL
SELECT 'shared_shipping_contact', * FROM by_shipping SEMI JOIN contacts ON id = subject_id
WHERE n_referrers > 1
UNION ALL
SELECT 'own_shipping_contact', * FROM by_shipping
WHERE subject_id IN (SELECT id FROM contacts WHERE id = fk_alternatecontact)"""

SHIPPING_CHAINS = """WITH RECURSIVE walks AS (
    SELECT id AS contact_id, id AS here, fk_alternatecontact AS ahead, [id] AS visited
    FROM contacts WHERE fk_alternatecontact IS NOT NULL
    UNION ALL
    SELECT contact_id, id, fk_alternatecontact, list_append(visited, id)
    FROM walks JOIN contacts ON id = ahead WHERE NOT list_contains(visited, id))
SELECT contact_id,
       CASE WHEN ahead IS NULL THEN 'ends' WHEN list_contains(visited, ahead) THEN 'cycle'
            ELSE 'dangling' END AS status,
       if(status = 'cycle', NULL, here) AS last_contact_id,
       CAST(if(status = 'cycle', NULL, len(visited) - 1) AS INTEGER) AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY len(visited) DESC) = 1"""
