"""Small sample tables for testing the behavior of batch and streaming jobs across runs."""

from tests.support import (
    account,
    timestamp_at,
    make_account_change,
    make_posting_fields,
)


def make_request(request_id, minute=30, **fields):
    """Build a line request row, by default for "tea" on the open invoice."""
    defaults = {
        "ts": timestamp_at(minutes=minute),
        "invoice_guid": "open",
        "term": "tea",
    }
    return {"request_id": request_id, **defaults, **fields}


def make_posting(posting_id, minute, account_guid, number="1"):
    """Build a row that posts invoice ``number`` (the open invoice by default) to ``account_guid``."""
    invoice_key = {"id": number, "owner_type": 2}
    return {
        "posting_id": posting_id,
        "ts": timestamp_at(minutes=minute),
        **invoice_key,
        **make_posting_fields(account_guid),
    }


def make_entry(entry_id, minute, **fields):
    """Build an invoice entry row, by default for tea on the open invoice."""
    defaults = {
        "invoice_guid": "open",
        "description": "A1 - Tea",
        "income_account": "Food",
    }
    return {
        "entry_id": entry_id,
        "entry_ts": timestamp_at(minutes=minute),
        **defaults,
        **fields,
    }


SAMPLE_TABLES = {
    "crm_accounts": [
        account("a", "1", shipping_address_city="Hof"),
        account("b", "1"),
        account("c", "2"),
        account("v", description="Lieferantennummer: 1"),
    ],
    "crm_account_changes": [make_account_change(1, 0, "c", "2", name="Renamed")],
    "ledger_customers": [{"guid": "g1", "id": "1"}, {"guid": "g2", "id": "2"}],
    "ledger_vendors": [{"guid": "v1", "id": "1"}],
    "contacts": [{"id": 1, "dtype": "Debitor", "customernumber": "1"}],
    "addresses": [],
    "invoices": [
        {"guid": "open", "id": "1", "owner_type": 2, "owner_guid": "g1"},
        {"guid": "billed", "id": "2", "owner_type": 2, **make_posting_fields("bank")},
    ],
    "invoice_postings": [make_posting(1, 0, "bank")],
    "invoice_entries": [make_entry(50, 0)],
    "article_lines": [
        {"line_no": 1, "line": "Nr;Text"},
        {"line_no": 2, "line": "A1;Tea;3,50"},
    ],
    "line_requests": [
        make_request(1),
        make_request(1),
        make_request(2, term="jam"),
        make_request(3, dry_run=True),
    ],
}
