"""Required schemas of the input tables. Extra columns are allowed."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgersync.functions.addresses import (
    ADDRESS_PARTS,
    LEDGER_PREFIX,
    get_ledger_columns,
)
from ledgersync.functions.billing import POSTING_FIELDS
from ledgersync.presets import CUSTOMERS, VENDORS

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
INT, LONG = IntegerType(), LongType()

ACCOUNT_COLUMNS = (
    "id",
    "name",
    "type",
    "description",
    *(
        f"{address_type}_address_{part}"
        for address_type in LEDGER_PREFIX
        for part in ADDRESS_PARTS
    ),
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


SCHEMAS = {
    "crm_accounts": _schema(**_string_fields(*ACCOUNT_COLUMNS)),
    "crm_account_changes": _schema(
        seq=LONG, ts=TIME, received_ts=TIME, **_string_fields(*ACCOUNT_COLUMNS)
    ),
    "ledger_customers": _schema(
        **_string_fields("guid", "id", "name", *get_ledger_columns(CUSTOMERS))
    ),
    "ledger_vendors": _schema(
        **_string_fields("guid", "id", "name", *get_ledger_columns(VENDORS))
    ),
    "ledger_accounts": _schema(**_string_fields("guid", "name", "parent_guid")),
    "contacts": _schema(
        id=LONG,
        **_string_fields("dtype", "customernumber", "suppliernumber", "company"),
        fk_address=LONG,
        fk_alternatecontact=LONG,
    ),
    "addresses": _schema(
        id=LONG, **_string_fields("name", "street", "zip", "city", "countrycode")
    ),
    "invoices": _schema(
        guid=TEXT,
        id=TEXT,
        owner_type=INT,
        owner_guid=TEXT,
        billto_type=INT,
        billto_guid=TEXT,
        **_string_fields(*POSTING_FIELDS),
        date_opened=TIME,
    ),
    "invoice_postings": _schema(
        posting_id=LONG,
        ts=TIME,
        id=TEXT,
        owner_type=INT,
        **_string_fields(*POSTING_FIELDS),
    ),
    "invoice_entries": _schema(
        entry_id=LONG,
        invoice_guid=TEXT,
        entry_ts=TIME,
        **_string_fields("description", "action", "income_account"),
        quantity=LONG,
        price=TEXT,
    ),
    "article_lines": _schema(line_no=LONG, line=TEXT),
    "line_requests": _schema(
        request_id=LONG,
        ts=TIME,
        **_string_fields("invoice_guid", "term", "quantity"),
        pick=INT,
        autocomplete=FLAG,
        dry_run=FLAG,
    ),
}
