"""Column expressions for formatting a CRM account's billing and shipping addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from ledgersync.presets import Ledger

ADDRESS_PARTS = ("street", "postal_code", "city", "state", "country")
LETTER_ADDRESS_FIELDS = ("name", "addr1", "addr2", "addr3", "addr4")
LEDGER_PREFIX = {"billing": "addr_", "shipping": "shipaddr_"}


def get_address_parts(kind: str) -> dict[str, Column]:
    """Return the five ``billing`` or ``shipping`` address columns, keyed by unprefixed name."""
    if kind not in LEDGER_PREFIX:
        raise ValueError(
            f"Unknown address kind {kind!r}; choose from {list(LEDGER_PREFIX)}"
        )
    return {part: col(f"{kind}_address_{part}") for part in ADDRESS_PARTS}


def format_city_line(postal_code: Column | str, city: Column | str) -> Column:
    """Concatenate postal code and city with a space. Return null if either is null."""
    return concat(postal_code, lit(" "), city)


def format_letter_address(kind: str) -> dict[str, Column]:
    """Format an address as the five lines of a letter's address block."""
    street, postal_code, city, state, country = get_address_parts(kind).values()
    lines = (col("name"), street, format_city_line(postal_code, city), state, country)
    return dict(zip(LETTER_ADDRESS_FIELDS, lines))


def get_ledger_columns(ledger: Ledger) -> list[str]:
    """Return the names of the flat ledger columns that a sync overwrites."""
    return [
        LEDGER_PREFIX[kind] + field
        for kind in ledger.address_kinds
        for field in LETTER_ADDRESS_FIELDS
    ]


def build_ledger_values(ledger: Ledger) -> dict[str, Column]:
    """Map each column from ``get_ledger_columns`` to the account expression that populates it."""
    values = [
        value
        for kind in ledger.address_kinds
        for value in format_letter_address(kind).values()
    ]
    return dict(zip(get_ledger_columns(ledger), values))


def build_contact_address(kind: str) -> dict[str, Column]:
    """Map an address to the contact book schema, omitting the state and copying the country as is."""
    street, postal_code, city, _, country = get_address_parts(kind).values()
    return {
        "name": col("name"),
        "street": street,
        "zip": postal_code,
        "city": city,
        "countrycode": country,
    }
