"""Preset configuration for CRM account links, flat ledger tables and invoice lines."""

from __future__ import annotations

from dataclasses import dataclass, replace

# The contact type that identifies a customer in the contact book.
DEBITOR = "Debitor"


@dataclass(frozen=True)
class LinkSpec:
    """Defines how an account references a target record: by a marker and number in its notes."""

    role: str
    marker: str
    account_type: str
    target_label: str
    number_column: str = "id"
    contact_type: str | None = None
    width: int = 7
    source_label: str = "CRM"

    @property
    def ref_column(self) -> str:
        """Name of the column in the parsed accounts that holds this role's reference."""
        return f"{self.role}_ref"


@dataclass(frozen=True)
class Ledger:
    """A flat table of parties whose addresses are stored as formatted address lines."""

    table: str
    link: LinkSpec
    owner_type: int
    address_kinds: tuple[str, ...]


# The markers that staff type into an account's notes, and the account type each implies.
CUSTOMER_LINK = LinkSpec("customer", "Kundennummer:", "Customer", "ledger customer")
VENDOR_LINK = LinkSpec("vendor", "Lieferantennummer:", "Partner", "ledger vendor")
CONTACT_LINK = replace(
    CUSTOMER_LINK,
    target_label="contact",
    number_column="customernumber",
    contact_type=DEBITOR,
)

# Invoice owner type codes: 2 for a customer, 4 for a vendor.
CUSTOMERS = Ledger("ledger_customers", CUSTOMER_LINK, 2, ("billing", "shipping"))
VENDORS = Ledger("ledger_vendors", VENDOR_LINK, 4, ("billing",))
LEDGERS = (CUSTOMERS, VENDORS)


@dataclass(frozen=True)
class LineRules:
    """Defaults for new invoice lines, and whether search terms are regular expressions."""

    # The line type ("Auftrag" means "order") and the income account path for sales at 19% VAT.
    action: str = "Auftrag"
    income_account: str = (
        "01. Betriebliche Erträge:a) Umsatzerlöse:Umsatzerlöse 19% USt"
    )
    regex: bool = False


DEFAULT_LINE_CONFIG = LineRules()
