"""Random synthetic accounting data in which nearly every row is an edge case.

Values are sampled from small pools so that nulls, ties, duplicate keys and dangling foreign keys
occur in every combination. Keys do not overlap with the sample tables the rows are appended to.
"""

import random
from datetime import timedelta

from ledgersync.functions.addresses import get_ledger_columns
from ledgersync.presets import CUSTOMERS, VENDORS
from ledgersync.sources.schemas import ACCOUNT_COLUMNS
from tests.support import timestamp_at, make_posting_fields

FIRST_ID = 5_000_000_000
NUMBERS = [f"AE{n:04d}" for n in range(60)]
NAMES = [
    None,
    "",
    " ",
    "AB",
    "Müller KG",
    "Mueller KG",
    "MÜLLER-KG",
    "Müler KG",
    "İnci 😀 AG",
]
TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "10115",
    " 10115",
    "Hofweg 1",
    "Hofweg 1 ",
    "Tor 2\nHofweg 1",
]
PRICES = [
    None,
    "",
    "3,50",
    " 3.5 ",
    "-4",
    "0",
    "1.234,50",
    "999999999,99",
    "7,5\n",
    "auf Anfrage",
]
QUANTITIES = [
    None,
    None,
    "1",
    "2",
    "0",
    "007",
    "",
    "-1",
    "1.5",
    "3\n",
    "٣",
    "9" * 19,
    f"{4:031}",
]
ARTICLES = [
    *(
        "Z1;Qwark mild;3,50;Glas;500 g",
        "Z1;Qwark mild;3,50;Glas;500 g",
        "Z1;Qwark mild;3,90",
    ),
    *(
        "Z2;QWARK MILDE;3,50",
        "Z3;Qwärk (1+1) 100%;9,90",
        "Z4;Qwarkstraße",
        " Z5 ; ; ",
        ";;",
        "Z6",
    ),
    *("", "   ", '"Z7;Qwark";mild', "Z8;Qwark_😀 \\d;1.5"),
]
TERMS = [
    *(
        None,
        "",
        "  ",
        "qwark",
        " QWARK  mild",
        "mild qwark",
        "qwärk",
        "z1",
        "z2;qw",
        "z3 (1+1) %",
    ),
    *(
        "k_😀",
        "\\d",
        "qwarkstrasse",
        "QWARKSTRAẞE",
        "qwarks",
        "qwark qwark",
        ";;",
        "z",
        "[z",
    ),
]
DESCRIPTIONS = [
    *(None, "", "Z1 - Qwark mild", "Z1 - Qwark mild "),
    *("Z2 - QWARK MILDE", "Z4 - Qwarkstraße"),
]
# Offsets that fall exactly on, or just either side of, the time thresholds used by the jobs.
TIME_DELTAS = [
    timedelta(minutes=n) for n in (0, 0, 5, 10, 20, 60, 7 * 24 * 60, 31 * 24 * 60)
]


class EdgeCaseDataGenerator:
    """Generate edge-case rows. Methods named after an input table return that table's rows."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def any(self, *choices):
        return self.random.choice(choices)

    def key(self, prefix, n_keys):
        """Return a random foreign key that may be null, dangling or a hot key."""
        return self.any(
            None, f"{prefix}0", *[f"{prefix}{self.random.randrange(n_keys + 2)}"] * 3
        )

    def row_id(self, n_keys):
        return self.any(
            None, None, FIRST_ID, *[FIRST_ID + self.random.randrange(n_keys + 9)] * 2
        )

    def time(self):
        return (
            timestamp_at()
            + self.any(*TIME_DELTAS)
            + timedelta(microseconds=self.any(0, 0, 1, -1))
        )

    def number(self):
        number = self.any(*NUMBERS)
        return self.any(
            *[number] * 5, number.lower(), "Äé" + number[2:], number + " ", "", "37"
        )

    def redelivered(self, rows):
        rows += self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def posting_fields(self):
        mixed_fields = {
            field: self.any(None, "", "book1", "nowhere")
            for field in make_posting_fields(None)
        }
        return self.any(
            make_posting_fields(None), make_posting_fields("book1"), mixed_fields
        )

    def notes(self):
        markers = [
            "Kundennummer:",
            "Kundennummer:",
            "KUNDENNUMMER:",
            "lieferantennummer:",
            "Nr.",
        ]
        parts = [
            self.any("", "İ😀\r\n")
            + self.any(*markers)
            + self.any(*" " * 6, "", "  ", "\xa0")
            + self.number()
            + self.any("", "\n")
            for _ in range(self.any(0, 1, 1, 1, 2, 3))
        ]
        return self.any(None, "Kundennummer: AE0000", *["".join(parts)] * 6)

    def account(self, account_id):
        return {
            **{name: self.any(*TEXTS) for name in ACCOUNT_COLUMNS},
            "id": account_id,
            "name": self.any(*NAMES),
            "type": self.any(None, "", "Customer", "customer ", " Customer", "Pärtner"),
            "description": self.notes(),
        }

    def party(self, guid, ledger):
        address = {name: self.any(*TEXTS) for name in get_ledger_columns(ledger)}
        number = self.any(None, *[self.number()] * 9)
        return {"guid": guid, "id": number, "name": self.any(*NAMES[:5]), **address}

    def crm_accounts(self):
        return [self.account(f"firm{n}") for n in range(200)]

    def crm_account_changes(self):
        timestamps = (
            {"ts": self.time(), "received_ts": self.time()} for _ in range(250)
        )
        return self.redelivered(
            [
                {
                    "seq": FIRST_ID + n,
                    **ts_fields,
                    **self.account(self.key("firm", 220) or "firm0"),
                }
                for n, ts_fields in enumerate(timestamps)
            ]
        )

    def ledger_customers(self):
        return [self.party(f"party{n}", CUSTOMERS) for n in range(70)]

    def ledger_vendors(self):
        return [self.party(f"party{n}", VENDORS) for n in range(55, 90)]

    def contacts(self):
        return [
            {
                "id": FIRST_ID + n,
                "dtype": self.any(None, "Creditor", *["Debitor"] * 4),
                "customernumber": self.any(None, *[self.number()] * 9),
                "company": self.any(*NAMES),
                "fk_address": self.row_id(30),
                "fk_alternatecontact": self.row_id(100),
            }
            for n in range(100)
        ]

    def addresses(self):
        fields = ("name", "street", "zip", "city", "countrycode")
        return [
            {"id": FIRST_ID + n, **{f: self.any(*TEXTS) for f in fields}}
            for n in range(30)
        ]

    def ledger_accounts(self):
        names = (None, "A", "B", "A:B")
        return [
            {
                "guid": f"book{n}",
                "name": self.any(*names),
                "parent_guid": self.key("book", 25),
            }
            for n in range(25)
        ]

    def invoice_number(self):
        numbers_with_gaps = (f"{'0' * (n % 2)}{900_000 + n // 2 * 2}" for n in range(9))
        number = self.any("", "x", "9" * 19, *numbers_with_gaps)
        return {"id": number, "owner_type": self.any(None, 2, 2, 2, 4, 7)}

    def invoices(self):
        return [
            {
                "guid": f"bill{n}",
                "owner_guid": self.key("party", 90),
                "billto_guid": self.key("party", 120),
                "date_opened": self.any(
                    None, self.time(), timestamp_at(days=self.random.randint(260, 364))
                ),
                **self.invoice_number(),
                **self.posting_fields(),
            }
            for n in range(50)
        ]

    def invoice_postings(self):
        return self.redelivered(
            [
                {
                    "posting_id": FIRST_ID + n,
                    "ts": self.time(),
                    **self.any({"owner_type": 2}, *[self.invoice_number()] * 9),
                    **self.posting_fields(),
                }
                for n in range(90)
            ]
        )

    def article_lines(self):
        lines = self.random.sample(ARTICLES, len(ARTICLES))
        return [
            {"line_no": FIRST_ID + 3 * n, "line": line} for n, line in enumerate(lines)
        ]

    def line_requests(self):
        return self.redelivered(
            [
                {
                    "request_id": FIRST_ID + n,
                    "ts": self.time(),
                    "invoice_guid": self.key("bill", 50),
                    "term": self.any(*TERMS),
                    "quantity": self.any(*QUANTITIES),
                    "pick": self.any(None, -1, 0, 1, 1, 2, 3, 2**31 - 1),
                    "autocomplete": self.any(None, False, True, True),
                    "dry_run": self.any(None, False, False, True),
                }
                for n in range(300)
            ]
        )

    def invoice_entries(self):
        return [
            {
                "entry_id": FIRST_ID + n,
                "invoice_guid": self.key("bill", 50),
                "entry_ts": self.time(),
                "description": self.any(*DESCRIPTIONS),
                "action": self.any(None, "Stunden"),
                "income_account": self.any(None, "", "A", "A:B", "B:A", ":A", "a"),
                "quantity": self.any(None, 0, 1, 2, -3, 10**15),
                "price": self.any(*PRICES),
            }
            for n in range(200)
        ]
