"""Generate a small loan portfolio in which nearly every row is an edge case.

All data is synthetic, including the people and the deliberately corrupted lines. Values are drawn
from low-cardinality sets of boundary cases, so duplicate keys and ties are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from loanloom import layouts

CUSTOMER_IDS = (
    [f"c{n}" for n in range(40)] + ["c0"] * 6 + ["C1", "", "é", "\U0001f600", "￮"]
)
LOAN_IDS = [f"a{n}" for n in range(90)] + ["a0"] * 4 + ["A1", "", "a1 "]
FIRST_NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Anne",
    "An",
    "Änn",
    "änn",
    "",
    " ",
    "A\U0001f600n",
    "A,n",
]
LAST_NAMES = ["Lee", "LEE", "Le", "Lea", "Eel", 'O"Lee', "", "Lee\t", "L" * 300]
PRODUCTS = (
    ["Auto Loan"] * 3 + ["Home Loan"] * 3 + ["auto loan", "Auto Loan ", "Prêt 🚗", ""]
)
SUB_PRODUCTS = ["New", "Used", "Refinancing", "100% off", ""]
CHANNELS = ["Email", "Search", "Partner", "email", ""]
LIFE_EVENTS = [
    "Retirement",
    "RETIREMENT",
    "Retirement ",
    "Marriage",
    "Mother's \\ Day",
    "",
]
DECISIONS = ["Approved"] * 6 + [
    "APPROVED",
    "aPPRoved",
    "Approved ",
    "Rejected",
    "pending",
    "Gone",
]
PAYMENT_STATUSES = [
    "Paid",
    "Paid",
    "Late",
    "LATE",
    " Late",
    "Defaulted",
    "defaulted",
    "Waived",
    "",
]
DAYS = [0] * 6 + [-5, 1, 29, 30, 31, 59, 60, 89, 90, 91, 999]
AMOUNTS = "0 0.06 -0.06 -20 999.99 1000 1200 1234.50 100000 99999999.99".split()
INSTALMENT_AMOUNTS = ["100"] * 4 + ["0", "-20", "50", "102.88", "250.01"]
DESCRIPTIONS = [
    "For a car.",
    '  A  house,\twith "quotes"\r\nand (lines) \\ ',
    " \t\x0b\x0c\r\n",
    "",
    " kept ",
    "lone\rreturn",
    "#\\N",
    "long " * 2000,
]
MALFORMED_VALUES = [
    "",
    "\\N",
    "n/a",
    "$12.50",
    "12.",
    ".5",
    "1e3",
    " 7",
    "+7",
    "-0",
    "007",
    "12.345",
    "-12.345",
    "99999999.994",
    "99999999.995",
    "2147483647",
    "2147483648",
    "-2147483648",
    "٣",
    "2024-02-29",
    "2025-02-29",
    "2025-1-1",
    "01/02/2025",
    "2025-01-01 ",
    "0000-01-01",
    "1500-01-01",
]
MIGRATED_DATES = [
    "",
    " ",
    "02/29/2024",
    "02/29/2025",
    "2/3/2024",
    "2024-03-01 23:59:59",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
    "1582-12-31",
    "1583-01-01",
    "12/31/1582",
    "2024-03-01\n",
    "2024-13-01",
]


class _MessyRowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, null_rate: float = 0.07):
        return (
            None
            if self.random.random() < null_rate
            else self.random.choice(list(values))
        )

    def day(self, null_rate: float = 0.07) -> date | None:
        offset = 30 * self.random.randint(-14, 1) + self.random.choice([0, 0, 0, 1, -1])
        return self.pick([date(2025, 6, 30) + timedelta(days=offset)], null_rate)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def customer(self) -> dict:
        email_id = self.random.randrange(70)
        phone_id = self.random.randrange(70)
        return {
            "customer_id": self.pick(CUSTOMER_IDS[:36] + CUSTOMER_IDS[40:]),
            "first_name": self.pick(FIRST_NAMES),
            "last_name": self.pick(LAST_NAMES),
            "date_of_birth": self.pick(
                [date(1900, 1, 1), date(1900, 1, 1), date(1980, 2, 29)]
            ),
            "email": self.pick(
                [
                    f"m{email_id}@x.test",
                    f" M{email_id}@X.TEST ",
                    f"É{email_id}@x",
                    "none",
                    "",
                ]
            ),
            "phone": self.pick(
                [f"555-01{phone_id:02}", f"(555) 01{phone_id:02}", "123456", "unknown"]
            ),
            "registration_date": self.day(),
            "life_event": self.pick(LIFE_EVENTS),
        }

    def application(self) -> dict:
        return {
            "application_id": self.pick(LOAN_IDS),
            "customer_id": self.pick(CUSTOMER_IDS),
            "application_date": self.day(),
            "product_type": self.pick(PRODUCTS),
            "sub_product": self.pick(SUB_PRODUCTS),
            "loan_amount": self.pick(AMOUNTS),
            "description": self.pick(DESCRIPTIONS),
            "application_status": self.pick(DECISIONS),
            "approval_date": self.day(0.2),
            "disbursement_date": self.day(0.2),
            "application_channel": self.pick(CHANNELS),
            "marketing_cost": self.pick(
                ["0", "-1", "0.03", "49.99", "50", "500", "500.01"]
            ),
        }

    def repayment(self, num_ids: int = 400) -> dict:
        return {
            "repayment_id": self.pick([f"r{self.random.randrange(num_ids)}"]),
            "loan_id": self.pick(LOAN_IDS + ["a0"] * 40),
            "repayment_date": self.day(),
            "amount_due": self.pick(INSTALMENT_AMOUNTS),
            "amount_paid": self.pick(INSTALMENT_AMOUNTS),
            "payment_status": self.pick(PAYMENT_STATUSES),
            "days_past_due": self.pick(
                DAYS if self.random.random() < 0.4 else DAYS[:11]
            ),
        }

    def price(self) -> dict:
        return {
            "cost_id": f"p{self.random.randrange(6)}",
            "channel": self.pick(CHANNELS[:3], 0),
            "product_type": self.pick(PRODUCTS, 0),
            "cost_per_lead": self.pick(["0", "50", "75.55"], 0),
        }

    def change(self, change_id: int, offsets: list[timedelta]) -> dict:
        changed_at = datetime(2025, 7, 31, 23) + sum(
            self.random.choices(offsets, k=3), timedelta()
        )
        delay = timedelta(seconds=self.random.choice([0, 3600, 3600.001, 86400 * 40]))
        return {
            "change_id": change_id,
            "changed_at": changed_at.isoformat(),
            "received_at": (changed_at + delay).isoformat(),
        }

    def lines(self, schemas: dict, quoted: bool) -> list[dict]:
        row_factories = (self.customer, self.application, self.repayment, self.price)
        row_factories = dict(zip(layouts.PORTFOLIO_SCHEMAS, row_factories))
        internal_names = {
            exported: internal
            for internal, exported in layouts.EXPORT_COLUMN_MAPPING.items()
        }
        rows = []
        for table, schema in schemas.items():
            for file_index, day in enumerate((1, 1, 2, 3)):
                header = ",".join(schema.names)
                csv_lines = [header if file_index else header.upper()]
                for _ in range(40):
                    row = row_factories[table]()
                    csv_lines.append(
                        self.line(
                            [row[internal_names.get(n, n)] for n in schema.names],
                            quoted,
                        )
                    )
                previous_lines = [
                    row["line"] for row in rows if row["table_name"] == table
                ]
                csv_lines += [
                    "",
                    " ",
                    header,
                    *self.random.choices(csv_lines + previous_lines, k=12),
                ]
                rows += [
                    {
                        "file_name": f"{table}_{file_index}.csv",
                        "line_no": line_no,
                        "table_name": table,
                        "delivered_at": f"2025-07-0{day} 23:30:59",
                        "line": text,
                    }
                    for line_no, text in enumerate(csv_lines, start=1)
                ]
        unknown_table_row = {**rows[1], "file_name": "stray.csv", "table_name": "stray"}
        return [
            *rows,
            unknown_table_row,
            {**rows[0], "file_name": "customers_header_only.csv"},
        ]

    def line(self, values: list, quoted: bool) -> str:
        fields = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        ]
        if self.random.random() < 0.5:
            fields[self.random.randrange(len(fields))] = self.random.choice(
                MALFORMED_VALUES
            )
        text = ",".join(fields)
        if quoted:
            buffer = io.StringIO()
            quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            text = buffer.getvalue()
        offset = self.random.randrange(len(text))
        malformed_lines = [
            text[:offset],
            text + ",x",
            f'{text[:offset]}"{text[offset:]}',
        ]
        return self.random.choice([text] * 12 + malformed_lines)

    def migrated(self, application: dict) -> dict:
        row = {
            name: application[name]
            for name in layouts.MANAGED["loan_applications"].names
        }
        row = {name: str(v) if isinstance(v, date) else v for name, v in row.items()}
        corrupt_values = {
            "application_date": MIGRATED_DATES,
            "approval_date": MIGRATED_DATES,
            "disbursement_date": MIGRATED_DATES,
            "loan_amount": ["1200.004", "-1200.005", "99999999.995", "0.000000001"],
            "marketing_cost": ["50.005", "123456789"],
            "application_status": DECISIONS,
            "application_channel": [""],
        }
        for name, values in corrupt_values.items():
            if self.random.random() < 0.07:
                row[name] = self.pick(values)
        return row

    def scan(self, scan_index: int, application: dict) -> dict:
        valid_name = f"loan_application_{application['application_id']}.txt"
        file_name = self.pick(
            [valid_name] * 8
            + [valid_name.upper(), f"{valid_name}.bak", f"x{valid_name}"],
            0,
        )
        amount = f"${float(application['loan_amount'] or 0):,.2f}"
        product = application["product_type"] or ""
        lines = [
            "Requested Amount:"
            + self.pick([f" {amount} ", amount, amount, " $1O.00", " $5.00"], 0),
            "Product Type:"
            + self.pick([f" {product} ", product.upper(), " Other", f"\t{product}"], 0),
            self.pick(["Signed: né", " Product Type: x", "Product Type: Home Loan"], 0),
        ]
        lines = self.random.sample(lines, self.random.choice([0, 2, 3, 3, 3, 3]))
        line_ending = self.random.choice(["\n", "\r\n"])
        return {
            "file_path": f"scans/{scan_index}/{file_name}" if scan_index else file_name,
            "updated_at": f"2025-03-0{self.random.randint(1, 2)}",
            "content": line_ending.join(lines) + self.random.choice(["", line_ending]),
        }


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    factory = _MessyRowFactory(seed)
    applications = factory.with_repeats([factory.application() for _ in range(170)])
    repayment_offsets = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(days=15),
        timedelta(microseconds=1),
    ]
    application_offsets = [
        *repayment_offsets,
        timedelta(minutes=30),
        timedelta(minutes=10),
    ]
    repayment_changes = [
        {
            **factory.change(change_id, repayment_offsets),
            **factory.repayment(),
            "repayment_id": f"r{factory.random.randrange(120)}",
            "days_past_due": factory.pick(DAYS),
            "op": factory.pick(
                ["insert"] * 5 + ["update", "delete", "delete", "DELETE"], 0
            ),
        }
        for change_id in range(300)
    ]
    application_changes = [
        {
            **factory.change(change_id, application_offsets),
            "application_id": factory.pick(LOAN_IDS[:50], 0),
            "customer_id": factory.pick(CUSTOMER_IDS[:8]),
            "loan_amount": factory.pick(AMOUNTS, 0.4),
            "application_status": factory.pick(DECISIONS + ["Pending"] * 8),
        }
        for change_id in range(250)
    ]
    return {
        "customers": factory.with_repeats([factory.customer() for _ in range(80)]),
        "loan_applications": applications,
        "loan_repayments": factory.with_repeats(
            [factory.repayment() for _ in range(500)]
        ),
        "marketing_costs": factory.with_repeats([factory.price() for _ in range(8)]),
        "sub_products": [
            {"product_type": product, "sub_product": name}
            for product in ("Auto Loan", "Boat Loan")
            for name in SUB_PRODUCTS[:3]
        ],
        "legacy_csv_lines": factory.lines(layouts.LEGACY_SCHEMAS, quoted=False),
        "export_csv_lines": factory.lines(layouts.EXPORT_SCHEMAS, quoted=True),
        "warehouse_applications": factory.with_repeats(
            [
                factory.migrated(row)
                for row in applications[15:] + [factory.application() for _ in range(9)]
            ]
        ),
        "repayment_changes": factory.with_repeats(repayment_changes),
        "application_changes": factory.with_repeats(application_changes),
        "application_files": [
            factory.scan(n, row) for n, row in enumerate(applications[:110])
        ],
    }
