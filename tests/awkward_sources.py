"""Small source tables covering ties, nulls, duplicates, boundary timestamps, extreme values and hot keys.

All names, addresses, phone numbers, payments and corrupt records here are synthetic test data.
"""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.schemas import SOURCE_TABLES

Rows = list[dict[str, object]]

ACCOUNT_IDS = [-(2**63), -1, 0, *range(1, 45), 2**63 - 1]
PRODUCT_IDS = [-1, 0, *range(1, 20), 2**63 - 1]
ORDER_IDS = [-(2**63), -1, 0, *range(1, 130), 2**63 - 1]
BRANCH_IDS = [-1, 0, 1, 2, 3, 4]

# Job cutoffs, a leap day, and times that DST makes nonexistent or ambiguous in New York.
BOUNDARY_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
    datetime(2023, 7, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=1.5),
    timedelta(hours=24),
    timedelta(days=9),
]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\U0001f600",
    "\N{FULLWIDTH TILDE}",
]
NAMES = [
    None,
    "",
    " \t",
    "a",
    "ab",
    "Acme  Tools",
    " ACME tools\t",
    "Acme Tool",
    "Acne Toils",
    "É\U0001f600b",
]
EMAILS = [
    None,
    None,
    "",
    "none",
    " A@x.example ",
    "a@x.example",
    "É@x.example",
    "é@x.example",
]
CREDIT_LIMITS = [
    None,
    "",
    "5",
    "4 000,5",
    "1.234",
    "12345678901",
    "1234567890.12",
    "-5",
    "5\n",
    "1,2.3",
    "５",
    ".5",
]
OPENING_DATES = [
    None,
    " 2020-02-29",
    "29.02.2021",
    "31.12.2019",
    "2020-1-1",
    "2020-01-01\n",
    "2020-13-01",
    "1582-10-10",
]


def expand_template(template: str, *values: object) -> list[str]:
    """Return one string per value, substituting the value for the template's ``?`` placeholder."""
    return [template.replace("?", str(value)) for value in values]


EXTRAS = [
    *(
        None,
        " ",
        "{}",
        "null",
        "[]",
        '[{"terms_days": 1}]',
        "{'terms_days': 1}",
        '{"TERMS_DAYS": 1}',
    ),
    *expand_template(
        '{"terms_days": ?}',
        30,
        -1,
        "null",
        '"30"',
        "30.0",
        "3e1",
        2**31,
        "true",
        "01",
        "1,",
    ),
    *expand_template(
        '{"terms_days": 7?', "", "} x", "}]", ', "other": [1, {"terms_days": "x"}]}'
    ),
]
CSV_HEADER = "payment_id,order_id,paid_at,amount,memo"
CSV_LINES = [
    *(
        "",
        " ",
        "# note",
        CSV_HEADER,
        "1,2,3",
        '"1","2","2024-03-10 02:30:00","-0.5",""',
    ),
    *expand_template(
        "?,,2024-01-01 00:00:00,1.00,", "007", "", -1, " 1", 2**63 - 1, 2**63
    ),
    *expand_template(
        "1,2,?,1.25,x",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "",
    ),
    *expand_template(
        "1,2,2024-01-01 00:00:00,?,x",
        "1.234",
        "1.",
        "1e2",
        "12345678901",
        "-1234567890.12",
        '"1,5"',
        "",
    ),
    *expand_template(
        "1,2,2024-01-01 00:00:00,3.10,?",
        '"a,""b"""',
        'a"b',
        '"a"b',
        '"a',
        " a\\ ",
        "a,b",
        '""""',
        "a\n",
    ),
    *expand_template("1,2,2024-01-01 00:00:00,3.10,?", chr(0), chr(0xFFFF)),
]
JSON_PAYMENT_PREFIX = '{"payment_id": 1, "paid_at": "2024-01-01 00:00:00", "amount": 2'
JSON_LINES = [
    *("", " \t", "null", "[]", "{}", "cut off"),
    *expand_template(
        '{"payment_id": ?, "paid_at": "2024-03-10 02:30:00", "amount": 1}',
        -1,
        1.0,
        "null",
        2**63 - 1,
        2**63,
    ),
    *expand_template(
        '{"amount": ?, "paid_at": "2024-01-01 00:00:00", "payment_id": 1}',
        1.005,
        -1.005,
        "1e2",
        "NaN",
        "[1]",
    ),
    *expand_template(
        '{"amount": 9999999999.99?, "paid_at": "2024-01-01 00:00:00", "payment_id": 1}',
        4,
        5,
    ),
    *expand_template(
        '{"payment_id": 1, "amount": 1, "paid_at": ?}',
        '"2023-02-29 00:00:00"',
        '"2024-01-01"',
        20240101,
    ),
    *expand_template(
        JSON_PAYMENT_PREFIX + ', "charges": ?}',
        "null",
        "{}",
        '{"fee": 0.125}',
        '{"fee": "x"}',
        5,
        '""',
        "[]",
    ),
    *expand_template(
        JSON_PAYMENT_PREFIX + ", ?}",
        '"memo": "\\t\\n\\"]"',
        '"memo": ""',
        '"order_id": 1.5',
        '"Order_Id": "x"',
    ),
    *expand_template(JSON_PAYMENT_PREFIX + "?", "", "} x", "}{}", ",}"),
]


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> str:
    """Write every source table to ``output_dir`` as Parquet. Missing tables are empty and missing columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in SOURCE_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(table.columns))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseSources:
    """Generates random rows for every source table, satisfying only the key and nullability constraints."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, Rows]:
        return {name: getattr(self, name)() for name in SOURCE_TABLES}

    def account_log(self) -> Rows:
        return self._with_copies(
            dict(
                seq=seq,
                account_id=self._hot(ACCOUNT_IDS[:-8]),
                op=self.pick("IUUUDx"),
                effective_at=self._time(),
                logged_at=self._time(),
                account_name=self.pick([None, ""]),
                segment=self.pick([None, "trade", "Trade"]),
                city=self.pick(["a", "A"]),
                credit_limit=self.pick([None, Decimal(2500)]),
            )
            for seq in self.random.sample(range(-50, 500), 220)
        )

    def account_extracts(self) -> Rows:
        months_by_system = {
            "crm": (1, 3, 4),
            "billing": (1, 2, 3),
            "shop": (2, 4),
            "CRM": (4, 5),
        }
        return self._with_copies(
            self._account_record(account_id, system, month)
            for system, months in months_by_system.items()
            for month in months
            for account_id in self.random.sample(ACCOUNT_IDS, 36)
        )

    def account_owners(self) -> Rows:
        parents = {
            account_id: self.pick(
                [None, 999, account_id, *[self._hot(ACCOUNT_IDS)] * 12]
            )
            for account_id in ACCOUNT_IDS
        }
        chain = self.random.sample(range(100, 200), 70)
        parents |= zip(chain, [None, *chain])
        cycle = self.random.sample(range(300, 400), 9)
        tail = self.random.sample(range(200, 300), 20)
        parents |= zip(cycle + tail, [cycle[-1], *cycle, *tail])
        stakes = [
            None,
            Decimal(0),
            *[Decimal("0.9999"), Decimal("0.5"), Decimal(1)] * 6,
        ]
        return [
            dict(account_id=child, parent_id=parent, stake=self.pick(stakes))
            for child, parent in parents.items()
        ]

    def product_catalog(self) -> Rows:
        return [
            dict(
                product_id=product_id,
                product_name=self.pick(TEXTS[1:]),
                brand=self.pick(TEXTS),
                category_id=self.pick([None, *range(8)]),
                category_name=self.pick(TEXTS[:3]),
                department_id=self.pick([None, 1, 2]),
                department_name=self.pick([None, "Tools", "Tools", "tools"]),
                listed_on=self._time().date(),
                tags=self.pick(
                    [None, [], [None, " "], ["a", " A ", "b"], ["É", "é", "a\t"], ["b"]]
                ),
            )
            for product_id in PRODUCT_IDS[2:]
        ]

    def product_prices(self) -> Rows:
        return [
            dict(
                price_id=price_id,
                product_id=self._hot(PRODUCT_IDS),
                price_kind=self.pick(["list", "cost"] * 5 + ["List"]),
                valid_from=self._time().date(),
                valid_to=self.pick([None, date.max, *[self._time().date()] * 20]),
                price=self.pick([None, Decimal(2), Decimal(2), self._money(12)]),
            )
            for price_id in self.random.sample(range(-50, 900), 500)
        ]

    def order_headers(self) -> Rows:
        return self._with_copies(
            dict(
                order_id=order_id,
                account_id=self._hot([*ACCOUNT_IDS, None]),
                ship_account_id=self._hot([None, *ACCOUNT_IDS]),
                branch_id=self._hot([*BRANCH_IDS, None, 99]),
                ordered_at=self._time(),
                logged_at=self._time(
                    near=BOUNDARY_TIMESTAMPS[order_id % len(BOUNDARY_TIMESTAMPS)]
                ),
                due_date=self.pick([None, *[self._time().date()] * 5]),
                channel=self.pick(
                    ["web", "edi", "web", "rep", "Web", *TEXTS[-2:], None]
                ),
                pay_method=self.pick(TEXTS),
                is_rush=self.pick([None, True, False]),
                currency=self.pick([None, "AAA", "AAA", "aaa", "BBB", "ZZZ"]),
                freight=self._money(12),
                note=self.pick([*TEXTS, 'x\n"' * 15_000]),
            )
            for order_id in ORDER_IDS[:-10]
        )

    def order_lines(self) -> Rows:
        order_ids = [self._hot(ORDER_IDS[5:]) for _ in range(600)]
        return self._with_copies(
            dict(
                order_id=order_id,
                line_no=line_no,
                product_id=self._hot([*PRODUCT_IDS, None]),
                quantity=self.pick([None, *[self._quantity()] * 6]),
                unit_price=self._money(12),
                discount=self.pick(
                    [None, Decimal(0), Decimal(1), Decimal("1.01"), Decimal("-0.01")]
                ),
                amount=self._money(14),
                booked_at=self._time(),
                logged_at=self._time(
                    near=BOUNDARY_TIMESTAMPS[order_id % len(BOUNDARY_TIMESTAMPS)]
                ),
                voided_at=self.pick([None, None, None, self._time()]),
            )
            for line_no, order_id in enumerate(order_ids, -100)
        )

    def order_milestones(self) -> Rows:
        milestones = [
            "picked",
            "shipped",
            "delivered",
            "delivered",
            "returned",
            "cancelled",
            "ordered",
            "Shipped",
        ]
        return self._with_copies(
            dict(
                event_id=event_id,
                order_id=self._hot(ORDER_IDS),
                milestone=self.pick(milestones),
                occurred_at=self.pick([None, *[self._time()] * 4]),
                logged_at=self._time(),
                carrier=self.pick(TEXTS),
            )
            for event_id in self.random.sample(range(-50, 900), 450)
        )

    def stock_moves(self) -> Rows:
        moves = [
            dict(
                move_id=move_id,
                branch_id=self._hot([*BRANCH_IDS, 99]),
                product_id=self._hot(PRODUCT_IDS[:8]),
                reason=self.pick(TEXTS),
                quantity=self._quantity(),
                moved_at=self._time(),
                logged_at=self._time(),
            )
            for move_id in range(300)
        ]
        post_cutoff_overrides = dict(
            move_id=300, branch_id=77, moved_at=datetime(2026, 1, 1)
        )
        return [*moves, moves[0] | post_cutoff_overrides]

    def payment_files(self) -> Rows:
        first, second, trailer = (
            "1,2,2024-01-01 00:00:00,1.50,",
            "2,2,2024-01-01 00:00:00,-0.25,",
            "#END,2,1.25",
        )
        files = {
            "all.csv": CSV_LINES,
            "all.jsonl": JSON_LINES,
            "ignored.CSV": [CSV_HEADER, first, second, trailer],
            f"{TEXTS[-1]}.csv": [CSV_HEADER, first, second, trailer],
            f"{TEXTS[-2]}.csv": [CSV_HEADER, first, second, trailer],
            "a/b=%.csv": [CSV_HEADER, second, first, trailer],
            "short.csv": [CSV_HEADER, first, trailer],
            "total.csv": [CSV_HEADER, first, second, "#END,2,1.26"],
            "loose.csv": [CSV_HEADER, first, second, trailer + "\n"],
            "only_trailer.csv": ["#END,0,0.00"],
        }
        return [
            dict(file_name=name, line_no=1 + index * step, body=body)
            for step, (name, lines) in enumerate(files.items(), 1)
            for index, body in enumerate(lines)
        ]

    def branches(self) -> Rows:
        territories = [None, "north", "North"]
        return [
            dict(
                branch_id=branch_id,
                branch_name="depot",
                territory=self.pick(territories),
            )
            for branch_id in BRANCH_IDS
        ]

    def fx_rates(self) -> Rows:
        rates = [
            None,
            Decimal("0.000001"),
            Decimal("0.499999"),
            Decimal("1.5"),
            Decimal("999999.999999"),
        ]
        days = sorted({self._time().date() for _ in range(30)})
        return [
            dict(currency=currency, rate_date=day, rate=self.pick(rates))
            for currency, rate_dates in (("AAA", days), ("BBB", days[9:]))
            for day in rate_dates
        ]

    def region(self) -> Rows:
        return [
            dict(r_regionkey=key, r_name=name)
            for key, name in enumerate(["EAST", "WEST"])
        ]

    def nation(self) -> Rows:
        return [
            dict(n_nationkey=key, n_name=f"N{key}", n_regionkey=region_key)
            for key, region_key in enumerate([0, 1, 7])
        ]

    def customer(self) -> Rows:
        nation_keys = [None, 0, 1, 2, 9]
        return [
            dict(
                c_custkey=key,
                c_name=self.pick(TEXTS),
                c_nationkey=self.pick(nation_keys),
            )
            for key in range(-1, 12)
        ]

    def orders(self) -> Rows:
        customer_keys = [*range(-1, 14), None]
        return [
            dict(
                o_orderkey=key,
                o_custkey=self._hot(customer_keys),
                o_orderdate=self.pick([None, self._time()]),
            )
            for key in range(40)
        ]

    def lineitem(self) -> Rows:
        doubles = [
            None,
            float("nan"),
            float("inf"),
            -1.005,
            0.0,
            0.125,
            1.005,
            2.675,
            99.995,
            1e10,
            7.0,
        ]
        return self._with_copies(
            dict(
                l_orderkey=self._hot(range(45)),
                l_suppkey=self.pick([None, 1, 2, 3]),
                l_quantity=self.pick(doubles),
                l_extendedprice=self.pick(doubles),
                l_discount=self.pick(doubles),
            )
            for _ in range(250)
        )

    def events(self) -> Rows:
        return self._with_copies(
            dict(
                event_id=self.pick(range(4)),
                ts=self.pick(
                    [
                        None,
                        *[
                            self._time(near=BOUNDARY_TIMESTAMPS[index % 3])
                            + timedelta(minutes=30) * (index % 4)
                        ]
                        * 9,
                    ]
                ),
                user_id=self._hot([1, 2, 3, None, 2**63 - 1]),
                event_type=self.pick(["purchase", "Purchase", None, *TEXTS[-2:]]),
                value=self.pick([None, 1.5, float("nan")]),
            )
            for index in range(300)
        )

    def catalog_extracts(self) -> Rows:
        return self._with_copies(
            dict(
                product_id=product_id,
                extract_date=date(2024, month, 1),
                category_id=self.pick([None, 1, 1, 1, 2, month]),
            )
            for month in (3, 6, 9, 12)
            for product_id in self.random.sample(PRODUCT_IDS, 14)
        )

    def _account_record(
        self, account_id: int, system: str, month: int
    ) -> dict[str, object]:
        """Build an account record that is mostly stable across months, so extracts also contain unchanged rows."""
        pick = random.Random(f"{account_id}{system}{self.pick([0, 0, month])}").choice
        phone_number = (
            f"{account_id + pick([0, 1]) if account_id % 9 else account_id:010d}"
        )
        return dict(
            account_id=account_id,
            source_system=system,
            extract_date=date(2024, month, 28),
            account_name=pick(NAMES),
            email=(
                pick(EMAILS)
                if account_id % 7 == 0
                else pick([None, "unknown@x.example"])
            ),
            phone=pick(
                [
                    None,
                    "12345",
                    "000-000-0000",
                    "000-000-0000",
                    f"+999 {phone_number}",
                    f"(999){phone_number}",
                ]
            ),
            segment=pick([None, "R", " Trade", "wholesal", "İ"]),
            city=pick([None, " ", "Port", "po rt", "PORT", "Hill"]),
            credit_limit=pick(CREDIT_LIMITS),
            opened_on=pick(OPENING_DATES),
            extra=pick(EXTRAS),
        )

    def _hot(self, keys: Sequence[int | None]) -> int | None:
        """Sample a key with skew: the first key a third of the time, otherwise a uniform choice."""
        return keys[0] if self.random.random() < 1 / 3 else self.pick(keys)

    def _time(self, near: datetime | None = None) -> datetime:
        return (near or self.pick(BOUNDARY_TIMESTAMPS)) + self.pick(
            TIME_OFFSETS
        ) * self.pick([-1, 1])

    def _money(self, precision: int) -> Decimal | None:
        max_amount = Decimal(10**precision - 1) / 100
        typical_amounts = [
            None,
            Decimal(0),
            Decimal(20),
            Decimal("19.99"),
            Decimal("-0.01"),
            Decimal(100),
            Decimal(-100),
        ]
        return self.pick([max_amount, -max_amount, *typical_amounts * 5])

    def _quantity(self) -> int:
        return self.pick([-(2**31), 2**31 - 1, *[0, 1, 1, 3, 7, -2] * 9])

    def _with_copies(self, base_rows: Iterable[dict[str, object]]) -> Rows:
        """Duplicate a tenth of the rows, add many duplicates of the first row, and randomize the order."""
        rows = list(base_rows)
        rows += self.random.choices(rows, k=len(rows) // 10) + rows[:1] * (
            len(rows) // 3
        )
        self.random.shuffle(rows)
        return rows
