"""Generate small source tables with many nulls, duplicates, conflicts, orphans, ties and boundary values.

All data is synthetic, including the corrupted CSV records.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stallhouse.sources.schemas import FEEDS, RAW_TABLES

CITIES = ["são luís", " SÃO LUÍS ", "VILA d'ólema-sul", "a  b\tc", "x\u00a0y"]
CITIES += ["3rios", "", " ", "-"]
STATES = ["SP", "SP", " sp ", "rj", "PR", "DF", "BA", "AC", "XX", "", "\tSP"]
CATEGORIES = [
    "casa",
    "casa",
    " casa",
    "CASA",
    "moda",
    "som",
    "vazio",
    "nulo",
    "novo",
    "",
    " ",
]
STATUSES = ["delivered"] * 5 + [
    " Delivered ",
    "shipped",
    "CANCELED",
    "created",
    "on_hold",
    "",
]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "1.01",
    "19.99",
    "20",
    "333.33",
    "5000",
    "9999.99",
    "10000",
]
PRODUCT_DIMENSIONS = ["0", "9.99", "10", "10", "100"]
MESSAGES = [
    "good",
    "bad, very bad",
    "",
    " ",
    "\n",
    'a "quote"',
    "two\r\nlines",
    "back\\slash 🙂",
]

TRANSLATIONS = {
    "casa": "home",
    "moda": " fashion ",
    "som": "home",
    "vazio": " ",
    "nulo": None,
}

# Midnight on this date falls in a daylight saving time gap in the test session's time zone.
FIRST_DAY = datetime(2017, 10, 15)
DELIVERY_DAYS = [date(2019, 1, 8), date(2019, 1, 15), date(2019, 1, 22)]


class _RowGenerator:
    """Generate random rows. IDs come from small pools, with the first ID in each as the hot key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def id(self, prefix: str, pool: int, hot: float = 0) -> str:
        return f"{prefix}{0 if self.random.random() < hot else self.random.randrange(pool)}"

    def moment(self) -> datetime:
        days = self.pick([0, 0, 1, 16, 17, 47, 77, 78, 200, 258, 259, 300, 365])
        return FIRST_DAY + timedelta(days, self.pick([0, 1800, 86399]))

    def after(self, start: datetime) -> datetime:
        seconds = self.pick([0, 1, 431, 432, -432, 86832, 500_000, 900_000, -90_000])
        return start + timedelta(seconds=seconds)

    def place(self) -> list:
        return [self.random.randrange(7), self.pick(CITIES), self.pick(STATES)]

    def raw_customers(self, row_id: int) -> list:
        return [f"c{row_id}", self.id("u", 25, hot=0.3), *self.place()]

    def raw_sellers(self, row_id: int) -> list:
        return [f"s{row_id}", *self.place()]

    def raw_products(self, row_id: int) -> list:
        weight = self.pick(["0", "499.99", "500", "4999.99", "5000"])
        counts = self.random.choices(["1", "2"], k=3)
        dimensions = self.random.choices(PRODUCT_DIMENSIONS, k=3)
        return [f"p{row_id}", self.pick(CATEGORIES), *counts, weight, *dimensions]

    def raw_category_translation(self, row_id: int) -> list:
        return [f"extra{row_id}", "extra"]

    def raw_orders(self, row_id: int) -> list:
        purchased_at = self.moment()
        estimated_delivery = datetime.combine(
            purchased_at.date(), datetime.min.time()
        ) + timedelta(6)
        delivered_at = self.pick(
            [
                None,
                self.after(estimated_delivery),
                self.after(purchased_at),
                self.after(purchased_at),
            ]
        )
        timestamps = [
            purchased_at,
            self.after(purchased_at),
            self.after(purchased_at),
            delivered_at,
            estimated_delivery,
        ]
        return [
            f"o{row_id}",
            self.id("c", 70, hot=0.2),
            self.pick(STATUSES),
            *timestamps,
        ]

    def raw_order_items(self, _: int) -> list:
        order_id = self.id("o", 100, hot=0.2)
        item_number = self.random.randrange(200 if order_id == "o0" else 20)
        ids = [self.id("p", 35, hot=0.3), self.id("s", 24, hot=0.3)]
        return [
            order_id,
            item_number,
            *ids,
            self.moment(),
            self.pick(AMOUNTS),
            self.pick(AMOUNTS),
        ]

    def raw_payments(self, _: int) -> list:
        payment_type = self.pick(["voucher", " Voucher ", "credit_card", "", " "])
        key = [self.id("o", 100), self.random.randrange(4)]
        return [*key, payment_type, self.random.randrange(-1, 9), self.pick(AMOUNTS)]

    def raw_reviews(self, _: int) -> list:
        ids = [self.id("r", 110, hot=0.05), self.id("o", 100, hot=0.15)]
        sent_at = self.moment()
        texts = self.random.choices(MESSAGES, k=2)
        return [
            *ids,
            self.pick([0, 1, 2, 3, 4, 5, 5, 5, 10]),
            *texts,
            sent_at,
            self.after(sent_at),
        ]

    def raw_geolocation(self, _: int) -> list:
        zip_prefix, city, state = self.place()
        coordinates = self.random.choices(
            ["0", "-23.5", "-23.12345678901234567890", "46.6", "-3"], k=2
        )
        return [zip_prefix + 1, *coordinates, city, self.pick([state, "SP"])]

    def row(self, table: str, row_id: int) -> dict:
        values = getattr(self, table)(row_id)
        values_with_nulls = [
            None if row_id and self.random.random() < 0.05 else value
            for value in values
        ]
        return dict(zip(RAW_TABLES[table], values_with_nulls))

    def table(self, name: str, size: int) -> list[dict]:
        rows = [self.row(name, row_id) for row_id in range(size)]
        conflicts = [
            self.row(name, self.random.randrange(1, size)) for _ in range(size // 12)
        ]
        rows += conflicts + self.random.choices(rows, k=size // 8)
        return self.random.sample(rows, len(rows))

    def updates(self, table: str, pool: int, size: int) -> list[dict]:
        rows = [
            {"update_id": update_id, "change_date": self.moment().date()}
            | self.row(table, self.pick([0, *self.random.choices(range(pool), k=3)]))
            for update_id in range(size)
        ]
        return rows + self.random.choices(rows, k=size // 8)

    def snapshots(self, table: str, size: int) -> list[dict]:
        """Generate a snapshot, a correction for the same date, and a late-arriving older snapshot."""
        dates = [
            ("2018-08-01", "2018-08-02"),
            ("2018-08-01", "2018-08-09"),
            ("2017-12-01", "2018-09-01"),
        ]
        return [
            {"snapshot_date": snapshot_date, "received_date": received_date} | row
            for snapshot_date, received_date in dates
            for row in self.table(table, size)
        ]

    def corrupted(self, text: str) -> str:
        variants = [
            f"{text},",
            f'"{text}',
            f'x"{text}',
            f"{text}\n",
            text.replace("1", "1x"),
        ]
        return self.pick(
            [*variants, text.replace("-10-", "-13-"), text.replace(",,", ',"",')]
        )

    def landing_records(self, sizes: dict[str, int]) -> list[dict]:
        """Generate three deliveries: one valid, one with corrupt records, and one missing a file."""
        valid_day, corrupt_day, incomplete_day = DELIVERY_DAYS
        files = [(day, table) for day in DELIVERY_DAYS for table in RAW_TABLES]
        files.remove((incomplete_day, "raw_sellers"))
        records = [(corrupt_day, "raw_unheard_of", "stray.csv", 2, "a,b")]
        for day, table in files:
            size = sizes.get(table, 0 if day == valid_day else 4)
            row_ids = [
                self.random.randrange(size + size // 4) for _ in range(size // 4)
            ]
            texts = [csv_record(self.row(table, row_id).values()) for row_id in row_ids]
            if day == corrupt_day:
                texts[::3] = map(self.corrupted, texts[::3])
            for record_number, text in enumerate(
                [",".join(RAW_TABLES[table]), *texts], start=1
            ):
                records.append((day, table, f"{day}/{table}.csv", record_number, text))
        self.random.shuffle(records)
        columns = FEEDS["landing_records"]
        return [
            dict(zip(columns, (record_id, *record)))
            for record_id, record in enumerate(records)
        ]


def csv_record(values) -> str:
    """Format values as a CSV record, quoting fields only where needed."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def write_extracts(
    folder: Path, tables: dict[str, list[dict]], **file_names: str
) -> str:
    """Write the nine CSV extracts, with header-only files for tables that are not provided."""
    folder.mkdir()
    for table in RAW_TABLES:
        file_name = file_names.get(table, f"shop_{table.removeprefix('raw_')}_full.csv")
        records = [RAW_TABLES[table], *(row.values() for row in tables.get(table, []))]
        (folder / file_name).write_bytes("\n".join(map(csv_record, records)).encode())
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    generator = _RowGenerator(seed)
    sizes = {
        "raw_customers": 60,
        "raw_sellers": 28,
        "raw_products": 30,
        "raw_orders": 90,
        "raw_order_items": 260,
        "raw_payments": 110,
        "raw_reviews": 130,
        "raw_geolocation": 60,
    }
    return {name: generator.table(name, size) for name, size in sizes.items()} | {
        "raw_category_translation": [
            dict(zip(RAW_TABLES["raw_category_translation"], pair))
            for pair in TRANSLATIONS.items()
        ],
        "product_updates": generator.updates("raw_products", pool=40, size=120),
        "seller_updates": generator.updates("raw_sellers", pool=32, size=80),
        "landing_records": generator.landing_records(sizes),
        "product_snapshots": generator.snapshots("raw_products", size=34),
    }
