"""Small edge-case tables. All content, including the corrupted lines, is synthetic test data.

Values are drawn from short lists, so key collisions, overlapping versions and ties are frequent.
The only constraints honored are required columns and, where the warehouse enforces one, the key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from saldo import schemas
from saldo.functions.delimited import BYTE_ORDER_MARK
from tests.support import delivered, frame, jan

EARLIEST = date(1, 1, 1)
LATEST = date(9999, 12, 31)
IDS = [*range(-1, 14), 1, 1, 1, 1, 1, 1, 2**63 - 1, -(2**63)]
AMOUNTS = [
    "0",
    "1",
    "1",
    "-250.5",
    "0.00000001",
    "0.00000005",
    "1234.56",
    "987654321.12345679",
]
TEXTS = [
    "",
    " ",
    "Ёж",
    " пёс ",
    "a;b",
    "a,b",
    'a "b"',
    '"',
    "a\\",
    "a\nb",
    "a\r\n",
    "€№ß😀",
]
NAMES = [
    "Анна Ли",
    "анна  ли",
    "Ана Ли",
    "Анна Лю",
    "Аннна Ли",
    "наан ли",
    "a",
    "😀",
    "a😀",
    " ",
]
LEDGER_ACCOUNTS = [
    "10001",
    "10001",
    "20002",
    "30003",
    "00123",
    "+0123",
    " 0123",
    '1;"2,',
    "1\n234",
]
LEDGER_DAYS = [
    *map(jan, range(-3, 37)),
    jan(0),
    jan(1),
    jan(31),
    jan(59),
    EARLIEST,
    LATEST,
]
LOAN_DAYS = [
    *[
        date(2023, 1, 1) + timedelta(n)
        for n in (-9, -1, 0, 1, 2, 61, 62, 63, 243, 300, 364, 365)
    ],
    date(2099, 12, 31),
    EARLIEST,
    LATEST,
]
TIMESTAMPS = [
    datetime(2018, 1, 3, 23, 59, 59, 999_999),
    datetime(2018, 1, 29, 0, 0, 0, 500_000),
    datetime(2018, 1, 30),
    datetime(2018, 2, 1),
    datetime(2018, 3, 25, 2, 30),
]

VALUES_BY_COLUMN = {
    "account_number": [prefix + "0" * 15 for prefix in LEDGER_ACCOUNTS],
    "char_type": ["А", "А", "А", "П", "П", "П", "A", "п", ""],
    "currency_rk": [1, 2, 3],
    "currency_code": ["810", "643", "840", "0810"],
    "currency_cd": ["011", "11", "011 ", "usd", "USD"],
    "reduced_cource": ["0.5", "57.123457", "0.000001", "0"],
    "ledger_account": [10001, 20002, 123],
    "chapter": ["А", "А", "Б", "", ";"],
    "client_name": NAMES,
    "birth_date": [date(1980, 1, 1), date(1990, 1, 1), date(1990, 1, 2)],
    "client_rk": [*IDS, *range(100, 130)],
    "credit_account_rk": [*IDS, 98, 99],
    "debet_account_rk": [*IDS, 97, 98],
    "agreement_rk": list(range(300)),
    "loaded_at": TIMESTAMPS,
}
VALUES_BY_TYPE = {
    "bigint": IDS,
    "int": [0, 1, 2**31 - 1],
    "string": TEXTS,
    "boolean": [True, False],
}
ROW_COUNTS = {
    schemas.SOURCE_BALANCES: 250,
    schemas.ACCOUNTS: 90,
    schemas.RATES: 70,
    schemas.CHART_OF_ACCOUNTS: 6,
    schemas.DEALS: 80,
    schemas.PRODUCTS: 80,
}
UNKEYED_ROW_COUNTS = {
    schemas.POSTINGS: 400,
    schemas.CLIENTS: 150,
    schemas.HOLIDAYS: 150,
    schemas.CLIENT_ACCOUNTS: 25,
}
MALFORMED_VALUES = [
    *[
        "",
        "31.02.2018",
        "2018-1-5",
        "0000-01-01",
        "2018-01-05 00:00",
        "1.204,50",
        "1e3",
        "5.",
    ],
    *["--1", "١٢", "1\t", "9" * 31, "9223372036854775808", "99999999.9999995"],
    *["NaN", "+ 1,5", ".5"],
]
REPORT_AMOUNTS = [
    *[
        "",
        "0E-8",
        "1.5e6",
        "-2.5E-8",
        "+7",
        "0.123456785",
        "1,5",
        "1 000",
        "1e15",
        "check",
    ],
    *["999999999999999.99999999", "999999999999999.999999995", "1e-30", "5.", " 12 "],
]


def write_edge_case_tables(spark, output_dir, seed):
    for table, records in _Generator(seed).tables().items():
        frame(spark, table, records).coalesce(2).write.parquet(
            f"{output_dir}/{table.name}.parquet"
        )


class _Generator(random.Random):
    def tables(self):
        table_data = {
            table: self.keyed_records(table, size) for table, size in ROW_COUNTS.items()
        }
        for table, size in UNKEYED_ROW_COUNTS.items():
            table_data[table] = self.with_copies(
                [self.record(table) for _ in range(size)]
            )
        table_data[schemas.DAILY_SUMS] = self.with_copies(
            self.keyed_records(schemas.DAILY_SUMS, 150)
        )
        table_data[schemas.DELIVERY_LINES] = self.delivery_lines()
        table_data[schemas.DELIVERY_LINES] += self.lost_date_lines(
            table_data[schemas.PRODUCTS]
        )
        table_data[schemas.BALANCE_EXTRACT] = [
            self.record(schemas.BALANCE_EXTRACT) | {"on_date": day, "account_rk": key}
            for day in (jan(15), jan(31))
            for key in range(1, 18)
        ]
        return table_data

    def chance(self, probability):
        return self.random() < probability

    def value(self, table, column):
        sql_type = table.columns[column]
        if column not in table.required and self.chance(0.15):
            return None
        if column in VALUES_BY_COLUMN:
            return self.choice(VALUES_BY_COLUMN[column])
        if sql_type == "date":
            return self.choice(
                LEDGER_DAYS if table.name[:3] in ("ft_", "md_") else LOAN_DAYS
            )
        return self.choice(VALUES_BY_TYPE.get(sql_type, AMOUNTS))

    def record(self, table):
        return {name: self.value(table, name) for name in table.columns}

    def keyed_records(self, table, size):
        records = [self.record(table) for _ in range(size)]
        return list(
            {tuple(map(record.get, table.key)): record for record in records}.values()
        )

    def with_copies(self, records):
        return self.sample(records * 2, len(records) * 3 // 2) + records[:1] * 20

    def delivery_lines(self):
        """Generate the lines of two well-formed and five possibly corrupted files per feed."""
        file_specs = [(feed, n >= 2) for feed in schemas.LOAD_FEEDS for n in range(7)]
        files = [
            (feed.file_name, self.feed_file(feed, risky)) for feed, risky in file_specs
        ]
        files += [
            (schemas.TRIAL_BALANCE_FEED.file_name, self.report_file())
            for _ in range(12)
        ]
        files += [
            (name, files[0][1])
            for name in ("notes.txt", "other.csv", "FT_BALANCE_F.CSV")
        ]
        self.shuffle(files)
        lines = [
            (n - 5, name, *line)
            for n, (name, file) in enumerate(files)
            for line in file
        ]
        lines += [
            (0, feed.file_name, 1000 + n, "")
            for n, feed in enumerate(schemas.RAW_FEEDS)
        ]
        self.shuffle(lines)
        return lines

    def lost_date_lines(self, products):
        """Generate invalid end dates for stored products; later files correct only some of them."""
        keys = [
            f"{product['product_rk']};{product['effective_from_date']}"
            for product in products[:6]
        ]
        header = "product_rk;effective_from_date"
        feed = schemas.PRODUCT_FEED
        end_date_lines = [f"{key};31.02.2018" for key in keys + keys[:2]] + [
            f"{keys[2]};"
        ]
        return [
            *delivered(500, feed, f"{header};effective_to_date", *end_date_lines),
            *delivered(501, feed, header, keys[3]),
        ]

    def feed_file(self, feed, risky):
        columns = [
            name
            for name in feed.columns
            if name in feed.table.required or self.chance(0.7)
        ]
        self.shuffle(columns)
        if risky and self.chance(0.1):
            columns.pop()
        records = [
            [
                self.spelled(self.value(feed.table, name), feed.columns[name])
                for name in columns
            ]
            for _ in range(self.choice([0, 5, 25]) if risky else 25)
        ]
        return self.text_file(columns, records, risky)

    def report_file(self):
        columns = [name for name in schemas.TRIAL_BALANCE.columns if self.chance(0.95)]
        self.shuffle(columns)
        choices = {
            "from_date": ["2016-01-01", "2016-02-01"],
            "to_date": ["2016-02-29", "9999-12-31"],
            "chapter": ["А", "", "a;b"],
            "ledger_account": [f"{n:05d}" for n in range(12)],
            "characteristic": ["А", "П"],
        }
        records = [
            [self.choice(choices.get(c, REPORT_AMOUNTS)) for c in columns]
            for _ in range(5)
        ]
        return self.text_file(columns, records, risky=True)

    def spelled(self, value, sql_type):
        if value is None:
            return ""
        if sql_type == "date" and self.chance(0.5):
            return ".".join(reversed(value.isoformat().split("-")))
        if sql_type.startswith("decimal") and self.chance(0.3):
            formatted = f"{Decimal(value):,.8f}".replace(",", " ").replace(".", ",")
            return formatted + self.choice(["", "49", "5"])
        if sql_type.endswith("int") and self.chance(0.1):
            return f"{value:+025d}"
        return str(value)

    def text_file(self, columns, records, risky):
        separator = self.choice(";,")
        header = [
            self.choice([name, name.upper(), f" {name.title()} "]) for name in columns
        ]
        if risky and self.chance(0.1):
            header[0] = self.choice(["", "surprise", "Дата", header[-1]])
        if risky and records and self.chance(0.4):
            for record in self.sample(records, 3):
                record[self.randrange(len(columns))] = self.choice(MALFORMED_VALUES)
        fields = [
            [self.field(text, separator) for text in row] for row in [header, *records]
        ]
        lines = [separator.join(row) for row in fields]
        lines[0] = self.choice(["", BYTE_ORDER_MARK]) + lines[0]
        if risky and self.chance(0.2):
            index = self.randrange(len(lines))
            line = lines[index]
            lines[index] = self.choice(
                [line + separator, line + '"', f' "{line}', line[9:], None]
            )
        lines += self.sample([None, "", "   "], self.randrange(3))
        first_line_number = self.choice([0, 2]) if risky and self.chance(0.05) else 1
        return list(enumerate(lines, first_line_number))

    def field(self, text, separator):
        if separator in text or '"' in text or self.chance(0.2):
            return '"' + text.replace('"', '""') + '"'
        return f" {text}  " if self.chance(0.1) else text
