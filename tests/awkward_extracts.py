"""Generate small extracts with a high proportion of edge cases.

All data, including the corrupt text and bytes, is synthetic test data.
"""

import random
from codecs import BOM_UTF8
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgermart.functions.accounts import ASSET, LIABILITY
from ledgermart.plans.closing import BALANCE_STEP, TURNOVER_STEP
from ledgermart.sources import feeds
from ledgermart.sources.feeds import Feed
from ledgermart.sources.tables import AUDIT_LOG, Table, get_extract_path
from ledgermart.sources.text_files import FEED_LINES
from tests.builders import (
    FAR_FUTURE,
    YEAR_END,
    make_chart_row,
    day,
    make_df,
    make_line_rows,
    money,
)

KNOWN_ACCOUNTS = [-7, 0, *range(1, 25), 2**40, 2**63 - 1]
ALL_ACCOUNTS = [*KNOWN_ACCOUNTS, 900, 901]
EDGE_CASE_ACCOUNT_NUMBERS = ["00042", "42", "3O1O1", "", 'a;"\nb', " 301 "]
ACCOUNT_NUMBERS = [
    "30101810001",
    "30101840002",
    "30102643003",
    *EDGE_CASE_ACCOUNT_NUMBERS,
]
SIDES = [ASSET] * 4 + [LIABILITY] * 4 + ["A", " ", "", ";"]
AMOUNTS = [
    None,
    0,
    1,
    1,
    250,
    250,
    "-3.5",
    "0.00000001",
    "1.00000001",
    "987654.32109876",
    500_000,
]
RATES = [
    None,
    0,
    1,
    "0.5",
    "1.5",
    "57.60020001",
    "-2",
    "0.00000001",
    "1234567.87654321",
]
DATE_FORMATS = {feeds.BALANCES.name: "{d}.{m}.{y}", feeds.POSTINGS.name: "{d}-{m}-{y}"}
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "3.0.0",
    "1,5",
    "1\t",
    "2018",
    "31.02.2018",
    "0000-01-01",
    "٣",
    "1e15",
]


def write_edge_case_extracts(
    spark: SparkSession, output_dir: str, seed: int = 1
) -> None:
    """Write all twelve extracts to `output_dir`."""
    generator = _ExtractGenerator(seed)

    def write_extract(table: Table, rows: list[tuple]) -> None:
        make_df(spark, table.schema, rows).coalesce(2).write.parquet(
            get_extract_path(output_dir, table)
        )

    write_extract(feeds.ARRIVED_POSTINGS, generator.arrived_postings())
    row_counts = {
        feeds.BALANCES: 90,
        feeds.ACCOUNTS: 110,
        feeds.RATES: 40,
        feeds.CHART: 14,
    }
    for feed, num_rows in row_counts.items():
        write_extract(feed.detail, generator.rows(feed, num_rows))
    for feed in feeds.FEEDS:
        if feed is not feeds.CURRENCIES:
            write_extract(feed.delivered, generator.deliveries(feed))
    file_feeds = (*feeds.FEEDS, feeds.REPORT_FILES)
    write_extract(
        FEED_LINES,
        [
            line
            for feed in file_feeds
            for line in make_line_rows(feed, generator.files(feed))
        ],
    )
    write_extract(AUDIT_LOG, generator.audit_log())


class _ExtractGenerator(random.Random):
    def rows(self, feed: Feed, num_rows: int) -> list[tuple]:
        """Generate typed rows for a feed, deduplicated by its key if it has one."""
        rows = [self._row(feed) for _ in range(num_rows)]
        key_indices = [feed.columns.index(name) for name in feed.key]
        rows_by_key = {tuple(row[index] for index in key_indices): row for row in rows}
        return list(rows_by_key.values()) if feed.key else rows

    def arrived_postings(self) -> list[tuple]:
        """Generate postings with duplicates and reversals, some arriving during a DST gap."""
        postings = []
        for oper_date, credit_account, debit_account, credit, debit in self.rows(
            feeds.POSTINGS, 900
        ):
            delay = timedelta(self.choice([0, 0, -1, 3, 40]))
            arrival = datetime(oper_date.year, oper_date.month, oper_date.day) + delay
            arrival = self.choice([arrival] * 9 + [datetime(2018, 3, 11, 1, 30)])
            for _ in range(self.choice([1, 1, 1, 2, 5])):
                arrival += timedelta(
                    seconds=self.choice([0, 0.5, 59, 3600, 3600.000001])
                )
                postings.append(
                    (oper_date, credit_account, debit_account, credit, debit, arrival)
                )
            for _ in range(self.choice([0, 0, 0, 1, 3])):
                reversal_date = oper_date + timedelta(self.randint(-2, 2))
                postings.append(
                    (
                        reversal_date,
                        debit_account,
                        credit_account,
                        debit,
                        credit,
                        arrival,
                    )
                )
        return postings

    def deliveries(self, feed: Feed) -> list[tuple]:
        """Generate six deliveries: the second and last have bad values, the fourth duplicate keys."""
        delivered, first_rows = [], []
        for index in range(6):
            rows = self.rows(feed, 25)
            raw_rows = self._texts(
                feed, first_rows if index == 2 else rows, spoil=index in (1, 5)
            )
            if index == 3:
                raw_rows += self._texts(feed, [*rows[:4], *self.rows(feed, 25)])
            first_rows = first_rows or rows
            delivered += [(*row, day(100 + index)) for row in raw_rows]
        return delivered

    def files(self, feed: Feed) -> dict[str, bytes]:
        """Generate valid CSV files in several formats and one invalid file per rejection reason."""
        rows = self._texts(feed, self.rows(feed, 240 if not feed.key else 36))
        header = ";".join(feed.columns).encode()
        base_csv = self._file(feed, rows[:3], feed.columns)
        plain_csv = self._file(feed, rows[0::3], feed.columns)
        reordered_csv = self._file(
            feed, rows[1::3], self.sample(feed.columns, len(feed.columns))
        )
        files = {
            "plain.csv": plain_csv,
            "shuffled+ü.csv": reordered_csv,
            "marked file.csv": BOM_UTF8
            + self._file(feed, rows[2::3], feed.columns)
            + b"\n\n",
            "bare.csv": header,
            "headless.csv": b"\n" + base_csv,
            "unknown.csv": b"office;" + base_csv,
            "twice.csv": feed.columns[0].encode() + b";" + base_csv,
            "long.csv": base_csv + b"\n" + b";" * len(feed.columns),
            "unclosed.csv": base_csv + b'\n"open""',
            "latin.csv": base_csv + b"\n\xcf",
        }
        if feed in (feeds.CURRENCIES, feeds.REPORT_FILES):
            malformed_rows = self._texts(feed, self.rows(feed, 20), spoil=True)
            files["spoilt.csv"] = self._file(feed, malformed_rows, feed.columns)
            files["without last.csv"] = self._file(feed, rows[:9], feed.columns[:-1])
        return files

    def audit_log(self) -> list[tuple]:
        """Generate runs of a few steps with coarse timestamps, so many starts and ends coincide."""
        details = [None, "", "[]", "{broken"]
        details += ['{"on_date": "2017-2-3"}', '{"on_date": "2017-02-30"}']
        details += [f'{{"by": "night", "on_date": "{day(n)}"}}' for n in range(-6, 6)]
        runs = []
        for log_id in self.sample(range(-50, 3_000_000), 600):
            start = self.choice([datetime(2018, 3, 11, 1), datetime(2018, 1, 31, 23)])
            start += timedelta(minutes=10 * self.randint(0, 15))
            minutes = self.choice([None, -10, 0, 10, 10, 20, 90, 0.00001])
            end = None if minutes is None else start + timedelta(minutes=minutes)
            step = self.choice([TURNOVER_STEP, BALANCE_STEP, "export_to_csv"])
            status = self.choice(
                ["SUCCESS"] * 9 + ["FAILED", "FAILED", "STARTED", "success"]
            )
            outcome = (
                status,
                self.choice([None, 0, 12]),
                self.choice([None, "disk\nfull"]),
            )
            runs.append(
                (log_id, "ds_to_dm", step, *outcome, self.choice(details), start, end)
            )
        return runs

    def _row(self, feed: Feed) -> tuple:
        start = day(
            self.choice([-400, -30, 0, 1, 2, 15, 16, 31, 32, 45, 59, 75, 90, 120])
        )
        end = self.choice(
            [FAR_FUTURE] * 2 + [start + timedelta(n) for n in (-3, 0, 13, 14, 30, 70)]
        )
        nullable_end = self.choice([end, end, end, None])
        currency = self.randint(1, 4)
        code = self.choice(["810", "643", "840", "008", "81"])
        if feed is feeds.POSTINGS:
            on_date = day(self.choice([self.randint(-3, 25), self.randint(-3, 95), 10]))
            active_accounts = ALL_ACCOUNTS if on_date < day(26) else ALL_ACCOUNTS[8:]
            debit = self._amount()
            return (
                on_date,
                *self.choices(active_accounts, k=2),
                self.choice([debit, self._amount()]),
                debit,
            )
        if feed is feeds.BALANCES:
            on_date = self.choice(
                [YEAR_END, YEAR_END, day(-31), day(1), day(31), day(90)]
            )
            return (
                on_date,
                self.choice(ALL_ACCOUNTS),
                self.choice([currency, None]),
                self._amount(),
            )
        if feed is feeds.ACCOUNTS:
            key = self.choice(KNOWN_ACCOUNTS)
            default_attrs = (
                ACCOUNT_NUMBERS[key % 3],
                SIDES[key % 8],
                key % 4 + 1,
                "840" if key % 4 else "643",
            )
            random_attrs = (
                self.choice(ACCOUNT_NUMBERS),
                self.choice(SIDES),
                currency,
                code,
            )
            return (start, end, key, *self.choice([default_attrs, random_attrs]))
        if feed is feeds.CURRENCIES:
            alpha_code = self.choice(["USD", "U$SDX", "usd", "NA", "ÉUR", None])
            return (
                currency,
                start,
                nullable_end,
                self.choice([code, " 6431 ", "  "]),
                alpha_code,
            )
        if feed is feeds.RATES:
            quote = (
                self.randint(2, 5),
                money(self.choice(RATES)),
                self.choice([code, None]),
            )
            return (start, nullable_end, *quote)
        if feed is feeds.CHART:
            chapter = self.choice(["А", "Б", '"', None])
            side = self.choice([*SIDES, None])
            return make_chart_row(
                self.choice([30101, 30102, 42, 301]), chapter, start, nullable_end, side
            )
        period_start, period_end = self.choice(
            [(day(1), day(31)), (day(32), day(59)), (None, None)]
        )
        report_line = ("А", self.choice(["30101", "301", None]), self.choice(SIDES))
        return (
            period_start,
            period_end,
            *report_line,
            *[self._amount() for _ in range(12)],
        )

    def _amount(self) -> Decimal | None:
        return money(self.choice(AMOUNTS))

    def _texts(self, feed: Feed, rows: list[tuple], spoil: bool = False) -> list[list]:
        return [
            [
                (
                    self.choice(MALFORMED_VALUES)
                    if spoil and self.random() < 0.1
                    else self._text(feed, value)
                )
                for value in row
            ]
            for row in rows
        ]

    def _text(self, feed: Feed, value) -> str | None:
        """Serialize a value as a string in a randomly chosen format."""
        if isinstance(value, date):
            width = self.choice([1, 2])
            parts = {
                "y": value.year,
                "m": f"{value.month:0{width}}",
                "d": f"{value.day:0{width}}",
            }
            variants = [DATE_FORMATS.get(feed.name, "{y}-{m}-{d}").format(**parts)]
        elif isinstance(value, int):
            variants = [f"{value}", f"{value:+022}"]
        elif isinstance(value, Decimal):
            variants = [
                f"{value:f}",
                f"{value:+.8f}49",
                f"{value:E}",
                f"{value * 100:f}e-02",
            ]
        elif value and feed is not feeds.REPORT_FILES:
            return self.choice([value] * 5 + [value + '𝔸;"' * 60])
        else:
            return value
        return self.choice(["{}", "{}", " {}  "]).format(self.choice(variants))

    def _file(self, feed: Feed, rows: list[list], columns: list[str]) -> bytes:
        def format_field(text: str | None) -> str:
            text = text or ""
            is_quoted = ";" in text or text.startswith('"') or self.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if is_quoted else text

        header = [self.choice([name, name.upper(), name.title()]) for name in columns]
        records = [[row[feed.columns.index(name)] for name in columns] for row in rows]
        lines = [
            ";".join(map(format_field, record)).rstrip(";")
            for record in [header, *records]
        ]
        return "\n".join(line.replace("\n", "~") for line in lines).encode(
            feed.encoding, "replace"
        )
