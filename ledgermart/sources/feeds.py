"""Feed definitions: schemas, parsing rules and target tables.

Column names (including the spellings `debet` and `cource`), date formats and text widths are
part of the source file contract.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    length,
    substring,
    when,
)

from ledgermart.functions import text
from ledgermart.functions.money import MONEY_TYPE
from ledgermart.sources.tables import REPORT, REPORT_AMOUNTS, Table

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """The definition of a feed column.

    `clean` normalizes the raw string and may return null. `read` parses the cleaned string and
    returns null if it is malformed. `width` is set for fields that are silently truncated on load.
    """

    name: str
    dtype: str
    read: Expression
    required: bool = False
    clean: Expression | None = None
    width: int | None = None

    def cleaned(self) -> Column:
        """Return the field's string value after cleaning."""
        return self.clean(col(self.name)) if self.clean else col(self.name)

    def value(self) -> Column:
        """Return the field's parsed value, or null if it is missing or malformed."""
        return self.read(self.cleaned())


@dataclass(frozen=True)
class Feed:
    """The schema and load rules of a CSV feed.

    A feed with a `key` is upserted into its detail table; one without overwrites the table.
    Duplicate keys fail a delivery unless `prefer` provides a sort order for deduplication.
    All files in the inbox form a single delivery unless `delivery_per_file` is set.
    `origin` lists the names and types of the detail table's hidden lineage columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    encoding: str = "UTF-8"
    prefer: Callable[[], list[Column]] | None = None
    delivery_per_file: bool = False
    origin: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def raw(self) -> Table:
        """The raw landing table, with all columns typed as strings."""
        return Table("raw", self.name, dict.fromkeys(self.columns, "string"))

    @property
    def landed(self) -> Table:
        """The raw table with each record's source file name."""
        return self.raw.extended(file_name="string")

    @property
    def delivered(self) -> Table:
        """The extract of raw records pending load, with their delivery dates."""
        return self.raw.like(f"raw_{self.name}").extended(delivered_on="date")

    @property
    def detail(self) -> Table:
        """The typed table that deliveries are loaded into."""
        types = {field.name: field.dtype for field in self.fields}
        return Table(
            "ds", self.name, types, self.key, self.partition, hidden=dict(self.origin)
        )


def _integer_field(name: str, **options) -> Field:
    return Field(name, "bigint", text.read_integer, **options)


def _amount(name: str) -> Field:
    return Field(name, MONEY_TYPE, text.read_amount)


def _date_field(name: str, **options) -> Field:
    return Field(name, "date", text.read_year_first_date, **options)


def _day_first_date_field(name: str, separator: str, **options) -> Field:
    return Field(
        name, "date", partial(text.read_day_first_date, separator=separator), **options
    )


def _truncated_text_field(name: str, width: int, **options) -> Field:
    return Field(
        name, "string", lambda value: substring(value, 1, width), width=width, **options
    )


def _length_checked_text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", lambda value: when(length(value) <= max_length, value))


def _rate_dedup_order() -> list[Column]:
    return [
        desc_nulls_first("data_actual_end_date"),
        desc_nulls_last("reduced_cource"),
        desc_nulls_last("code_iso_num"),
    ]


BALANCES = Feed(
    "ft_balance_f",
    (
        _day_first_date_field("on_date", ".", required=True),
        _integer_field("account_rk", required=True),
        _integer_field("currency_rk"),
        _amount("balance_out"),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

POSTINGS = Feed(
    "ft_posting_f",
    (
        _day_first_date_field("oper_date", "-", required=True),
        _integer_field("credit_account_rk", required=True),
        _integer_field("debet_account_rk", required=True),
        _amount("credit_amount"),
        _amount("debet_amount"),
    ),
    partition="oper_date",
    origin=(("received_at", "timestamp_ntz"), ("file_name", "string")),
)

ACCOUNTS = Feed(
    "md_account_d",
    (
        _date_field("data_actual_date", required=True),
        _date_field("data_actual_end_date", required=True),
        _integer_field("account_rk", required=True),
        _truncated_text_field("account_number", 20, required=True),
        _truncated_text_field("char_type", 1, required=True),
        _integer_field("currency_rk", required=True),
        _truncated_text_field("currency_code", 3, required=True),
    ),
    key=("data_actual_date", "account_rk"),
    origin=(("delivered_on", "date"),),
)

CURRENCIES = Feed(
    "md_currency_d",
    (
        _integer_field("currency_rk", required=True),
        _date_field("data_actual_date", required=True),
        _date_field("data_actual_end_date"),
        _truncated_text_field("currency_code", 3, clean=text.trim_to_null),
        _truncated_text_field("code_iso_char", 3, clean=text.capitals_only),
    ),
    key=("data_actual_date", "currency_rk"),
    encoding="ISO-8859-1",
    delivery_per_file=True,
)

RATES = Feed(
    "md_exchange_rate_d",
    (
        _date_field("data_actual_date", required=True),
        _date_field("data_actual_end_date"),
        _integer_field("currency_rk", required=True),
        _amount("reduced_cource"),
        _truncated_text_field("code_iso_num", 3),
    ),
    key=("data_actual_date", "currency_rk"),
    prefer=_rate_dedup_order,
)

CHART = Feed(
    "md_ledger_account_s",
    (
        _truncated_text_field("chapter", 1),
        _truncated_text_field("chapter_name", 16),
        _integer_field("section_number", clean=text.trim_to_null),
        _truncated_text_field("section_name", 22),
        _truncated_text_field("subsection_name", 21),
        _integer_field("ledger1_account", clean=text.trim_to_null),
        _truncated_text_field("ledger1_account_name", 47),
        _integer_field("ledger_account", required=True),
        _truncated_text_field("ledger_account_name", 153),
        _truncated_text_field("characteristic", 1),
        _date_field("start_date", required=True),
        _date_field("end_date", clean=text.empty_to_null),
    ),
    key=("start_date", "ledger_account"),
)

FEEDS = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)

# Re-imported trial balance files. Overlong strings are not truncated; the file is rejected.
REPORT_FILES = Feed(
    REPORT.name,
    (
        _date_field("from_date"),
        _date_field("to_date"),
        _length_checked_text_field("chapter", 1),
        _length_checked_text_field("ledger_account", 5),
        _length_checked_text_field("characteristic", 1),
        *map(_amount, REPORT_AMOUNTS),
    ),
)

# Postings with their arrival timestamp at the bank, if the source provides one.
ARRIVED_POSTINGS = POSTINGS.detail.extended(received_at="timestamp_ntz")
