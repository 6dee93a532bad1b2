"""The `Table` class and the table definitions for the mart and log layers."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.functions.money import MONEY_TYPE


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: layer, name, column types, key and partition column.

    `hidden` columns are stored and preserved by every writer, but only exposed through `full`.
    """

    layer: str
    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None
    bookkeeping: tuple[str, ...] = ()
    hidden: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def arrow_schema(self) -> pa.Schema:
        """The columns as an Arrow schema."""
        return to_arrow_schema(StructType.fromDDL(self.schema))

    @property
    def public(self) -> Table:
        """The table without its bookkeeping columns."""
        types = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in self.bookkeeping
        }
        return replace(self, types=types, bookkeeping=())

    @property
    def full(self) -> Table:
        """The table including its hidden columns."""
        hidden_types = {
            name: dtype for name, dtype in self.hidden.items() if name not in self.types
        }
        return self.extended(**hidden_types)

    def extended(self, **types: str) -> Table:
        """Return a copy with extra bookkeeping columns, not visible to readers of the original."""
        return replace(
            self, types=self.types | types, bookkeeping=(*self.bookkeeping, *types)
        )

    def unpartitioned(self) -> Table:
        """Return a copy without partitioning."""
        return replace(self, partition=None)

    def by_batch(self, **types: str) -> Table:
        """Return a copy with extra columns, partitioned by the source stream's `batch_id`."""
        types = self.types | types | {"batch_id": "bigint"}
        return replace(self, types=types, partition="batch_id")

    def like(self, name: str) -> Table:
        """Return a copy with a different name."""
        return replace(self, name=name)

    def fit(self, df: DataFrame) -> DataFrame:
        """Select and cast `df` to the table's schema. Missing hidden columns become null."""
        null_defaults = {name: "null" for name in self.hidden if name not in df.columns}
        casts = [
            f"cast({null_defaults.get(c, c)} as {dtype}) as {c}"
            for c, dtype in self.types.items()
        ]
        return df.selectExpr(*casts)


def read_extract(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from an extract folder, which contains one `<table>.parquet` per table."""
    df = spark.read.schema(table.schema).parquet(get_extract_path(folder, table))
    return df.select(table.columns)


def get_extract_path(folder: str, table: Table) -> str:
    """Return the table's path within an extract folder."""
    return f"{folder}/{table.name}.parquet"


TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "credit_amount": MONEY_TYPE,
        "credit_amount_rub": MONEY_TYPE,
        "debet_amount": MONEY_TYPE,
        "debet_amount_rub": MONEY_TYPE,
    },
    key=("on_date", "account_rk"),
    partition="on_date",
    hidden={"legs": "bigint"},
)

BALANCE = Table(
    "dm",
    "dm_account_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "balance_out": MONEY_TYPE,
        "balance_out_rub": MONEY_TYPE,
    },
    key=("on_date", "account_rk"),
    partition="on_date",
)

# The trial balance reports each measure for rouble accounts, foreign-currency accounts and in total.
REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_AMOUNTS = [
    f"{m}_{suffix}" for m in REPORT_MEASURES for suffix in ("rub", "val", "total")
]

REPORT = Table(
    "dm",
    "dm_f101_round_f",
    {
        "from_date": "date",
        "to_date": "date",
        "chapter": "string",
        "ledger_account": "string",
        "characteristic": "string",
        **dict.fromkeys(REPORT_AMOUNTS, MONEY_TYPE),
    },
    partition="to_date",
)

REPORT_PERIOD = ["from_date", "to_date"]
REPORT_LINE_KEY = [*REPORT_PERIOD, "ledger_account", "characteristic"]

REPORT_COPY = Table(
    "dm",
    "dm_f101_round_f_v2",
    REPORT.types,
    hidden={"file_name": "string", "line_no": "bigint"},
)

REPORT_CHANGES = Table(
    "logs",
    "report_changes",
    {"delivered_on": "date", "action": "string", **REPORT.types},
    partition="delivered_on",
)

AUDIT_LOG = Table(
    "logs",
    "etl_log",
    {
        "log_id": "bigint",
        "process_name": "string",
        "step_name": "string",
        "status": "string",
        "rows_affected": "bigint",
        "error_affected": "string",
        "details": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
)

QUARANTINE = Table(
    "raw",
    "rejected_rows",
    {
        "table_name": "string",
        "delivered_on": "date",
        "raw_row": "map<string,string>",
        "offences": "array<struct<column_name:string,raw_value:string,reason:string>>",
    },
)
