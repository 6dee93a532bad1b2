"""Restate a closed month to include late-arriving postings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from ledgermart.functions.dates import timestamp_ntz_literal
from ledgermart.functions.money import MONEY_TYPE
from ledgermart.periods import Period
from ledgermart.plans.closing import read_report, reclose_days
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import Warehouse, collect_distinct_values

_LINE_KEY = ["ledger_account", "characteristic"]
_RESTATED_MEASURES = ("turn_deb", "turn_cre", "balance_out")


def get_ledger_as_of(ledger: Ledger, cut_off: datetime) -> Ledger:
    """Return the ledger filtered to postings received before `cut_off`."""
    return ledger.with_postings(col("received_at") < timestamp_ntz_literal(cut_off))


def restate_month(
    warehouse: Warehouse, ledger: Ledger, month: Period, cut_off: datetime
) -> DataFrame:
    """Apply postings received since `cut_off` to a closed month and return changed report lines.

    Turnover is rewritten only for days with late postings, and balances from the first such
    day to month end. Postings with a null `received_at`, such as those from CSV files, are
    treated as late. Later months that are already closed must be closed again.
    """
    original_df = materialize(read_report(warehouse, month))
    may_be_late = col("received_at").isNull() | (
        col("received_at") >= timestamp_ntz_literal(cut_off)
    )
    affected_days = collect_distinct_values(
        ledger.postings_in(month).where(may_be_late), "oper_date"
    )
    reclose_days(warehouse, ledger, month, affected_days)
    return _find_changed_lines(original_df, read_report(warehouse, month))


def _find_changed_lines(original_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    deltas = {
        f"{measure}_change": col(f"corrected.{measure}_total")
        - col(f"first.{measure}_total")
        for measure in _RESTATED_MEASURES
    }
    return (
        restated_df.alias("corrected")
        .join(original_df.alias("first"), _LINE_KEY)
        .where(greatest(*map(F.abs, deltas.values())) > 0)
        .select(
            *_LINE_KEY,
            *[f"corrected.{measure}_total" for measure in _RESTATED_MEASURES],
            *[delta.cast(MONEY_TYPE).alias(name) for name, delta in deltas.items()],
        )
    )
