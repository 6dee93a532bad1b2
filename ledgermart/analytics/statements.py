"""Drill-down reports for the marts: posting legs, account statements and the turnover sheet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from ledgermart.functions.accounts import balance_change
from ledgermart.functions.money import MONEY_TYPE, SUBTOTAL_TYPE
from ledgermart.operators.balances import (
    aggregate_turnover_by_interval,
    compute_native_balances,
    net_debit,
    build_side_spans,
)
from ledgermart.operators.ordering import add_running_totals, cumulative_window
from ledgermart.operators.skew import skewed_join
from ledgermart.operators.trial_balance import compute_figures_from_ledger
from ledgermart.operators.turnover import (
    DEBIT,
    compute_native_turnover,
    explode_posting_legs,
    join_accounts_and_rates,
)
from ledgermart.operators.validity import within_span
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize


def enriched_legs(ledger: Ledger) -> DataFrame:
    """Return both legs of each posting with the account version and rate as of the posting date."""
    leg_cols = ["oper_date", "leg", "account_rk", "other_account_rk", "amount"]
    attributes = ["account_number", "char_type"]
    enriched = join_accounts_and_rates(
        explode_posting_legs(ledger.postings), ledger, attributes, prefixes=[""]
    )
    return enriched.select(*leg_cols, *attributes, "currency_rk", "rate", "amount_rub")


def turnover_sheet(ledger: Ledger, months: Period) -> DataFrame:
    """Return each account's opening balance, debits, credits and closing balance per month."""
    measures = ("balance_in", "debet_amount", "credit_amount", "balance_out")
    return compute_figures_from_ledger(ledger, months, months.months()).select(
        col("from_date").alias("month_start"),
        "account_rk",
        "active_days",
        *[
            col(name + suffix).cast(MONEY_TYPE)
            for suffix in ("", "_rub")
            for name in measures
        ],
    )


def account_statements(ledger: Ledger, period: Period) -> DataFrame:
    """Return each known account's legs with a native-currency running balance in booking order."""
    output_cols = ["oper_date", "leg", "other_account_rk", "amount"]
    legs = explode_posting_legs(ledger.postings_in(period)).select(
        "account_rk", "received_at", *output_cols
    )
    debits_first = desc("leg")
    amount = col("amount")
    order = [
        "oper_date",
        "received_at",
        debits_first,
        "other_account_rk",
        amount.asc_nulls_last(),
    ]
    signed_amount = when(col("leg") == DEBIT, amount).otherwise(-amount)
    lines = add_running_totals(
        legs, ["account_rk"], order, line_no=lit(1), debited=signed_amount
    )

    base_balances = materialize(_statement_bases(ledger, period))
    in_span = within_span("oper_date")
    lines = skewed_join(
        lines, base_balances, ["account_rk"], condition=in_span, keys_from=legs
    )
    balance = (col("base") + balance_change(col("debited"), col("sign"))).cast(
        MONEY_TYPE
    )
    return lines.select(
        "account_rk", "line_no", *output_cols, balance.alias("balance_after")
    )


def _statement_bases(ledger: Ledger, period: Period) -> DataFrame:
    """Compute `base`, the balance minus signed cumulative net debits, per account and span.

    It equals the opening balance until the account's side (asset or liability) changes, so turnover
    is only rolled forward for the few accounts where that happens.
    """
    reclassified = materialize(
        build_side_spans(ledger.accounts, period)
        .groupBy("account_rk")
        .agg((F.min("sign") != F.max("sign")).alias("changes"))
        .where("changes")
    )
    turnover = compute_native_turnover(ledger.postings_in(period)).join(
        reclassified, "account_rk", "semi"
    )
    balances = compute_native_balances(
        ledger,
        period,
        aggregate_turnover_by_interval(turnover, ledger.accounts, period),
    )
    window = cumulative_window(Window.partitionBy("account_rk").orderBy("valid_from"))
    cumulative_net_debit = F.sum(net_debit()).over(window).cast(SUBTOTAL_TYPE)
    base = col("balance_out") - balance_change(cumulative_net_debit, col("sign"))
    return balances.select(
        "account_rk", "valid_from", "valid_to", "sign", base.alias("base")
    )
