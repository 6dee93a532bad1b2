"""Incrementally update turnover and balances from a stream of postings.

A late posting can change any past day, so state could never be evicted. It is therefore stored in
warehouse tables instead of the executors' state store. Each micro-batch reads only the affected
date partitions and writes only the changed rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.functions.accounts import balance_change
from ledgermart.functions.money import (
    MONEY_TYPE,
    SUBTOTAL_TYPE,
    convert_amount,
    zero_if_null,
)
from ledgermart.operators.balances import (
    get_closing_balances,
    net_debit,
    roll_forward_balances,
    build_side_spans,
)
from ledgermart.operators.skew import fits_broadcast
from ledgermart.operators.turnover import (
    AMOUNTS,
    apply_exchange_rates,
    compute_native_turnover,
)
from ledgermart.operators.validity import (
    build_account_spans,
    build_daily_rates,
    join_span,
)
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import BALANCE, TURNOVER, Table
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.batches import for_each_batch

_TURNOVER_KEY = list(TURNOVER.key)
_SUM_COLUMNS = (*AMOUNTS, "legs")


def live_balances_table(period: Period) -> Table:
    """Return the table in which `follow_balances` stores the closing balances for `period`."""
    return Table(
        "dm",
        f"dm_account_live_balance_{period.end:%Y%m%d}",
        BALANCE.types | {"legs": "bigint", "last_oper_date": "date"},
        key=("account_rk",),
        partition="on_date",
    )


def foreign_turnover_table(period: Period) -> Table:
    """Return the state table of native-currency sums that backs `live_balances_table`.

    It covers only the account-days whose currency conversion involves rounding.
    """
    types = {
        name: TURNOVER.full.types[name] for name in (*_TURNOVER_KEY, *_SUM_COLUMNS)
    }
    name = f"dm_account_live_sums_{period.end:%Y%m%d}"
    return Table("dm", name, types, TURNOVER.key, TURNOVER.partition)


def follow_turnover(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame
) -> DataStreamWriter:
    """Incrementally update the turnover mart, using the accounts and rates from `ledger`.

    Each batch is added to the stored native-currency sums of its account-days. The new totals are
    then reconverted, so that each is rounded only once.
    """
    account_spans = materialize(build_account_spans(ledger.accounts, ["currency_rk"]))
    rates = materialize(ledger.rates)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_updates() -> DataFrame:
            batch_turnover, batch_period = _compute_batch_turnover(batch_df)
            stored_sums = _prefilter_by_keys(
                warehouse.read(TURNOVER.full, batch_period.used_days),
                batch_turnover,
                _TURNOVER_KEY,
            )
            sums = _add_stored_sums(batch_turnover, stored_sums)
            return apply_exchange_rates(
                sums,
                _prefilter_by_accounts(account_spans, batch_turnover),
                build_daily_rates(rates, batch_period),
            )

        warehouse.update(TURNOVER, batch_id, compute_updates)

    return for_each_batch(warehouse, "turnover", postings, write_batch)


def follow_balances(
    warehouse: Warehouse, ledger: Ledger, period: Period, postings: DataFrame
) -> DataStreamWriter:
    """Incrementally update each account's closing balance for `period`.

    Balances are initialized from the snapshot of the day before the period starts.
    """
    balances_table = live_balances_table(period)
    sums_table = foreign_turnover_table(period)
    account_spans = materialize(
        build_account_spans(ledger.accounts, ["currency_rk"], period)
    )
    side_spans = materialize(_get_contributing_side_spans(ledger.accounts, period))
    rates = materialize(ledger.rates)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_turnover, batch_period = _compute_batch_turnover(batch_df)
        converted_turnover = apply_exchange_rates(
            batch_turnover,
            _prefilter_by_accounts(account_spans, batch_turnover),
            build_daily_rates(rates, batch_period),
        )
        merged_turnover = _merge_days_at_par(
            join_span(
                converted_turnover, _prefilter_by_accounts(side_spans, batch_turnover)
            )
        )
        stored_sums = _prefilter_by_keys(
            warehouse.read(sums_table, batch_period.used_days),
            batch_turnover,
            _TURNOVER_KEY,
        )
        sums = materialize(_add_stored_sums(merged_turnover, stored_sums))

        def compute_updated_balances() -> DataFrame:
            balances = _prefilter_by_accounts(
                warehouse.read(balances_table), batch_turnover
            )
            return _apply_turnover(balances, _compute_turnover_delta(sums))

        # Update balances first: they depend on the sums from before this batch, even on a retry.
        warehouse.update(balances_table, batch_id, compute_updated_balances)
        warehouse.update(sums_table, batch_id, lambda: sums.where(col("rate") != 1))

    if warehouse.read(balances_table).isEmpty():
        initial_balances = get_closing_balances(
            roll_forward_balances(ledger.with_postings(lit(False)), period), period
        )
        initial_columns = {
            "on_date": lit(period.end),
            "legs": lit(0),
            "last_oper_date": lit(None),
        }
        warehouse.replace(balances_table, initial_balances.withColumns(initial_columns))
    period_postings = postings.where(period.holds("oper_date"))
    return for_each_batch(
        warehouse, f"balances_{period.end}", period_postings, write_batch
    )


def _compute_batch_turnover(batch_df: DataFrame) -> tuple[DataFrame, Period]:
    """Return the batch's native-currency turnover and the period it covers.

    The turnover is materialized so that Spark can tell whether it is small enough to broadcast.
    """
    batch_turnover = materialize(compute_native_turnover(batch_df))
    return batch_turnover, Period.covering(batch_turnover, "on_date")


def _prefilter_by_accounts(df: DataFrame, batch_turnover: DataFrame) -> DataFrame:
    return _prefilter_by_keys(df, batch_turnover, ["account_rk"])


def _prefilter_by_keys(
    df: DataFrame, batch_turnover: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter `df` to the keys present in a small batch, using a semi join before the main join.

    If the keys are too large to broadcast, `df` is returned unfiltered: the semi join would scan
    the batch again and still shuffle all of `df`.
    """
    batch_keys = batch_turnover.select(join_keys)
    return df.join(batch_keys, join_keys, "semi") if fits_broadcast(batch_keys) else df


def _merge_days_at_par(turnover: DataFrame) -> DataFrame:
    """Sum days at rate 1, which need no rounding, per account and sign under the latest date."""
    rounded_day = when(col("rate") != 1, col("on_date")).alias("rounded_day")
    return (
        turnover.groupBy("account_rk", "sign", "rate", rounded_day)
        .agg(
            F.max("on_date").alias("on_date"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
        .drop("rounded_day")
    )


def _add_stored_sums(batch_turnover: DataFrame, stored_sums: DataFrame) -> DataFrame:
    """Add the stored sums to the batch's account-days, keeping previous values as `old_<sum>`."""
    old_columns = [col(name).alias(f"old_{name}") for name in _SUM_COLUMNS]
    old_sums = stored_sums.select(*_TURNOVER_KEY, *old_columns)
    sums = {name: col(name) + zero_if_null(f"old_{name}") for name in _SUM_COLUMNS}
    return batch_turnover.join(old_sums, _TURNOVER_KEY, "left").withColumns(sums)


def _compute_turnover_delta(sums: DataFrame) -> DataFrame:
    """Compute the batch's turnover delta for each account-day.

    The rouble delta is the converted new sum minus the converted old sum. A sum at rate 1 may
    cover many days and overflow `MONEY_TYPE`, so it is used without casting or conversion.
    """
    deltas = {"legs": col("legs") - zero_if_null("old_legs")}
    rate = col("rate")
    for amount in AMOUNTS:
        new = col(amount)
        old = zero_if_null(f"old_{amount}")
        delta_rub = convert_amount(new.cast(MONEY_TYPE), rate) - convert_amount(
            old.cast(MONEY_TYPE), rate
        )
        deltas[amount] = new - old
        deltas[f"{amount}_rub"] = when(rate == 1, new - old).otherwise(delta_rub)
    return sums.withColumns(deltas)


def _get_contributing_side_spans(accounts: DataFrame, period: Period) -> DataFrame:
    """Return the spans whose turnover contributes to the closing balance.

    A span is excluded if a later span with an unknown account side resets the balance.
    """
    last_era = F.max("era").over(Window.partitionBy("account_rk"))
    spans = build_side_spans(accounts, period).withColumn(
        "lasts", col("era") == last_era
    )
    return spans.where("lasts").select("account_rk", "valid_from", "valid_to", "sign")


def _apply_turnover(balances: DataFrame, turnover: DataFrame) -> DataFrame:
    """Apply `turnover` to `balances`. Days with a null `sign` do not change the balance amounts."""
    sign = col("sign")
    deltas = turnover.groupBy("account_rk").agg(
        F.sum(balance_change(net_debit(), sign))
        .cast(SUBTOTAL_TYPE)
        .alias("added_balance_out"),
        F.sum(balance_change(net_debit("_rub"), sign))
        .cast(SUBTOTAL_TYPE)
        .alias("added_balance_out_rub"),
        F.sum("legs").alias("added_legs"),
        F.max("on_date").alias("latest_day"),
    )
    additive_columns = ("balance_out", "balance_out_rub", "legs")
    return (
        balances.join(deltas, "account_rk")
        .withColumns(
            {
                name: col(name) + zero_if_null(f"added_{name}")
                for name in additive_columns
            }
        )
        .withColumn("last_oper_date", greatest("last_oper_date", "latest_day"))
    )
