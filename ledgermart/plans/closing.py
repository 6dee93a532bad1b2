"""Daily and monthly close jobs that write the turnover, balance and report marts.

Each job writes a full date range with one query plan and logs one step per day, so the audit log
shows which partitions are valid. A job that fails logs the failure and raises.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from ledgermart.functions.accounts import ROUBLE_CODES
from ledgermart.functions.money import TOTAL_TYPE, sum_or_zero
from ledgermart.operators.balances import (
    compute_balance_spans,
    explode_daily_balances,
    compute_opening_balance,
)
from ledgermart.operators.sets import union_all
from ledgermart.operators.trial_balance import compute_figures_from_marts, trial_balance
from ledgermart.operators.turnover import (
    compute_account_turnover,
    convert_to_roubles,
    add_postings_to_turnover,
    explode_posting_legs,
)
from ledgermart.periods import ONE_DAY, Period
from ledgermart.session import run_concurrently
from ledgermart.sources.audit_log import Step, logged, find_steps_to_rerun
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize_with_aggregates, scratch_scope
from ledgermart.sources.tables import BALANCE, REPORT, TURNOVER, Table
from ledgermart.sources.warehouse import Warehouse, collect_distinct_values

PROCESS = "ds_to_dm"

# Audit log step names for the mart loads.
OPENING_STEP = "init_dm_account_balance_f"
TURNOVER_STEP = "load_dm_account_turnover_f"
BALANCE_STEP = "load_dm_account_balance_f"
REPORT_STEP = "dm.fill_f101_round_f"


def write_opening_balance(warehouse: Warehouse, ledger: Ledger, on_date: date) -> None:
    """Overwrite the balance mart's `on_date` partition with the source system's balances."""
    steps = {on_date: _build_day_step(OPENING_STEP, on_date)}
    _write_partitions(
        warehouse, BALANCE, compute_opening_balance(ledger, on_date), steps
    )


def write_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    only: Collection[date] | None = None,
    turnover: DataFrame | None = None,
) -> None:
    """Overwrite the period's turnover mart partitions, restricted to the dates in `only` if given.

    Partitions with no postings are cleared. Pass `turnover` to reuse precomputed rows for those dates.
    """
    days = (
        period.days() if only is None else sorted(day for day in only if day in period)
    )
    if only is not None:
        ledger = ledger.with_postings(
            col("oper_date").isin([day.isoformat() for day in days])
        )
        period = Period.of_days(days)
    if turnover is None:
        turnover = compute_account_turnover(ledger, period)
    steps = {day: _build_day_step(TURNOVER_STEP, day) for day in days}
    _write_partitions(warehouse, TURNOVER, turnover, steps)


def write_all_turnover(warehouse: Warehouse, ledger: Ledger) -> None:
    """Fully refresh the turnover mart, covering every date with postings or existing turnover."""
    dates_df = (
        warehouse.read(TURNOVER)
        .select("on_date")
        .union(ledger.postings.select("oper_date"))
    )
    if days := collect_distinct_values(dates_df, "on_date"):
        write_turnover(warehouse, ledger, Period.of_days(days), only=days)


def write_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    turnover: DataFrame | None = None,
) -> None:
    """Overwrite the period's balance mart partitions.

    Balances are rolled forward from the previous day's stored balances, using `turnover` if
    provided and the turnover mart otherwise.

    Later partitions are not updated, so a correction must run through the last stored date.
    """
    opening_balances = warehouse.read(BALANCE, [period.eve])
    if turnover is None:
        turnover = warehouse.read(TURNOVER, period.days())
    balances = explode_daily_balances(
        compute_balance_spans(opening_balances, turnover, ledger.accounts, period)
    )
    _write_partitions(
        warehouse,
        BALANCE,
        balances,
        {d: _build_day_step(BALANCE_STEP, d) for d in period.days()},
    )


def write_reports(
    warehouse: Warehouse,
    ledger: Ledger,
    periods: Sequence[Period],
    rouble_codes: Sequence[str] = ROUBLE_CODES,
    turnover: DataFrame | None = None,
) -> None:
    """Rebuild the periods' trial balances in the report mart from the stored daily marts.

    Reports are keyed by start and end date, so other periods with the same end date are preserved.
    Pass `turnover` to reuse precomputed rows instead of reading the turnover mart.
    """
    figures = read_account_figures(warehouse, periods, turnover)
    report_df = trial_balance(figures, ledger, periods, rouble_codes)
    steps = {period: _build_report_step(period) for period in periods}
    end_dates = {p.end for p in periods}
    is_other_period = ~reduce(or_, map(is_of_period, periods))
    if (
        len(end_dates) == len(steps)
        and warehouse.read(REPORT, end_dates).where(is_other_period).isEmpty()
    ):
        _write_partitions(
            warehouse,
            REPORT,
            report_df,
            {period.end: step for period, step in steps.items()},
        )
        return
    with logged(warehouse, PROCESS, steps.values()), scratch_scope(warehouse.spark):
        report_df, counts = materialize_with_aggregates(
            report_df, *[count_if(is_of_period(p)) for p in steps]
        )
        warehouse.merge(
            REPORT,
            end_dates,
            lambda existing_df: existing_df.where(is_other_period).union(report_df),
        )
        for step, count in zip(steps.values(), counts):
            step.rows = count


def read_account_figures(
    warehouse: Warehouse, periods: Sequence[Period], turnover: DataFrame | None = None
) -> DataFrame:
    """Read opening balance, turnover and closing balance per account and period from the marts."""
    balances = warehouse.read(BALANCE, {day for p in periods for day in (p.eve, p.end)})
    if turnover is None:
        turnover = warehouse.read(TURNOVER, {day for p in periods for day in p.days()})
    return compute_figures_from_marts(balances, turnover, periods)


def is_of_period(period: Period) -> Column:
    """Check whether a trial balance row's `from_date` and `to_date` match `period` exactly."""
    return (col("from_date") == period.start) & (col("to_date") == period.end)


def read_report(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the stored trial balance for one period."""
    return warehouse.read(REPORT, [period.end]).where(is_of_period(period))


def reclose_days(
    warehouse: Warehouse,
    ledger: Ledger,
    close_period: Period,
    changed_days: Collection[date],
    opening_date: date | None = None,
) -> None:
    """Refresh the output of `close_months` after postings have changed on `changed_days`.

    Turnover is rewritten for those dates only, and balances and reports from the earliest onward.
    """
    period = _get_write_period(close_period, opening_date)
    if changed_days := [day for day in changed_days if day in period]:
        first_day = min(changed_days)
        write_turnover(warehouse, ledger, period, only=changed_days)
        write_balances(warehouse, ledger, Period(first_day, close_period.end))
        write_reports(
            warehouse, ledger, [m for m in close_period.months() if m.end >= first_day]
        )


def reclose_after_batch(
    warehouse: Warehouse,
    ledger: Ledger,
    close_period: Period,
    batch_df: DataFrame,
    batch_id: int,
    opening_date: date | None = None,
    is_new: bool = False,
) -> None:
    """Refresh the marts like `reclose_days`, after a micro-batch has added postings to the ledger.

    Only affected balances are upserted, via `Warehouse.update`. Such updates are not visible to SQL
    users until compaction, so a warehouse with a catalog overwrites full partitions instead.

    With `is_new`, the batch cannot be in the marts yet and is added to the stored turnover.
    Otherwise it may be partially applied, so its dates are recomputed from all their postings.
    """
    period = _get_write_period(close_period, opening_date)
    batch_df = batch_df.where(period.holds("oper_date"))
    changed_days = collect_distinct_values(batch_df, "oper_date")
    if warehouse.catalog is not None:
        reclose_days(warehouse, ledger, close_period, changed_days, opening_date)
    elif changed_days:
        if is_new:
            _add_turnover(warehouse, ledger, batch_df, changed_days)
        else:
            write_turnover(warehouse, ledger, period, only=changed_days)
        _update_balances(
            warehouse,
            ledger,
            Period(changed_days[0], close_period.end),
            batch_df,
            batch_id,
        )
        write_reports(
            warehouse,
            ledger,
            [m for m in close_period.months() if m.end >= changed_days[0]],
        )


def close_days(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    opening_date: date | None = None,
    days_per_write: int | None = None,
    turnover: DataFrame | None = None,
) -> None:
    """Write the turnover and balance marts for a single date or a date range.

    With `opening_date`, balances start from that date's snapshot and all dates since are written;
    otherwise they continue from the balances stored for the day before the period. `days_per_write`
    writes balances in chunks, so that an interrupted run keeps its progress.
    Pass `turnover` to reuse precomputed rows, which must cover all dates being written.
    """
    write_period = _get_write_period(period, opening_date)
    independent_writes = [
        partial(write_turnover, warehouse, ledger, write_period, turnover=turnover)
    ]
    if opening_date:
        independent_writes.append(
            partial(write_opening_balance, warehouse, ledger, opening_date)
        )
    run_concurrently(warehouse.spark, lambda write: write(), independent_writes)
    if days_per_write:
        for chunk in write_period.pieces(days_per_write):
            write_balances(warehouse, ledger, chunk)
    else:
        write_balances(warehouse, ledger, write_period, turnover)


def close_months(
    warehouse: Warehouse,
    ledger: Ledger,
    close_period: Period,
    opening_date: date | None = None,
    days_per_write: int | None = None,
) -> None:
    """Close one or more months: run `close_days`, then write a trial balance for each month.

    The turnover mart is partitioned by date, but balances and reports need it by account. Turnover
    is therefore repartitioned by account and persisted to executor disk, which avoids two shuffles.
    Skew is bounded because each account has at most one row per day.
    """
    daily_turnover = TURNOVER.full.fit(
        compute_account_turnover(ledger, _get_write_period(close_period, opening_date))
    )
    turnover = daily_turnover.repartition("account_rk").persist(StorageLevel.DISK_ONLY)
    try:
        close_days(
            warehouse, ledger, close_period, opening_date, days_per_write, turnover
        )
        write_reports(warehouse, ledger, close_period.months(), turnover=turnover)
    finally:
        turnover.unpersist()


def resume_close(
    warehouse: Warehouse,
    ledger: Ledger,
    close_period: Period,
    opening_date: date | None = None,
) -> None:
    """Resume an interrupted `close_months` run based only on the audit log.

    A partition is rewritten, regardless of its contents, unless its latest step succeeded and
    started no earlier than the latest steps of its upstream partitions.
    """
    period = _get_write_period(close_period, opening_date)
    opening_step = _build_day_step(
        OPENING_STEP if opening_date else BALANCE_STEP, period.eve
    )
    turnover_steps = {day: _build_day_step(TURNOVER_STEP, day) for day in period.days()}
    balance_steps = {day: _build_day_step(BALANCE_STEP, day) for day in period.days()}
    report_steps = {month: _build_report_step(month) for month in close_period.months()}

    dependencies = [(opening_step, [])] if opening_date else []
    for day in period.days():
        previous_step = balance_steps.get(day - ONE_DAY, opening_step)
        dependencies += [
            (turnover_steps[day], []),
            (balance_steps[day], [turnover_steps[day], previous_step]),
        ]
    dependencies += [
        (step, [balance_steps[month.end]]) for month, step in report_steps.items()
    ]
    tasks_to_rerun = find_steps_to_rerun(warehouse, PROCESS, dependencies)

    if opening_step.task in tasks_to_rerun:
        write_opening_balance(warehouse, ledger, opening_date)
    if days := [
        day for day, step in turnover_steps.items() if step.task in tasks_to_rerun
    ]:
        write_turnover(warehouse, ledger, period, only=days)
    if days := [
        day for day, step in balance_steps.items() if step.task in tasks_to_rerun
    ]:
        write_balances(warehouse, ledger, Period(days[0], period.end))
    if periods := [
        month for month, step in report_steps.items() if step.task in tasks_to_rerun
    ]:
        write_reports(warehouse, ledger, periods)


def compute_control_totals(warehouse: Warehouse, close_period: Period) -> DataFrame:
    """Compute the row count and rouble total of each mart partition in a close, including empty ones."""
    days = close_period.days()
    mart_specs = (
        (TURNOVER, days, col("debet_amount_rub") + col("credit_amount_rub")),
        (BALANCE, [close_period.eve, *days], col("balance_out_rub")),
        (
            REPORT,
            [month.end for month in close_period.months()],
            col("balance_out_total"),
        ),
    )
    mart_dfs = []
    for mart, partition_dates, amount in mart_specs:
        expected_partitions = warehouse.spark.range(1).select(
            explode(lit(partition_dates)).alias("slice_date")
        )
        existing_df = warehouse.read(mart, partition_dates)
        if mart is REPORT:
            existing_df = existing_df.where(
                reduce(or_, map(is_of_period, close_period.months()))
            )
        existing_df = existing_df.select(
            col(mart.partition).alias("slice_date"),
            lit(1).alias("row"),
            amount.alias("amount"),
        )
        mart_dfs.append(
            union_all([existing_df, expected_partitions]).withColumn(
                "mart", lit(mart.name)
            )
        )
    agg_exprs = F.count("row").alias("row_count"), sum_or_zero("amount").cast(
        TOTAL_TYPE
    ).alias("total_rub")
    return union_all(mart_dfs).groupBy("mart", "slice_date").agg(*agg_exprs)


def _add_turnover(
    warehouse: Warehouse, ledger: Ledger, batch_df: DataFrame, days: Sequence[date]
) -> None:
    """Add postings to the stored native-currency totals for `days`, then reconvert each total."""
    # Compact first, or the write would compact pending updates and delete files its own plan reads.
    warehouse.compact(TURNOVER)
    native_turnover = add_postings_to_turnover(
        warehouse.read(TURNOVER.full, days), batch_df
    )
    steps = {day: _build_day_step(TURNOVER_STEP, day) for day in days}
    _write_partitions(
        warehouse,
        TURNOVER,
        convert_to_roubles(native_turnover, ledger, Period.of_days(days)),
        steps,
    )


def _update_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Recompute each affected account's balances and upsert them from its first date in the batch.

    Balances are derived from stored turnover rather than incremented, so retries are idempotent.
    """
    steps = {day: _build_day_step(BALANCE_STEP, day) for day in period.days()}
    with logged(warehouse, PROCESS, steps.values()), scratch_scope(warehouse.spark):
        first_posting_dates = (
            explode_posting_legs(batch_df)
            .groupBy("account_rk")
            .agg(F.min("oper_date").alias("since"))
        )
        affected_accounts, counts = materialize_with_aggregates(
            first_posting_dates.join(ledger.accounts, "account_rk", "semi"),
            *[count_if(col("since") <= day) for day in steps],
        )
        mart_dfs = warehouse.read(BALANCE, [period.eve]), warehouse.read(
            TURNOVER, period.days()
        )
        input_dfs = [
            df.join(affected_accounts, "account_rk", "semi")
            for df in (*mart_dfs, ledger.accounts)
        ]
        spans = (
            compute_balance_spans(*input_dfs, period)
            .join(affected_accounts, "account_rk")
            .where("valid_from >= since")
        )
        warehouse.update(BALANCE, batch_id, lambda: explode_daily_balances(spans))
        for step, count in zip(steps.values(), counts):
            step.rows = count


def _get_write_period(period: Period, opening_date: date | None) -> Period:
    if opening_date and opening_date >= period.start:
        raise ValueError(
            f"the opening date {opening_date} must lie before {period.start}"
        )
    return Period(opening_date + ONE_DAY, period.end) if opening_date else period


def _build_day_step(name: str, day: date) -> Step:
    return Step(name, {"on_date": day})


def _build_report_step(period: Period) -> Step:
    return Step(REPORT_STEP, {"from_date": period.start, "to_date": period.end})


def _write_partitions(
    warehouse: Warehouse, mart: Table, df: DataFrame, steps: dict[date, Step]
) -> None:
    with logged(warehouse, PROCESS, steps.values()):
        for day, count in warehouse.replace_slices(mart, df, steps).items():
            steps[day].rows = count
