"""Forecasting the daily number of posting legs per ledger account."""

from collections.abc import Collection, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, weekday, when

from ledgermart.functions.money import zero_if_null
from ledgermart.operators.turnover import map_legs_to_ledger_accounts
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize

# Number of legs on a weekday at which a ledger account's own weekly seasonality gets 50% weight.
_SEASONALITY_PRIOR_LEGS = 1000

# Weight of the prior that shrinks day-of-month factors towards 1, as a fraction of the daily mean.
_DAY_PRIOR_WEIGHT = 0.25

_FIT_ITERATIONS = 50


def forecast_volume(
    ledger: Ledger, training: Period, horizon: Period, holidays: Collection[date] = ()
) -> DataFrame:
    """Return actual legs, the training mean and a forecast per ledger account and `horizon` day.

    The forecast is the ledger account's share of all legs, times the bank's expected legs for
    that weekday and day of the month, times the ledger account's own weekday factor.
    It is fitted only on postings in `training`. Since `holidays` are not representative of the
    same days in other months, they count towards the shares but not the bank-wide seasonality.
    """
    daily_legs = materialize(
        map_legs_to_ledger_accounts(ledger, Period(training.start, horizon.end))
        .where(col("ledger_account").isNotNull())
        .groupBy("ledger_account", "on_date")
        .agg(count("*").alias("legs"))
    )
    is_training = training.holds("on_date")
    daily_totals = dict(
        daily_legs.where(is_training).groupBy("on_date").sum("legs").collect()
    )
    fit_days = [
        day for day in training.days() if day not in holidays
    ] or training.days()
    expected_totals = _fit_seasonality(daily_totals, fit_days, horizon.days())
    bank_legs = daily_totals | expected_totals
    calendar = [struct(lit(day), lit(float(total))) for day, total in bank_legs.items()]

    account_days = (
        daily_legs.where(is_training)
        .groupBy("ledger_account")
        .agg(F.sum("legs").alias("training_legs"))
        .select("*", inline(array(*calendar)).alias("on_date", "bank_legs"))
        .join(daily_legs, ["ledger_account", "on_date"], "left")
    )
    share = col("training_legs") / sum(daily_totals.values())
    weekday_window = Window.partitionBy("ledger_account", weekday("on_date"))
    account_total = zero_if_null(
        F.sum(when(is_training, col("legs"))).over(weekday_window)
    )
    bank_total = zero_if_null(
        F.sum(when(is_training, col("bank_legs"))).over(weekday_window)
    )
    weekday_factor = (account_total + _SEASONALITY_PRIOR_LEGS) / (
        share * bank_total + _SEASONALITY_PRIOR_LEGS
    )
    return account_days.select(
        "ledger_account",
        "on_date",
        zero_if_null("legs").alias("actual_legs"),
        (col("training_legs") / len(training.days())).alias("baseline"),
        (share * col("bank_legs") * weekday_factor).alias("forecast"),
    ).where(horizon.holds("on_date"))


def _fit_seasonality(
    totals: dict[date, int], days: Sequence[date], horizon: Sequence[date]
) -> dict[date, float]:
    """Predict bank-wide legs per `horizon` day as a weekday level times a day-of-month factor."""
    observed = np.array([totals.get(day, 0) for day in days], dtype=float)
    weekdays, month_days = np.array([(day.weekday(), day.day) for day in days]).T
    prior = max(_DAY_PRIOR_WEIGHT * observed.mean(), 1.0)

    factor = np.ones(32)
    for _ in range(_FIT_ITERATIONS):
        exposure = np.bincount(weekdays, factor[month_days], 7)
        level = np.bincount(weekdays, observed, 7) / np.where(exposure > 0, exposure, 1)
        expected = np.bincount(month_days, level[weekdays], 32)
        factor = (np.bincount(month_days, observed, 32) + prior) / (expected + prior)
    return {day: level[day.weekday()] * factor[day.day] for day in horizon}
