"""Point-in-time lookups in versioned tables.

The *effective* version on a date is the latest-starting one whose validity interval (inclusive)
contains that date. Overlaps are resolved on the versioned side before joining, so lookups never
fan out and the large side needs no ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from ledgermart.functions.dates import date_literal, coalesce_end_date
from ledgermart.functions.money import MONEY_TYPE
from ledgermart.operators.ordering import cumulative_window
from ledgermart.operators.skew import join_on, estimate_size_in_bytes
from ledgermart.periods import ALL_TIME, Period
from ledgermart.sources.scratch import materialize

VERSION_START = "data_actual_date"
VERSION_END = "data_actual_end_date"

_MAX_BROADCAST_ROWS = 2_000_000


def build_account_spans(
    accounts: DataFrame, attributes: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Build non-overlapping `valid_from`..`valid_to` spans of effective attributes per account.

    A version takes effect on its start date, and again whenever all newer versions have expired.
    Assumes at most one version per account and start date. Cost is linear in the number of
    versions, regardless of nesting depth.
    """
    start_date, end_date = period.clip(VERSION_START, VERSION_END)
    version_window = Window.partitionBy("account_rk").orderBy(VERSION_START)
    versions = accounts.where(start_date <= end_date).select(
        "account_rk",
        start_date.alias("first"),
        struct(VERSION_START, end_date.alias("last"), *attributes).alias("version"),
        (end_date > lead(end_date).over(version_window)).alias("may_return"),
        (end_date < F.max(end_date).over(cumulative_window(version_window))).alias(
            "gives_way"
        ),
    )
    fallback_version = F.max("version").over(
        Window.partitionBy("account_rk", "level", "block")
    )
    transitions = (
        _build_version_events(versions, period)
        .withColumn("older", fallback_version)
        .dropna(subset="valid_from")
    )

    # Only the last row per date yields a span: a start event if present, else the latest fallback.
    transition_window = Window.partitionBy("account_rk").orderBy(
        "valid_from", f"version.{VERSION_START}", f"older.{VERSION_START}"
    )
    transitions = transitions.withColumns(
        {
            "newest": last("version", ignorenulls=True).over(
                cumulative_window(transition_window)
            ),
            "next_from": lead("valid_from").over(transition_window),
        }
    )
    is_expired = col("newest.last") < col("valid_from")
    effective_version = when(is_expired, col("older")).otherwise(col("newest"))
    return transitions.select(
        "account_rk",
        "valid_from",
        least(effective_version["last"], date_sub("next_from", 1)).alias("valid_to"),
        *[effective_version[name].alias(name) for name in attributes],
    ).where(col("valid_from") <= col("valid_to"))


def within_span(date_col: str) -> Column:
    """Check whether `date_col` is between `valid_from` and `valid_to`, inclusive."""
    return col(date_col).between(col("valid_from"), col("valid_to"))


def join_span(daily_df: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Join each daily row to the account's validity span that contains `on_date`."""
    joined = join_on(daily_df, spans, ["account_rk"], how, within_span("on_date"))
    return joined.drop("valid_from", "valid_to")


def build_daily_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Expand rate intervals to one row per currency and date in `period` (or its `used_days`, if set).

    `quote` and `rate_date` are the rate and start date of the effective row, and `covering`
    counts the rows valid on that date. Expired rates are not forward-filled.

    The result gets a broadcast hint if currencies times days is small enough. Otherwise it is
    materialized, so that Spark chooses the join strategy from its actual size.
    """
    start_date, end_date = period.clip(VERSION_START, coalesce_end_date(VERSION_END))
    daily_rates = (
        rates.where(start_date <= end_date)
        .withColumn("on_date", period.each_used_day(start_date, end_date))
        .groupBy("currency_rk", "on_date")
        .agg(
            max_by("reduced_cource", VERSION_START).alias("quote"),
            F.max(VERSION_START).alias("rate_date"),
            count("*").alias("covering"),
        )
    )
    day_count = len(period.used_days) if period.used_days else period.length
    can_broadcast = _is_within_currency_limit(
        rates, currencies=_MAX_BROADCAST_ROWS // day_count
    )
    return broadcast(daily_rates) if can_broadcast else materialize(daily_rates)


def join_rate(
    df: DataFrame, rates_by_day: DataFrame, date_col: str, prefix: str = ""
) -> DataFrame:
    """Join daily rates on `<prefix>currency_rk` and `date_col`, adding `quote`, `rate_date` and `rate`.

    `rate` is the rate to apply: the quote, or 1 if there is none. The added columns get the
    same prefix.
    """
    quotes = rates_by_day.select(
        col("on_date").alias(date_col),
        *[col(c).alias(prefix + c) for c in ("currency_rk", "quote", "rate_date")],
    )
    joined = df.join(quotes, [f"{prefix}currency_rk", date_col], "left")
    return joined.withColumn(
        f"{prefix}rate", coalesce(f"{prefix}quote", lit(1).cast(MONEY_TYPE))
    )


def _is_within_currency_limit(rates: DataFrame, currencies: int) -> bool:
    """Check the distinct currency limit, using byte size as an upper bound to skip counting small tables."""
    if estimate_size_in_bytes(rates) <= currencies:
        return True
    return rates.select("currency_rk").distinct().count() <= currencies


def _build_version_events(versions: DataFrame, period: Period) -> DataFrame:
    """Build a start event per version, plus events that match expired versions to their fallbacks.

    The period is split into blocks of 1, 2, 4, ... days, as in a segment tree. A version that may
    take effect again (`may_return`) emits a candidate event in its first and last full block of
    each size, which together cover its interval. A version that expires before an older one
    (`gives_way`) emits a probe event in every block containing the day after its end. The two
    share a block if and only if the candidate covers that day, which avoids pairwise comparison.
    """

    def block_index(day: Column | str) -> Column:
        day_offset = datediff(day, date_literal(period.start))
        return call_function("shiftright", day_offset, col("level"))

    def build_event(condition: Column, **values: Column) -> Column:
        fields = ("block", "valid_from", "version")
        return when(
            condition, struct(*[values.get(f, lit(None)).alias(f) for f in fields])
        )

    version = col("version")
    day_after_end = date_add("version.last", 1)
    first_block = block_index(date_sub("first", 1)) + 1
    last_block = block_index(day_after_end) - 1
    is_candidate = col("may_return") & (first_block <= last_block)
    events = array(
        build_event(col("level") == 0, valid_from=col("first"), version=version),
        build_event(is_candidate, block=first_block, version=version),
        build_event(is_candidate, block=last_block, version=version),
        build_event(
            col("gives_way"), block=block_index(day_after_end), valid_from=day_after_end
        ),
    )
    is_nested = col("may_return") | col("gives_way")
    max_level = when(is_nested, period.length.bit_length() - 1).otherwise(0)
    versions_by_level = versions.withColumn(
        "level", explode(sequence(lit(0), max_level))
    )
    events_df = versions_by_level.select("account_rk", "level", inline(events))
    return events_df.dropna(how="all", subset=["block", "valid_from"])
