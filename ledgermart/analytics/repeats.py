"""Detection of duplicate postings and reversals.

Most postings have no match and are filtered out by a 64-bit fingerprint, which is far cheaper to
shuffle than a full row. The rest are compared exactly, so hash collisions do not affect results.
Duplicates are aggregated into counts before any sort, so a posting repeated a billion times
costs only a few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    least,
    when,
    xxhash64,
)

from ledgermart.functions.dates import microseconds_between, truncate_timestamp_ntz
from ledgermart.functions.money import TOTAL_TYPE, zero_if_null
from ledgermart.operators.ordering import explode_range, cumulative_window
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.feeds import ARRIVED_POSTINGS, POSTINGS
from ledgermart.sources.scratch import materialize

_MATCH_KEY = ["low_account_rk", "high_account_rk", "low_amount", "high_amount"]


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Postings that occur more than once, and the debit turnover that the extra copies add."""
    extra_copies = (col("copies") - 1).cast("decimal(14,0)")
    return (
        _filter_candidates(postings, POSTINGS.columns, F.count("*") > 1)
        .groupBy(POSTINGS.columns)
        .agg(
            F.count("*").alias("copies"),
            count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(col("copies") > 1)
        .withColumn(
            "excess_debet", (col("debet_amount") * extra_copies).cast(TOTAL_TYPE)
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match postings one-to-one with their reversals in FIFO order.

    Postings with the same accounts and amounts share a match key, regardless of direction.
    Each direction is numbered by date, and postings with equal sequence numbers are paired.
    """
    direction = col("low_debited")
    count = col("count")
    candidates = _filter_candidates(
        _with_match_key(postings), _MATCH_KEY, F.min(direction) != F.max(direction)
    )
    daily_counts = candidates.groupBy(*_MATCH_KEY, direction, "oper_date").count()
    date_window = cumulative_window(Window.partitionBy(_MATCH_KEY).orderBy("oper_date"))
    debit_count, credit_count = (
        F.sum(when(condition, count)).over(date_window)
        for condition in (direction, ~direction)
    )
    daily_counts = daily_counts.withColumn(
        "last_no", when(direction, debit_count).otherwise(credit_count)
    )

    # Each day covers a range of its direction's sequence numbers. Scan the range ends in
    # descending order: all pairs between two adjacent ends share the same two dates.
    descending_window = Window.partitionBy(_MATCH_KEY).orderBy(
        desc("last_no"), direction
    )

    def get_posting_date(condition: Column) -> Column:
        return F.min(when(condition, col("oper_date"))).over(
            cumulative_window(descending_window)
        )

    ranges = daily_counts.withColumns(
        {
            "first_no": zero_if_null(lead("last_no").over(descending_window)) + 1,
            "low_debited_on": get_posting_date(direction),
            "low_credited_on": get_posting_date(~direction),
        }
    )
    days_apart = F.abs(datediff("low_debited_on", "low_credited_on")).cast("bigint")
    matched_ranges = ranges.where(
        days_apart.isNotNull() & (col("first_no") <= col("last_no"))
    )
    return explode_range(matched_ranges, "first_no", "last_no", "pair_no").select(
        *_MATCH_KEY,
        "pair_no",
        "low_debited_on",
        "low_credited_on",
        days_apart.alias("days_apart"),
    )


def repeat_alerts(arrivals: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Return postings received at most `within_seconds` after an identical one, with the time gap.

    `arrivals` contains postings with a `copies` column giving each row's occurrence count.
    """
    arrivals = (
        arrivals.groupBy(ARRIVED_POSTINGS.columns)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("minute", truncate_timestamp_ntz("minute", col("received_at")))
    )

    # Partition arrivals by minute; only the first in each minute looks back at earlier minutes.
    minute_window = Window.partitionBy(*POSTINGS.columns, "minute").orderBy(
        "received_at"
    )
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrivals = arrivals.withColumns(
        {
            "previous": lag("received_at").over(minute_window),
            "last_of_minute": F.max("received_at").over(full_minute_window),
        }
    )
    resolved_minute = when(col("previous").isNotNull(), col("minute"))
    cross_minute_window = Window.partitionBy(
        *POSTINGS.columns, resolved_minute
    ).orderBy("received_at")
    previous = coalesce("previous", lag("last_of_minute").over(cross_minute_window))
    arrivals = arrivals.withColumn(
        "gap_us", microseconds_between(previous, col("received_at"))
    )

    # Among duplicates with the same timestamp, all but the first have a gap of 0.
    first_alert = when(col("gap_us") <= within_seconds * 1_000_000, 1).otherwise(2)
    flagged = arrivals.withColumn("first_alert", first_alert).where(
        "first_alert <= copies"
    )
    gap = when(col("copy") == 1, col("gap_us")).otherwise(0)
    alerts = explode_range(flagged, "first_alert", "copies", "copy")
    return alerts.select(*ARRIVED_POSTINGS.columns, gap.alias("gap_us"))


def _with_match_key(postings: DataFrame) -> DataFrame:
    debit_account = col("debet_account_rk")
    credit_account = col("credit_account_rk")
    debit = col("debet_amount")
    credit = col("credit_amount")
    low_debited = debit_account < credit_account
    return postings.where(
        (debit_account != credit_account) & (debit > 0) & (credit > 0)
    ).select(
        least(debit_account, credit_account).alias("low_account_rk"),
        greatest(debit_account, credit_account).alias("high_account_rk"),
        when(low_debited, debit).otherwise(credit).alias("low_amount"),
        when(low_debited, credit).otherwise(debit).alias("high_amount"),
        low_debited.alias("low_debited"),
        "oper_date",
    )


def _filter_candidates(
    df: DataFrame, key_columns: list[str], has_match: Column
) -> DataFrame:
    """Keep rows whose `key_columns` fingerprint satisfies the aggregate condition `has_match`."""
    df = df.withColumn("fingerprint", xxhash64(*key_columns))
    matches = (
        df.groupBy("fingerprint").agg(has_match.alias("has_match")).where("has_match")
    )
    return skewed_join(
        df, materialize(matches.drop("has_match")), ["fingerprint"], "semi"
    )
