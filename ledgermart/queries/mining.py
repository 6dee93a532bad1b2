"""Graph analytics, approximate aggregations and machine learning models over all postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import anomalies, behaviour, forecast, graph, sketches
from ledgermart.periods import Period
from ledgermart.queries.inputs import QUARTER
from ledgermart.sources.ledger import Ledger


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of the posting graph. Small ones are isolated account groups."""
    return graph.account_clusters(Ledger.from_extracts(spark, folder).postings)


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's centrality in the posting graph using 20 PageRank iterations."""
    return graph.flow_rank(Ledger.from_extracts(spark, folder).postings)


def funds_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that funds from unregistered accounts could have reached, and how soon."""
    ledger = Ledger.from_extracts(spark, folder)
    return graph.trace_funds(ledger.postings, ledger.accounts)


def circular_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Find same-day, three-account posting cycles, which inflate turnover with no net transfer."""
    return graph.circular_flows(Ledger.from_extracts(spark, folder).postings)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 30-day active account counts per ledger account."""
    return sketches.active_accounts(Ledger.from_extracts(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate debit amount quantiles per currency and month, for setting review thresholds."""
    return sketches.amount_quantiles(Ledger.from_extracts(spark, folder))


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with at least 0.2% of a month's posting legs and estimate their counts."""
    return sketches.busiest_accounts(Ledger.from_extracts(spark, folder).postings)


def posting_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast March's daily posting legs per ledger account, training on January and February.

    Each forecast includes the actual count and the training-mean baseline for evaluation.
    """
    forecast_period = Period.month(date(2018, 3, 1))
    training_period = Period(QUARTER.start, forecast_period.eve)
    holidays = Period(date(2018, 1, 1), date(2018, 1, 8)).days()
    return forecast.forecast_volume(
        Ledger.from_extracts(spark, folder), training_period, forecast_period, holidays
    )


def account_side_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's probability of being an asset from its postings.

    An account with an invalid stored side has no balance; the score suggests a correction.
    """
    return behaviour.predict_sides(Ledger.from_extracts(spark, folder))


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into six segments by activity, for peer comparison."""
    return behaviour.segment_accounts(Ledger.from_extracts(spark, folder).postings)


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all postings for audit by how anomalous their amount, counterparty and timing are."""
    return anomalies.score_postings(Ledger.from_extracts(spark, folder))


def leading_digit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the leading digits of each ledger account's debits with Benford's law.

    Fabricated amounts, and amounts kept just under an approval limit, skew the distribution.
    """
    return anomalies.leading_digits(Ledger.from_extracts(spark, folder))
