"""Account classification and clustering based on posting activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    when,
)

from ledgermart.functions.accounts import side_sign
from ledgermart.functions.money import log_magnitude, sum_or_zero
from ledgermart.operators.turnover import CREDIT, DEBIT, explode_posting_legs
from ledgermart.operators.validity import VERSION_START
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize

_POINTS_PER_TASK = 500_000


def predict_sides(ledger: Ledger, test_every: int = 5) -> DataFrame:
    """Predict the probability that each known account with postings is an asset.

    A logistic regression is trained on posting counts and amounts only. Accounts whose key is
    divisible by `test_every` are held out as a test set.
    """
    sign = max_by(side_sign(), VERSION_START)
    is_asset = when(sign != 0, sign == 1).alias("is_asset")
    labels = ledger.accounts.groupBy("account_rk").agg(is_asset)
    split = (
        when(col("is_asset").isNull(), "unlabelled")
        .when(col("account_rk") % test_every == 0, "test")
        .otherwise("train")
    )
    features = _side_features(ledger.postings)
    accounts = materialize(
        features.join(labels, "account_rk").withColumn("split", split)
    )
    log_odds = _fit_log_odds(
        accounts.where(col("split") == "train"), features.columns[1:]
    )
    score = (1 / (1 + exp(-log_odds))).alias("asset_score")
    return accounts.select("account_rk", "is_asset", "split", score)


def segment_accounts(
    postings: DataFrame, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each posting account's activity counts and k-means segment, fitted on log counts.

    Most accounts share their counts with others, so the model is trained on distinct points
    weighted by frequency. Points are partitioned and sorted deterministically for reproducibility.
    """
    accounts = materialize(_activity_features(postings))
    feature_cols = accounts.columns[1:]
    feature_vector = array_to_vector(array(*map(log1p, feature_cols)))
    points = materialize(accounts.groupBy(feature_cols).count())
    num_points = points.count()
    if num_points < 2:
        return accounts.withColumn("segment", lit(0).cast("bigint"))

    num_partitions = num_points // _POINTS_PER_TASK + 1
    training = points.repartition(num_partitions, *feature_cols).sortWithinPartitions(
        feature_cols
    )
    # Spark's k-means fails unless it finds k distinct initial centroids.
    k = min(segments, num_points)
    kmeans = KMeans(
        k=k, initSteps=k - 1, seed=seed, weightCol="count", maxIter=40, tol=0.005
    )
    model = kmeans.fit(training.withColumn("features", feature_vector))
    segmented = model.transform(accounts.withColumn("features", feature_vector))
    return segmented.select(
        *accounts.columns, col("prediction").cast("bigint").alias("segment")
    )


def _activity_features(postings: DataFrame) -> DataFrame:
    """Count each account's legs, active days and counterparties with a two-stage aggregation."""
    day_key = ["account_rk", "oper_date"]
    counterparty_key = ["account_rk", "other_account_rk"]
    legs = {"debet_legs": DEBIT, "credit_legs": CREDIT}
    is_daily_row = col("oper_date").isNotNull()
    return (
        explode_posting_legs(postings)
        .groupingSets([day_key, counterparty_key], *day_key, "other_account_rk")
        .agg(*[count_if(col("leg") == leg).alias(name) for name, leg in legs.items()])
        .groupBy("account_rk")
        .agg(
            *[F.sum(when(is_daily_row, col(name))).alias(name) for name in legs],
            count("oper_date").alias("active_days"),
            count("other_account_rk").alias("partners"),
        )
    )


def _side_features(postings: DataFrame) -> DataFrame:
    """Build leg count, total volume and mean log amount features per account and direction.

    Sums are exact, so the features do not depend on row order.
    """
    features = []
    for leg in (DEBIT, CREDIT):
        is_leg = col("leg") == leg
        amount = when(is_leg, col("amount"))
        mean_log_amount = sum_or_zero(log_magnitude(amount)) / greatest(
            count_if(is_leg), lit(1)
        )
        features += [
            log1p(count_if(is_leg)).alias(f"{leg}_legs"),
            log1p(sum_or_zero(F.abs(amount))).alias(f"{leg}_volume"),
            mean_log_amount.alias(f"{leg}_typical"),
        ]
    debit_share = (count_if(col("leg") == DEBIT) + 1) / (count("*") + 2)
    by_account = explode_posting_legs(postings).groupBy("account_rk")
    return by_account.agg(debit_share.alias("debit_share"), *features)


def _fit_log_odds(training: DataFrame, feature_cols: list[str]) -> Column:
    """Return the fitted log odds as a column. Rounding masks float noise from parallel sums."""
    class_counts = dict(training.groupBy("is_asset").count().collect())
    if len(class_counts) < 2:
        return log(
            lit((class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1))
        )
    examples = training.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("is_asset").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(examples)
    weights = model.coefficients.toArray().round(6).tolist()
    terms = [col(name) * weight for name, weight in zip(feature_cols, weights)]
    return sum(terms, lit(round(model.intercept, 6)))
