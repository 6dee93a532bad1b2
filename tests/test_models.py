"""Tests for ML models: held-out accuracy, data leakage and determinism."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgermart import Ledger, Period
from ledgermart.analytics.anomalies import score_postings
from ledgermart.analytics.behaviour import predict_sides, segment_accounts
from ledgermart.analytics.forecast import forecast_volume
from ledgermart.functions.accounts import ASSET
from ledgermart.operators import skew
from ledgermart.queries.cross_check import get_duckdb_sql
from ledgermart.sources.feeds import ARRIVED_POSTINGS
from ledgermart.sources.scratch import ScratchFolder
from tests.builders import (
    account,
    collect_multiset,
    day,
    make_ledger,
    collect_sorted,
    make_posting,
)
from tests.second_engine import assert_matches_sql, run_sql

TRAINING = Period(day(1), day(59))
MARCH = Period.month(day(60))


@pytest.fixture(scope="module")
def books(spark, small_extracts) -> Ledger:
    return Ledger.from_extracts(spark, small_extracts)


def test_forecast_outperforms_overall_and_weekday_mean_baselines(books, small_extracts):
    _, sql_rows = run_sql(small_extracts, get_duckdb_sql("daily_ledger_legs"))
    leg_counts = {
        (ledger_account, on_date): n for ledger_account, on_date, n in sql_rows
    }
    rows = forecast_volume(books, TRAINING, MARCH).collect()
    training_accounts = {
        ledger_account for ledger_account, on_date in leg_counts if on_date in TRAINING
    }
    assert len(rows) == 31 * len(training_accounts)

    errors = np.zeros(3)
    for ledger_account, on_date, actual, baseline, forecast in rows:
        history = {d: leg_counts.get((ledger_account, d), 0) for d in TRAINING.days()}
        weekday_mean = np.mean(
            [n for d, n in history.items() if d.weekday() == on_date.weekday()]
        )
        assert (actual, baseline) == (
            leg_counts.get((ledger_account, on_date), 0),
            sum(history.values()) / 59,
        )
        errors += np.abs(np.array([forecast, baseline, weekday_mean]) - actual)
    assert errors[0] < min(0.8 * errors[1], errors[2])


def test_forecast_has_no_leakage_from_prediction_period(awkward_ledger):
    columns = ("ledger_account", "on_date", "forecast")
    without_march = awkward_ledger.with_postings(~MARCH.holds("oper_date"))
    forecasts = collect_sorted(
        forecast_volume(awkward_ledger, TRAINING, MARCH), *columns
    )
    assert forecasts == collect_sorted(
        forecast_volume(without_march, TRAINING, MARCH), *columns
    )
    assert all(0 <= forecast < np.inf for _, _, forecast in forecasts)


def test_predict_sides_meets_auc_threshold_without_label_leakage(books):
    scored_df = predict_sides(books)
    held_out = scored_df.where("split = 'test'").collect()
    asset_scores = np.array([row.asset_score for row in held_out if row.is_asset])
    non_asset_scores = np.array(
        [row.asset_score for row in held_out if not row.is_asset]
    )
    area_under_curve = (
        1 + np.sign(asset_scores[:, None] - non_asset_scores).mean()
    ) / 2
    assert area_under_curve > 0.65

    side = when(col("account_rk") % 5 == 0, ASSET).otherwise(col("char_type"))
    rescored_df = predict_sides(
        replace(books, accounts=books.accounts.withColumn("char_type", side))
    )
    assert collect_multiset(
        rescored_df, "account_rk", "asset_score"
    ) == collect_multiset(scored_df, "account_rk", "asset_score")


def test_predict_sides_handles_insufficient_training_data(spark):
    postings = [make_posting(day(1), 1, 2, None), make_posting(day(1), -5, 9)]
    accounts = [
        account(1),
        account(2),
        account(2, "A", start=day(1)),
        account(-5),
        account(3),
    ]
    assert collect_sorted(
        predict_sides(make_ledger(spark, postings, accounts=accounts))
    ) == [
        (-5, True, "test", pytest.approx(2 / 3)),
        (1, True, "train", pytest.approx(2 / 3)),
        (2, None, "unlabelled", pytest.approx(2 / 3)),
    ]


def test_segments_are_compact_and_deterministic(books):
    rows = collect_sorted(segment_accounts(books.postings))
    points = np.log1p([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[segments]) ** 2).sum() < 0.25 * total_sum_of_squares
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    assert collect_sorted(segment_accounts(books.postings.repartition(5))) == rows


def test_segment_features_count_all_leg_types(awkward_ledger, awkward_extracts):
    counts_df = segment_accounts(awkward_ledger.postings).drop("segment")
    assert_matches_sql(counts_df, awkward_extracts, get_duckdb_sql("account_activity"))


def test_segmentation_handles_fewer_points_than_segments(spark):
    postings = [make_posting(day(1), 1, 2), make_posting(day(1), 3, 4)]
    segmented_df = segment_accounts(make_ledger(spark, postings).postings)
    segments = dict(collect_sorted(segmented_df, "account_rk", "segment"))
    assert segments[1] == segments[3] != segments[2] == segments[4]


def test_injected_anomalies_rank_highest_with_expected_score_component(spark):
    mondays = [day(n) for n in range(1, 90, 7)]
    normal_postings = [
        make_posting(d, n, n + 100, 1000 + d.day)
        for d in mondays * 3
        for n in range(1, 9)
    ]
    anomalies = {
        "amount_surprise": make_posting(day(8), 1, 101, 90_000_000),
        "partner_surprise": make_posting(day(8), 2, 107, 1010),
        "timing_surprise": make_posting(
            day(7), 3, 103, 1010, received_at=datetime(2018, 3, 1)
        ),
    }
    accounts = map(account, [*range(1, 9), *range(101, 109)])
    scored_df = score_postings(
        make_ledger(spark, [*normal_postings, *anomalies.values()], accounts=accounts)
    )
    top_rows = scored_df.where("rank <= 3").collect()
    assert {
        max(anomalies, key=row.asDict().get): row[:6] for row in top_rows
    } == anomalies


def test_outlier_credit_and_negative_amount_rank_highest(spark):
    mondays = [day(n) for n in range(1, 90, 7)]
    normal_postings = [
        make_posting(d, n, n + 100, 1000 + d.day)
        for d in mondays * 3
        for n in range(1, 9)
    ]
    anomalies = {
        "amount_surprise": make_posting(day(8), 1, 101, 1010, credit=90_000_000),
        "sign_surprise": make_posting(day(8), 2, 102, -1010),
    }
    top_rows = (
        score_postings(make_ledger(spark, [*normal_postings, *anomalies.values()]))
        .where("rank <= 2")
        .collect()
    )
    assert {
        max(anomalies, key=row.asDict().get): row[:6] for row in top_rows
    } == anomalies


def test_scoring_materializes_postings_once_and_is_unaffected_by_salting(
    spark, monkeypatch
):
    postings_write_flags = []
    original_store = ScratchFolder.store

    def spy_store(folder, df):
        postings_write_flags.append("received_at" in df.columns)
        return original_store(folder, df)

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    postings = [
        make_posting(day(n % 9 + 1), n % 2 * n, n % 3 and n, n - 20) for n in range(200)
    ]
    ledger = make_ledger(
        spark,
        postings + [make_posting(day(2), 0, 1)] * 90,
        accounts=map(account, range(9)),
    )
    unsalted_scores = collect_multiset(score_postings(ledger))
    assert sum(postings_write_flags) == 1
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "_FEW_ROWS", 5)
    assert collect_multiset(score_postings(ledger)) == unsalted_scores


def test_every_posting_has_finite_score_and_unique_rank(awkward_ledger):
    scored_df = score_postings(awkward_ledger)
    ranks, scores = zip(*collect_sorted(scored_df, "rank", "score"))
    assert collect_multiset(scored_df, *ARRIVED_POSTINGS.columns) == collect_multiset(
        awkward_ledger.postings
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)


def test_scores_postings_with_null_received_at(awkward_ledger):
    postings_df = awkward_ledger.postings.withColumn(
        "received_at", lit(None).cast("timestamp_ntz")
    )
    scored_df = score_postings(replace(awkward_ledger, postings=postings_df))
    assert scored_df.where("score >= 0").count() == postings_df.count()
