import random
from datetime import date

import pytest

from ledgermart import Period
from ledgermart.operators.validity import build_account_spans
from ledgermart.periods import ALL_TIME
from ledgermart.sources.feeds import ACCOUNTS
from tests.builders import account, day, make_df, collect_sorted


@pytest.mark.parametrize(
    "period", [ALL_TIME, Period(day(10), day(20)), Period.day(day(16))]
)
def test_spans_use_valid_version_with_latest_start_date(spark, period):
    rng = random.Random(3)
    versions = [
        account(
            key, currency=start, start=day(start), end=day(start + rng.randint(-2, 25))
        )
        for key in range(300)
        for start in rng.sample(range(30), rng.randint(1, 12))
    ]
    days = {day(n) for n in range(61) if day(n) in period}
    expected = {
        (key, on_date): currency
        for start, end, key, _, _, currency, _ in sorted(versions)
        for on_date in days
        if start <= on_date <= end
    }

    spans_df = build_account_spans(
        make_df(spark, ACCOUNTS.detail.schema, versions), ["currency_rk"], period
    )
    actual = [
        ((span.account_rk, on_date), span.currency_rk)
        for span in spans_df.collect()
        for on_date in days.intersection(Period(span.valid_from, span.valid_to).days())
    ]
    assert sorted(actual) == sorted(expected.items())


def test_spans_handle_many_short_versions_overlapping_long_version(spark):
    versions = [account(1, currency=0, start=day(0), end=day(40_000))]
    versions += [
        account(1, currency=1, start=day(n), end=day(n)) for n in range(1, 40_000, 2)
    ]
    spans_df = build_account_spans(
        make_df(spark, ACCOUNTS.detail.schema, versions), ["currency_rk"]
    )
    assert dict(spans_df.groupBy("currency_rk").count().collect()) == {
        0: 20_001,
        1: 20_000,
    }


def test_spans_handle_deeply_nested_versions(spark):
    versions = [
        account(1, currency=n, start=day(n), end=day(40_000 - n)) for n in range(20_000)
    ]
    spans_df = build_account_spans(
        make_df(spark, ACCOUNTS.detail.schema, versions), ["currency_rk"]
    )
    ordered_currencies = [
        currency
        for _, currency in collect_sorted(spans_df, "valid_from", "currency_rk")
    ]
    assert ordered_currencies == [*range(20_000), *reversed(range(19_999))]


def test_spans_handle_min_and_max_dates(spark):
    versions = [
        account(1, start=date.min, end=date.max),
        account(1, start=day(1), end=day(1)),
    ]
    assert collect_sorted(
        build_account_spans(make_df(spark, ACCOUNTS.detail.schema, versions), [])
    ) == [
        (1, date.min, day(0)),
        (1, day(1), day(1)),
        (1, day(2), date.max),
    ]
