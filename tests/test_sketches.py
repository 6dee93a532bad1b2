"""Check sketch-based estimates against exact results."""

import math
import random
from collections import defaultdict

import pytest

from ledgermart.analytics import sketches
from ledgermart.queries import mining
from ledgermart.queries.cross_check import get_duckdb_sql
from tests.builders import account, collect_multiset, day, make_ledger, make_posting
from tests.second_engine import run_sql


@pytest.fixture(params=["awkward_extracts", "small_extracts"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def legs(folder) -> list[tuple]:
    return run_sql(folder, get_duckdb_sql("classified_legs"))[1]


def test_approx_active_accounts_are_within_tolerance(spark, folder, legs):
    active_keys = defaultdict(lambda: defaultdict(list))
    for on_date, _, key, ledger_account, _, _ in legs:
        active_keys[ledger_account][on_date].append(key)

    rows = mining.approx_active_accounts(spark, folder).collect()
    assert len(rows) == sum(map(len, active_keys.values()))
    for ledger_account, on_date, leg_count, daily_estimate, trailing_estimate in rows:
        keys_by_date = active_keys[ledger_account]
        trailing_keys = {
            key
            for d, keys in keys_by_date.items()
            if 0 <= (on_date - d).days < 30
            for key in keys
        }
        assert leg_count == len(keys_by_date[on_date])
        assert daily_estimate == pytest.approx(
            len(set(keys_by_date[on_date])), rel=0.05
        )
        assert trailing_estimate == pytest.approx(len(trailing_keys), rel=0.05)


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    postings = [make_posting(day(1 + n % 2), n, n + 20_000) for n in range(20_000)]
    accounts = [account(key) for key in range(40_000)]
    ledger = make_ledger(spark, postings, accounts=accounts)
    estimates = collect_multiset(sketches.active_accounts(ledger).drop("legs"))
    for _, on_date, daily_estimate, trailing_estimate in estimates:
        assert daily_estimate == pytest.approx(20_000, rel=0.05)
        assert trailing_estimate == pytest.approx(20_000 * on_date.day, rel=0.05)

    shuffled_ledger = make_ledger(
        spark, random.Random(2).sample(postings * 2, 40_000), accounts=accounts
    )
    assert (
        collect_multiset(sketches.active_accounts(shuffled_ledger).drop("legs"))
        == estimates
    )


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, folder, legs):
    amounts = defaultdict(list)
    for on_date, leg, _, _, currency, amount in legs:
        if leg == "debit" and amount is not None:
            amounts[on_date.replace(day=1), currency].append(amount)

    rows = mining.approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts)
    for month, currency, count, *estimates in rows:
        sorted_amounts = sorted(amounts[month, currency])
        assert count == len(sorted_amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                pytest.approx(estimate, rel=1e-9)
                in sorted_amounts[max(min_rank, 1) - 1 : max_rank]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {1: 60_000, 2: 400, 3: 199}
    keys = [key for key, count in exact_counts.items() for _ in range(count)]
    keys += range(10, 10 + 200_000 - len(keys))
    random.Random(4).shuffle(keys)
    postings = [make_posting(day(5), *pair) for pair in zip(keys[::2], keys[1::2])]

    rows = sketches.busiest_accounts(make_ledger(spark, postings).postings).collect()
    assert sorted(row.account_rk for row in rows) == [1, 2]
    for month, key, month_legs, estimate in rows:
        assert (month, month_legs) == (day(1), 200_000)
        assert estimate == pytest.approx(exact_counts[key], abs=200)
