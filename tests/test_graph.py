"""Tests for graph analyses against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import date

import pytest

from ledgermart.analytics import graph
from ledgermart.sources.scratch import ScratchFolder
from tests.builders import (
    account,
    collect_multiset,
    day,
    make_ledger,
    collect_sorted,
    get_physical_plan,
    make_posting,
)


def random_postings(accounts: int, size: int, days: int) -> list[tuple]:
    """Generate postings with a hub, duplicates, self-loops and null, zero or negative amounts."""
    rng = random.Random(5)
    keys = [*range(-2, accounts), *[0] * (accounts // 4)]
    amounts = [*[5] * 9, None, 0, -1]
    return [
        make_posting(
            day(rng.randint(1, days)), *rng.choices(keys, k=2), rng.choice(amounts)
        )
        for _ in range(size)
    ]


def test_long_path_forms_single_cluster(spark):
    keys = random.Random(1).sample(range(10, 100_000), 2000)
    postings = [make_posting(day(1), *pair) for pair in itertools.pairwise(keys)]
    postings += [make_posting(day(1), 1, 1)] * 2 + [make_posting(day(1), 3, 2, None)]
    clusters_df = graph.account_clusters(make_ledger(spark, postings).postings).drop(
        "account_rk"
    )
    assert collect_multiset(clusters_df) == {
        (min(keys), 2000, 1999): 2000,
        (1, 1, 2): 1,
        (2, 2, 1): 2,
    }


def test_flow_rank_matches_reference_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LINKS_PER_SHARD", 3)
    postings = random_postings(accounts=60, size=150, days=3)
    weights = Counter(
        (payer, payee) for _, payee, payer, *_ in postings if payer != payee
    )
    out_degree = Counter(payer for payer, _ in weights.elements())
    accounts = {key for edge in weights for key in edge}
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for key, score in scores.items() if not out_degree[key]
        )
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for (payer, payee), weight in weights.items():
            contributions[payee] += scores[payer] * weight / out_degree[payer]
        scores = {
            key: 0.15 / len(accounts) + 0.85 * contributions[key] for key in accounts
        }

    actual = dict(graph.flow_rank(make_ledger(spark, postings).postings).collect())
    assert actual == pytest.approx(scores, rel=1e-12)


def test_flow_rank_does_not_broadcast_scores(spark, monkeypatch):
    plans, original_store = [], ScratchFolder.store

    def store_spy(folder, df):
        plans.append(get_physical_plan(df))
        return original_store(folder, df)

    monkeypatch.setattr(ScratchFolder, "store", store_spy)
    graph.flow_rank(
        make_ledger(spark, random_postings(10, 30, 1)).postings, iterations=1
    )
    join_node = next(line for line in plans[-1].splitlines() if "Join" in line)
    assert "SortMergeJoin" in join_node and "shard" in join_node


def test_trace_funds_matches_brute_force_traversal(spark):
    postings = random_postings(accounts=80, size=260, days=6)
    known_keys = range(0, 79)
    transfers = [
        (on_date, payer, payee)
        for on_date, payee, payer, _, debit, _ in postings
        if (debit or 0) > 0
    ]
    min_hops = {
        (payer, date.min): 0 for _, payer, _ in transfers if payer not in known_keys
    }
    for hops in range(1, 40):
        reachable = {
            (payee, on_date): hops
            for on_date, payer, payee in transfers
            for node, arrival_date in min_hops
            if node == payer and arrival_date <= on_date
        }
        min_hops = reachable | min_hops
    expected = [
        (
            key,
            min(on_date for on_date, _ in arrivals),
            min(hops for _, hops in arrivals),
        )
        for key in known_keys
        if (
            arrivals := [
                (on_date, hops)
                for (node, on_date), hops in min_hops.items()
                if node == key
            ]
        )
    ]

    ledger = make_ledger(spark, postings, accounts=map(account, known_keys))
    assert max(hops for _, _, hops in expected) > 3
    assert (
        collect_sorted(graph.trace_funds(ledger.postings, ledger.accounts)) == expected
    )


def test_earliest_path_can_differ_from_shortest_path(spark):
    transfers = [(9, 100, 3), (1, 100, 1), (1, 1, 2), (2, 2, 3), (5, 3, 4), (1, 3, 5)]
    postings = [
        make_posting(day(day_number), payer, payee)
        for day_number, payer, payee in transfers
    ]
    ledger = make_ledger(spark, postings, accounts=map(account, range(1, 6)))
    assert collect_sorted(graph.trace_funds(ledger.postings, ledger.accounts)) == [
        (1, day(1), 1),
        (2, day(1), 2),
        (3, day(2), 1),
        (4, day(5), 4),
    ]


def test_circular_flows_avoids_join_explosion_on_hub_account(spark):
    payers = range(1, 30_001)
    payees = range(30_001, 60_001)
    edges = [
        *((payer, 0) for payer in payers),
        *((0, payee) for payee in payees),
        (30_001, 7),
    ]
    postings_df = make_ledger(
        spark, [make_posting(day(1), *edge) for edge in edges]
    ).postings
    assert collect_sorted(graph.circular_flows(postings_df)) == [
        (day(1), 0, 30_001, 7, 3, 1)
    ]
