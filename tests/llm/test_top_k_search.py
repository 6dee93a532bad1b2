import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgermart.llm import queries
from ledgermart.llm.top_k_search import InvertedIndex, quantize, find_top_k_matches
from tests.second_engine import assert_matches_sql

SCHEMA = "id bigint, vector map<bigint, bigint>"
vectors = st.dictionaries(st.integers(0, 6), st.integers(-9, 9))


def dot_product(left: dict, right: dict) -> int:
    return sum((weight or 0) * (right.get(term) or 0) for term, weight in left.items())


def index(items: list[dict]) -> InvertedIndex:
    columns = {
        "terms": [list(item) for item in items],
        "weights": [[*i.values()] for i in items],
    }
    columns = {
        name: pa.array(lists, pa.list_(pa.int64())) for name, lists in columns.items()
    }
    return InvertedIndex(pa.table({"id": range(len(items)), **columns}))


def search(inverted_index: InvertedIndex, query: dict, threshold: int) -> dict:
    terms, weights = (
        np.array(list(part), np.int64) for part in (query, query.values())
    )
    return dict(zip(*inverted_index.reaching(terms, weights, threshold)))


@settings(deadline=None, max_examples=300)
@given(st.lists(vectors, min_size=1), vectors, st.integers(-30, 120))
def test_pruning_keeps_all_items_at_or_above_threshold(items, query, threshold):
    scores = {row: dot_product(query, item) for row, item in enumerate(items)}
    expected = {row: score for row, score in scores.items() if score >= threshold}
    assert search(index(items), query, threshold) == expected


def test_frequent_low_weight_term_is_probed_only_for_candidates(monkeypatch):
    inverted_index = index([{1: 1}] * 1_000 + [{1: 1, 2: 50}])
    probed = []
    probe = inverted_index._probe
    monkeypatch.setattr(
        inverted_index, "_probe", lambda *args: probed.extend(args[1]) or probe(*args)
    )
    assert search(inverted_index, {1: 1, 2: 1}, threshold=10) == {1_000: 51}
    assert probed == [1_000]


def test_search_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        search(index([{1: 2**40}]), {1: 2**40}, 0)


def test_top_k_across_blocks_and_shards_matches_brute_force(spark):
    rng = random.Random(1)
    items = [
        (i, {rng.randrange(40): rng.randint(-2, 3) for _ in range(i % 7)})
        for i in range(9_000)
    ]
    query_rows, expected = items[::450], []
    for query_id, query in query_rows:
        top_k = sorted(
            (-dot_product(query, item), i) for i, item in items if i != query_id
        )[:5]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    input_dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (query_rows, items))
    actual_df = find_top_k_matches(
        *input_dfs, k=5, skip_own_id=True, items_per_shard=3_000, queries_per_block=7
    )
    assert sorted(actual_df.collect()) == expected


def test_top_k_keeps_duplicate_items_across_shards(spark):
    items_df = spark.range(0, 24, 1, 8).selectExpr(
        "if(id % 3 = 0, 99, id) as id", "map(1L, if(id % 3 = 0, 50, id)) as vector"
    )
    query_df = spark.createDataFrame([(0, {1: 1})], SCHEMA)
    actual = sorted(find_top_k_matches(query_df, items_df, items_per_shard=3).collect())
    assert [row.item_id for row in actual] == [99] * 8 + [23, 22]


def test_top_k_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, {1: 2}),
        (1, {1: 2}),
        (2, {1: None}),
        (3, None),
        (None, {1: 9}),
        (4, {}),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("terms", "shard", "score", "rank")
    }
    df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    actual = sorted(find_top_k_matches(df.where("id = 1"), df).collect())
    assert actual == [(1, 1, 1, 4), (1, 2, 1, 4), (1, 3, 2, 0), (1, 4, 4, 0)]
    assert find_top_k_matches(df.limit(0), df).collect() == []
    assert find_top_k_matches(df, df.limit(0)).collect() == []


def test_quantize_converts_only_finite_embeddings(spark):
    invalid = [None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [(e,) for e in [[0.5, -0.001], [], *invalid]], "e array<float>"
    )
    actual = [vector for (vector,) in df.select(quantize("e", 1024)).collect()]
    assert actual == [{0: 512, 1: -2}, {}, None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, small_extracts):
    actual_df = queries.nearest_embeddings(spark, small_extracts)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert (
        assert_matches_sql(actual_df, small_extracts, queries.NEAREST_EMBEDDINGS_SQL)
        > 0
    )
