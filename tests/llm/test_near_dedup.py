import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from ledgermart.llm import queries
from ledgermart.llm.linking import connected_components, link_within_groups
from ledgermart.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import samples
from tests.second_engine import assert_matches_sql


def label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(texts: list[str]) -> dict[int, int]:
    word_lists = [samples.words_of(text.lower()) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return label_connected_components(range(len(texts)), edges)


def compute_components(
    spark, texts: list, minhash: MinHashConfig = MinHashConfig()
) -> dict[int, int]:
    rows = near_duplicate_groups(
        samples.make_documents(spark, texts), minhash
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: row.component_id for row in rows}


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash = MinHashConfig(shingle_words=1, bits=bits)
    n_exclusive = (100 - shared) // 2
    unions = [[f"{pair}w{i}" for i in range(100)] for pair in range(200)]
    sides = (
        [" ".join(words[word_slice]) for words in unions]
        for word_slice in (np.s_[n_exclusive:], np.s_[:-n_exclusive])
    )
    left, right = (
        minhash.sketch(samples.make_text_batch(side)).field("signature")
        for side in sides
    )
    assert len(left[0].as_py()) == 20 * bits
    estimates = minhash.estimate(minhash.unpack(left), minhash.unpack(right))
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.02)


@pytest.mark.parametrize("union", [5, 200])
def test_pairs_at_threshold_share_lsh_bucket_and_pass_estimate_filter(union):
    minhash = MinHashConfig(shingle_words=1)
    unions = [[f"{pair}w{i}" for i in range(union)] for pair in range(2_000)]
    sides = ([" ".join(words[start:]) for words in unions] for start in (0, union // 5))
    left, right = (minhash.sketch(samples.make_text_batch(side)) for side in sides)
    buckets = [np.array(side.field("buckets").to_pylist()) for side in (left, right)]
    assert np.equal(*buckets).any(axis=1).all()
    signatures = [minhash.unpack(side.field("signature")) for side in (left, right)]
    assert minhash.estimate(*signatures).min() >= minhash.min_estimate > 0.5


def test_threshold_uses_exact_jaccard_and_matches_are_transitive(spark):
    words_a = samples.generate_words(104, 1)
    words_b = samples.generate_words(104, 2)
    prefixes = [words_a, words_a[:84], words_a[:68], words_b, words_b[:83]]
    texts = [
        *map(" ".join, prefixes),
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    assert list(dict(sorted(compute_components(spark, texts).items())).values()) == [
        *(0, 0, 0, 3, 4),
        *(5, 5, 7, 8, 9, 10, 11),
    ]


def test_small_chunks_preserve_components_near_threshold(spark, without_broadcasts):
    rng, texts = random.Random(1), []
    for cluster in range(3):
        for member in range(50):
            words = samples.generate_words(90, cluster)
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(90)] = f"edit{member}"
            texts.append(" ".join(words))
    expected = reference_components(texts)
    assert 20 < len(set(expected.values())) < 130
    assert (
        compute_components(
            spark, texts, replace(MinHashConfig(), documents_per_chunk=4)
        )
        == expected
    )


def test_large_duplicate_group_produces_linear_edge_count(spark):
    members_df = spark.range(5_000).selectExpr(
        "id as key", "7L as group", "0.01d as weight"
    )

    def make_match_all_predicate(_rows):
        return lambda left, _right: np.ones(len(left), bool)

    edges_df = link_within_groups(
        members_df, members_df.select("key"), make_match_all_predicate
    )
    assert edges_df.count() < 5_100
    assert (
        connected_components(edges_df).groupBy("group").count().first()["count"]
        == 5_000
    )


def test_finds_duplicates_among_pages_sharing_a_template(spark):
    template = samples.generate_words(104, 0)
    pages = [
        template + samples.generate_words(15 + page % 20, page + 1)
        for page in range(120)
    ]
    edited = [[*page[:-1], "edited"] for page in pages[19::20]]
    texts = [" ".join(words) for words in [*pages, *edited, template]]
    expected = reference_components(texts)
    assert 40 < len(set(expected.values())) < 80
    assert (
        compute_components(
            spark, texts, replace(MinHashConfig(), documents_per_chunk=8)
        )
        == expected
    )


def test_pruning_mutually_dissimilar_members_preserves_hub_edges(spark):
    size, hub = 5_000, 4_999
    members_df = spark.range(size).selectExpr(
        "id as key", "7L as group", "0.01d as weight"
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def make_hub_predicate(rows):
        keys = rows["key"].to_numpy()

        def is_hub_and_even_key(left, right):
            comparison_count.add(len(left))
            low, high = np.sort([keys[left], keys[right]], axis=0)
            return (high == hub) & (low % 2 == 0)

        return is_hub_and_even_key

    edges_df = link_within_groups(
        members_df,
        members_df.select("key"),
        make_hub_predicate,
        lambda df: df.where(df.key != hub),
    )
    assert {row.key for row in connected_components(edges_df).collect()} == {
        hub,
        *range(0, size, 2),
    }
    # Chunks of 100 need about 50 comparisons per member, versus 2,500 for all pairs.
    assert comparison_count.value < 55 * size


def test_graph_contraction_preserves_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200, 400)) for _ in range(220)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=30
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert label_connected_components(nodes, actual) == label_connected_components(
        nodes, edges
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    assert sorted(near_duplicate_groups(edge_case_df).collect(), key=str) == [
        (1, 76, 1, False),
        (1, 76, 1, True),
        (2, 56, 2, True),
        (2, 56, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 399_996, 5, True),
        (None, 0, None, True),
        (None, 76, 1, False),
    ]
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert (
        deduplicated_df.columns == edge_case_df.columns and deduplicated_df.count() == 7
    )
    samples.assert_preserves_conflicting_columns(deduplicated_df.collect())
    assert near_duplicate_groups(samples.make_documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_sql(spark, small_extracts):
    result_df = queries.near_duplicates(spark, small_extracts)
    assert (
        assert_matches_sql(result_df, small_extracts, queries.NEAR_DUPLICATES_SQL) > 0
    )
