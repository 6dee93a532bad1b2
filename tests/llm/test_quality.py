from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgermart.llm import queries
from ledgermart.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from ledgermart.llm.quality_classifier import score_quality, train_classifier
from ledgermart.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    apply_rules,
    order_rules,
    plan_cascade,
    run_cascade,
)
from ledgermart.llm.sampling import bounded_sample
from tests.builders import get_physical_plan
from tests.llm import samples
from tests.llm.test_texts import reference_measures

WORDS = samples.generate_words(100, 1)

# Synthetic texts that each violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:74] + WORDS[:26]),
    "repeated_lines": "\n".join([" ".join(WORDS), "Click", "Click", "Click"]),
    "many_symbols": "# ".join(WORDS),
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letters": "1234 ".join(word[:4] for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "bullet_list": "\n".join(f"-{word}" for word in WORDS),
    "dominant_word": " buy ".join(WORDS),
}


def reference_forest_score(forest: Forest, row: np.ndarray) -> float:
    margin = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:2_000], labels[:2_000], BoostingConfig(trees=30))
    probabilities = forest.probabilities(features[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.98
    assert probabilities[:50] == pytest.approx(
        [reference_forest_score(forest, row) for row in features[2_000:2_050]]
    )


def test_single_class_with_constant_features_predicts_that_class():
    forest = fit_forest(np.zeros((20, 2)), np.ones(20), BoostingConfig())
    assert forest.probabilities(np.array([[0.0, 5.0]]))[0] > 0.95


def test_classifier_has_high_per_class_recall_on_held_out_documents(
    spark, small_extracts
):
    labels_df = spark.read.parquet(f"{small_extracts}/labels.parquet")
    scored_rows = (
        queries.quality_scores(spark, small_extracts)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_training_sample_is_bounded_and_fit_is_independent_of_partitioning(
    spark, small_extracts
):
    documents_df = queries.read_documents(spark, small_extracts)
    labels_df = spark.read.parquet(f"{small_extracts}/labels.parquet")
    assert 70 < bounded_sample(labels_df, 100, "doc_id").count() <= 100
    baseline_model = train_classifier(documents_df, labels_df, max_examples=100)
    repartitioned_model = train_classifier(
        documents_df.repartition(3), labels_df.repartition(5), max_examples=100
    )
    assert np.array_equal(baseline_model.leaves, repartitioned_model.leaves)


def test_classifier_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    empty_df = samples.make_documents(spark, [])
    label_rows = [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (None, 0), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    forest = train_classifier(edge_case_df, labels_df)
    rows = score_quality(edge_case_df.withColumn("score", lit("old")), forest).collect()
    assert len(rows) == edge_case_df.count() and all(
        0.5 < row.score < 1 for row in rows
    )
    samples.assert_preserves_conflicting_columns(rows)
    untrained_forest = train_classifier(empty_df, labels_df)
    assert {
        row.score for row in score_quality(edge_case_df, untrained_forest).collect()
    } == {0.5}
    assert score_quality(empty_df, forest).collect() == []


@pytest.mark.parametrize("rules", [DEFAULT_RULES, DEFAULT_RULES[::-1]])
def test_rejects_low_quality_texts_regardless_of_rule_order(spark, rules):
    boundary_texts = [" ".join(WORDS[:50]), " ".join(WORDS[:75] + WORDS[:25])]
    result_df = run_cascade(
        samples.make_documents(spark, [*LOW_QUALITY_TEXTS.values(), *boundary_texts]),
        rules,
    )
    actual = [
        (row.kept, row.rejected_by) for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [(False, name) for name in LOW_QUALITY_TEXTS] + [(True, None)] * 2


def test_cascade_short_circuits_on_rejected_rows(spark):
    def is_too_long(measures):
        assert measures["n_words"].min() >= 50
        return measures["n_words"] > 1_000

    rules = [DEFAULT_RULES[0], Rule("too_long", is_too_long)]
    result_df = run_cascade(
        samples.make_documents(spark, [None, "short", " ".join(WORDS)]), rules
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        False,
        False,
        True,
    ]


def test_quality_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        run_cascade(samples.make_documents(spark, ["a"]), DEFAULT_RULES).where("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "twin", "cheap", "other")]
    outcomes = Counter(
        {(1, 1, 1, 0): 50, (1, 0, 0, 0): 20, (0, 0, 0, 1): 10, (0, 0, 0, 0): 20}
    )
    steps = list(order_rules(rules, [10, 1.5, 1, 2], outcomes))
    assert [step.rule.name for step in steps] == ["cheap", "other", "slow", "twin"]
    assert [step.rejected_share for step in steps] == [0.5, 0.2, 0.5, 0]


def test_plan_cascade_orders_cheaper_rule_first_at_equal_selectivity(spark):
    def slow_predicate(measures):
        sum(range(3_000_000))
        return measures["n_words"] < 50

    documents_df = samples.make_documents(
        spark, [samples.generate_sentence(n % 100, n) for n in range(400)]
    )
    steps = plan_cascade(
        documents_df,
        [Rule("slow", slow_predicate), DEFAULT_RULES[0]],
        (),
        sample_size=100,
    )
    assert [step.rule.name for step in steps] == ["too_short", "slow"]
    assert 0.3 < steps[0].rejected_share < 0.7 and steps[1].rejected_share == 0


def test_rules_handle_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    rows = apply_rules(edge_case_df.withColumn("kept", lit("old"))).collect()
    assert len(rows) == edge_case_df.count() and all(
        row.kept == bool(row.text) for row in rows
    )
    samples.assert_preserves_conflicting_columns(rows)
    assert apply_rules(samples.make_documents(spark, [])).collect() == []


def test_rule_verdicts_query_matches_reference_measures_and_labels(
    spark, smallest_extracts
):
    rows_by_doc_id = samples.collect_by_doc_id(
        queries.rule_verdicts(spark, smallest_extracts)
    )
    for doc_id, text, *_ in queries.read_documents(spark, smallest_extracts).collect():
        row, expected = rows_by_doc_id[doc_id], reference_measures(text)
        assert all(row[name] == expected[name] for name in row.__fields__[1:6])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for doc_id, quality, _ in spark.read.parquet(
        f"{smallest_extracts}/labels.parquet"
    ).collect():
        assert rows_by_doc_id[doc_id].kept == (
            quality == 1 and not rows_by_doc_id[doc_id].base_failed
        )
