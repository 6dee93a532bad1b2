import pytest
from pyspark.sql.functions import col

from ledgermart.llm import corpus
from ledgermart.llm.corpus import Corpus, filter_keys, split_by_bloom_filter


def make_keys_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=2).toDF("key")


def test_bloom_filter_excludes_most_unmatched_rows_from_shuffle(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", 200)
    splits = split_by_bloom_filter(
        make_keys_df(spark, 0, 20_000), make_keys_df(spark, 0, 20_000, 20)
    )
    candidate_keys, unmatched_keys = (
        [row.key for row in split.collect()] for split in splits
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(20_000))
    assert set(candidate_keys) >= set(range(0, 20_000, 20))
    assert len(unmatched_keys) > 0.96 * 19_000


@pytest.mark.parametrize(
    "broadcast_keys", [1_000, 5, 1], ids=["exact", "sieved", "shuffled"]
)
def test_results_are_independent_of_join_strategy(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", broadcast_keys)
    df = make_keys_df(spark, -150, 150)
    lookup_df = make_keys_df(spark, -150, 300, 3)
    documents = Corpus(
        df.selectExpr("key as doc_id", "string(key) as text", "1 as _cell")
    )

    joined_df = documents.beside(lookup_df.withColumn("finding", -col("key")))
    assert sorted(joined_df.select("row.doc_id", "finding").collect()) == [
        (key, None if key % 3 else -key) for key in range(-150, 150)
    ]
    assert sorted(documents.without(lookup_df).collect()) == [
        (key, str(key), 1) for key in range(-150, 150) if key % 3
    ]
    assert sorted(filter_keys(df, lookup_df, "semi").collect()) == [
        (key,) for key in range(-150, 150, 3)
    ]
