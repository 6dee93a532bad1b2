import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from ledgermart.llm.holders import find_additional_sources
from ledgermart.llm.seeds import PassageSearchConfig
from ledgermart.sources.scratch import ScratchFolder
from tests.builders import make_df, count_stored_rows

CIRCLES_SCHEMA = (
    "key bigint, block bigint, circle bigint, holders bigint, first int, last int"
)


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_near_duplicates_avoid_quadratic_shuffle(spark, without_broadcasts):
    num_copies, num_circles = 300, 120
    circles_df = spark.range(num_copies * num_circles).selectExpr(
        f"id div {num_circles} as key",
        f"id div {50 * num_circles} as block",
        f"xxhash64(id % {num_circles}) as circle",
        f"{num_copies}L as holders",
        f"int(id % {num_circles}) as first",
        f"int(id % {num_circles}) as last",
    )
    remaining_df = circles_df.where(col("key") == num_copies - 1)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = find_additional_sources(
        remaining_df, circles_df, 2, PassageSearchConfig()
    ).collect()
    assert sorted(row.source for row in actual) == [0] * num_circles + [1] * num_circles
    assert get_shuffle_write_bytes(spark) - bytes_before < num_copies * num_circles**2


def make_duplicate_circles(spark, num_copies: int, num_circles: int, per_block: int):
    return spark.range(num_copies * num_circles).selectExpr(
        f"id div {num_circles} as key",
        f"id div {per_block * num_circles} as block",
        f"xxhash64(id % {num_circles}) as circle",
        f"{num_copies}L as holders",
        f"int(id % {num_circles} + pmod(hash(id div {num_circles}), 9999)) as first",
        "first as last",
    )


def test_near_duplicates_do_not_materialize_a_row_per_pair(spark, monkeypatch):
    row_counts = []
    original_store = ScratchFolder.store

    def store_and_record_count(folder, df):
        stored_df = original_store(folder, df)
        row_counts.append(count_stored_rows(stored_df))
        return stored_df

    monkeypatch.setattr(ScratchFolder, "store", store_and_record_count)
    monkeypatch.setattr("ledgermart.llm.holders._LISTED_HOLDERS", 12)
    monkeypatch.setattr("ledgermart.llm.crowds._HOLDERS_PER_CHUNK", 2)
    num_copies, num_circles = 40, 60
    circles_df = make_duplicate_circles(spark, num_copies, num_circles, per_block=10)
    actual = find_additional_sources(
        circles_df, circles_df, 3, PassageSearchConfig()
    ).collect()
    expected = [
        (key, source) for key in range(num_copies) for source in range(min(key, 3))
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected * num_circles)
    assert max(row_counts) <= num_copies * num_circles


@pytest.mark.parametrize("met", [4, 100])
def test_finds_earliest_sources_across_chunks_and_groups(spark, monkeypatch, met):
    monkeypatch.setattr("ledgermart.llm.holders._LISTED_HOLDERS", 12)
    monkeypatch.setattr("ledgermart.llm.crowds._HOLDERS_PER_CHUNK", 5)
    monkeypatch.setattr("ledgermart.llm.crowds._ASKERS_PER_GROUP", 7)
    rng = random.Random(5)
    config = PassageSearchConfig()
    all_spans = {}
    remaining_spans = {}
    doc_counts = [rng.randint(2, 35) for _ in range(14)]
    for circle, doc_count in enumerate(doc_counts):
        for key in sorted(rng.sample(range(-20, 20), doc_count)):
            first, *inner, last = sorted(rng.choices(range(60), k=4))
            start = rng.choice([0, 0, 200, 500])
            all_spans[circle, key] = start + first, start + last
            if circle % 3 and rng.random() < 0.5:
                remaining_spans[circle, key] = start + inner[0], start + inner[1]

    def compute_gaps(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        return right[0] - left[1], left[0] - right[1]

    expected = set()
    expected_has_more = set()
    max_gap = config.companion_reach
    for ((circle, key), span), other in product(
        remaining_spans.items(), range(len(doc_counts))
    ):
        gaps = (
            compute_gaps(span, all_spans[other, key])
            if (other, key) in all_spans
            else (0, 0)
        )
        if -min(gaps) >= config.companion_distance and max(gaps) <= max_gap:
            shared_keys = [
                k
                for c, k in all_spans
                if c == circle and k < key and (other, k) in all_spans
            ]
            sources = [
                k
                for k in shared_keys
                if max(compute_gaps(all_spans[circle, k], all_spans[other, k]))
                <= 2 * max_gap
            ]
            expected |= {(key, source, circle) for source in sources[:met]}
            expected_has_more |= {key for _ in sources[met - 1 :]}

    input_dfs = (
        make_df(
            spark,
            CIRCLES_SCHEMA,
            [(k, k % 3, c, doc_counts[c], *span) for (c, k), span in spans.items()],
        )
        for spans in (remaining_spans, all_spans)
    )
    actual = find_additional_sources(*input_dfs, met, config).collect()
    assert {row[:3] for row in actual} == expected
    assert {row.key for row in actual if row.has_more} == expected_has_more
