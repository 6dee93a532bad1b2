import random
from itertools import product

import pytest

from ledgermart.llm import holders
from ledgermart.llm.seeds import PassageSearchConfig
from tests.builders import make_df
from tests.llm.test_crowds import make_duplicate_circles, get_shuffle_write_bytes


@pytest.mark.parametrize("listed_holders", [8, 256])
def test_additional_sources_are_earliest_documents_sharing_two_circles(
    spark, monkeypatch, listed_holders
):
    monkeypatch.setattr(holders, "_LISTED_HOLDERS", listed_holders)
    rng = random.Random(2)
    config = PassageSearchConfig()
    max_sources = 3
    circle_positions = [
        {
            key: rng.randrange(600)
            for key in sorted(rng.sample(range(20), rng.randint(2, 16)))
        }
        for _ in range(10)
    ]
    expected, expected_has_more = set(), set()
    for (circle, positions), other_positions in product(
        enumerate(circle_positions), circle_positions
    ):
        distances = {
            key: abs(positions[key] - other_positions[key])
            for key in positions
            if key in other_positions
        }
        sources = [
            key for key in distances if distances[key] <= 2 * config.companion_reach
        ][:max_sources]
        for key in distances:
            if (
                circle % 2
                and config.companion_distance
                <= distances[key]
                <= config.companion_reach
            ):
                expected |= {
                    (key, source, circle) for source in sources if source < key
                }
                expected_has_more |= {
                    key for source in sources[max_sources - 1 :] if source < key
                }

    rows = [
        (k, k % 3, c, len(positions), pos, pos)
        for c, positions in enumerate(circle_positions)
        for k, pos in positions.items()
    ]
    schema = (
        "key bigint, block bigint, circle bigint, holders bigint, first int, last int"
    )
    circles_df = make_df(spark, schema, rows)
    remaining_df = make_df(spark, schema, [row for row in rows if row[2] % 2])
    actual = holders.find_additional_sources(
        remaining_df, circles_df, max_sources, config
    ).collect()
    assert {row[:3] for row in actual} == expected
    assert {row.key for row in actual if row.has_more} == expected_has_more


def test_near_duplicates_across_blocks_shuffle_document_lists_once(
    spark, without_broadcasts
):
    num_copies, num_circles = 250, 60
    circles_df = make_duplicate_circles(spark, num_copies, num_circles, per_block=1)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = holders.find_additional_sources(
        circles_df, circles_df, 1, PassageSearchConfig()
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        [(key, 0) for key in range(1, num_copies)] * num_circles
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < num_circles * num_copies**2
