from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm import queries
from ledgermart.llm.line_dedup import dedup_lines
from ledgermart.llm.patience import common_blocks, longest_increasing_subsequence
from tests.llm import samples


def lines(*seeds_or_lines: int | str) -> str:
    return "\n".join(
        s if isinstance(s, str) else samples.generate_sentence(8, s)
        for s in seeds_or_lines
    )


def run_line_dedup(spark, texts: list) -> list:
    return dedup_lines(samples.make_documents(spark, texts)).orderBy("doc_id").collect()


@given(st.lists(st.integers(0, 20), unique=True, max_size=8))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_common_blocks_are_equal_and_ordered_with_no_matches_in_gaps(a, b):
    blocks = [(0, 0, 0), *common_blocks(a, b), (len(a), len(b), 0)]
    for (i, j, size), (next_i, next_j, _) in pairwise(blocks):
        assert a[i : i + size] == b[j : j + size]
        assert i + size <= next_i and j + size <= next_j
        assert not set(a[i + size : next_i]) & set(b[j + size : next_j])


def test_common_blocks_prefers_unique_line_over_repeated_lines():
    assert common_blocks("X}}}", "}}}X") == [(0, 3, 1)]


def test_removes_common_blocks_from_later_document_only(spark):
    texts = [
        lines(1, 2, "", "}", 3, 4),
        lines(5, 6),
        lines(7, f"  {lines(2)}\r", "", "}", 3, 8, 6),
        lines(9, "}", 9),
        lines(3, 4, 10, 1),
    ]
    rows = run_line_dedup(spark, texts)
    assert [row.text for row in rows] == [
        *texts[:2],
        lines(7, 8),
        texts[3],
        lines(10, 1),
    ]
    assert rows[2].removed_blocks == [(1, 4, 0, 1), (6, 1, 1, 1)]
    assert [row.n_removed_lines for row in rows] == [0, 0, 5, 0, 2]


def test_keeps_only_first_occurrence_of_footer_and_frequent_text(
    spark, without_broadcasts
):
    with_footer = [
        lines(seed, "All rights reserved by the publisher") for seed in range(10, 60)
    ]
    near_duplicates = [lines(seed, 1, 2, 3, 4, 5) for seed in range(100, 400)]
    rows = run_line_dedup(spark, with_footer + near_duplicates)
    expected = [with_footer[0], *(lines(seed) for seed in range(11, 60))]
    expected += [near_duplicates[0], *(lines(seed) for seed in range(101, 400))]
    assert [row.text for row in rows] == expected


@pytest.mark.parametrize("holders", [20, 21, 3_000])
def test_removes_short_block_regardless_of_document_frequency(spark, holders):
    texts = [lines(seed, "a shared line of some length") for seed in range(holders)]
    expected = [texts[0], *(lines(seed) for seed in range(1, holders))]
    assert [row.text for row in run_line_dedup(spark, texts)] == expected


@pytest.mark.parametrize("chars", [7, 60])
def test_removes_block_whose_lines_first_occur_in_separate_documents(spark, chars):
    block = [f"line {number}".ljust(chars, ".") for number in range(10)]
    with_one_line = [lines(seed, line) for seed, line in enumerate(block)]
    with_full_block = [lines(seed, *block) for seed in range(100, 140)]
    rows = run_line_dedup(spark, with_one_line + with_full_block)
    assert [row.text for row in rows[:10]] == with_one_line
    assert rows[10].text == (with_full_block[0] if chars < 20 else lines(100))
    assert [row.text for row in rows[11:]] == [lines(seed) for seed in range(101, 140)]


def test_removes_short_lines_adjacent_to_long_line_first_seen_alone(spark):
    texts = [
        lines("{", 2, "}"),
        lines(1),
        lines(3, "{", 1, "", "}"),
        lines(4, "{", 1, "", "}", 5),
    ]
    assert run_line_dedup(spark, texts)[3].text == lines(4, 5)


def test_aligns_very_long_document_completely(spark):
    original = [
        f"line number {number} of a very long listing" for number in range(50_000)
    ]
    edited = [*original[:20_000], "changed", *original[20_001:], "added"]
    assert (
        run_line_dedup(spark, [lines(*original), lines(*edited)])[1].text
        == "changed\nadded"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    rows = dedup_lines(edge_case_df).collect()
    edited = [
        (row.doc_id, row.text, row.removed_blocks)
        for row in rows
        if row.n_removed_lines
    ]
    assert sorted(edited, key=str) == [
        (1, "", [(0, 1, 1, 0)]),
        (None, "", [(0, 1, 1, 0)]),
    ]
    assert len(rows) == edge_case_df.count()
    assert {row.text for row in rows} == {row.text for row in edge_case_df.collect()}
    samples.assert_preserves_conflicting_columns(rows)
    assert dedup_lines(samples.make_documents(spark, [])).collect() == []


def test_corpus_dedup_only_removes_lines_retained_in_earlier_documents(
    spark, small_extracts
):
    documents = queries.read_documents(spark, small_extracts).collect()
    original_lines = {
        row.doc_id: [line.strip() for line in row.text.split("\n")] for row in documents
    }
    rows = queries.repeated_lines(spark, small_extracts).collect()
    for row in rows:
        for line, size, source_id, source_line in row.removed_blocks:
            source_block = original_lines[source_id][source_line : source_line + size]
            assert (
                source_id < row.doc_id
                and original_lines[row.doc_id][line : line + size] == source_block
            )
    remaining_lines = {line.strip() for row in rows for line in row.text.split("\n")}
    assert remaining_lines >= {
        line for content in original_lines.values() for line in content if line
    }
    texts = [row.text for row in rows if len(row.text) > 200]
    assert len(rows) == len(original_lines) and len(set(texts)) == len(texts)
