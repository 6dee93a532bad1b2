import random

import pytest
from tokenizers import Tokenizer

from ledgermart.llm import queries
from ledgermart.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields,
    sum_tokens_by_section,
)
from ledgermart.llm.tokenizing import read_vocabulary
from tests.llm import samples

VOCABULARY = queries.BYTE_VOCABULARY_FILE
REFERENCE_TOKENIZER = Tokenizer.from_buffer(read_vocabulary(VOCABULARY))
SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


def reference_token_counts(text: str | None, sections: list, rule: str) -> tuple:
    spans = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).offsets
    counts, n_crossing = [0] * len(sections), 0
    for start, end in spans:
        overlaps = {
            i: min(end, s.end) - max(start, s.start) for i, s in enumerate(sections)
        }
        overlapping_sections = [i for i, overlap in overlaps.items() if overlap > 0]
        sort_keys = {
            "most": lambda i: (-overlaps[i], sections[i].start),
            "first": lambda i: sections[i].start,
            "last": lambda i: -sections[i].start,
        }
        n_crossing += len(overlapping_sections) > 1
        if overlapping_sections:
            counts[min(overlapping_sections, key=sort_keys[rule])] += 1
    return len(spans), n_crossing, len(spans) - sum(counts), counts


def found_counts(row) -> tuple:
    counts = [section.n_tokens for section in row.sections]
    return row.n_tokens, row.n_crossing_tokens, row.n_outside_tokens, counts


@pytest.mark.parametrize(
    "rule, counts", [("most", [1, 2]), ("first", [2, 1]), ("last", [1, 2])]
)
def test_boundary_token_follows_attribution_rule(spark, rule, counts):
    # The tokens are "hello", " world" and " again"; the section boundary falls after "hello w".
    df = spark.createDataFrame(
        [(1, "hello world again", [("a", 0, 7), ("b", 7, 17)])], SCHEMA
    )
    assert found_counts(count_tokens(df, VOCABULARY, "parts", rule).first()) == (
        3,
        1,
        0,
        counts,
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_counts_for_random_sections_match_brute_force(spark, rule):
    rng = random.Random(1)

    def random_offset() -> int | None:
        return rng.choice(
            [None, rng.randint(-5, 90), rng.randint(0, 40), rng.randint(0, 40)]
        )

    texts = samples.EDGE_CASE_TEXTS + [
        samples.generate_sentence(12, seed) for seed in range(60)
    ]
    rows = [
        (i, t, [("s", random_offset(), random_offset()) for _ in range(i % 6)])
        for i, t in enumerate(texts)
    ]
    rows += [(-1, "no list", None), (-2, "a null section", [None])]
    for row in count_tokens(
        spark.createDataFrame(rows, SCHEMA), VOCABULARY, "parts", rule
    ).collect():
        assert all(0 <= s.start <= s.end <= len(row.text or "") for s in row.sections)
        assert found_counts(row) == reference_token_counts(row.text, row.sections, rule)


def test_counts_tokens_per_field_in_concatenated_text(spark):
    records = [("web", "hello world", "again"), ("web", None, "hello")]
    concatenated_df = concat_fields(
        spark.createDataFrame(records, ["source", "title", "body"]), ["title", "body"]
    )
    counts_df = count_tokens(concatenated_df, VOCABULARY, "sections")
    assert sorted(map(found_counts, counts_df.collect())) == [
        (2, 0, 1, [0, 1]),
        (4, 0, 1, [2, 1]),
    ]
    totals = sorted(sum_tokens_by_section(counts_df, "source").collect())
    assert totals == [("web", "body", 2, 2), ("web", "title", 2, 2)]


def test_rejects_unknown_attribution_rule(spark):
    with pytest.raises(ValueError, match="must be one of"):
        count_tokens(samples.make_documents(spark, []), VOCABULARY, rule="nearest")


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    rows = count_tokens(edge_case_df, VOCABULARY).collect()
    assert len(rows) == edge_case_df.count()
    assert all(
        row.n_tokens == len(REFERENCE_TOKENIZER.encode(row.text or "")) for row in rows
    )
    samples.assert_preserves_conflicting_columns(rows)
    assert count_tokens(samples.make_documents(spark, []), VOCABULARY).collect() == []


def test_section_token_counts_query_matches_reference_per_paragraph(
    spark, smallest_extracts
):
    rows_by_doc_id = samples.collect_by_doc_id(
        queries.section_token_counts(spark, smallest_extracts)
    )
    for doc_id, text, *_ in queries.read_documents(spark, smallest_extracts).collect():
        row = rows_by_doc_id.pop(doc_id)
        lines = [line for line in text.split("\n") if samples.words_of(line)]
        assert [text[section.start : section.end] for section in row.sections] == lines
        assert [s.name for s in row.sections] == ["opening"] + ["paragraph"] * (
            len(lines) - 1
        )
        assert found_counts(row) == reference_token_counts(text, row.sections, "most")
    assert not rows_by_doc_id
