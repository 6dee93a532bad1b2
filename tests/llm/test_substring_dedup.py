import random
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm import queries, substring_dedup
from ledgermart.llm.chaining import (
    Anchor,
    chain_scores,
    build_chains,
    extend,
    extension_bounds,
)
from ledgermart.llm.seeds import PassageSearchConfig
from ledgermart.llm.substring_dedup import dedup_passages
from ledgermart.session import overridden
from ledgermart.sources.scratch import ScratchFolder
from tests.builders import count_stored_rows
from tests.llm import samples
from tests.llm.samples import generate_words

anchor_lists = st.lists(
    st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 8))
)


def edit_distance(a: str, b: str) -> int:
    @cache
    def prefix_distance(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        substitution_cost = prefix_distance(i - 1, j - 1) + (a[i - 1] != b[j - 1])
        return min(
            substitution_cost,
            prefix_distance(i - 1, j) + 1,
            prefix_distance(i, j - 1) + 1,
        )

    return prefix_distance(len(a), len(b))


def run_passage_dedup(
    spark, word_lists: list[list[str]], config=PassageSearchConfig()
) -> list:
    documents_df = samples.make_documents(
        spark, [" ".join(words) for words in word_lists]
    )
    return dedup_passages(documents_df, config).orderBy("doc_id").collect()


def assert_every_exact_repeat_is_found(
    word_lists: list[list[str]], rows: list, window_size: int
) -> None:
    seen_windows = set()
    for words, row in zip(word_lists, rows, strict=True):
        windows = [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        matched_positions = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        for window in seen_windows.intersection(windows):
            assert matched_positions.issuperset(
                range(windows.index(window), windows.index(window) + window_size)
            )
        duplicate_positions = {
            i + k
            for i, window in enumerate(windows)
            if window in seen_windows
            for k in range(window_size)
        }
        assert (
            len(words) - len(samples.words_of(row.text))
            == row.n_removed_words
            >= len(duplicate_positions)
        )
        seen_windows.update(windows)


@given(anchor_lists.map(sorted))
def test_chain_scores_match_brute_force(anchors):
    expected = []
    for anchor in anchors:
        gaps = [
            (anchor[0] - a[0] - a.length, anchor[1] - a[1] - a.length) for a in anchors
        ]
        candidate_scores = [
            score - 0.25 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(anchor.length + max([0, *candidate_scores]))
    assert chain_scores(anchors, 0.25)[0] == expected
    assert sorted(sum(build_chains(anchors, 0.25), [])) == list(range(len(anchors)))


@settings(deadline=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7))
def test_extend_finds_optimal_prefix_alignment(a, b):
    prefix_lengths = [(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1)]
    best_score = max(
        (i + j) / 2 - 2 * edit_distance(a[:i], b[:j]) for i, j in prefix_lengths
    )
    i, j, edits = extend(a, b, words_per_edit=2)
    assert (
        edits == edit_distance(a[:i], b[:j]) and (i + j) / 2 - 2 * edits == best_score
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", max_size=40), st.text("ab", max_size=40), st.sampled_from([2, 2.5, 5])
)
def test_extension_bound_never_underestimates_length(a, b, words_per_edit):
    sequences = (np.array(list(text)) for text in (a, b))
    spans = np.c_[[0, 0, len(a), len(b)]]
    (bound,) = extension_bounds(*sequences, spans, 12, words_per_edit)
    assert bound >= min(extend(a, b, words_per_edit)[0], 12)


def test_removes_long_periodic_run_without_one_row_per_seed(spark, monkeypatch):
    row_counts = []
    original_store = ScratchFolder.store

    def spy_store(folder, df):
        stored_df = original_store(folder, df)
        row_counts.append(count_stored_rows(stored_df))
        return stored_df

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    rows = run_passage_dedup(
        spark, [generate_words(30, seed) + ["la", "di"] * 400 for seed in (1, 2)]
    )
    assert [row.n_removed_words for row in rows] == [0, 800]
    assert max(row_counts) < 800


def test_periodic_runs_below_min_length_do_not_cause_row_explosion(spark, monkeypatch):
    row_counts = []
    original_store = ScratchFolder.store

    def spy_store(folder, df):
        stored_df = original_store(folder, df)
        row_counts.append(count_stored_rows(stored_df))
        return stored_df

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    lengths = [45] * 10 + [55] * 2
    rows = run_passage_dedup(
        spark, [generate_words(30, seed) + ["la"] * n for seed, n in enumerate(lengths)]
    )
    assert [row.n_removed_words for row in rows] == [0] * 11 + [55]
    assert max(row_counts) < len(lengths) ** 2


def test_filters_seed_occurrences_against_removed_passages_in_batches(
    spark, monkeypatch
):
    row_counts = []
    original_uncut_places = substring_dedup.uncut_places

    def spy_uncut_places(occurrences_df, passages_df):
        row_counts.append(occurrences_df.count())
        return original_uncut_places(occurrences_df, passages_df)

    monkeypatch.setattr(substring_dedup, "uncut_places", spy_uncut_places)
    monkeypatch.setattr(substring_dedup, "_PLACE_BYTES_PER_PART", 25_000, raising=False)
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        rows = run_passage_dedup(
            spark,
            [
                generate_words(9, 100 + n) + generate_words(60, n // 2)
                for n in range(40)
            ],
        )
    assert [row.n_removed_words for row in rows] == [0, 60] * 20
    assert max(row_counts) < sum(row_counts) == 40


def test_shuffles_in_batches_and_aligns_only_documents_with_shared_seeds(
    spark, monkeypatch
):
    shuffled_counts, aligned_counts = [], []
    original_shared_places = substring_dedup.shared_places
    original_align = substring_dedup.align

    def spy_shared_places(documents, *args):
        shuffled_counts.append(documents.count())
        return original_shared_places(documents, *args)

    def spy_align(regions, documents, *args, **kwargs):
        aligned_counts.append(documents.count())
        return original_align(regions, documents, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "shared_places", spy_shared_places)
    monkeypatch.setattr(substring_dedup, "align", spy_align)
    monkeypatch.setattr(substring_dedup, "_WORDS_PER_PART", 700)
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        rows = run_passage_dedup(
            spark,
            [
                generate_words(9, 100 + n) + generate_words(60, n % 35)
                for n in range(40)
            ],
        )
    assert [row.n_removed_words for row in rows] == [0] * 35 + [60] * 5
    assert max(shuffled_counts) < sum(shuffled_counts) == 40
    assert aligned_counts == [10]


def test_removes_50_word_duplicates_and_keeps_49_word_duplicates(spark):
    shared = generate_words(50, 0)
    prefix = generate_words(30, 1)
    suffix = generate_words(30, 2)
    word_lists = [
        generate_words(20, 3) + shared,
        prefix + shared + suffix + shared,
        shared[1:] + generate_words(20, 4),
    ]
    first, second, third = run_passage_dedup(spark, word_lists)
    assert (first.text, first.passages) == (" ".join(word_lists[0]), [])
    assert second.text == f"{' '.join(prefix)}  {' '.join(suffix)} "
    assert (second.n_removed_words, second.passages) == (100, [(30, 80, 0, 20, 70, 0)])
    assert third.text == " ".join(word_lists[2])


def test_finds_edited_and_reordered_passages_with_edit_counts(spark):
    source = generate_words(400, 0)
    edited = (
        source[:30]
        + ["new"]
        + source[31:60]
        + source[62:90]
        + ["extra"]
        + source[90:130]
    )
    word_lists = [
        source,
        generate_words(10, 1) + edited + generate_words(10, 2),
        source[300:] + source[150:250],
    ]
    _, edited_row, reordered_row = run_passage_dedup(spark, word_lists)
    assert edited_row.passages == [(10, 139, 0, 0, 130, 4)]
    assert samples.words_of(edited_row.text) == generate_words(10, 1) + generate_words(
        10, 2
    )
    assert reordered_row.passages == [
        (0, 100, 0, 300, 400, 0),
        (100, 200, 0, 150, 250, 0),
    ]


def test_fuzzy_dedup_covers_brute_force_seed_and_extend_matches(spark, monkeypatch):
    monkeypatch.setattr(
        "ledgermart.llm.substring_dedup._WORDS_PER_PART", 20_000, raising=False
    )
    rng, word_lists, expected = random.Random(3), [], []
    for seed in range(200):
        source = generate_words(rng.randint(55, 70), seed)
        edited = []
        step = 5 + seed % 6
        for index, word in enumerate(source):
            new_word = f"edit{seed}.{index}"
            if seed < 60:
                edited.append(new_word if index % step == step - 1 else word)
            else:
                edited += (
                    rng.choice([[], [new_word], [new_word, word]])
                    if rng.random() < 0.17
                    else [word]
                )
        expected_positions = set()
        for i, j in product(range(len(edited) - 5), range(len(source) - 5)):
            if edited[i : i + 6] == source[j : j + 6] or seed < 60 and i == j == 0:
                start = i - extend(edited[:i][::-1], source[:j][::-1], 5)[0]
                end = i + extend(edited[i:], source[j:], 5)[0]
                expected_positions.update(
                    range(start, end) if end - start >= 50 else ()
                )
        assert expected_positions or seed >= 60
        word_lists += [source, edited]
        expected += [set(), expected_positions]
    rows = run_passage_dedup(spark, word_lists)
    actual = [{i for p in row.passages for i in range(p.start, p.end)} for row in rows]
    assert not any(actual[::2])
    assert (
        sum(
            not expected_positions <= actual_positions
            for expected_positions, actual_positions in zip(expected, actual)
        )
        == 0
    )


def test_finds_frequent_passage_despite_earlier_partial_copies(
    spark, without_broadcasts
):
    shared = generate_words(55, 0)
    partial_copies = [
        shared[:45] + generate_words(20, 1),
        generate_words(20, 2) + shared[10:],
    ]
    full_copies = [generate_words(9, seed) + shared for seed in range(10, 410)]
    rows = run_passage_dedup(spark, partial_copies + full_copies)
    assert [row.n_removed_words for row in rows] == [0, 0, 0] + [55] * 399


def test_overlapping_partial_copies_do_not_cause_row_explosion(spark, monkeypatch):
    row_counts = []
    original_store = ScratchFolder.store

    def spy_store(folder, df):
        stored_df = original_store(folder, df)
        row_counts.append(count_stored_rows(stored_df))
        return stored_df

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    shared = generate_words(55, 0)
    partial_copies = [
        generate_words(20, 1 + start) + shared[start : start + 45]
        for start in range(11)
    ]
    full_copies = [generate_words(9, seed) + shared for seed in range(100, 160)]
    rows = run_passage_dedup(spark, partial_copies + full_copies)
    assert [row.n_removed_words for row in rows] == [0] * 12 + [55] * 59
    assert max(row_counts) < len(rows) ** 2


def test_finds_multiple_edited_copies_despite_many_partial_copies(spark):
    shared = generate_words(55, 0)
    partial_copies = [
        generate_words(20, seed) + (shared[:45] if seed % 2 else shared[10:])
        for seed in range(1, 81)
    ]
    full_copies = [generate_words(9, seed) + shared for seed in range(100, 300)]
    edited_a, edited_b = (
        [*shared[:index], "changed", *shared[index + 1 :]] for index in (27, 25)
    )
    rows = run_passage_dedup(
        spark,
        [*partial_copies, *full_copies, edited_a + generate_words(200, 400) + edited_b],
    )
    assert [row.n_removed_words for row in rows] == [0] * 81 + [55] * 199 + [110]


def test_finds_passage_despite_earlier_partial_copies_in_same_document(spark):
    shared = generate_words(55, 0)
    edited = [*shared[:27], "changed", *shared[28:]]
    word_lists = [
        shared[:45]
        + generate_words(200, seed)
        + shared[10:]
        + generate_words(200, seed + 1)
        + full_passage
        for seed, full_passage in ((1, shared), (3, edited))
    ]
    assert run_passage_dedup(spark, word_lists)[1].passages == [
        (490, 545, 0, 490, 545, 1)
    ]


def test_finds_all_exact_duplicates_among_nested_excerpts_and_periodic_runs(spark):
    rng = random.Random(1)
    word_lists = [generate_words(60, 0)]
    for seed in range(1, 150):
        words = []
        for segment in range(rng.randint(1, 5)):
            source = rng.choice(word_lists)
            start = rng.randrange(30)
            periodic_run = rng.choice(
                [["la"], ["la", "di"], ["di", "da", "da"]]
            ) * rng.randint(2, 25)
            excerpt = source[start : start + rng.randint(5, 30)]
            words += rng.choice(
                [excerpt, excerpt, periodic_run, generate_words(8, 10 * seed + segment)]
            )
        word_lists.append(words)
    rows = run_passage_dedup(spark, word_lists, PassageSearchConfig(min_words=14))
    assert_every_exact_repeat_is_found(word_lists, rows, 14)


def test_rejects_config_that_cannot_guarantee_a_shared_seed():
    with pytest.raises(ValueError, match="share a seed"):
        PassageSearchConfig(words_per_edit=1.5)


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    rows = dedup_passages(edge_case_df).collect()
    modified_rows = [
        (row.doc_id, row.text, *row.passages) for row in rows if row.n_removed_words
    ]
    full_passage = (0, 80, 1, 0, 80, 0)
    assert sorted(modified_rows, key=str) == [
        (1, "", full_passage),
        (None, "", full_passage),
    ]
    assert len(rows) == edge_case_df.count()
    assert {row.text for row in rows} == {row.text for row in edge_case_df.collect()}
    samples.assert_preserves_conflicting_columns(rows)
    assert dedup_passages(samples.make_documents(spark, [])).collect() == []


def test_repeated_passages_query_removes_exact_duplicates_without_false_positives(
    spark, small_extracts
):
    documents = (
        queries.read_documents(spark, small_extracts).orderBy("doc_id").collect()
    )
    words_by_doc_id = {row.doc_id: samples.words_of(row.text) for row in documents}
    rows = queries.repeated_passages(spark, small_extracts).orderBy("doc_id").collect()
    assert_every_exact_repeat_is_found(list(words_by_doc_id.values()), rows, 50)
    for document, row in zip(documents, rows):
        assert row.passages or row.text == document.text
        for start, end, source_id, source_start, source_end, edits in row.passages:
            source_words = set(words_by_doc_id[source_id][source_start:source_end])
            assert source_id < row.doc_id and end - start >= max(50, 4 * edits)
            assert (
                sum(
                    word not in source_words
                    for word in words_by_doc_id[row.doc_id][start:end]
                )
                <= edits
            )
