from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermart.llm import queries
from ledgermart.llm.packing import (
    assemble_sequences,
    closest_subset_sum,
    fill_sequences,
    pack_documents,
)
from ledgermart.llm.tokenizing import read_vocabulary
from tests.llm import samples

VOCABULARY = queries.WORD_VOCABULARY_FILE
REFERENCE_TOKENIZER = Tokenizer.from_buffer(read_vocabulary(VOCABULARY))


def document_ids(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    ).tobytes()


def get_contiguous_totals(rows: list, group_col: str, offset_col: str) -> dict:
    totals = defaultdict(int)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == totals[row[group_col]] and row.length > 0
        totals[row[group_col]] += row.length
    return totals


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 7), max_size=4),
    st.integers(0, 70),
)
def test_closest_subset_sum_matches_brute_force(length_counts, capacity):
    selected = closest_subset_sum(length_counts.items(), capacity)
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    totals = (
        sum(n * length for n, length in zip(counts, length_counts))
        for counts in candidates
    )
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(length_counts)


def test_finds_exact_fit_where_first_fit_needs_extra_sequence():
    sequences = fill_sequences([5, 4, 4, 3, 2, 2], capacity=10, max_slack=10)
    lengths = [sorted(piece.length for piece in sequence) for sequence in sequences]
    assert lengths == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 50)), st.integers(0, 16))
def test_packs_each_token_once_and_only_last_sequence_may_exceed_max_slack(
    sizes, max_slack
):
    sequences = list(fill_sequences(sizes, 16, max_slack))
    packed_tokens = [
        (p.document, p.start + i) for s in sequences for p in s for i in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (d, i) for d, size in enumerate(sizes) for i in range(size)
    ]
    totals = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert all(total <= 16 for total in totals)
    assert all(total >= 16 - max_slack for total in totals[:-1])


def test_packing_is_independent_of_input_partitioning(spark):
    documents_df = samples.make_documents(
        spark, [samples.generate_sentence(5 + seed % 40, seed) for seed in range(200)]
    )
    baseline, repartitioned = (
        sorted(
            pack_documents(df, VOCABULARY, 1, capacity=64, shard_bytes=9_000).collect()
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    assert baseline == repartitioned
    assert len({row.sequence_id >> 32 for row in baseline}) > 3
    assert max(get_contiguous_totals(baseline, "sequence_id", "offset").values()) == 64


def test_assemble_sequences_concatenates_pieces_and_right_pads(spark):
    texts = ["one two three", "four"]
    pieces_df = pack_documents(
        samples.make_documents(spark, texts), VOCABULARY, 1, capacity=8
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=7, capacity=8).collect()
    assert sequence.piece_lengths == [4, 2]
    assert (
        sequence.ids
        == b"".join(map(document_ids, texts)) + np.array([7, 7], "<u4").tobytes()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    expected = Counter()
    actual = Counter()
    for row in edge_case_df.collect():
        expected[row.doc_id] += len(document_ids(row.text))
    pieces = pack_documents(edge_case_df, VOCABULARY, 1).collect()
    for piece in pieces:
        actual[piece.doc_id] += len(piece.ids)
    assert actual == expected
    assert max(get_contiguous_totals(pieces, "sequence_id", "offset").values()) == 2048
    assert (
        pack_documents(samples.make_documents(spark, []), VOCABULARY, 1).collect() == []
    )


def test_packed_sequences_query_preserves_tokens_with_little_padding(
    spark, small_extracts
):
    documents = queries.read_documents(spark, small_extracts).collect()
    token_bytes_by_doc = {
        document.doc_id: document_ids(document.text) for document in documents
    }
    pieces = queries.packed_sequences(spark, small_extracts).collect()
    for piece in pieces:
        token_bytes = token_bytes_by_doc[piece.doc_id]
        assert piece.ids_crc32 == crc32(
            token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        assert 4 * piece.doc_tokens == len(token_bytes)
    assert get_contiguous_totals(pieces, "doc_id", "start") == {
        i: len(token_bytes) // 4 for i, token_bytes in token_bytes_by_doc.items()
    }
    sequence_lengths = get_contiguous_totals(pieces, "sequence_id", "offset").values()
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
