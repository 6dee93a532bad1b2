import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermart.llm import queries, tokenizing
from ledgermart.llm.tokenizing import TextEncoder, read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    generate_sentence,
    edge_case_text_strategy,
)


def build_vocabulary_variant(**overrides) -> bytes:
    return json.dumps(
        json.loads(read_vocabulary(queries.BYTE_VOCABULARY_FILE)) | overrides
    ).encode()


VOCABULARIES = {
    "words": read_vocabulary(queries.WORD_VOCABULARY_FILE),
    "bytes": read_vocabulary(queries.BYTE_VOCABULARY_FILE),
    "marked_start": build_vocabulary_variant(
        normalizer={"type": "Prepend", "prepend": "^"}
    ),
}


@pytest.fixture(scope="module", params=VOCABULARIES)
def both(request) -> tuple[TextEncoder, Tokenizer]:
    vocabulary_bytes = VOCABULARIES[request.param]
    return TextEncoder(vocabulary_bytes), Tokenizer.from_buffer(vocabulary_bytes)


def assert_same_tokens(encoder: TextEncoder, reference: Tokenizer, texts: list) -> None:
    (offsets, ids), spans, char_offset = (
        encoder.ids(make_text_batch(texts)),
        encoder.spans(make_text_batch(texts)),
        0,
    )
    assert spans.offsets.tolist() == offsets.tolist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = reference.encode(text or "", add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids
        actual_spans = zip(
            spans.starts[start:end] - char_offset, spans.ends[start:end] - char_offset
        )
        assert list(actual_spans) == expected.offsets
        char_offset += len(text or "")


def test_encoder_matches_reference_for_edge_case_texts(both):
    assert_same_tokens(*both, EDGE_CASE_TEXTS)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(edge_case_text_strategy, max_size=5))
def test_encoder_matches_reference_for_arbitrary_texts(both, texts):
    assert_same_tokens(*both, texts)


def test_word_cache_eviction_does_not_change_tokens(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in (1, 2, 1, 3, 2):
        assert_same_tokens(*both, [generate_sentence(3_000, seed)])
