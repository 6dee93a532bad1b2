from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgermart.llm import queries
from ledgermart.llm.piece_encoding import PieceModel, decode, encode, encode_and_verify
from ledgermart.llm.tokenizing import unpack_token_ids, read_vocabulary
from tests.llm import samples

MODEL_BYTES = read_vocabulary(queries.PIECE_MODEL_FILE)
MODEL = PieceModel(MODEL_BYTES)
LIBRARY = SentencePieceProcessor(model_proto=MODEL_BYTES)

OPTIONS = ["no prefix", "collapsed spaces", "character map", "no bytes", "user pieces"]
USER_PIECES = ["<turn>", "<turn>>", "[a|b]", "e▁t"]


def build_model_variant(options: list[str]) -> bytes:
    proto = ModelProto.FromString(MODEL_BYTES)
    proto.normalizer_spec.add_dummy_prefix = "no prefix" not in options
    proto.normalizer_spec.remove_extra_whitespaces = "collapsed spaces" in options
    if "character map" in options:
        normalizer_bytes = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        character_map = ModelProto.FromString(
            normalizer_bytes
        ).normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.precompiled_charsmap = character_map
    if "no bytes" in options:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[
            LIBRARY.piece_to_id("<0x00>") : LIBRARY.piece_to_id("<0xFF>") + 1
        ]
    for piece in USER_PIECES if "user pieces" in options else []:
        proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    return proto.SerializeToString()


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        samples.edge_case_text_strategy
        | st.text("ethni", min_size=45)
        | st.text(" a="),
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(texts):
    actual = MODEL.encode(samples.make_text_batch(texts)).to_pylist()
    assert actual == [as_bytes(reference_token_ids(text)) for text in texts]


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece():
    texts = [f"a{' ' * count}b{' ' * count}" for count in range(70)]
    assert all(
        MODEL.round_trip(samples.make_text_batch(texts))
        .field("matches_library")
        .to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999), max_size=8), max_size=4
    )
)
@example([[197, 1, 131]])
def test_decode_matches_sentencepiece(id_sequences):
    actual = MODEL.decode(
        pa.array(map(as_bytes, id_sequences), pa.binary())
    ).to_pylist()
    assert actual == [LIBRARY.decode(ids) if ids else "" for ids in id_sequences]


@pytest.mark.parametrize(
    "options", [*([option] for option in OPTIONS), OPTIONS[1:], OPTIONS]
)
def test_respects_model_options(options):
    model_bytes = build_model_variant(options)
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    fragment_strategy = (
        st.sampled_from([*USER_PIECES, " ", "  ", "ﬁ①", "🙂🙂"])
        | samples.edge_case_text_strategy
    )
    id_strategy = st.sampled_from(
        [0, 1, 35, *reference.piece_to_id(["▁", "▁▁", "▁a", *USER_PIECES])]
    )

    @settings(deadline=None, max_examples=60)
    @example(samples.EDGE_CASE_TEXTS, [1])
    @given(
        st.lists(st.lists(fragment_strategy).map("".join), max_size=4),
        st.lists(id_strategy, min_size=1),
    )
    def assert_matches_reference(texts, ids):
        assert all(
            model.round_trip(samples.make_text_batch(texts))
            .field("matches_library")
            .to_pylist()
        )
        assert (
            model.decode(pa.array([as_bytes(ids)] * 2)).to_pylist()
            == [reference.decode(ids)] * 2
        )

    assert_matches_reference()


def test_rejects_unsupported_model(spark, tmp_path):
    proto = ModelProto.FromString(MODEL_BYTES)
    proto.trainer_spec.treat_whitespace_as_suffix = True
    (tmp_path / "edited.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="puts spaces after words"):
        encode("text", str(tmp_path / "edited.model"))


def test_encode_decode_round_trip(spark):
    ids_col = encode("text", queries.PIECE_MODEL_FILE)
    result_df = samples.make_documents(spark, samples.EDGE_CASE_TEXTS).select(
        "text", unpack_token_ids(ids_col), decode(ids_col, queries.PIECE_MODEL_FILE)
    )
    for text, actual_ids, decoded in result_df.collect():
        assert actual_ids == reference_token_ids(text)
        assert decoded == (text or "").replace("▁", " ")


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    rows = encode_and_verify(edge_case_df, queries.PIECE_MODEL_FILE).collect()
    assert len(rows) == edge_case_df.count()
    assert all(row.matches_library and row.decoded == (row.text or "") for row in rows)
    samples.assert_preserves_conflicting_columns(rows)
    assert (
        encode_and_verify(
            samples.make_documents(spark, []), queries.PIECE_MODEL_FILE
        ).collect()
        == []
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("select 1 as doc_id, cast(X'61FF62' as string) as text")
    assert (
        encode_and_verify(malformed_df, queries.PIECE_MODEL_FILE).first().decoded
        == "a�b"
    )


def test_round_trip_query_digests_match_reference(spark, small_extracts):
    rows_by_doc_id = samples.collect_by_doc_id(
        queries.piece_round_trip(spark, small_extracts)
    )
    for document in queries.read_documents(spark, small_extracts).collect():
        ids = reference_token_ids(document.text)
        digests = [
            sha256(payload).hexdigest()
            for payload in (as_bytes(ids), LIBRARY.decode(ids).encode())
        ]
        assert rows_by_doc_id.pop(document.doc_id)[1:] == (len(ids), *digests, True)
    assert not rows_by_doc_id
