from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat

from ledgermart.llm.measures import MEASURES, Measures
from ledgermart.llm.tasks import iter_block_slices, apply_arrow_udf
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    edge_case_text_strategy,
    words_of,
)

repetitive_text = st.lists(
    st.sampled_from(["a", "b", "- c.", " ", " ", "\n", "a long word"])
).map("".join)


def reference_measures(text: str) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_pauses": sum(c in ".,;:" for c in text),
        "n_outcries": sum(c in "!?" for c in text),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdecimal, text)),
        "n_short_words": sum(len(word.encode()) <= 3 for word in words),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(words_of(line)[0][0] in "-*+" for line in lines),
        "n_finished_lines": sum(words_of(line)[-1][-1] in ".!?\"')" for line in lines),
    }


def assert_measures(texts: list) -> None:
    measures = Measures(make_text_batch(texts))
    for index, text in enumerate(texts):
        assert {name: measures[name][index] for name in MEASURES} == reference_measures(
            text or ""
        )


@settings(deadline=None)
@given(st.lists(edge_case_text_strategy | repetitive_text | st.none(), max_size=6))
def test_measures_match_reference_for_arbitrary_texts(texts):
    assert_measures(texts)


def test_measures_match_reference_for_edge_case_texts():
    assert_measures(EDGE_CASE_TEXTS)


@settings(deadline=None)
@given(st.lists(st.text("ab\x00 ", max_size=60), max_size=5), st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    batch = make_text_batch(texts)
    hashes = batch.window_hashes(batch.windows(window_size, or_whole=True)).tolist()
    windows = [
        tuple(words[i : i + window_size])
        for words in filter(None, map(words_of, texts))
        for i in range(max(len(words) - window_size + 1, 1))
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_block_slices_cover_all_rows_without_splitting_any():
    values = pa.array(["aaa", None, "b" * 20, "", "cc", "dd"])
    blocks = [
        values[block_slice].to_pylist() for block_slice in iter_block_slices(values, 5)
    ]
    assert blocks == [["aaa", None, "b" * 20], ["", "cc"], ["dd"]]


def test_arrow_batch_size_is_capped_unless_set_in_session_config(spark, configure):
    def get_max_batch_bytes() -> int:
        text_col = concat(col("id").cast("string"), repeat(lit("x"), 10_000))
        batch_bytes_col = apply_arrow_udf(
            lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint", text_col
        )
        return spark.range(0, 1_500, 1, 1).agg(F.max(batch_bytes_col)).first()[0]

    assert 4_000_000 < get_max_batch_bytes() < 5_000_000
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "32m"})
    assert get_max_batch_bytes() > 15_000_000
