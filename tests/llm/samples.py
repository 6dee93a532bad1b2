"""Synthetic documents for testing the corpus operators."""

import random
import re

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from ledgermart.llm.texts import Texts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "result",
    "edit",
    "blocks",
    "hash",
    "group",
    "shard",
    "_block",
    "_salt",
)

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  leading and trailing  ",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand\x1cseparators\x00",
    "no-break  and wide　 spaces \n next",
    "▁marks ▁▁ of the vocabulary <s> </s> <unk> <0x41> <|endoftext|>",
    "é ΟΔΟΣ İstanbul straße 语言没有空格 🙂👩‍👩‍👧 � \U0010ffff",
    "it's 'sure' 12,345.67 ...",
    "x" * 3_000,
    " " * 200 + "ab" * 300,
]

edge_case_text_strategy = st.text(
    st.sampled_from(" \n\t\r .'#|AaehilnostT1é▁语🙂") | st.characters(codec="utf-8")
)


def generate_words(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate a random word sequence that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_sentence(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_batch(texts: list[str | None]) -> Texts:
    return Texts(pa.array(texts, pa.string()))


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs=None
) -> DataFrame:
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (i, t, lang, "web", t and len(t) or 0) for i, t, lang in zip(ids, texts, langs)
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, duplicate rows and IDs, a very long text and conflicting columns."""
    text = generate_sentence(80, 1)
    rows = [
        (1, text, "en", "web", len(text)),
        (1, text, "en", "web", len(text)),
        (2, generate_sentence(60, 2), "en", None, None),
        (2, generate_sentence(60, 3), None, "web", 0),
        (3, None, None, None, None),
        (4, "", "en", "web", 0),
        (5, generate_sentence(400_000, 4), "en", "web", 0),
        (None, text, "en", "web", 0),
        (None, None, None, None, None),
    ]
    conflicting_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(rows, SCHEMA).coalesce(2).withColumns(conflicting_columns)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def assert_preserves_conflicting_columns(rows: list[Row]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
