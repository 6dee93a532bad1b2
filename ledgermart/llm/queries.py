"""Predefined queries that run each corpus operator on a directory of Parquet tables.

The directory contains `documents`, plus `labels` and `embeddings` for the queries that need them.
Vocabulary files are looked up in `$TOKENIZER_DIR`. The SQL constants are brute-force reference
implementations for DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from ledgermart.llm.corpus import spread
from ledgermart.llm.language_id import identify_languages, train_language_model
from ledgermart.llm.line_dedup import dedup_lines
from ledgermart.llm.near_dedup import MinHashConfig, near_duplicate_groups
from ledgermart.llm.packing import pack_documents
from ledgermart.llm.piece_encoding import encode_and_verify
from ledgermart.llm.quality_classifier import score_quality, train_classifier
from ledgermart.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS, apply_rules
from ledgermart.llm.substring_dedup import dedup_passages
from ledgermart.llm.token_counts import count_tokens
from ledgermart.llm.tokenizing import TOKEN_ID_DTYPE
from ledgermart.llm.top_k_search import quantize, find_top_k_matches

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, coalesce(list_sum(
        list_transform(list_zip(q.weights, v.weights), lambda pair: pair[1] * pair[2])
    ), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    return encode_and_verify(
        spread(read_documents(spark, data_dir)), PIECE_MODEL_FILE
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "matches_library",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches for every 100th embedding, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    items = embeddings.select("vec_id", quantize("embedding", 1024)).toDF(
        "id", "vector"
    )
    queries = items.where(col("id") % 100 == 0)
    return find_top_k_matches(queries, items, 10, skip_own_id=True).withColumnRenamed(
        "item_id", "vec_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return dedup_passages(read_documents(spark, data_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = spread(read_documents(spark, data_dir))
    held_out = _fold_id(3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(documents, train_classifier(documents, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each chunk."""
    return pack_documents(
        read_documents(spark, data_dir), WORD_VOCABULARY_FILE, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words=4)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per paragraph."""
    documents = spread(read_documents(spark, data_dir).select("doc_id", "text"))
    return count_tokens(documents, BYTE_VOCABULARY_FILE).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a flag for short or repetitive text, and `kept`."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = apply_rules(
        spread(read_documents(spark, data_dir)), report=count_columns
    )
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a fifth of the documents from training."""
    documents = spread(read_documents(spark, data_dir))
    held_out = _fold_id(5) == 0
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
