"""Score document quality with boosted trees over text statistics.

The trees are trained on a bounded sample of labelled documents. The model is only a few kilobytes
of arrays, so scoring takes one pass over the corpus with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgermart.llm.arrays import to_list_array, from_list_array
from ledgermart.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from ledgermart.llm.measures import Measures
from ledgermart.llm.sampling import bounded_sample
from ledgermart.llm.tasks import apply_text_udf
from ledgermart.llm.texts import Texts

# Model features: raw counts, and ratios given as (numerator, denominator) pairs.
COUNT_FEATURES = ("n_words", "n_lines")
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_pauses", "n_words"),
    ("n_outcries", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_finished_lines", "n_lines"),
)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train boosted trees on the binary `quality` column of `labels`, joined on `doc_id`.

    At most `max_examples` labels are sampled, and features are computed only for their documents.
    Null labels and labels with no matching document are ignored. Duplicate ids count once, using
    the minimum label and feature vector. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = broadcast(bounded_sample(valid_labels, max_examples, "doc_id"))
    examples = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("features", apply_text_udf(_feature_lists, "array<double>", "text"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    _, values = from_list_array(examples["features"].combine_chunks())
    feature_matrix = values.reshape(-1, len(COUNT_FEATURES) + len(RATIO_FEATURES))
    targets = examples["quality"].to_numpy()
    # Floating-point sums are order-dependent, so sort to make training independent of partitioning.
    order = np.lexsort([targets, *feature_matrix.T])
    return fit_forest(feature_matrix[order], targets[order], config)


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Add `score`, the predicted probability that the document is high quality.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    treated as empty, and all features of an empty text are 0.
    """

    def score_batch(texts: Texts) -> pa.Array:
        return pa.array(forest.probabilities(features(texts)))

    return documents.withColumn("score", apply_text_udf(score_batch, "double", "text"))


def features(texts: Texts) -> np.ndarray:
    """Return a matrix with one row of `COUNT_FEATURES` and `RATIO_FEATURES` per text."""
    measures = Measures(texts)
    counts = [measures[name] for name in COUNT_FEATURES]
    return np.column_stack(
        [*counts, *(measures.ratio(*pair) for pair in RATIO_FEATURES)]
    )


def _feature_lists(texts: Texts) -> pa.ListArray:
    matrix = features(texts)
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
