"""Identify each document's languages and their shares (after Lui, Lau and Baldwin, 2014).

A document is modelled as a mixture in which each word is drawn from one language. A word's
likelihood in a language comes from its letter n-grams. Expectation-maximisation (EM) estimates the
mixture weights, and a language is selected only if it raises the log likelihood by more than a
penalty. A background component with a uniform n-gram distribution absorbs words from languages
the model was not trained on.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from ledgermart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from ledgermart.llm.corpus import with_struct_fields
from ledgermart.llm.tasks import (
    BLOCK_BYTES,
    iter_block_slices,
    apply_text_udf,
    prepare_workers,
    sanitize_text,
)
from ledgermart.llm.texts import Texts, character_table

UNDETERMINED = "und"

# The model stores one float per language and bucket, so these two limits cap it at 128 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EM_ITERATIONS = 6

# Cap on a single word's log-likelihood ratio between any two languages, in nats.
_MAX_WORD_EVIDENCE = 12.0

# The block size is reduced above this many languages, since each word needs a float per language.
_LANGUAGES_PER_FULL_BLOCK = 8

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram bucket log odds relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_odds: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train an n-gram model on all documents with a non-null `lang`, including duplicate rows.

    Counts are pre-aggregated per task and then summed, so a dominant language causes no skew.
    """
    labelled = documents.where(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for block in iter_block_slices(texts):
                    counts[languages.index(language.as_py())] += _WordNgrams(
                        texts[block]
                    ).gram_counts()
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], ["cell", "count"])

    prepare_workers(documents.sparkSession)
    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, count double")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Witten-Bell smoothing: estimate the mass of unseen n-grams from the number of distinct ones.
    unseen_weight = (
        np.count_nonzero(counts, axis=1, keepdims=True).astype(np.float32) + 1
    )
    odds = (counts * _BUCKETS + unseen_weight) / (
        counts.sum(axis=1, keepdims=True) + unseen_weight
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(languages, np.log(priors), np.log(odds))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add the primary language `lang_pred`, its `score`, and all `languages` with their shares.

    The score, from 0 to 1, is the primary language's share of the words times the confidence that
    it was not confused with an unselected language. Each additional language must improve the log
    likelihood by `penalty` times the log of the word count. Ties go to the language that sorts
    first.

    Each row is scored independently on its full text. Texts that are null or contain no letters
    get "und" with score 0 and no languages, as does every text if the model is empty.
    """
    return with_struct_fields(documents, _language_id_column(model, penalty))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    penalty: float = 2.0,
) -> DataFrame:
    """Keep documents scoring at least `min_score`, or all with a letter if the model is empty."""
    if not model.languages:
        return documents.where(sanitize_text("text").rlike(r"\p{L}"))
    return documents.where(_language_id_column(model, penalty)["score"] >= min_score)


def fit_mixture_weights(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    iterations: int = _EM_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the mixture `weights` with EM and return them with each text's log likelihood.

    Both matrices have one row per component; `likelihoods` has one column per word and `weights`
    one per text. A weight of 0 stays 0.
    """
    word_counts = np.diff(offsets)
    for _ in range(iterations):
        responsibilities = likelihoods * np.repeat(weights, word_counts, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        weights = (segment_sums(responsibilities, offsets) / word_counts).astype(
            np.float32
        )
    mixture_likelihoods = (likelihoods * np.repeat(weights, word_counts, axis=1)).sum(
        axis=0
    )
    return weights, segment_sums(np.log(mixture_likelihoods).astype(float), offsets)


class _WordNgrams:
    """The lower-cased words of a block, with n-grams computed once per distinct word."""

    def __init__(self, array: pa.Array) -> None:
        texts = Texts(array)
        self.offsets = texts.words.offsets
        word_bounds = np.append(texts.words.starts, len(texts.data))
        encoded = (
            pack_binary(word_bounds, texts.data).view(pa.string()).dictionary_encode()
        )
        self.indices = encoded.indices.to_numpy()
        vocabulary = Texts(
            pc.binary_join_element_wise(pc.utf8_lower(encoded.dictionary), "", " ")
        )
        self._bounds, characters = vocabulary.characters
        self._is_letter = character_table(np.strings.isalpha)[characters]
        self._characters = np.where(self._is_letter, characters, np.uint32(ord(" ")))

    def has_letter(self) -> np.ndarray:
        """Return whether each distinct word contains a letter."""
        return segment_sums(self._is_letter, self._bounds) > 0

    def gram_counts(self) -> np.ndarray:
        """Count the block's n-gram occurrences per hash bucket."""
        frequencies = np.repeat(
            np.bincount(self.indices), np.diff(self._bounds)
        ).astype(float)
        return sum(
            np.bincount(buckets, frequencies, _BUCKETS + 1) for buckets in self._grams()
        )[:-1]

    def log_odds(self, model: LanguageModel) -> np.ndarray:
        """Return log odds per language (row) and distinct word, averaged over n-gram lengths."""
        ngrams = [buckets.astype(np.intp) for buckets in self._grams()]
        by_language = [
            segment_sums(sum(table.take(buckets) for buckets in ngrams), self._bounds)
            for table in (np.pad(row, (0, 1)) for row in model.log_odds)
        ]
        return np.array(by_language) / _MAX_NGRAM_LENGTH

    def _grams(self) -> Iterator[np.ndarray]:
        """Yield, for each n-gram length, the hash bucket of the n-gram ending at each character.

        Non-letters are boundaries and may appear only at the start or end of an n-gram. Positions
        with no valid n-gram get the sentinel bucket `_BUCKETS`.
        """
        padding = _MAX_NGRAM_LENGTH - 1
        characters = np.pad(self._characters, (padding, 0), constant_values=ord(" "))
        is_letter = np.pad(self._is_letter, (padding, 0))
        hashes, interior_is_alpha = np.uint32(0), np.True_
        for lag in range(_MAX_NGRAM_LENGTH):
            starts = slice(padding - lag, len(characters) - lag)
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[starts]
            ) * _NGRAM_HASH_MULTIPLIER
            is_valid = (
                interior_is_alpha if lag > 1 else self._is_letter | is_letter[starts]
            )
            yield np.where(is_valid, hashes >> (32 - _BUCKET_BITS), np.uint32(_BUCKETS))
            if lag:
                interior_is_alpha = interior_is_alpha & is_letter[starts]


def _language_id_column(model: LanguageModel, penalty: float) -> Column:
    block_divisor = max(len(model.languages) // _LANGUAGES_PER_FULL_BLOCK, 1)
    return apply_text_udf(
        lambda texts: _identify_batch(texts, model, penalty),
        _RESULT_SCHEMA,
        "text",
        block_bytes=BLOCK_BYTES // block_divisor,
    )


def _identify_batch(
    texts: Texts, model: LanguageModel, penalty: float
) -> pa.StructArray:
    n_languages = len(model.languages)
    words = _WordNgrams(texts.array)
    has_letter = words.has_letter()[words.indices]
    word_counts = segment_sums(has_letter, words.offsets)
    primary = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), n_languages))
    if n_languages and (has_words := word_counts > 0).any():
        log_odds = np.pad(words.log_odds(model), ((0, 1), (0, 0)))
        log_odds = np.maximum(log_odds - log_odds.max(axis=0), -_MAX_WORD_EVIDENCE)
        log_odds = log_odds.take(words.indices[has_letter], axis=1)
        predictions = _score_languages(
            log_odds,
            sizes_to_offsets(word_counts[has_words]),
            model.log_priors,
            penalty,
        )
        primary[has_words], scores[has_words], shares[has_words] = predictions

    labels = pa.array([*model.languages, UNDETERMINED])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    detected = to_struct_array(
        lang=labels.take(order[shares > 0]), share=shares[shares > 0]
    )
    languages = to_list_array(sizes_to_offsets((shares > 0).sum(axis=1)), detected)
    return to_struct_array(
        lang_pred=labels.take(primary), score=scores, languages=languages
    )


def _score_languages(
    word_log_likelihoods: np.ndarray,
    offsets: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each text's primary language, score and shares from its word log likelihoods."""
    text_log_likelihoods = segment_sums(word_log_likelihoods, offsets).astype(float)
    posterior = text_log_likelihoods + np.append(log_priors, log_priors.min())[:, None]
    weights = _select_mixture_components(
        np.exp(word_log_likelihoods),
        offsets,
        text_log_likelihoods,
        posterior.argmax(axis=0),
        penalty,
    )

    shares = weights[:-1]
    doc_idx = np.arange(weights.shape[1])
    primary = np.where(
        shares.any(axis=0), shares.argmax(axis=0), posterior[:-1].argmax(axis=0)
    )
    unselected_log_odds = np.where(
        weights > 0, -np.inf, posterior - posterior[primary, doc_idx]
    )
    confidence = np.exp(-np.logaddexp.reduce(unselected_log_odds, axis=0, initial=0))
    return primary, np.minimum(shares[primary, doc_idx] * confidence, 1), shares.T


def _select_mixture_components(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    text_log_likelihoods: np.ndarray,
    initial: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Select each text's mixture components by greedy forward selection and return their weights.

    Starts from the `initial` component and tries the rest by descending weight in the full mixture.
    """
    word_counts = np.diff(offsets)
    doc_idx = np.arange(len(initial))
    full_weights, full_loglik = fit_mixture_weights(
        likelihoods, offsets, np.ones(text_log_likelihoods.shape, np.float32)
    )
    weights = np.zeros_like(full_weights)
    loglik = text_log_likelihoods[initial, doc_idx]
    weights[initial, doc_idx] = 1
    min_gain = penalty * np.log(word_counts + 1)

    for candidate in np.argsort(-full_weights, axis=0, kind="stable"):
        can_improve = (full_loglik - loglik > min_gain) & (
            full_weights[candidate, doc_idx] * word_counts >= 0.5
        )
        active = np.flatnonzero(can_improve & (weights[candidate, doc_idx] == 0))
        trial_weights = weights[:, active]
        trial_weights[candidate[active], np.arange(len(active))] = full_weights[
            candidate[active], active
        ]
        active_likelihoods = likelihoods.take(
            concat_ranges(offsets[active], word_counts[active]), axis=1
        )
        new_weights, new_loglik = fit_mixture_weights(
            active_likelihoods, sizes_to_offsets(word_counts[active]), trial_weights
        )
        accepted = new_loglik - loglik[active] > min_gain[active]
        weights[:, active[accepted]], loglik[active[accepted]] = (
            new_weights[:, accepted],
            new_loglik[accepted],
        )
    return weights
