"""Per-text statistics, computed lazily and vectorized over a batch.

Words are delimited by ASCII whitespace (space and the control characters from tab to carriage
return). Lines are delimited by line feeds and count only if they contain a word.
"""

from collections.abc import Callable, Iterable

import numpy as np

from ledgermart.llm.arrays import (
    coverage_mask,
    count_in_segments,
    segment_ids,
    segment_sums,
)
from ledgermart.llm.texts import Texts, character_table

_SYMBOLS = b"#*$%&|<>"
_PAUSE_PUNCTUATION = b".,;:"
_EMPHATIC_PUNCTUATION = b"!?"
_BULLETS = b"-*+"
_SENTENCE_ENDS = b".!?\"')"

_SHORT_WORD_BYTES = 3
_REPEAT_WINDOW = 3

MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {}


class Measures:
    """Cached measures for a batch of texts, accessed by name, e.g. `measures["n_words"]`."""

    def __init__(self, texts: Texts) -> None:
        self._texts = texts
        self._known: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, name: str) -> np.ndarray:
        self.compute([name])
        return self._known[name]

    def compute(self, names: Iterable[str]) -> None:
        """Compute the named measures that are not already cached."""
        for name in names:
            if name not in self._known:
                self._known[name] = MEASURES[name](self._texts)

    def ratio(self, numerator: str, denominator: str) -> np.ndarray:
        """Return the ratio of two measures, clamping the denominator to at least 1."""
        return self[numerator] / np.maximum(self[denominator], 1)

    def where(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by `mask`, preserving cached values."""
        filtered = Measures(Texts(self._texts.array.filter(mask)))
        filtered._known = {name: counts[mask] for name, counts in self._known.items()}
        return filtered


def _measure(count: Callable[[Texts], np.ndarray]) -> Callable[[Texts], np.ndarray]:
    MEASURES[count.__name__] = count
    return count


@_measure
def n_words(texts: Texts) -> np.ndarray:
    """Count words."""
    return texts.words.counts


@_measure
def word_chars(texts: Texts) -> np.ndarray:
    """Count the code points in words."""
    return segment_sums(texts.in_word & ((texts.data & 0xC0) != 0x80), texts.offsets)


@_measure
def n_symbols(texts: Texts) -> np.ndarray:
    """Count symbols that are typical of markup and spam."""
    return _count_bytes(texts, _SYMBOLS)


@_measure
def n_pauses(texts: Texts) -> np.ndarray:
    """Count periods, commas, colons and semicolons."""
    return _count_bytes(texts, _PAUSE_PUNCTUATION)


@_measure
def n_outcries(texts: Texts) -> np.ndarray:
    """Count exclamation and question marks."""
    return _count_bytes(texts, _EMPHATIC_PUNCTUATION)


@_measure
def n_letters(texts: Texts) -> np.ndarray:
    """Count Unicode letters."""
    return _count_characters(texts, np.strings.isalpha)


@_measure
def n_capitals(texts: Texts) -> np.ndarray:
    """Count Unicode uppercase letters."""
    return _count_characters(texts, np.strings.isupper)


@_measure
def n_digits(texts: Texts) -> np.ndarray:
    """Count Unicode decimal digits."""
    return _count_characters(texts, np.strings.isdecimal)


@_measure
def n_short_words(texts: Texts) -> np.ndarray:
    """Count words of up to three bytes, a proxy for function words."""
    words = texts.words
    return segment_sums(words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets)


@_measure
def n_distinct_words(texts: Texts) -> np.ndarray:
    """Count distinct words."""
    _, is_first = count_in_segments(texts.word_hashes, texts.words.offsets)
    return segment_sums(is_first, texts.words.offsets)


@_measure
def n_top_word(texts: Texts) -> np.ndarray:
    """Count occurrences of the most frequent word."""
    frequencies, _ = count_in_segments(texts.word_hashes, texts.words.offsets)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, segment_ids(texts.words.offsets), frequencies)
    return max_frequencies


@_measure
def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words in three-word windows that the text holds more than once, the first included."""
    windows = texts.windows(_REPEAT_WINDOW)
    frequencies, _ = count_in_segments(texts.window_hashes(windows), windows.offsets)
    repeated = windows.where(frequencies > 1)
    in_repeat = coverage_mask(repeated.starts, repeated.ends, len(texts.words.starts))
    return segment_sums(in_repeat, texts.words.offsets)


@_measure
def n_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines."""
    return texts.lines.counts


@_measure
def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count lines that duplicate an earlier line."""
    _, is_first = count_in_segments(texts.hashes(texts.lines), texts.lines.offsets)
    return segment_sums(~is_first, texts.lines.offsets)


@_measure
def n_bullet_lines(texts: Texts) -> np.ndarray:
    """Count lines whose first word starts with a bullet character."""
    starts = texts.words.starts[np.searchsorted(texts.words.starts, texts.lines.starts)]
    return segment_sums(
        np.isin(texts.data[starts], list(_BULLETS)), texts.lines.offsets
    )


@_measure
def n_finished_lines(texts: Texts) -> np.ndarray:
    """Count lines whose last word ends with terminal punctuation."""
    ends = texts.words.ends[np.searchsorted(texts.words.starts, texts.lines.ends) - 1]
    return segment_sums(
        np.isin(texts.data[ends - 1], list(_SENTENCE_ENDS)), texts.lines.offsets
    )


def _count_bytes(texts: Texts, target_bytes: bytes) -> np.ndarray:
    is_match = np.zeros(len(texts.data), bool)
    for byte in target_bytes:
        is_match |= texts.data == byte
    return np.diff(np.searchsorted(np.flatnonzero(is_match), texts.offsets))


def _count_characters(texts: Texts, predicate: np.ufunc) -> np.ndarray:
    offsets, characters = texts.characters
    return segment_sums(character_table(predicate)[characters], offsets)
