"""Vectorized word and line splitting for a batch of texts stored in a single buffer."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from ledgermart.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    unpack_binary,
)

CODE_POINTS = 0x110000

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))


@dataclass(frozen=True)
class Spans:
    """Position ranges within a batch. The spans of text `i` are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of spans in each text."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Spans":
        """Return the spans for which `mask` is true."""
        return Spans(
            self.starts[mask], self.ends[mask], sizes_to_offsets(mask)[self.offsets]
        )


class Texts:
    """Texts stored as UTF-8 bytes in `data`, delimited by `offsets`. Nulls are treated as empty."""

    def __init__(self, array: pa.Array) -> None:
        self.array = array.fill_null("")
        self.offsets, self.data = unpack_binary(self.array, np.uint8)

    def __len__(self) -> int:
        return len(self.array)

    @cached_property
    def in_word(self) -> np.ndarray:
        """Mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def words(self) -> Spans:
        """Byte ranges of the words."""
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        return self.hashes(self.words)

    @cached_property
    def lines(self) -> Spans:
        """Byte ranges of the non-blank lines, split on line feeds."""
        newlines = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([self.offsets[1:], newlines]))
        offsets = np.searchsorted(newlines, self.offsets) + np.arange(len(self.offsets))
        word_starts = self.words.starts
        has_word = np.searchsorted(word_starts, starts) < np.searchsorted(
            word_starts, ends
        )
        return Spans(starts, ends, offsets).where(has_word)

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Character offsets and code points of the texts."""
        utf32 = self.data.tobytes().decode().encode("utf-32-le")
        return self.character_positions(self.offsets), np.frombuffer(utf32, "<u4")

    def character_positions(self, byte_positions: np.ndarray) -> np.ndarray:
        """Convert byte positions within the batch to character positions."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        return byte_positions - np.searchsorted(continuations, byte_positions)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the contents of each byte range, reading 8 bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

        sizes = spans.ends - spans.starts
        hashes = mix64(read_chunks(spans.starts, spans.ends)) + sizes.astype(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        num_extra_chunks = (sizes[long_spans] - 1) // 8
        chunk_indices = concat_ranges(1, num_extra_chunks)
        starts = (
            np.repeat(spans.starts[long_spans], num_extra_chunks) + 8 * chunk_indices
        )
        chunks = read_chunks(
            starts, np.repeat(spans.ends[long_spans], num_extra_chunks)
        )
        hashes[long_spans] += segment_sums(
            mix64(chunks ^ mix64(chunk_indices)), sizes_to_offsets(num_extra_chunks)
        )
        return mix64(hashes)

    def windows(self, size: int, or_whole: bool = False) -> Spans:
        """Return each text's sliding windows of `size` words, as word index ranges in the batch.

        With `or_whole`, a text with at least one word but fewer than `size` yields a single window.
        """
        words = self.words
        min_windows = np.minimum(words.counts, 1) if or_whole else 0
        counts = np.maximum(words.counts - size + 1, min_windows)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(words.counts, size), counts)
        return Spans(starts, ends, sizes_to_offsets(counts))

    def window_hashes(self, windows: Spans) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word range, in constant time per range."""
        prefixes, inverse_powers = self._rolling_hash
        differences = prefixes[windows.ends] - prefixes[windows.starts]
        return mix64(differences * inverse_powers[windows.starts])

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.word_hashes)
        prefixes = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.word_hashes * np.cumprod(np.full(num_words, GOLDEN_RATIO)),
            out=prefixes[1:],
        )
        return prefixes, np.cumprod(np.full(num_words, _GOLDEN_RATIO_INVERSE))


@cache
def character_table(test: np.ufunc) -> np.ndarray:
    """Build a code point lookup table for a predicate such as `numpy.strings.isalpha`."""
    return test(np.arange(CODE_POINTS, dtype="<u4").view("<U1"))
