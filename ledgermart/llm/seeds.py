"""Seeds for matching duplicate passages: hashes of short word n-grams."""

from dataclasses import dataclass

import numpy as np

from ledgermart.llm.arrays import GOLDEN_RATIO, mix64, segment_ids
from ledgermart.llm.chaining import X_DROP_EDITS

# Larger than the word count of any text.
MAX_DISTANCE = 2**31 - 1


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and seeding parameters for duplicate passage detection.

    A passage has at least `min_words` words and differs from its source by at most one insertion,
    deletion or substitution per `words_per_edit` words. A prefix or suffix with a higher edit rate
    is excluded, so a passage starts with `head_words` matching words, followed by `tail_words`
    more after at most one edit. Each word therefore starts two seeds: one with a contiguous head
    and tail, and one that skips a word between them. Both use the same hash function, so they
    match across any type of edit. Chaining applies a penalty of `gap_cost` per skipped word.
    """

    min_words: int = 50
    words_per_edit: float = 5.0
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if self.head_words < 1:
            raise ValueError(
                "passages this short or this much edited need not share a seed"
            )

    @property
    def head_words(self) -> int:
        """Number of words in a seed before the optional skipped word."""
        return int(min(self.words_per_edit - 1, self.min_words // 3))

    @property
    def tail_words(self) -> int:
        """Number of words in a seed after the optional skipped word."""
        return max(self.head_words // 2, 1)

    @property
    def least_span(self) -> int:
        """Minimum word count from the start of a passage's first seed to the end of its last."""
        return self.min_words - self.tail_words * (self.head_words + 1) + 2

    @property
    def reach(self) -> int:
        """Maximum number of words an alignment can extend past either end of its chain."""
        return 2 * self.min_words

    @property
    def hopeless_gap(self) -> int:
        """Gap between seeds, in words, that is too long for an alignment to cross."""
        return int(
            min(
                (X_DROP_EDITS + 2) * self.words_per_edit * self._words_per_point,
                MAX_DISTANCE,
            )
        )

    @property
    def companion_distance(self) -> int:
        """Every seed in a passage has a companion seed starting at least this many words away."""
        return (self.least_span - self.head_words - self.tail_words - 1) // 2

    @property
    def companion_reach(self) -> int:
        """Maximum distance, in words, to the start of the nearest companion seed."""
        return self.hopeless_gap + self.min_words

    @property
    def _words_per_point(self) -> int:
        return max(self.head_words, 3)

    def seeds(
        self,
        offsets: np.ndarray,
        word_hashes: np.ndarray,
        partition_id: int = 0,
        num_partitions: int = 1,
    ) -> tuple[np.ndarray, ...]:
        """Return the hash, text index, position and length of each seed in one hash partition."""
        seed_length = self.head_words + self.tail_words
        mixed = np.pad(mix64(word_hashes), (0, seed_length))
        head_hashes = np.zeros(len(word_hashes), np.uint64)
        for step in range(self.head_words):
            head_hashes *= GOLDEN_RATIO
            head_hashes += mixed[step : step + len(word_hashes)]
        starts = np.repeat(
            np.flatnonzero((head_hashes >> 32) * num_partitions >> 32 == partition_id),
            2,
        )
        text_ids = segment_ids(np.searchsorted(starts, offsets))
        lengths = np.full(len(starts), seed_length)
        lengths[1::2] += 1
        hashes = head_hashes[starts]
        ends = starts + lengths
        for step in range(-self.tail_words, 0):
            hashes *= GOLDEN_RATIO
            hashes += mixed[ends + step]
        in_bounds = ends <= offsets[1:][text_ids]
        return (
            hashes[in_bounds],
            text_ids[in_bounds],
            (starts - offsets[text_ids])[in_bounds],
            lengths[in_bounds],
        )

    def may_be_in_passage(
        self,
        offsets: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        distance_to_removed: np.ndarray | None = None,
        or_source: bool = False,
    ) -> np.ndarray:
        """Return a mask of the shared seeds that could belong to a passage.

        Seeds must be sorted by position within each text. An alignment scores at most one point
        per seed word and loses at least one for every few words between seeds. Seeds are grouped
        into a run as long as their gains offset the gap penalties. A run must be roughly passage
        length, or score enough to reach a removed passage `distance_to_removed` words away.
        With `or_source`, it may be shorter by the number of insertions allowed in a passage.
        """
        if not len(positions):
            return np.zeros(0, bool)
        starts = segment_ids(offsets) * 2 * MAX_DISTANCE + positions
        ends = np.maximum.accumulate(starts + lengths)
        prev_ends = np.append(-MAX_DISTANCE, ends[:-1])
        gains = (ends - np.maximum(starts, prev_ends)) * self._words_per_point
        gaps = np.clip(starts - prev_ends, 0, MAX_DISTANCE)

        score_after = np.cumsum(gains - gaps)
        score_before = score_after - gains
        bridged_from_left = score_before >= np.append(
            0, np.minimum.accumulate(score_before)[:-1]
        )
        bridged_from_right = (
            np.maximum.accumulate(score_after[::-1])[::-1] >= score_before + gaps
        )
        is_run_start = ~(bridged_from_left | bridged_from_right) | (
            gaps >= self.hopeless_gap
        )

        run_starts = np.flatnonzero(is_run_start)
        max_insertions = self.min_words // self.words_per_edit if or_source else 0
        is_candidate = (
            np.maximum.reduceat(ends, run_starts) - starts[run_starts]
            >= self.least_span - max_insertions
        )
        if distance_to_removed is not None:
            is_candidate |= np.add.reduceat(gains, run_starts) >= np.minimum.reduceat(
                distance_to_removed, run_starts
            )
        return is_candidate[np.cumsum(is_run_start) - 1]
