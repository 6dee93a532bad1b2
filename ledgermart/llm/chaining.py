"""Chain exact matches between two word sequences and extend chains into word-level alignments."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# Stop extending an alignment once its score drops this many edits below the best score.
X_DROP_EDITS = 6


class Anchor(NamedTuple):
    """An exact match of `length` words at `start` in a document and `source_start` in its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Aligned word ranges in a document and its source, with the number of `edits` between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree with O(log n) point updates and prefix-maximum queries."""

    def __init__(self, size: int, initial: tuple) -> None:
        self._nodes = [initial] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        """Update the entry at zero-based `index` to `value` if `value` is larger."""
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def best(self, prefix_length: int) -> tuple:
        """Return the maximum of the first `prefix_length` entries."""
        nodes, best = self._nodes, self._nodes[0]
        while prefix_length:
            best = max(best, nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def chain_scores(
    anchors: Sequence[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score and predecessor index (or -1) for each of the sorted anchors.

    A chain's score is its total anchor length minus `gap_cost` per word skipped in either text.
    The gap cost separates into one term per anchor (Abouelhoda and Ohlebusch, 2005), so the best
    predecessor is a prefix maximum over the anchors that have ended, indexed by source end.
    """
    source_ends = sorted({source_start + length for _, source_start, length in anchors})
    pending = sorted(
        ((a.start + a.length, index) for index, a in enumerate(anchors)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while pending[-1][0] <= start:
            end, index = pending.pop()
            source_end = anchors[index].source_start + anchors[index].length
            adjusted_score = scores[index] + gap_cost * (end + source_end)
            tree.raise_to(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, source_start))
        prefix_score = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor], gap_cost: float) -> Iterator[list[int]]:
    """Partition sorted anchors into collinear chains, yielding their index lists best first."""
    scores, predecessors = chain_scores(anchors, gap_cost)
    is_unassigned = [True] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and is_unassigned[index]:
            chain.append(index)
            is_unassigned[index], index = False, predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: memoryview,
    source: memoryview,
    starts: Iterable[Sequence[int]],
    min_words: int,
    words_per_edit: float,
) -> list[Passage]:
    """Return the aligned passages of at least `min_words` words along a chain.

    Extend from the first anchor in both directions. When the texts diverge, restart from the next
    anchor that reaches beyond the passage. Each entry of `starts` holds an anchor's two positions
    and its left and right match lengths, or -1 where `exact_extensions` was inconclusive.
    """
    passages = []
    for start, source_start, left_length, right_length in starts:
        if passages and _stays_within(
            passages[-1], words, source, start, source_start, min_words
        ):
            continue
        left = (left_length, left_length, 0)
        right = (right_length, right_length, 0)
        if left_length < 0:
            left = extend(
                words[:start][::-1], source[:source_start][::-1], words_per_edit
            )
        if right_length < 0:
            right = extend(words[start:], source[source_start:], words_per_edit)
        if left[0] + right[0] >= min_words:
            doc_span = start - left[0], start + right[0]
            source_span = source_start - left[1], source_start + right[1]
            passages.append(Passage(*doc_span, *source_span, left[2] + right[2]))
    return passages


def extend(
    a: Sequence[int], b: Sequence[int], words_per_edit: float
) -> tuple[int, int, int]:
    """Return the best X-drop prefix alignment as (length in `a`, length in `b`, edit count).

    The score is the mean of the two lengths minus `words_per_edit` per insertion, deletion or
    substitution. For each edit count, only the furthest point on each diagonal is kept
    (Zhang, Schwartz, Wagner and Miller, 2000). Ties go to the longer alignment.
    """
    size_a, size_b = len(a), len(b)
    best, best_score, starts = (0, 0, 0), 0.0, {0: 0}
    for edits in count():
        wavefront = {}
        for diagonal, i in starts.items():
            limit = min(size_a, size_b - diagonal)
            while i < limit and a[i] == b[i + diagonal]:
                i += 1
            score = i + diagonal / 2 - words_per_edit * edits
            if score >= best_score:
                best, best_score = (i, i + diagonal, edits), score
            if score >= best_score - X_DROP_EDITS * words_per_edit:
                wavefront[diagonal] = i

        starts = {}
        for diagonal, i in wavefront.items():
            for next_diagonal, next_i in (
                (diagonal - 1, i + 1),
                (diagonal, i + 1),
                (diagonal + 1, i),
            ):
                if (
                    starts.get(next_diagonal, -1)
                    < next_i
                    <= min(size_a, size_b - next_diagonal)
                ):
                    starts[next_diagonal] = next_i
        if not starts:
            return best


def exact_extensions(
    a: np.ndarray,
    b: np.ndarray,
    spans: np.ndarray,
    max_words: int,
    words_per_edit: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's common prefix length, capped at `max_words`, and whether it is final.

    A length is final if `extend` cannot improve on it, because no later word occurs in both texts
    before the X-drop cutoff. The rows of `spans` are the starts in `a` and `b`, then the sizes left.
    """
    starts_a = spans[0]
    starts_b = spans[1]
    ends = np.minimum(spans[2], spans[3])
    match_lengths = np.zeros(len(ends), np.int64)
    limits = np.minimum(ends, max_words)
    extending, step = np.flatnonzero(limits > 0), 0
    while len(extending):
        extending = extending[
            a[starts_a[extending] + step] == b[starts_b[extending] + step]
        ]
        match_lengths[extending] = step = step + 1
        extending = extending[limits[extending] > step]

    lookahead = np.arange(
        int(X_DROP_EDITS * words_per_edit / (words_per_edit - 1)) + 2
    )[:, None]
    words_b = b.take(starts_b + match_lengths + lookahead, mode="clip")
    has_common_word = np.zeros(len(ends), bool)
    for words_a in a.take(starts_a + match_lengths + lookahead, mode="clip"):
        has_common_word |= (words_b == words_a).any(axis=0)
    return match_lengths, (match_lengths < max_words) & (
        (match_lengths == ends) | ~has_common_word
    )


def extension_bounds(
    a: np.ndarray,
    b: np.ndarray,
    spans: np.ndarray,
    target_length: int,
    words_per_edit: float,
) -> np.ndarray:
    """Return an upper bound per span on the words of `a` that `extend` would align.

    A span stops early once it reaches `target_length`. See `exact_extensions` for the layout of
    `spans`. This is the same search as `extend`, but it compares each score with that of the
    initial exact match rather than the best so far, so it never prunes earlier.
    """
    active = np.arange(spans.shape[1])
    bounds, prefix_lengths = np.zeros((2, len(active)), np.int64)
    wavefront = np.zeros((len(active), 1), np.int64)
    for edits in count():
        rows, columns = np.nonzero(wavefront >= 0)
        if not len(rows):
            return bounds
        i = wavefront[rows, columns]
        diagonals = columns - edits
        span_ids = active[rows]
        starts_a = spans[0][span_ids]
        starts_b = spans[1][span_ids] + diagonals
        ends = np.minimum(spans[2][span_ids], spans[3][span_ids] - diagonals)
        break_even = prefix_lengths[span_ids] + words_per_edit * edits - diagonals / 2
        i = np.minimum(i, ends)
        limits = np.minimum(ends, np.maximum(break_even, target_length))
        extending = np.flatnonzero(i < limits)
        while len(extending):
            positions = i[extending]
            extending = extending[
                a[starts_a[extending] + positions] == b[starts_b[extending] + positions]
            ]
            i[extending] += 1
            extending = extending[i[extending] < limits[extending]]
        if not edits:
            prefix_lengths = i
        np.maximum.at(bounds, span_ids[i >= break_even], i[i >= break_even])

        keep_mask = (i >= break_even - X_DROP_EDITS * words_per_edit) & (
            bounds[span_ids] < target_length
        )
        is_active = np.bincount(rows[keep_mask], minlength=len(active)) > 0
        padded = np.full((len(active), 2 * edits + 5), -2)
        padded[rows[keep_mask], columns[keep_mask] + 2] = i[keep_mask]
        padded = padded[is_active]
        active = active[is_active]
        wavefront = np.maximum(
            np.maximum(padded[:, 2:], padded[:, 1:-1]) + 1, padded[:, :-2]
        )


def _stays_within(
    passage: Passage,
    words: memoryview,
    source: memoryview,
    start: int,
    source_start: int,
    max_words: int,
) -> bool:
    """Return whether the exact match at `start` stays inside the passage for `max_words` words."""
    right_length = passage.end - start + 1
    left_length = start - passage.start + 1
    if right_length <= 1 or left_length <= 0:
        return False

    def matches(low: int, high: int) -> bool:
        in_bounds = min(start, source_start) + low >= 0 and start + high <= len(words)
        source_words = source[source_start + low : source_start + high]
        return in_bounds and words[start + low : start + high] == source_words

    return not (
        right_length <= max_words
        and matches(0, right_length)
        or left_length <= max_words
        and matches(-left_length, 0)
    )
