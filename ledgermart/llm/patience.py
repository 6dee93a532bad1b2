"""Patience diff: align two sequences of lines, anchoring on lines that are unique in both."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence


def common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks of lines in order, as (start in `a`, start in `b`, length)."""
    blocks = []
    for i, j in sorted(_match_lines(a, b)):
        if blocks and (i - blocks[-1][2], j - blocks[-1][2]) == blocks[-1][:2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of the sorted `pairs` whose second elements increase.

    Uses patience sorting.
    """
    pile_tops, top_indices, predecessors = [], [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value)
        predecessors.append(top_indices[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [value], [index]

    subsequence = []
    index = top_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _match_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Match the common prefix and suffix, find anchors in the rest, and repeat between anchors."""
    matches = []
    gaps = [(range(len(a)), range(len(b)))]
    while gaps:
        a_range, b_range = gaps.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(None, -1))):
            while a_range and b_range and a[a_range[end]] == b[b_range[end]]:
                matches.append((a_range[end], b_range[end]))
                a_range = a_range[remainder]
                b_range = b_range[remainder]
        if (
            a_range
            and b_range
            and (
                anchors := _find_anchors(
                    _index_line_positions(a, a_range), _index_line_positions(b, b_range)
                )
            )
        ):
            matches += anchors
            lower_bounds = [(a_range.start - 1, b_range.start - 1), *anchors]
            for (i, j), (next_i, next_j) in zip(
                lower_bounds, [*anchors, (a_range.stop, b_range.stop)]
            ):
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return matches


def _find_anchors(a_index: dict, b_index: dict) -> list[tuple[int, int]]:
    """Anchor on lines unique in both inputs, falling back to pairing occurrences in order."""
    shared = [
        (positions, b_index[line])
        for line, positions in a_index.items()
        if line in b_index
    ]
    unique = [(left, right) for left, right in shared if len(left) == len(right) == 1]
    return longest_increasing_subsequence(
        sorted(pair for occurrences in unique or shared for pair in zip(*occurrences))
    )


def _index_line_positions(
    lines: Sequence[Hashable], line_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for index in line_range:
        positions[lines[index]].append(index)
    return positions
