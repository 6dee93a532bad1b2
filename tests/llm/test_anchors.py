import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm import anchors
from ledgermart.llm.arrays import sizes_to_offsets, argsort_hashes, to_structured_array
from ledgermart.llm.chaining import exact_extensions, extend
from ledgermart.llm.places import OCCURRENCE_DTYPE, SOURCE_OCCURRENCE_DTYPE
from ledgermart.llm.seeds import PassageSearchConfig


def loops(draw: random.Random) -> np.ndarray:
    phrases = (draw.choices(range(3), k=draw.randint(1, 3)) for _ in range(4))
    return np.array(
        [word for phrase in phrases for word in phrase * draw.randint(2, 9)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_anchors_from_run_boundaries_cover_all_matches(monkeypatch, seed):
    monkeypatch.setattr(anchors, "_MATCHES_AT_ONCE", 50)
    rng = random.Random(seed)
    config = PassageSearchConfig()
    query_seeds, *source_seeds = (
        config.seeds(sizes_to_offsets([len(w)]), w) for w in map(loops, [rng] * 6)
    )
    occurrences = np.zeros(len(query_seeds[0]), OCCURRENCE_DTYPE)
    occurrences["hash"], _, occurrences["position"], occurrences["length"] = query_seeds
    source_occurrences = [
        np.sort(
            to_structured_array(SOURCE_OCCURRENCE_DTYPE, h, pos).repeat(1 + seed % 2)
        )
        for h, _, pos, _ in source_seeds
    ]
    expected = {
        (pair, i + step, j + step)
        for pair, source in enumerate(source_occurrences)
        for (query_hash, i, *_), (source_hash, j) in product(
            occurrences.tolist(), source.tolist()
        )
        if query_hash == source_hash
        for step in range(config.head_words)
    }

    text_ids = np.zeros(len(source_occurrences), int)
    pair_ids = np.arange(len(source_occurrences))
    sources = sizes_to_offsets(
        [len(source) for source in source_occurrences]
    ), np.concatenate(source_occurrences)
    batches = anchors._iter_anchor_batches(
        sizes_to_offsets([len(occurrences)]), occurrences, text_ids, *sources, config
    )
    regions = anchors._group_regions_by_text(
        batches, pair_ids, text_ids, pair_ids, 1, config
    ).flatten()
    offsets, fields = anchors.unpack_anchors(regions.field("anchors"))
    actual = list(zip(np.repeat(regions.field("source"), np.diff(offsets)), *fields))
    assert sorted(
        (p, i + k, j + k) for p, i, j, n in actual for k in range(n)
    ) == sorted(expected)
    assert not any((pair, i - 1, j - 1) in expected for pair, i, j, _ in actual)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 12), min_size=3, max_size=3), st.sampled_from([2, 2.5, 5])
)
def test_resolved_exact_extension_matches_full_search(sizes, words_per_edit):
    a, b = (
        "s" * sizes[0] + word * size + "t" * 70 for word, size in zip("ab", sizes[1:])
    )
    sequences = (np.array(list(text)) for text in (a, b))
    spans = np.c_[[0, 0, len(a), len(b)]]
    (match_length,), (is_resolved,) = exact_extensions(
        *sequences, spans, 10, words_per_edit
    )
    assert match_length == min(sizes[0] if any(sizes[1:]) else 70, 10)
    assert not is_resolved or extend(a, b, words_per_edit) == (
        match_length,
        match_length,
        0,
    )


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_matches_stable_sort(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
