import numpy as np
import pyarrow as pa

from ledgermart.llm import aligning
from ledgermart.llm.seeds import PassageSearchConfig


def test_only_widest_returns_single_passage_for_repetitive_text():
    shifted_anchors = [(0, n, 70 - n) for n in range(60)] + [
        (n, 0, 70 - n) for n in range(1, 60)
    ]
    anchors = pa.array(
        [np.diff(shifted_anchors, axis=0, prepend=0).astype(np.int32).tobytes()] * 2
    )
    start_offsets = pa.array([0, 0])
    words = pa.array([np.ones(70, np.uint32).tobytes()] * 2)
    align_args = (
        anchors,
        start_offsets,
        start_offsets,
        words,
        words,
        PassageSearchConfig(),
    )

    full_match = {
        "start": 0,
        "end": 70,
        "source_start": 0,
        "source_end": 70,
        "edits": 0,
    }
    assert (
        aligning._align_regions(*align_args, only_widest=True).to_pylist()
        == [[full_match]] * 2
    )
    assert list(map(len, aligning._align_regions(*align_args, only_widest=False))) == [
        41,
        41,
    ]
