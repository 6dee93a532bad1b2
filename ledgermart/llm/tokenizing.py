"""Encode texts as token ids and character spans using a Hugging Face `tokenizers` vocabulary."""

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from ledgermart.llm.arrays import to_list_array, pack_binary, unpack_binary
from ledgermart.llm.tasks import iter_block_slices, apply_arrow_udf
from ledgermart.llm.texts import Spans, Texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 2**25
_BYTES_PER_CALL = 2**13

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Detects tokenizers that merge across whitespace or treat the start of a text specially: they
# encode this string differently as a whole than word by word.
_PROBE_TEXT = "One of the, in the  12 345 it's .\n\nEnd.\n next\t  é ́ΑΣ ΑΣ 语 言 ! ?  "


def read_vocabulary(file: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against `$TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Nulls become empty arrays."""
    return apply_arrow_udf(
        lambda packed: to_list_array(*unpack_binary(packed, "<i4")), "array<int>", ids
    )


@dataclass(frozen=True)
class _TokenizedWords:
    """Word boundaries and tokens for a batch. Each word includes its leading whitespace."""

    cuts: np.ndarray
    token_offsets: np.ndarray
    tokens: np.ndarray

    def text_offsets(self, texts: Texts) -> np.ndarray:
        return self.token_offsets[np.searchsorted(self.cuts, texts.offsets)]


class TextEncoder:
    """Caching `Tokenizer` wrapper that matches whole-text encoding at a fraction of the cost.

    Most tokenizers never merge a word with the whitespace after it. For those, each distinct word
    is tokenized once and the results are reused across batches through a bounded LRU cache. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self._library = Tokenizer.from_buffer(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        # A post-processor adds no tokens here, but its offset trimming can move a span off its word.
        self._library.post_processor = None
        self._memory = {}
        probes = [_PROBE_TEXT, *re.split(r"(?<=\S)(?=\s)", _PROBE_TEXT)]
        full_encoding, *word_encodings = self._library.encode_batch(
            probes, add_special_tokens=False
        )
        self._by_word = (
            full_encoding.ids
            == _flatten(encoding.ids for encoding in word_encodings).tolist()
        )

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        encoded = self._encode(texts, "ids")
        return encoded.text_offsets(texts), encoded.tokens

    def spans(self, texts: Texts) -> Spans:
        """Return the character span of each token, relative to the start of the batch."""
        encoded = self._encode(texts, "offsets")
        base_offsets = texts.character_positions(encoded.cuts[:-1])
        base_offsets = np.repeat(base_offsets, np.diff(encoded.token_offsets) // 2)
        starts = base_offsets + encoded.tokens[::2]
        ends = base_offsets + encoded.tokens[1::2]
        return Spans(starts, ends, encoded.text_offsets(texts) // 2)

    def _encode(self, texts: Texts, field: str) -> _TokenizedWords:
        is_boundary = self._safe_cuts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary(boundaries, texts.data).dictionary_encode()
        encoded = self._recall(segments.dictionary, field).take(segments.indices)
        return _TokenizedWords(boundaries, *unpack_binary(encoded, TOKEN_ID_DTYPE))

    def _recall(self, segments: pa.Array, field: str) -> pa.Array:
        """Look up distinct segments in the LRU cache, tokenizing and caching any misses."""
        cache_keys, cache_values = self._memory.get(field, (segments[:0], segments[:0]))
        matches = pc.index_in(cache_keys, segments)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.ones(len(segments), bool)
        is_miss[hit_indices] = False
        misses = segments.filter(is_miss)
        encoded_misses = [
            self._ask_library(misses[block], field)
            for block in iter_block_slices(misses, _BYTES_PER_CALL)
        ]
        results = pa.concat_arrays(
            [cache_values.filter(matches.is_valid()), *encoded_misses]
        )
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(segments)
        )
        results = results.take(order)

        cache_keys = pa.concat_arrays([segments, cache_keys.filter(matches.is_null())])
        cache_values = pa.concat_arrays(
            [results, cache_values.filter(matches.is_null())]
        )
        capacity = (
            len(cache_keys)
            * _REMEMBERED_BYTES
            // (cache_keys.nbytes + cache_values.nbytes + 1)
        )
        self._memory[field] = cache_keys[:capacity], cache_values[:capacity]
        return results

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of the word-end byte positions that no token can cross."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            ends = np.flatnonzero(texts.in_word[:-1] & ~texts.in_word[1:]) + 1
            suffixes = (
                texts.data[ends - 2].astype(np.uint16) << 8 | texts.data[ends - 1]
            )
            is_boundary[ends[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = True
        return is_boundary

    def _ask_library(self, array: pa.Array, field: str) -> pa.BinaryArray:
        """Tokenize segments, concatenating them where safe to reduce per-string overhead."""
        segments = Texts(array)
        is_break = ~self._safe_cuts(segments)[segments.offsets]
        strings = (
            pack_binary(segments.offsets[is_break], segments.data)
            .view(pa.string())
            .to_pylist()
        )
        encodings = self._library.encode_batch(strings, add_special_tokens=False)
        base_offsets = segments.character_positions(segments.offsets)
        spans = _flatten(
            chain.from_iterable(encoding.offsets) for encoding in encodings
        ).reshape(-1, 2)
        spans += np.repeat(
            base_offsets[is_break][:-1], [len(encoding) for encoding in encodings]
        )[:, None]
        offsets = np.searchsorted(spans[:, 0], base_offsets)
        if field == "ids":
            return pack_binary(
                offsets,
                _flatten(encoding.ids for encoding in encodings).astype(TOKEN_ID_DTYPE),
            )
        spans -= np.repeat(base_offsets[:-1], np.diff(offsets))[:, None]
        return pack_binary(2 * offsets, spans.ravel().astype(TOKEN_ID_DTYPE))


def _flatten(iterables: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(iterables), np.int64)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: bytes) -> TextEncoder:
    """Return this worker's cached encoder.

    It is single-threaded by default, since Spark already runs a task on every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(vocabulary)
