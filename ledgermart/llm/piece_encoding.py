"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

Every pair of adjacent symbols that would form a piece is a merge candidate. The highest-scoring
pair is merged, leftmost first on ties, and the new symbol's two pairs become candidates, until no
merges remain. Token ids are stored as binary values of little-endian unsigned 32-bit integers.

User-defined pieces are matched first and never merged. Out-of-vocabulary characters are encoded as
bytes; without byte fallback, each run of them becomes a single unknown id. If the model normalizes
characters or collapses whitespace, the sentencepiece normalizer preprocesses the text.
"""

import heapq
import re
from collections import Counter
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgermart.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    pack_binary,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from ledgermart.llm.corpus import with_struct_fields
from ledgermart.llm.tasks import iter_block_slices, apply_arrow_udf, apply_text_udf
from ledgermart.llm.texts import CODE_POINTS, Texts
from ledgermart.llm.tokenizing import TOKEN_ID_DTYPE, read_vocabulary

_SPACE_MARK = "▁"
_PIECE = ModelProto.SentencePiece
_NO_MERGE = np.iinfo(np.int32).max
_MERGED_SENTINEL = -1

# Segments up to this length are merged in one vectorized batch; longer ones each use a heap.
_SHORT_SEGMENT_LENGTH = 48

# Valid text contains no surrogates, so they are safe placeholders for user-defined pieces.
_PLACEHOLDER_CODE_POINTS = range(0xD800, 0xE000)

_BIGRAM_HASH_BITS = 22
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(text: Column | str, model_file: str) -> Column:
    """Encode each text as token ids, wrapped in BOS and EOS. Null text is treated as empty."""
    model = _read_validated_model(model_file)
    return apply_text_udf(
        lambda texts: _load_model(model).encode(texts), "binary", text
    )


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode token ids to text. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    model = _read_validated_model(model_file)

    def decode_batch(encoded: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _load_model(model).decode(encoded[block])
                for block in iter_block_slices(encoded)
            ]
        )

    return apply_arrow_udf(decode_batch, "string", ids)


def encode_and_verify(documents: DataFrame, model_file: str) -> DataFrame:
    """Add each text's token `ids`, the text `decoded` from them, and a `matches_library` flag.

    The flag is true if the sentencepiece library, run on the same Arrow batch, produces the same
    ids and text. Each row is encoded in full and independently, regardless of its id and other
    columns. Null or empty text produces only the BOS and EOS ids.
    """
    model = _read_validated_model(model_file)
    schema = "ids binary, decoded string, matches_library boolean"
    result = apply_text_udf(
        lambda texts: _load_model(model).round_trip(texts), schema, "text"
    )
    return with_struct_fields(documents, result)


class PieceModel:
    """Lookup tables for a BPE model. A symbol is a piece id or an out-of-vocabulary character."""

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        self._library = SentencePieceProcessor(model_proto=model)
        self._size = len(proto.pieces)
        self._spells_out = proto.trainer_spec.byte_fallback
        self._prefix = _SPACE_MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self._trims = proto.normalizer_spec.remove_extra_whitespaces
        self._rewrites = self._trims or bool(proto.normalizer_spec.precompiled_charsmap)
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._byte_ids = np.array(self._library.piece_to_id(byte_pieces))
        self._surfaces = pa.array(
            [_surface_bytes(piece, proto) for piece in proto.pieces], pa.binary()
        )
        self._is_silent = np.array(
            [piece.type == _PIECE.CONTROL for piece in proto.pieces]
        )
        self._is_trimmed = np.array(
            [self._trims and p.piece == _SPACE_MARK for p in proto.pieces]
        )
        word_prefix = _SPACE_MARK if self._trims else self._prefix
        self._opens_word = np.array(
            [piece.piece[0] == word_prefix for piece in proto.pieces]
        )
        self._index_merges(proto)
        self._index_user_pieces(proto)

    def encode(self, texts: Texts) -> pa.BinaryArray:
        """Encode texts, splitting where no piece can span and merging each distinct segment once."""
        normalized = [
            self._marked(text) if text else "" for text in texts.array.to_pylist()
        ]
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        code_points = _code_points("".join(normalized))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_touch[_bigram_hashes(code_points)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = pack_binary(boundaries, code_points).dictionary_encode()
        encoded = self._encode_stretches(*unpack_binary(segments.dictionary, "<u4"))
        id_offsets, ids = unpack_binary(encoded.take(segments.indices), TOKEN_ID_DTYPE)
        id_offsets = id_offsets[np.searchsorted(boundaries, text_offsets)]
        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        wrapped_ids = np.insert(ids, np.repeat(id_offsets, 2)[1:-1], bos_eos_ids)
        id_offsets = id_offsets + 2 * np.arange(len(id_offsets))
        if self._spells_out:
            return pack_binary(id_offsets, wrapped_ids)
        keep_mask = run_start_mask(wrapped_ids) | (
            wrapped_ids != self._library.unk_id()
        )
        return pack_binary(
            sizes_to_offsets(keep_mask)[id_offsets], wrapped_ids[keep_mask]
        )

    def decode(self, encoded: pa.Array) -> pa.StringArray:
        """Decode each id sequence to text, stripping the leading space added by encoding."""
        offsets, ids = unpack_binary(encoded, TOKEN_ID_DTYPE)
        is_emitted = ~self._is_silent[ids]
        if self._trims:
            nonblank_counts = sizes_to_offsets(is_emitted & ~self._is_trimmed[ids])
            is_emitted &= nonblank_counts[1:] > np.repeat(
                nonblank_counts[offsets[:-1]], np.diff(offsets)
            )
        splits = sizes_to_offsets(is_emitted)[:-1][~is_emitted]
        offsets = sizes_to_offsets(is_emitted)[offsets]
        ids = ids[is_emitted]
        byte_offsets, content = unpack_binary(self._surfaces.take(ids), np.uint8)
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        is_nonempty = offsets[:-1] < offsets[1:]
        starts[is_nonempty] += self._opens_word[ids[offsets[:-1][is_nonempty]]]
        # Bytes separated by a control id must not combine into one character.
        texts, splits = [], byte_offsets[splits]
        for start, end in zip(starts, ends):
            inner_splits = splits[
                splits.searchsorted(start, "right") : splits.searchsorted(end)
            ]
            parts = np.split(content[start:end], inner_splits - start)
            texts.append("".join(_decode_utf8(part.tobytes()) for part in parts))
        return pa.array(texts, pa.string())

    def round_trip(self, texts: Texts) -> pa.StructArray:
        """Encode and decode texts, and check both results against the sentencepiece library."""
        encoded = self.encode(texts)
        decoded = self.decode(encoded)
        expected_ids = self._library.encode(
            texts.array.to_pylist(), add_bos=True, add_eos=True, num_threads=1
        )
        expected = zip(
            (np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in expected_ids),
            self._library.decode(expected_ids, num_threads=1),
        )
        actual = zip(encoded.to_pylist(), decoded.to_pylist())
        matches = pa.array(
            [result == reference for result, reference in zip(actual, expected)],
            pa.bool_(),
        )
        return to_struct_array(ids=encoded, decoded=decoded, matches_library=matches)

    def _marked(self, text: str) -> str:
        """Normalize text, escape spaces and replace user-defined pieces with placeholders."""
        if self._rewrites:
            text = self._library.normalize(text)
        else:
            text = self._prefix + text.replace(" ", _SPACE_MARK)
        if self._stand_ins:
            text = self._user_piece.sub(lambda match: self._stand_ins[match[0]], text)
        return text

    def _index_user_pieces(self, proto: ModelProto) -> None:
        pieces = [
            piece.piece for piece in proto.pieces if piece.type == _PIECE.USER_DEFINED
        ]
        pieces.sort(key=len, reverse=True)
        self._user_piece = re.compile("|".join(map(re.escape, pieces)))
        self._stand_ins = dict(zip(pieces, map(chr, _PLACEHOLDER_CODE_POINTS)))
        for piece, placeholder in self._stand_ins.items():
            self._symbols[ord(placeholder)] = self._library.piece_to_id(piece)

    def _index_merges(self, proto: ModelProto) -> None:
        """Build the merge table: every symbol pair that forms a piece, ranked by piece score."""
        ids = {
            p.piece: index
            for index, p in enumerate(proto.pieces)
            if p.type == _PIECE.NORMAL
        }
        self._symbols = np.arange(self._size, self._size + CODE_POINTS, dtype=np.int32)
        for piece in (piece for piece in ids if len(piece) == 1):
            self._symbols[ord(piece)] = ids[piece]

        def get_symbol(text: str) -> int | None:
            return self._symbols[ord(text)] if len(text) == 1 else ids.get(text)

        splits = [
            (get_symbol(piece[:split_at]), get_symbol(piece[split_at:]), index)
            for piece, index in ids.items()
            for split_at in range(1, len(piece))
        ]
        left, right, self._merged = np.array(
            [split for split in splits if None not in split]
        ).T
        self._pairs = pd.Index(left << 32 | right)
        _, ranks = np.unique(
            [-piece.score for piece in proto.pieces], return_inverse=True
        )
        self._ranks = np.append(ranks[self._merged], _NO_MERGE).astype(np.int32)

        # Bigram hash collisions are harmless: they only make a segment longer.
        bigrams = "".join({a + b for piece in ids for a, b in pairwise(piece)})
        self._may_touch = np.zeros(2**_BIGRAM_HASH_BITS, bool)
        self._may_touch[_bigram_hashes(_code_points(bigrams))[::2]] = True

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 (rank `_NO_MERGE`) if absent."""
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _encode_stretches(
        self, offsets: np.ndarray, code_points: np.ndarray
    ) -> pa.BinaryArray:
        symbols = self._symbols[code_points]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_short = sizes <= _SHORT_SEGMENT_LENGTH
        self._merge_together(symbols, starts[is_short], sizes[is_short])
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        keep_mask = symbols != _MERGED_SENTINEL
        offsets = sizes_to_offsets(keep_mask)[offsets]
        symbols = symbols[keep_mask]

        is_unknown = symbols >= self._size
        if not self._spells_out:
            symbols[is_unknown] = self._library.unk_id()
            return pack_binary(offsets, symbols.astype(TOKEN_ID_DTYPE))
        unknown_chars = (symbols[is_unknown] - self._size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(symbols, widths).astype(TOKEN_ID_DTYPE)
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, widths)] = self._byte_ids[fallback_bytes]
        return pack_binary(sizes_to_offsets(segment_sums(widths, offsets)), ids)

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge a batch of segments in place, using a row of symbols and of pair ranks for each.

        Each step merges the best-ranked pair in every row. That shortens all rows by one, so
        segments of the next smaller length can be added to the batch.
        """
        max_width = sizes.max(initial=1)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        row_starts = np.empty(0, np.int64)
        for width in range(max_width, 1, -1):
            new_starts = starts[sizes == width]
            positions = new_starts[:, None] + np.arange(width)
            new_rows, symbols[positions] = symbols[positions], _MERGED_SENTINEL
            new_ranks = self._ranks[self._find_pairs(new_rows[:, :-1], new_rows[:, 1:])]
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])
            row_starts = np.concatenate([row_starts, new_starts])

            best = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(best)), best] == _NO_MERGE
            symbols[row_starts[is_done, None] + np.arange(width)] = rows[is_done]
            rows, ranks = self._merge_once(
                rows[~is_done], ranks[~is_done], best[~is_done]
            )
            row_starts = row_starts[~is_done]
        symbols[row_starts] = rows[:, 0]

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at index `best` in each row, and rank the two resulting pairs."""
        row_ids = np.arange(len(rows))
        width = rows.shape[1]
        rows[row_ids, best] = self._merged[
            self._find_pairs(rows[row_ids, best], rows[row_ids, best + 1])
        ]
        rows = np.delete(rows, row_ids * width + best + 1).reshape(
            len(row_ids), width - 1
        )
        ranks = np.delete(ranks, row_ids * (width - 1) + best).reshape(
            len(row_ids), width - 2
        )
        for pair in (best - 1, best):
            row = np.flatnonzero((pair >= 0) & (pair < width - 2))
            col = pair[row]
            ranks[row, col] = self._ranks[
                self._find_pairs(rows[row, col], rows[row, col + 1])
            ]
        return rows, ranks

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long segment. Each heap entry packs a rank and a position into one integer."""
        size, merges = len(symbols), self._merges_by_pair
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def get_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or next_pos[left] == size:
                return None
            return merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, merge[0] * size + left)

        for position in range(size):
            push_candidate(position)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if (merge := get_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = merge[1], _MERGED_SENTINEL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols

    @cached_property
    def _merges_by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _read_validated_model(model_file: str) -> bytes:
    """Read the serialized model, raising ValueError if this encoder does not support it."""
    model = read_vocabulary(model_file)
    proto = ModelProto.FromString(model)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    type_counts = Counter(piece.type for piece in proto.pieces)
    checks = {
        "is not of the BPE kind": trainer.model_type != TrainerSpec.BPE,
        "rewrites decoded text": proto.denormalizer_spec.precompiled_charsmap,
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "does not mark spaces": not normalizer.escape_whitespaces,
        "has unused pieces": type_counts[_PIECE.UNUSED],
        "has too many user-defined pieces": type_counts[_PIECE.USER_DEFINED]
        > len(_PLACEHOLDER_CODE_POINTS),
        "lacks a begin or end id": min(trainer.bos_id, trainer.eos_id) < 0,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"cannot encode with {model_file}: it {' and '.join(errors)}")
    return model


def _surface_bytes(piece: _PIECE, proto: ModelProto) -> bytes:
    if piece.type == _PIECE.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {
        _PIECE.CONTROL: "",
        _PIECE.UNKNOWN: proto.trainer_spec.unk_surface,
    }
    return special_surfaces.get(
        piece.type, piece.piece.replace(_SPACE_MARK, " ")
    ).encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _bigram_hashes(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & (
        2**_BIGRAM_HASH_BITS - 1
    )
