"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is first split into as many full sequences as possible. The remainders are then
bin-packed: each sequence starts with the longest pending remainder, and a subset-sum search over
the other lengths selects the pieces that fill it closest to capacity.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from ledgermart.llm.corpus import Corpus
from ledgermart.llm.tasks import prepare_workers, release_memory
from ledgermart.llm.texts import Texts
from ledgermart.llm.tokenizing import read_vocabulary, text_encoder

# Per-row overhead added to the text size, so empty documents also count toward shard size.
_BYTES_PER_ROW = 64

_MAX_TASKS = 200_000
_PLACEMENT_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A span of `length` tokens in a document, beginning at token index `start`."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str,
    eos_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize the documents and assign each token to exactly one sequence.

    Returns one row per piece: `doc_id`, `start` and `length` in the document, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and the `ids` as little-endian unsigned 32-bit
    integers. If the best fit would leave more than `max_slack` tokens unused, another remainder is
    split to fill the sequence, so only the last sequence of a shard can exceed `max_slack`.

    Documents are hash-partitioned into shards of about `shard_bytes`, so the result does not
    depend on input partitioning or source skew. Sequence ids are unique but not contiguous. Every
    row is packed, including those with a null or duplicate id, and a null or empty text produces
    only `eos_id`. Other columns are ignored.
    """
    corpus = Corpus(documents)
    texts = corpus.texts()
    (total_bytes,) = texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()
    num_shards = ceil((total_bytes or 1) / shard_bytes)
    vocabulary = read_vocabulary(vocabulary_file)
    build_sequences = partial(fill_sequences, capacity=capacity, max_slack=max_slack)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        offsets, token_ids = text_encoder(vocabulary).ids(
            Texts(shard["text"].combine_chunks())
        )
        release_memory()
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        return _piece_table(
            shard, offsets, token_ids, build_sequences(np.diff(offsets).tolist())
        )

    prepare_workers(corpus.spark)
    num_tasks = min(num_shards, _MAX_TASKS)
    schema_fields = [
        f"doc_id {dict(texts.dtypes)['doc_id']}",
        *(f"{name} bigint" for name in _PLACEMENT_COLUMNS),
    ]
    return (
        texts.withColumn("shard", pmod(xxhash64("key"), lit(num_shards)))
        .withColumn("task", (col("shard") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(pack_shard, ", ".join([*schema_fields, "ids binary"]))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` (padded to `capacity`) and `piece_lengths`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def fill_sequences(
    sizes: list[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence, given each document's token count."""
    pending = _PendingPieces()
    for doc_index, size in enumerate(sizes):
        remainder_start = size - size % capacity
        yield from (
            [Piece(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < size:
            pending.add(Piece(doc_index, remainder_start, size - remainder_start))

    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        slack = capacity - sequence[0].length
        for length in closest_subset_sum(pending.stock(slack), slack).elements():
            sequence.append(pending.take(length))
            slack -= length
        if slack > max_slack and pending.lengths:
            piece_to_split = pending.take(pending.lengths[-1])
            sequence.append(piece_to_split._replace(length=slack))
            pending.add(
                Piece(
                    piece_to_split.document,
                    piece_to_split.start + slack,
                    piece_to_split.length - slack,
                )
            )
        yield sequence


def closest_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter:
    """Return how many of each length to use for the largest sum that does not exceed `target`.

    `length_counts` holds the available (length, count) pairs. Reachable sums are tracked in a
    bitset, where bit `s` represents the sum `s`. Equal lengths are added in groups of 1, 2, 4 and
    so on (binary splitting), which can form any count. The search stops once `target` is reached
    exactly, so earlier lengths are preferred.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, target // length)
        group_size = 1
        while count:
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & target_mask
            count -= group_size
            group_size = min(2 * group_size, count)
        if reachable >> target:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for reachable_before, length, group_size in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a sequence, with their distinct `lengths` in ascending order."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._by_length: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._by_length[piece.length]:
            insort(self.lengths, piece.length)
        self._by_length[piece.length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._by_length[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._by_length[length].pop()

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return (length, count) pairs that fit, longest first to save short pieces for later."""
        eligible_lengths = self.lengths[: bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._by_length[length]))
            for length in reversed(eligible_lengths)
        )


def _piece_table(
    shard: pa.Table,
    offsets: np.ndarray,
    token_ids: np.ndarray,
    sequences: Iterable[list[Piece]],
) -> pa.Table:
    rows = []
    for sequence_id, sequence in enumerate(sequences, shard["shard"][0].as_py() << 32):
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    doc_index, start, length, sequence_id, offset = np.array(rows, np.int64).T
    token_starts = offsets[doc_index] + start
    token_bytes = [
        token_ids[begin:end].tobytes()
        for begin, end in zip(token_starts, token_starts + length)
    ]
    placement_columns = [
        start,
        length,
        np.diff(offsets)[doc_index],
        sequence_id,
        offset,
    ]
    columns = [
        shard["doc_id"].take(doc_index),
        *placement_columns,
        pa.array(token_bytes, pa.binary()),
    ]
    return pa.table(columns, ["doc_id", *_PLACEMENT_COLUMNS, "ids"])
