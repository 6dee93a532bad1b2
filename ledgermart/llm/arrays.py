"""Helpers for variable-length segments in flat NumPy arrays, and conversion to and from Arrow.

Segment `i` of `values` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_EXPANSION_BATCH_SIZE = 2**17


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_range_batches(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like `concat_ranges`, but yield (range indices, values) in batches of whole ranges."""
    for start, end in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // _EXPANSION_BATCH_SIZE)
    ):
        batch_sizes = sizes[start:end]
        yield np.repeat(np.arange(start, end), batch_sizes), concat_ranges(
            starts[start:end], batch_sizes
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    totals = np.zeros((*values.shape[:-1], len(is_nonempty)), nonempty_sums.dtype)
    totals[..., is_nonempty] = nonempty_sums
    return totals


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mix; each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of 64-bit hashes. Presorting by high bits does most of the work."""
    index_bits = np.uint64(len(hashes).bit_length())
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (np.uint64(1) << index_bits) - np.uint64(1)).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def salt_by_segment(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a per-segment salt so that equal hashes stay equal only within a segment."""
    return hashes + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))


def count_in_segments(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's count within its segment and a mask of first occurrences."""
    keys = salt_by_segment(hashes, offsets)
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    sizes = np.diff(starts, append=len(keys))
    counts = np.empty(len(keys), np.int64)
    is_first = np.zeros(len(keys), bool)
    counts[order] = np.repeat(sizes, sizes)
    is_first[np.minimum.reduceat(order, starts)] = True
    return counts, is_first


def to_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from `fields`. Any field but the first may be a scalar."""
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields, strict=True):
        records[name] = field
    return records


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into offsets and values. Only chunked data is copied."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, byte_offsets, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into offsets and values, treating null lists as empty."""
    sizes = array.value_lengths().fill_null(0).to_numpy()
    return sizes_to_offsets(sizes), array.flatten().to_numpy(zero_copy_only=False)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
