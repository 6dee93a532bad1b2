"""Helpers for running NumPy code in Spark tasks on size-limited blocks of rows."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

import ledgermart
from ledgermart.llm.arrays import run_start_mask, sizes_to_offsets
from ledgermart.llm.texts import Texts
from ledgermart.sources.scratch import ScratchFolder

BLOCK_BYTES = 2**21

_CODE_ARCHIVE_NAME = "ledgermart-code.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Let the executors import this library, and have them send it texts in small batches.

    A batch is held several times over outside the heap, so Spark's default of 64 MB is lowered
    for the session unless its user has chosen a size. That changes no result.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    if not any(
        name.endswith(_CODE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        folder = ScratchFolder(spark, outlives_scope=True)
        folder.add_file(_CODE_ARCHIVE_NAME, _build_package_zip())
        spark.sparkContext.addPyFile(str(folder / _CODE_ARCHIVE_NAME))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_block_slices(
    values: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `block_bytes` over a string or binary array, never splitting a value."""
    byte_offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    block_starts = np.flatnonzero(
        run_start_mask(byte_offsets // block_bytes)
    ).tolist() or [0]
    return (slice(*bounds) for bounds in pairwise([*block_starts, len(values)]))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to batches of `columns` as an Arrow UDF."""
    prepare_workers(SparkSession.active())

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        release_memory()
        return result

    udf = arrow_udf(process_batch, return_type)
    if isinstance(udf.returnType, StructType):
        # Otherwise, filtering on one field makes Spark evaluate the UDF again in a second worker.
        udf = udf.asNondeterministic()
    return udf(*columns)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to each `Texts` of `text` and the corresponding rows of `extra_columns`."""

    def process_blocks(texts: pa.Array, *arrays: pa.Array) -> pa.Array:
        results = [
            func(Texts(texts[block]), *(array[block] for array in arrays))
            for block in iter_block_slices(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    return apply_arrow_udf(
        process_blocks, return_type, sanitize_text(text), *extra_columns
    )


def _build_package_zip() -> bytes:
    package_dir = Path(ledgermart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
