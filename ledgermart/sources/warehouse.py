"""Read and write Parquet tables under a single root folder.

Plain Parquet has no transactions, so no write modifies existing rows until the new ones are
fully written:

* `replace` writes a new version folder (`v1`, `v2`, ...) and adds its ready marker last. Readers
  use the latest ready version.
* `replace_slices` relies on Spark's dynamic partition overwrite, which stages its output. Use it
  for rows that can be recomputed, since a crash during the swap can leave a partition missing.
* `upsert` and `merge` depend on existing rows. They stage the new partitions next to the table
  until the swap completes, and readers and the next writer use the staged copies.
* `update` stores a micro-batch as a change set next to the table, so its cost is proportional to
  the batch size.
* `append`, `append_records` and `append_batch` only add rows.

Only one application may write to a table at a time.
"""

import io
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgermart.functions.dates import EPOCH
from ledgermart.operators.skew import estimate_size_in_bytes
from ledgermart.sources.catalog import Catalog
from ledgermart.sources.changes import BATCH, MERGED, SLICES, ChangeSets
from ledgermart.sources.storage import OwnedPaths, StoragePath
from ledgermart.sources.tables import Table, get_extract_path, read_extract

_READY = "_READY"
_MAX_COUNTED_PARTITIONS = 1_000_000

# Older versions are retained for in-flight readers. A run deletes its own versions beyond this limit.
_RETAINED_VERSIONS = 3

# Pending change sets are merged once this many accumulate. They are compacted into the table when
# the write amplification (stored bytes rewritten per pending byte) is within the second limit.
_MOST_WAITING_SETS = 16
_REWRITTEN_PER_CHANGED_BYTE = 8


class Warehouse:
    """The tables under `root`, laid out as `<layer>/<table>/v<n>/`.

    `inherits` is a folder of Parquet extracts. A detail table that has never been written here
    falls back to its extract, so an existing ledger can be used without copying it.

    With a `catalog`, each table that is created or written is also published for SQL users.
    They see streaming updates only after compaction, which `compact` runs immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherits: str | None = None,
        catalog: Catalog | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.catalog = catalog
        self._inherits = inherits
        self._appending = threading.Lock()
        self._own = OwnedPaths()

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table keeps its rows."""
        self._folder(table).make_folder()
        self._publish(table)

    def read(self, table: Table, slices: Collection | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        With `slices`, only those partitions are listed and read, regardless of table size.
        """
        folder = self._folder(table)
        reader = self.spark.read.schema(table.schema)
        if self._is_inherited(table):
            base_df = read_extract(self.spark, self._inherits, table)
            is_pruned = False
        elif folder.exists():
            paths = (
                [str(folder)]
                if slices is None
                else _list_partition_paths(folder, table, slices)
            )
            base_df = (
                reader.option("basePath", str(folder))
                .parquet(*paths)
                .select(table.columns)
            )
            is_pruned = True
        else:
            return reader.parquet()
        changes = ChangeSets(self.spark, folder, table, self._own)
        rows = changes.applied_to(base_df)
        if slices is None or (is_pruned and not changes.waiting):
            return rows
        dtype = table.types[table.partition]
        return rows.where(
            col(table.partition).isin([lit(str(s)).cast(dtype) for s in slices])
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows under a lock, because concurrent Spark writers share one staging folder."""
        with self._appending:
            writer = _create_writer(table, _rebalance_for_write(table, rows))
            writer.mode("append").parquet(str(self._own_folder(table)))
        self._publish(table)

    def append_records(self, table: Table, records: Sequence[dict]) -> None:
        """Append a few driver-side records to an unpartitioned table without a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist(records, table.arrow_schema), buffer)
        self._own_folder(table).add_file(
            f"part-{uuid.uuid4()}.parquet", buffer.getvalue()
        )
        self._publish(table)

    def append_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a `by_batch` table. A retry overwrites the previous attempt."""
        _write_partition(self._own_folder(table), table, rows, batch_id)
        self._publish(table)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` may be derived from the table itself."""
        previous_versions = [
            self._version(table, number) for number in self._versions(table)
        ]
        folder = self._own.claim(
            self._version(table, max(self._versions(table), default=0) + 1)
        )
        _create_writer(table, _rebalance_for_write(table, rows)).parquet(str(folder))
        ChangeSets(self.spark, folder, table, self._own).continue_from(
            self._changes(table)
        )
        (folder / _READY).touch()
        self._publish(table)
        for version in [*previous_versions, folder][:-_RETAINED_VERSIONS]:
            self._own.release(version)

    def replace_slices(
        self, table: Table, rows: DataFrame, slices: Iterable = ()
    ) -> dict[Any, int]:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `slices`.

        All remaining partitions are unchanged. Returns the row count of each replaced partition.
        """
        counts = _overwrite_slices(self._own_folder(table), table, rows, slices)
        self._publish(table)
        return counts

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows with new keys and overwrite those with existing keys. Nothing is deleted."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(rows, list(table.key), "anti").unionByName(
                table.full.fit(rows)
            )

        affected_partitions = (
            collect_distinct_values(rows, table.partition)
            if self._has_slices(table)
            else ()
        )
        self.merge(table, affected_partitions, apply_upsert)

    def merge(
        self,
        table: Table,
        slices: Collection,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite existing rows with `transform`, which must only change partitions in `slices`."""
        if self._has_slices(table):
            self.compact(table)
            self._changes(table).add(transform(self.read(table.full, slices)), SLICES)
            self._finish_swap(table, slices)
        else:
            self.replace(table, transform(self.read(table.full)))

    def update(
        self, table: Table, batch_id: int, compute_updates: Callable[[], DataFrame]
    ) -> DataFrame | None:
        """Upsert the rows changed by a micro-batch, or append them if the table has no key.

        Only the changed rows are written. A batch committed before a crash is skipped on retry,
        so `compute_updates` can safely increment values it reads from the table. Only one stream
        may write to a table.

        Returns the stored rows, which are valid until the table's next write, or None if the
        batch was skipped.
        """
        changes = self._changes(table)
        if changes.ends_with_batch(batch_id):
            return None
        if changes.is_swapping or len(changes.waiting) >= _MOST_WAITING_SETS:
            changes.release_superseded()
            if changes.is_swapping or self._is_worth_folding(table, changes):
                self.compact(table)
            else:
                changes.add(changes.rows(), MERGED)
        changes = self._changes(table)
        changes.add(compute_updates(), f"{BATCH}{batch_id}")
        return changes.latest_rows()

    def compact(self, table: Table) -> None:
        """Compact pending updates into the table's base files, and finish any interrupted swap."""
        changes = self._changes(table)
        if changes.waiting and not self._has_slices(table):
            self.replace(table, self.read(table.full))
        elif changes.waiting:
            if not changes.is_swapping:
                changes.add(self._touched_by(table, changes), SLICES)
            self._finish_swap(table)

    def _finish_swap(self, table: Table, slices: Iterable = ()) -> None:
        changes = self._changes(table)
        _overwrite_slices(self._folder(table), table, changes.rows(), slices)
        changes.release_superseded()
        changes.mark_folded()
        self._publish(table)

    def _is_worth_folding(self, table: Table, changes: ChangeSets) -> bool:
        rewritten_bytes = estimate_size_in_bytes(self._touched_by(table, changes))
        return rewritten_bytes <= _REWRITTEN_PER_CHANGED_BYTE * estimate_size_in_bytes(
            changes.rows()
        )

    def _touched_by(self, table: Table, changes: ChangeSets) -> DataFrame:
        slices = (
            collect_distinct_values(changes.rows(), table.partition)
            if self._has_slices(table)
            else None
        )
        return self.read(table.full, slices)

    def _changes(self, table: Table) -> ChangeSets:
        return ChangeSets(self.spark, self._folder(table), table.full, self._own)

    def _has_slices(self, table: Table) -> bool:
        return table.partition is not None and not self._is_inherited(table)

    def _publish(self, table: Table) -> None:
        if self.catalog is None:
            return
        self.catalog.create_layer(table.layer, str(self.root / table.layer))
        if self._is_inherited(table):
            self.catalog.publish(
                table.public.unpartitioned(), get_extract_path(self._inherits, table)
            )
        else:
            self.catalog.publish(table.public, str(self._folder(table)))

    def _version(self, table: Table, number: int) -> StoragePath:
        return self.root / f"{table.layer}/{table.name}/v{number}"

    def _versions(self, table: Table) -> list[int]:
        names = (self.root / f"{table.layer}/{table.name}").names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _current_version(self, table: Table) -> int:
        versions_desc = reversed(self._versions(table))
        return next(
            (n for n in versions_desc if (self._version(table, n) / _READY).exists()), 0
        )

    def _folder(self, table: Table) -> StoragePath:
        return self._version(table, self._current_version(table))

    def _own_folder(self, table: Table) -> StoragePath:
        """Return the folder for in-place writes, after compacting and copying inherited rows."""
        self.compact(table)
        if self._is_inherited(table):
            self.replace(table, self.read(table))
        return self._folder(table)

    def _is_inherited(self, table: Table) -> bool:
        return (
            self._inherits is not None
            and table.layer == "ds"
            and self._current_version(table) == 0
            and StoragePath(
                self.spark, get_extract_path(self._inherits, table)
            ).exists()
        )


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _list_partition_values(
    folder: StoragePath, table: Table, slices: Collection
) -> list:
    """Return the values in `slices` whose partition folder exists."""
    names = set(folder.names()) if slices else set()
    return [value for value in set(slices) if f"{table.partition}={value}" in names]


def _list_partition_paths(
    folder: StoragePath, table: Table, slices: Collection
) -> list[str]:
    return sorted(
        f"{folder}/{table.partition}={v}"
        for v in _list_partition_values(folder, table, slices)
    )


def _overwrite_slices(
    folder: StoragePath, table: Table, rows: DataFrame, slices: Iterable
) -> dict[Any, int]:
    """Overwrite the partitions in `rows`, truncate the other `slices`, and return row counts.

    Truncation is based on the exact set of written partition values. The counts are only used for
    logging and come from a frequent-items sketch that is exact for up to a million partitions.
    Dates are observed as epoch days to avoid conversion through Java's legacy calendar.
    """
    is_date_partition = table.types[table.partition] == "date"
    max_items = _MAX_COUNTED_PARTITIONS
    partition_expr = (
        f"unix_date({table.partition})" if is_date_partition else table.partition
    )
    metrics = (
        f"collect_set({partition_expr}) as written",
        f"approx_top_k({partition_expr}, {max_items}, {max_items}) as counts",
    )
    observation = Observation()
    writer = _create_writer(
        table,
        _rebalance_for_write(table, rows).observe(observation, *map(expr, metrics)),
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        str(folder)
    )

    counts = dict(observation.get["counts"])
    written = {
        EPOCH + timedelta(n) if is_date_partition else n: counts.get(n)
        for n in observation.get["written"]
    }
    truncated = {value: 0 for value in slices if value not in written}
    for value in _list_partition_values(folder, table, truncated):
        _write_partition(folder, table, rows.limit(0), value)
    return written | truncated


def _write_partition(
    folder: StoragePath, table: Table, rows: DataFrame, value: Any
) -> None:
    conformed_df = table.full.fit(rows.withColumn(table.partition, lit(None))).drop(
        table.partition
    )
    conformed_df.write.mode("overwrite").parquet(f"{folder}/{table.partition}={value}")


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column for well-sized files; Spark splits large partitions."""
    conformed_df = table.full.fit(rows)
    return (
        conformed_df.hint("rebalance", table.partition)
        if table.partition
        else conformed_df
    )


def _create_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    return rows.write.partitionBy(table.partition) if table.partition else rows.write
