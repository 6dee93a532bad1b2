"""Merge-on-read change sets, stored alongside a table's base files until compaction.

Each change set is a numbered Parquet folder, committed by creating an empty marker file
`<number>.<marker>`. The commit is atomic, so readers never see a partial change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermart.operators.skew import join_on
from ledgermart.sources.storage import OwnedPaths, StoragePath
from ledgermart.sources.tables import Table

# A change set holds one batch (BATCH), the merged result of all earlier sets (MERGED), or full
# replacement partitions (SLICES). Once those partitions are swapped in, it is also marked FOLDED.
BATCH = "batch-"
MERGED = "merged"
SLICES = "slices"
FOLDED = "slices-folded"

_CHANGE_SET_COLUMN = "change_set"


class ChangeSets:
    """The change sets of one table version, as listed when this object is created."""

    def __init__(
        self,
        spark: SparkSession,
        folder: StoragePath,
        table: Table,
        owned_paths: OwnedPaths,
    ):
        self._spark = spark
        self._folder = folder / "_changes"
        self._table = table
        self._own = owned_paths
        name_parts = (name.partition(".") for name in self._folder.names())
        self._marks = sorted(
            (int(set_id), marker)
            for set_id, _, marker in name_parts
            if set_id.isdigit()
        )

    @property
    def waiting(self) -> list[int]:
        """The IDs of the pending change sets that readers must apply."""
        pending_ids = []
        for set_id, marker in self._marks:
            pending_ids = pending_ids if marker.startswith(BATCH) else []
            pending_ids += [set_id] if marker != FOLDED else []
        return pending_ids

    @property
    def is_swapping(self) -> bool:
        """Whether a partition swap is pending, in which case old files may already be deleted."""
        return bool(self._marks) and self._marks[-1][1] == SLICES

    def ends_with_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the last committed batch, even if already compacted."""
        return any(
            marker == f"{BATCH}{batch_id}" for _, marker in self._last(of_batch=True)
        )

    def rows(self) -> DataFrame:
        """Merge the pending change sets, dropping superseded rows."""
        return (
            self._newest(self._read())
            if self.waiting[1:]
            else self._read().drop(_CHANGE_SET_COLUMN)
        )

    def latest_rows(self) -> DataFrame:
        """Read the most recent change set, which must still be pending."""
        path = self._path(self.waiting[-1])
        return self._spark.read.schema(self._table.schema).parquet(str(path))

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Apply the pending change sets to `base_df`. Without a key, rows are only appended."""
        if not self.waiting:
            return base_df
        return self._newest(
            base_df.withColumn(_CHANGE_SET_COLUMN, lit(0)).union(self._read())
        )

    def add(self, df: DataFrame, marker: str) -> None:
        """Write and commit a new change set, skipping folders orphaned by interrupted writes.

        Changed rows are clustered by partition so that partition-filtered reads can skip files.
        Full replacement partitions are swapped in immediately and need no clustering.
        """
        next_id = max((set_id for set_id, _ in self._marks), default=0) + 1
        while self._path(next_id).exists():
            next_id += 1
        rebalance_columns = (
            [self._table.partition]
            if self._table.partition and marker != SLICES
            else []
        )
        df = self._table.fit(df).hint("rebalance", *rebalance_columns)
        df.write.parquet(str(self._own.claim(self._path(next_id))))
        self._mark(next_id, marker)

    def mark_folded(self) -> None:
        """Mark the pending partition swap as complete."""
        self._mark(self.waiting[-1], FOLDED)

    def continue_from(self, previous: ChangeSets) -> None:
        """Copy the last batch marker from the previous table version and mark it as compacted."""
        for _, marker in previous._last(of_batch=True):
            self._mark(0, marker)
            self._mark(0, FOLDED)

    def release_superseded(self) -> None:
        """Delete the change sets created by this run that are no longer pending.

        Retain the markers that identify the last batch and that supersede sets from earlier runs.
        """
        retained_ids = {
            set_id
            for set_id, _ in self._last(of_batch=True) + self._last(of_batch=False)
        }
        for set_id, marker in self._marks:
            if set_id not in self.waiting:
                self._own.release(self._path(set_id))
                if set_id not in retained_ids:
                    self._own.release(self._folder / f"{set_id}.{marker}")

    def _last(self, of_batch: bool) -> list[tuple[int, str]]:
        return [
            entry for entry in self._marks if entry[1].startswith(BATCH) == of_batch
        ][-1:]

    def _mark(self, set_id: int, marker: str) -> None:
        self._own.claim(self._folder / f"{set_id}.{marker}").touch()
        self._marks.append((set_id, marker))

    def _path(self, set_id: int) -> StoragePath:
        return self._folder / f"{_CHANGE_SET_COLUMN}={set_id}"

    def _read(self) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._table.schema}, {_CHANGE_SET_COLUMN} bigint"
        )
        paths = [str(self._path(set_id)) for set_id in self.waiting]
        return reader.option("basePath", str(self._folder)).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        join_keys = [self._table.partition] if self.is_swapping else self._table.key
        if join_keys:
            latest_ids_df = (
                self._read()
                .groupBy(*join_keys)
                .agg(F.max(_CHANGE_SET_COLUMN).alias("newest"))
            )
            df = join_on(
                df,
                latest_ids_df,
                join_keys,
                "anti",
                col(_CHANGE_SET_COLUMN) < col("newest"),
            )
        return df.drop(_CHANGE_SET_COLUMN)
