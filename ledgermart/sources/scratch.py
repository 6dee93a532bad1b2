"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

Only a session on a single machine may leave that setting out.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgermart.session import overridden
from ledgermart.sources.storage import StoragePath

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


class ScratchFolder(StoragePath):
    """A unique temporary folder, deleted when its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, outlives_scope: bool = False) -> None:
        scope = None if outlives_scope else _scope.get()
        super().__init__(
            spark, f"{scope or _shared_folder(spark)}/ledgermart-{uuid.uuid4().hex}"
        )
        self.make_folder()
        if scope is None:
            self._files.deleteOnExit(self._path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to this folder as Parquet and read it back."""
        path = f"{self}/rows"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class ScratchTable:
    """A temporary table that accumulates rows across iterations without growing the query plan."""

    def __init__(self, spark: SparkSession, schema: str) -> None:
        self._reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        self._folder = ScratchFolder(spark)

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Append `df` and return its materialized copy and row count."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(path)
        return self._reader.parquet(path), observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._reader.parquet(str(self._folder))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that streaming jobs do not exhaust storage."""
    folder = ScratchFolder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    The result is computed once, survives executor loss and has size statistics, which
    let Spark choose the right join strategy.
    """
    return ScratchFolder(df.sparkSession).store(df)


def read_in_single_scan(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read materialized, same-schema DataFrames in one scan, avoiding a union's per-input tasks."""
    folders = sorted(
        {file.rpartition("/")[0] for df in dfs for file in df.inputFiles()}
    )
    return (
        dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*map(unquote, folders))
    )


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and clean up its intermediate data.

    Shuffle files are deleted after each step, so the job only needs disk space for one step.
    """
    folder = ScratchFolder(spark)
    with scratch_scope(spark), overridden(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return folder.store(job())


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column, into: ScratchFolder | None = None
) -> tuple[DataFrame, list]:
    """Materialize `df` and compute `aggregates` over all rows in the same pass."""
    observation = Observation()
    aliases = [f"total_{index}" for index in range(len(aggregates))]
    metrics = [aggregate.alias(alias) for aggregate, alias in zip(aggregates, aliases)]
    materialized_df = (into or ScratchFolder(df.sparkSession)).store(
        df.observe(observation, *metrics)
    )
    return materialized_df, [observation.get[alias] for alias in aliases]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
