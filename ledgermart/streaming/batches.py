"""Helpers for processing micro-batches and replaying stored rows as a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.sources.scratch import ScratchFolder, scratch_scope
from ledgermart.sources.storage import StoragePath
from ledgermart.sources.warehouse import Warehouse


def for_each_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls `write_batch(batch_df, batch_id)` per micro-batch.

    A batch's intermediate results are cleaned up as soon as it is written.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    checkpoint_path = str(warehouse.root / "checkpoints" / checkpoint_name)
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(write_and_clean_up)


def replay_as_stream(
    df: DataFrame, batch_key: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay `df` unchanged through a streaming job, one micro-batch per `batch_key` value.

    Use this to backfill a streaming table from historical data in an empty warehouse.
    """
    spark = df.sparkSession
    staging_folder = ScratchFolder(spark) / "batches"
    inbox = ScratchFolder(spark)
    df.withColumn("batch", batch_key).write.partitionBy("batch").parquet(
        str(staging_folder)
    )
    stream_df = spark.readStream.schema(df.schema).parquet(
        str(inbox), recursiveFileLookup=True
    )
    run_staged_batches(staging_folder, inbox, job(stream_df))
    inbox.discard()


def run_staged_batches(
    staging_folder: StoragePath, inbox: StoragePath, writer: DataStreamWriter
) -> None:
    """Move each `batch=` folder into the watched `inbox` in order, and run the query on it.

    The query stops after each batch and resumes from its checkpoint for the next one.
    """
    for name in sorted(
        name for name in staging_folder.names() if name.startswith("batch=")
    ):
        (staging_folder / name).move_to(inbox / name)
        writer.trigger(availableNow=True).start().awaitTermination()
