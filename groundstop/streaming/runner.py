"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from groundstop import storage

MAX_FILES_PER_TRIGGER = 1000

# Spark skips files more than maxFileAge older than the newest one. Set it high enough to never skip a late file.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files arriving in the folder ``path``. If ``path`` is a single file, it is read as one batch."""
    storage.require_input(spark, path, "folder to watch")
    pattern = storage.literal_glob(path)
    if storage.is_file(spark, path):
        # The file source accepts a folder or a glob but not a plain file path, so wrap the name in glob braces.
        folder, separator, file_name = pattern.rpartition("/")
        pattern = f"{folder}{separator}{{{file_name}}}"
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(pattern)


def union_streams(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two streams, each in its own struct column, so that they share micro-batches and a checkpoint."""
    tagged_df = first_df.select(F.struct("*").alias("first"))
    return tagged_df.unionByName(
        second_df.select(F.struct("*").alias("second")), allowMissingColumns=True
    )


def split_batch_by_stream(batch_df: DataFrame) -> list[DataFrame]:
    """Split a micro-batch from ``union_streams`` into one DataFrame per input stream."""
    return [
        batch_df.where(F.isnotnull(column)).select(f"{column}.*")
        for column in batch_df.columns
    ]


def start(
    writer: DataStreamWriter, output: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a query over all unprocessed files. If ``poll_seconds`` is set, keep polling for new ones.

    The checkpoint is stored under ``output`` alongside the tables, so the next run resumes where this one stopped.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output}/checkpoint")
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    poll_seconds: int | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, blocking until the query terminates."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    await_termination(
        start(
            stream_df.writeStream.foreachBatch(process_batch_with_cleanup),
            output,
            poll_seconds,
        )
    )
