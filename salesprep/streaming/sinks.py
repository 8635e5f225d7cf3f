"""Streaming sinks that process all available data without duplicating output on restart.

Checkpoints are stored in ``progress`` under the output folder. Rerun a job with the same folder
to resume after an interruption, or on a schedule to process new data incrementally.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from salesprep.execution import cached
from salesprep.storage.outputs import Output, DataFrameOrFactory, read_parquet_paths
from salesprep.streaming.feeds import ArrivalFeed

BatchHandler = Callable[[DataFrame, int], object]


def append_to_table(
    stream_df: DataFrame, output: Output, name: str, feed: ArrivalFeed | None = None
) -> DataFrame:
    """Append a stream to a table using Spark's exactly-once file sink and return the table."""
    _process_available_data(
        stream_df.writeStream.format("parquet").option("path", output.path_of(name)),
        output,
        feed,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path_of(name))


def for_each_batch(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    feed: ArrivalFeed | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
    _process_available_data(stream_df.writeStream.foreachBatch(handler), output, feed)


def for_each_stateful_batch(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Like ``for_each_batch``, for a stream that aggregates or deduplicates.

    Evaluating a batch commits its state, so each batch is evaluated exactly once here, whether
    ``handler`` reads it several times or, during a replay, not at all.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    _process_available_data(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_cached_batch
        ),
        output,
        None,
    )


def append_batch(
    output: Output, name: str, batch_id: int, df_or_factory: DataFrameOrFactory
) -> None:
    """Idempotently append a micro-batch to a table as the partition ``name/batch=n``."""
    output.subfolder(name).table(f"batch={batch_id}", df_or_factory)


def read_batches(output: Output, name: str, schema: StructType) -> DataFrame:
    """Read all batches that ``append_batch`` has written to the table."""
    return read_parquet_paths(
        output.spark, [output.path_of(name)] if output.has(name) else [], schema
    )


def _process_available_data(
    writer: DataStreamWriter, output: Output, feed: ArrivalFeed | None
) -> None:
    writer = writer.option("checkpointLocation", output.path_of("progress"))
    query = (writer if feed else writer.trigger(availableNow=True)).start()
    try:
        if feed:
            for _ in feed.deliver():
                query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
