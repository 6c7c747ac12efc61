"""Helpers for reading file streams and running them with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Split a backlog into micro-batches of this size, so only one is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with a bounded micro-batch size."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read Parquet files from a folder and its subfolders as a stream."""
    return stream_reader(spark).schema(schema).parquet(folder, recursiveFileLookup=True)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the checkpoint, then stop.

    After a failure, Spark replays the last micro-batch with the same batch ID, so `process_batch`
    must be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
