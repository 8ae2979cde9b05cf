"""Helpers for reading streams and writing their micro-batches exactly once."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bylines.session import STATE_STORE_CONFIG, preferring
from bylines.sources import folders
from bylines.sources.tables import KeyedTable
from bylines.workspace import Workspace

REPLAY_BATCHES = 3
# Maximum on-disk bytes per cluster core in a replayed micro-batch. A single-file batch may exceed this.
REPLAY_BYTES_PER_CORE = 2**28


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    columns: Sequence[str] = ("*",),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the selected ``columns`` of a Parquet table as a stream to backfill a streaming job's tables.

    Produces about ``batches`` micro-batches, or more if they would exceed the size limit. A file cannot span
    micro-batches, so a table with too few files is first rewritten as smaller files in a workspace.
    """
    df = spark.read.schema(schema).parquet(path).select(*columns)
    num_files = len(df.inputFiles())
    if num_files < batches:
        path = Workspace(spark, "replay").path("files")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    max_batch_bytes = REPLAY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if folders.size(spark, path) <= max_batch_bytes:
        return read_parquet_stream(
            spark, path, df.schema, math.ceil(num_files / batches)
        )
    max_batch_bytes = min(max_batch_bytes, folders.size(spark, path) // batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def start(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, with IDs starting at 1. A restart may redeliver the last batch."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    aggregated_df: DataFrame, folder: str, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Sync a table with a streaming aggregation by upserting only the groups changed in each micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch:
            table.upsert(batch_id, batch_df)
        else:
            # The batch is already written, but Spark commits the aggregation state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    with preferring(aggregated_df.sparkSession, STATE_STORE_CONFIG):
        return start(aggregated_df, folder, write_batch, every, output_mode="update")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
