"""Shared streaming plumbing: source, landing and trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_files(root: str, name: str) -> str:
    """Pattern of one landed table for a stream, be it a single file or a folder of part files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A stream over the Parquet files in ``folder`` (optionally only names matching ``glob``).

    Files are taken in arrival (modification) order; ``max_files`` caps the
    files per micro-batch.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if glob:
        batch_reader = batch_reader.option("pathGlobFilter", glob)
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.schema(batch_reader.parquet(folder).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def land(batch: DataFrame, epoch: int, path: str, partition_col: str | None = None) -> None:
    """Write one micro-batch to the landing table under its epoch; a retried epoch replaces itself.

    With ``partition_col`` the landing is also partitioned by it, so later
    reads of the touched partitions are pruned.
    """
    cols = ([partition_col] if partition_col else []) + ["epoch"]
    (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available, checkpointing progress, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
