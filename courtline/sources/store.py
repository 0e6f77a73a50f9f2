"""Stored tables: idempotent appends and whole-table replacement.

Appends write only rows whose key is not stored yet, so rerunning a day, or
restarting a stopped run, adds nothing twice.  Spark's file commit protocol
publishes a job's files only when the job commits, so a stopped write leaves
no partial rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def stored(spark: SparkSession, path: str) -> bool:
    """Whether something was written at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet."""
    if not stored(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                    partition_by: str | None = None) -> int:
    """Append the rows of ``rows`` whose ``keys`` are not stored at ``path``.

    With a partition column, only the stored partitions the new rows touch are
    read to find existing keys.  Returns the number of rows appended; nothing is
    written when there are none.
    """
    stored = read_stored(spark, path)
    fresh = rows
    if stored is not None:
        existing = stored
        if partition_by is not None:
            touched = [r[0] for r in rows.select(partition_by).distinct().collect()]
            if not touched:
                return 0
            existing = existing.where(F.col(partition_by).isin(touched))
        fresh = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh = fresh.persist()
    count = fresh.count()
    if count:
        _writer(fresh, partition_by, "append").parquet(path)
    fresh.unpersist()
    return count


def _writer(rows: DataFrame, partition_by: str | None, mode: str):
    """Writer that groups rows by partition value first.

    The rebalance hint lets adaptive execution split a large partition value
    over several tasks and merge small ones, so each partition folder gets a
    few well-sized files instead of one file per task.
    """
    if partition_by is None:
        return rows.write.mode(mode)
    return rows.hint("rebalance", partition_by).write.mode(mode).partitionBy(partition_by)


def overwrite(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the stored table at ``path`` with ``rows``."""
    _writer(rows, partition_by, "overwrite").parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: str, touched: list | None = None) -> None:
    """Replace only the partitions of ``path`` that ``rows`` holds, and those in ``touched``.

    A touched partition that has no rows any more gets one of nulls in their place,
    which ``present_rows`` leaves out.
    """
    written = Observation()
    # one number for each touched partition, counted as the rows are written
    counts = [F.count(F.when(F.col(partition_by).eqNullSafe(F.lit(x)), 1)).alias(str(k)) for k, x in enumerate(touched or [])]
    write = lambda x: _writer(x, partition_by, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    write(rows.observe(written, *counts) if counts else rows)
    if empty := [(x,) for k, x in enumerate(touched or []) if not written.get[str(k)]]:
        kind = rows.schema[partition_by].dataType.simpleString()
        marks = rows.sparkSession.createDataFrame(empty, f"{partition_by} {kind}")
        write(rows.where("false").unionByName(marks, allowMissingColumns=True))


def present_rows(stored_rows: DataFrame, partition_by: str) -> DataFrame:
    """Rows of a table that ``overwrite_partitions`` keeps, without its marks of empty partitions."""
    return stored_rows.na.drop("all", subset=[c for c in stored_rows.columns if c != partition_by])
