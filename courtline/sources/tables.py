"""Reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_version(spark: SparkSession, root: str, *names: str) -> str:
    """A name for the present state of the tables; it changes when files are added or replaced.

    Lists the files without reading them, so results kept under it never outlive
    the data they were made from.
    """
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return f"{state[0]}-{int(state[1] or 0) & (1 << 64) - 1:016x}"
