"""Streaming odds ingest: the quote log and the running closing line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import store_dir
from courtline.sources import odds
from courtline.sources.store import overwrite_partitions, present_rows, read_stored
from courtline.sources.tables import read_table
from courtline.streaming.common import file_stream, land, run_until_drained, table_files

CLOSING_COLUMNS = ["market", "name_key", "quote_day", "bookmaker", "player", "point", "over_price",
                   "under_price", "fetched_at"]


def _touched_days(batch: DataFrame) -> list:
    return [r[0] for r in batch.select(F.to_date("fetched_at")).distinct().collect() if r[0] is not None]


def _land_quotes(batch: DataFrame, epoch: int, landing: str) -> None:
    land(batch.withColumn("land_day", F.to_date("fetched_at")), epoch, landing, "land_day")


def _landed_for(spark: SparkSession, landing: str, days: list) -> DataFrame:
    landed = spark.read.parquet(landing).where(F.col("land_day").isin(days))
    return landed.drop("epoch", "land_day")


def quote_stream(spark: SparkSession, source: str, aliases: DataFrame, out_dir: str,
                 max_files: int | None = None, glob: str | None = None) -> None:
    """Maintain the quote log (and quarantine) under ``out_dir`` from a stream of outcome rows.

    Each batch is landed, then every quote day it touches is refolded from all
    landed rows of that day and its partitions of the log are replaced.
    """
    landing, log, quarantine = f"{out_dir}/landing", f"{out_dir}/quote_log", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, epoch: int) -> None:
        days = _touched_days(batch)
        _land_quotes(batch, epoch, landing)
        if not days:
            return
        rows = _landed_for(spark, landing, days)
        overwrite_partitions(odds.fold_quotes(rows, aliases), log, "quote_day", days)
        bad = odds.quarantine(rows).withColumn("quote_day", F.to_date("fetched_at"))
        overwrite_partitions(bad, quarantine, "quote_day", days)

    run_until_drained(file_stream(spark, source, max_files, glob), handle, f"{out_dir}/_checkpoint")


def closing_line_stream(spark: SparkSession, source: str, aliases: DataFrame, out_dir: str,
                        max_files: int | None = None, glob: str | None = None) -> None:
    """Maintain the closing quote per (market, name key, day) under ``out_dir`` from a stream."""
    landing, closing = f"{out_dir}/landing", f"{out_dir}/closing_lines"

    def handle(batch: DataFrame, epoch: int) -> None:
        days = _touched_days(batch)
        _land_quotes(batch, epoch, landing)
        if not days:
            return
        rows = _landed_for(spark, landing, days)
        overwrite_partitions(odds.last_quote_per_day(odds.fold_quotes(rows, aliases)), closing, "quote_day", days)

    run_until_drained(file_stream(spark, source, max_files, glob), handle, f"{out_dir}/_checkpoint")


def quote_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the odds feed into the quote log; returns the log after all input is processed."""
    out = f"{store_dir(spark, root)}/streams/quotes"
    quote_stream(spark, table_files(root, "prop_quotes"), read_table(spark, root, "name_aliases"), out)
    return present_rows(read_stored(spark, f"{out}/quote_log"), "quote_day").select(*odds.QUOTE_COLUMNS)


def quote_stream_last_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Stream the odds feed into the running closing line per player, market and day."""
    out = f"{store_dir(spark, root)}/streams/closing"
    closing_line_stream(spark, table_files(root, "prop_quotes"), read_table(spark, root, "name_aliases"), out)
    return present_rows(read_stored(spark, f"{out}/closing_lines"), "quote_day").select(*CLOSING_COLUMNS)
