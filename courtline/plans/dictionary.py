"""The shared player-name dictionary of one set of feeds.

Every job that matches players by name joins this one table instead of
folding names again.  It is built from the distinct spellings of all feeds,
written to the store once for each state of the feeds and read back, so later joins see a
small file-backed table whose size the planner knows (and broadcasts when it
is under the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.names import DICTIONARY_COLUMNS, name_dictionary
from courtline.session import store_dir
from courtline.sources.box_scores import box_score_names
from courtline.sources.store import overwrite
from courtline.sources.tables import landed_version, read_table

DICTIONARY_TABLE = "name_dictionary"
_BUILT: dict[tuple[str, str, str], str] = {}


def feed_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw player spelling with its feed: box, quote, pick or headshot (distinct)."""
    box = box_score_names(read_table(spark, root, "box_scores")).select(F.lit("box").alias("source"), "raw_name")
    quote = read_table(spark, root, "prop_quotes").select(F.lit("quote").alias("source"), F.col("player").alias("raw_name"))
    pick = read_table(spark, root, "pick_log").select(F.lit("pick").alias("source"), F.col("player").alias("raw_name"))
    head = read_table(spark, root, "headshots").select(F.lit("headshot").alias("source"), F.col("player").alias("raw_name"))
    return box.unionByName(quote).unionByName(pick).unionByName(head).where(F.col("raw_name").isNotNull()).distinct()


def name_dictionary_table(spark: SparkSession, root: str) -> DataFrame:
    """``raw_name, clean_name, name_key`` for every spelling in the feeds under ``root``."""
    version = landed_version(spark, root, "box_scores", "prop_quotes", "pick_log", "headshots", "name_aliases")
    key = (spark.sparkContext.applicationId, root, version)
    path = f"{store_dir(spark, root)}/{DICTIONARY_TABLE}-{version}"
    if key not in _BUILT:
        spellings = feed_spellings(spark, root).select("raw_name")
        overwrite(name_dictionary(spellings, read_table(spark, root, "name_aliases")), path)
        _BUILT[key] = path
    return spark.read.parquet(path).select(*DICTIONARY_COLUMNS)
