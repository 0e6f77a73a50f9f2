"""Streaming box-score ingest: the clean player table kept current as payloads arrive.

Payloads are landed as player rows, bucketed by player.  A batch touches the
buckets of every player in any payload (old or new) of the games it brings,
and those buckets are recomputed from all landed rows: the latest payload of
each game wins, so a late or corrected payload rewrites its own rows and the
features of the players' later games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.names import with_clean_name
from courtline.functions.parsing import parse_minutes
from courtline.plans.features import with_season
from courtline.plans.players import PLAYER_FEATURE_COLUMNS, player_feature_rows
from courtline.schema import BOX_SCORE_FIELDS, DOUBLE_STATS
from courtline.session import store_dir
from courtline.sources.box_scores import PLAYER_GAME_COLUMNS, player_sides, played_games
from courtline.sources.store import overwrite_partitions, read_stored, present_rows
from courtline.sources.tables import read_table
from courtline.streaming.common import file_stream, run_until_drained, table_files

BUCKETS = 64


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def landed_player_rows(payloads: DataFrame) -> DataFrame:
    """Every player row of every payload, with the payload's fetch time (no dedup yet)."""
    sides = player_sides(payloads)
    players = sides.select("game_id", "game_date", "fetched_at", "team", F.explode("players").alias("p"))
    return players.select("game_id", "game_date", "fetched_at", "team",
                          F.col("p.personId").cast("long").alias("player_id"), "p").withColumn(
        "bucket", _bucket(F.col("player_id")))


def box_score_stream(spark: SparkSession, source: str, aliases: DataFrame, out_dir: str,
                     max_files: int | None = None, glob: str | None = None) -> None:
    landing, games, table = f"{out_dir}/landed_players", f"{out_dir}/landed_games", f"{out_dir}/clean_player_data"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        game_ids = batch.select("game_id").distinct()
        rows = landed_player_rows(batch).withColumn("epoch", F.lit(epoch))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "epoch").parquet(landing)
        (batch.select("game_id", "fetched_at").distinct().withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(games))
        landed = spark.read.parquet(landing)
        touched = [r[0] for r in landed.join(game_ids, "game_id", "left_semi").select("bucket").distinct().collect()]
        batch.unpersist()
        if not touched:
            return
        latest = spark.read.parquet(games).groupBy("game_id").agg(F.max("fetched_at").alias("_latest"))
        mine = landed.where(F.col("bucket").isin(touched))
        current = mine.join(latest, "game_id").where(F.col("fetched_at") == F.col("_latest"))
        payload_like = current.select("game_id", "game_date", "fetched_at", "team", "player_id", "p", "bucket")
        clean = _clean_games(payload_like, aliases)
        out = player_feature_rows(clean).withColumn("bucket", _bucket(F.col("player_id")))
        overwrite_partitions(out, table, "bucket", touched)

    run_until_drained(file_stream(spark, source, max_files, glob), handle, f"{out_dir}/_checkpoint")


def _clean_games(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Landed player rows of the latest payloads to played player-games with names and seasons."""
    stats = []
    for field, column in BOX_SCORE_FIELDS:
        value = F.col(f"p.statistics.{field}")
        if column == "min":
            stats.append(parse_minutes(value).alias("min"))
        elif column in DOUBLE_STATS:
            stats.append(value.cast("double").alias(column))
        else:
            stats.append(value.cast("long").alias(column))
    flat = rows.select("game_id", "game_date", "team", "player_id",
                       F.concat(F.col("p.firstName"), F.lit(" "), F.col("p.familyName")).alias("raw_name"), *stats)
    first = Window.partitionBy("game_id", "player_id").orderBy("team", "raw_name")
    flat = flat.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    named = with_clean_name(flat, "raw_name", "player", aliases)
    return with_season(played_games(named.select(*PLAYER_GAME_COLUMNS)))


def box_score_stream_features(spark: SparkSession, root: str) -> DataFrame:
    """Stream box-score payloads into the clean player table; returns it after all input is processed."""
    out = f"{store_dir(spark, root)}/streams/box_scores"
    box_score_stream(spark, table_files(root, "box_scores"), read_table(spark, root, "name_aliases"), out)
    return present_rows(read_stored(spark, f"{out}/clean_player_data"), "bucket").select(*PLAYER_FEATURE_COLUMNS)
