"""Box-score payloads to player-game rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.names import with_clean_name
from courtline.functions.parsing import parse_minutes
from courtline.schema import BOX_SCORE_FIELDS, DOUBLE_STATS, PLAYER_STATS

PLAYER_GAME_COLUMNS = ["game_id", "game_date", "team", "player_id", "player"] + PLAYER_STATS


def _side(name: str):
    return F.struct(
        F.col(f"box_score.{name}.teamTricode").alias("team"),
        F.col(f"box_score.{name}.players").alias("players"),
    )


def player_sides(box_scores: DataFrame) -> DataFrame:
    """One row per (payload, side) with the side's team code and player array."""
    return box_scores.select(
        "game_id", "game_date", "fetched_at",
        F.inline(F.array(_side("homeTeam"), _side("awayTeam"))),
    )


def latest_payloads(box_scores: DataFrame) -> DataFrame:
    """Payload rows of each game's greatest ``fetched_at`` (a later fetch replaces the earlier whole)."""
    latest = F.max("fetched_at").over(Window.partitionBy("game_id"))
    return box_scores.withColumn("_latest", latest).where(F.col("fetched_at") == F.col("_latest")).drop("_latest")


def raw_player_games(box_scores: DataFrame) -> DataFrame:
    """Player-game rows of the latest payload per game, statistics typed, names as given.

    Identical repeated payloads give one row per (game_id, player_id).
    """
    sides = player_sides(latest_payloads(box_scores))
    players = sides.select(
        "game_id", "game_date", "team", F.explode("players").alias("p")
    )
    stats = []
    for field, column in BOX_SCORE_FIELDS:
        value = F.col(f"p.statistics.{field}")
        if column == "min":
            stats.append(parse_minutes(value).alias("min"))
        elif column in DOUBLE_STATS:
            stats.append(value.cast("double").alias(column))
        else:
            stats.append(value.cast("long").alias(column))
    flat = players.select(
        "game_id", "game_date", "team",
        F.col("p.personId").cast("long").alias("player_id"),
        F.concat(F.col("p.firstName"), F.lit(" "), F.col("p.familyName")).alias("raw_name"),
        *stats,
    )
    # Same partitioning as the window above (game_id), so no further shuffle.
    first = Window.partitionBy("game_id", "player_id").orderBy("team", "raw_name")
    return flat.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")


def player_games(box_scores: DataFrame, aliases: DataFrame | None = None,
                 dictionary: DataFrame | None = None) -> DataFrame:
    """The raw player-game table: one row per player per game with cleaned names.

    Columns follow ``PLAYER_GAME_COLUMNS`` plus ``name_key``; players who did
    not play stay, with null minutes.  Give the alias table or a prepared name
    dictionary.
    """
    raw = raw_player_games(box_scores)
    named = with_clean_name(raw, "raw_name", "player", aliases, dictionary, key_col="name_key")
    return named.select(*PLAYER_GAME_COLUMNS, "name_key")


def played_games(games: DataFrame) -> DataFrame:
    """Player-games with minutes and every statistic present (the feature inputs)."""
    cond = F.lit(True)
    for stat in PLAYER_STATS:
        cond = cond & F.col(stat).isNotNull()
    return games.where(cond)


def box_score_names(box_scores: DataFrame) -> DataFrame:
    """Every raw player spelling in any payload, as ``raw_name``."""
    sides = player_sides(box_scores)
    players = sides.select(F.explode("players").alias("p"))
    return players.select(F.concat(F.col("p.firstName"), F.lit(" "), F.col("p.familyName")).alias("raw_name"))
