"""What a player does in games that a given teammate misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.players import player_games_of
from courtline.plans.reference_sql import PLAYED_PLAYER_GAMES_CTES

ABSENCE_STATS = ["min", "pts", "reb", "ast", "fgthree_m"]
SQUAD = ["season_start_year", "team"]


def absence_effects(games: DataFrame) -> DataFrame:
    """Per season, team, player and teammate: change of the player's means when the teammate does not play.

    Players of one team are paired within each game only, so a game adds at most its squad
    squared.  Games without the teammate are the player's season less the games with, which
    needs no list of who was absent.
    """
    own = games.select(*SQUAD, "game_id", "player_id", *ABSENCE_STATS)
    mates = own.select("game_id", "team", F.col("player_id").alias("teammate_id"))
    sums = lambda prefix: [F.count(F.lit(1)).alias(f"{prefix}_games"), *[F.sum(s).alias(f"{prefix}_{s}") for s in ABSENCE_STATS]]
    together = own.join(mates, ["game_id", "team"]).where("player_id <> teammate_id").groupBy(*SQUAD, "player_id", "teammate_id").agg(*sums("with"))
    season = own.groupBy(*SQUAD, "player_id").agg(*sums("all"))
    apart = F.col("all_games") - F.col("with_games")
    change = lambda s: ((F.col(f"all_{s}") - F.col(f"with_{s}")) / apart - F.col(f"with_{s}") / F.col("with_games")).alias(f"{s}_change")
    return together.join(season, [*SQUAD, "player_id"]).where(apart > 0).select(
        *SQUAD, "player_id", "teammate_id", F.col("with_games").alias("games_with"), apart.alias("games_without"), *[change(s) for s in ABSENCE_STATS])


def teammate_absence_effect(spark: SparkSession, root: str) -> DataFrame:
    """Change of each player's minutes and statistics without each teammate, to judge lines after late injury news."""
    return absence_effects(player_games_of(spark, root))


# Reference SQL (DuckDB) of teammate_absence_effect: looks for the teammate in each of the player's games.
TEAMMATE_ABSENCE_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + """,
squads AS (SELECT DISTINCT season_start_year, team, player_id AS teammate_id FROM played),
seen AS (
  SELECT p.*, s.teammate_id,
         EXISTS (SELECT 1 FROM played m WHERE m.game_id = p.game_id AND m.team = p.team AND m.player_id = s.teammate_id) AS present
  FROM played p JOIN squads s ON s.season_start_year = p.season_start_year AND s.team = p.team AND s.teammate_id <> p.player_id)
SELECT season_start_year, team, player_id, teammate_id, count(*) FILTER (present) AS games_with, count(*) FILTER (NOT present) AS games_without,
       """ + ", ".join(f"avg({s}) FILTER (NOT present) - avg({s}) FILTER (present) AS {s}_change" for s in ABSENCE_STATS) + """
FROM seen GROUP BY season_start_year, team, player_id, teammate_id
HAVING games_with > 0 AND games_without > 0
"""
