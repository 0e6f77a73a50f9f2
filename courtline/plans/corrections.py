"""Statistics that a later box-score fetch changed, and the graded picks that they turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.money import settle_result
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.settlement import actionable_picks, keyed_player_games
from courtline.schema import MARKET_STATS, PLAYER_STATS
from courtline.sources.box_scores import raw_player_games
from courtline.sources.tables import read_table

CORRECTION_KEY = ["game_id", "player_id", "stat"]


def corrected_stats(box_scores: DataFrame) -> DataFrame:
    """One row per statistic that differs between a game's first and last payload.

    A player whom only one of them lists has nulls on the other side.  Games fetched once are
    told by their times alone, so their payloads are neither shuffled nor flattened.
    """
    spans = (box_scores.groupBy("game_id")
             .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.max_by("game_date", "fetched_at").alias("day"))
             .where("first < last"))
    again = box_scores.join(spans, "game_id")
    values = lambda payloads, name: raw_player_games(payloads.select(*box_scores.columns)).select(
        "game_id", "player_id", F.struct(*[F.col(s).cast("double").alias(s) for s in PLAYER_STATS]).alias(name))
    both = values(again.where("fetched_at = first"), "old").join(values(again.where("fetched_at = last"), "new"), ["game_id", "player_id"], "full")
    stats = [F.struct(F.lit(s).alias("stat"), F.col(f"old.{s}").alias("old_value"), F.col(f"new.{s}").alias("new_value")) for s in PLAYER_STATS]
    changed = both.select("game_id", "player_id", F.inline(F.array(*stats))).where("not old_value <=> new_value")
    return changed.join(spans.select("game_id", F.col("day").alias("game_date")), "game_id").select(*CORRECTION_KEY, "game_date", "old_value", "new_value")


def graded_lines(picks: DataFrame, games: DataFrame) -> DataFrame:
    """The line of each pick with the player-game and statistic that it is graded on.

    ``picks`` come from ``actionable_picks`` and ``games`` from ``keyed_player_games``.
    """
    stat = F.coalesce(*[F.when(F.col("market") == market, F.lit(s)) for market, s in MARKET_STATS.items()])
    days = games.select("name_key", F.col("game_date").alias("pick_day"), "game_id", "player_id")
    return picks.join(days, ["name_key", "pick_day"]).select("game_id", "player_id", stat.alias("stat"), F.col("line").cast("double").alias("line"))


def turned_picks(corrections: DataFrame, lines: DataFrame) -> DataFrame:
    """Corrections with the number of picks whose result the old value would have made another."""
    line = F.col("line")
    turned = F.col("old_value").isNotNull() & (settle_result(line, F.col("old_value")) != settle_result(line, F.col("new_value")))
    return (corrections.join(lines, CORRECTION_KEY, "left").groupBy(*corrections.columns)
            .agg(F.count_if(line.isNotNull() & turned).alias("picks_turned")))


def stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Statistics changed by a later fetch, so that stored features and outcomes of these games can be mended."""
    names, box_scores = name_dictionary_table(spark, root), read_table(spark, root, "box_scores")
    lines = graded_lines(actionable_picks(read_table(spark, root, "pick_log"), names), keyed_player_games(box_scores, names))
    return turned_picks(corrected_stats(box_scores), lines)
