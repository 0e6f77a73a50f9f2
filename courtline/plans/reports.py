"""Return-on-investment reports of graded picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.money import bet_risk, to_win_profit
from courtline.functions.names import with_name_key
from courtline.operators.windows import top_n_per_group, without_repeated_keys
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.players import player_games_of
from courtline.plans.reference_sql import PLAYED_PLAYER_GAMES_CTES, SETTLED_PICKS_CTES
from courtline.plans.settlement import settle, settled_picks
from courtline.sources.tables import read_table


def priced_bets(outcomes: DataFrame) -> DataFrame:
    """Graded picks with the price of the side taken, profit and risk; unpriced picks are dropped."""
    price = F.when(F.col("recommendation") == "Over", F.col("over_price")).otherwise(F.col("under_price"))
    bets = outcomes.withColumn("price", price).where(F.col("price").isNotNull())
    win = F.col("result") == F.col("recommendation")
    return bets.withColumn("profit", to_win_profit(win, F.col("price"))).withColumn("risk", bet_risk(F.col("price")))


def best_bets(pick_log: DataFrame, games: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each player's pick of highest logged probability per market and day, graded, with profit and risk.

    All runs of a day compete, not only the latest.  ``proba`` is P(Over) as logged, for Under
    picks too; without one a pick comes last.  Ties go to the latest pick, then the smaller line.
    A pick whose name stands for several player-games that day cannot be graded and is left out.
    """
    bets = pick_log.where(F.col("recommendation").isin("Over", "Under")).withColumn("pick_day", F.to_date("quoted_at"))
    order = [F.desc_nulls_last("proba"), F.desc("quoted_at"), F.asc("line")]
    best = top_n_per_group(with_name_key(bets, "player", dictionary=dictionary), ["market", "name_key", "pick_day"], order, 1)
    price = F.when(F.col("recommendation") == "Over", F.col("over_price")).otherwise(F.col("under_price"))
    graded = settle(best, without_repeated_keys(games, ["name_key", "game_date"])).withColumn("price", price)
    win = F.col("result") == F.col("recommendation")
    return graded.select(
        "market", "player", "game_date", "line", "recommendation", "proba", "quoted_at", "actual", "result", "price",
        F.when(F.col("price").isNotNull(), to_win_profit(win, F.col("price"))).cast("double").alias("profit"),
        F.when(F.col("price").isNotNull(), bet_risk(F.col("price"))).cast("double").alias("risk"))


def best_bet_per_day(spark: SparkSession, root: str) -> DataFrame:
    names = name_dictionary_table(spark, root)
    return best_bets(read_table(spark, root, "pick_log"), player_games_of(spark, root), names)


def roi_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bets_placed"),
        F.sum("profit").cast("double").alias("total_profit"),
        F.sum("risk").cast("double").alias("total_risk"))
    roi = F.bround(F.try_divide(F.lit(100.0) * F.col("total_profit"), F.col("total_risk")), 2)
    return agg.withColumn("roi_percent", roi)


def roi_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily bets, profit, risk and ROI percent per market."""
    return roi_columns(priced_bets(settled_picks(spark, root)), ["market", "game_date"])


def total_roi(spark: SparkSession, root: str) -> DataFrame:
    """Overall ROI per market: summed profit over summed risk."""
    return roi_columns(priced_bets(settled_picks(spark, root)), ["market"])


_SETTLED_BETS = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + ",\n" + SETTLED_PICKS_CTES.strip() + """,
priced AS (
  SELECT *, CASE WHEN recommendation = 'Over' THEN over_price ELSE under_price END AS price FROM settled),
bets AS (
  SELECT market, game_date,
         CASE WHEN result = recommendation THEN CASE WHEN price < 0 THEN 100 ELSE price END
              ELSE CASE WHEN price < 0 THEN -abs(price) ELSE -100 END END AS profit,
         CASE WHEN price < 0 THEN 100 ELSE price END AS risk
  FROM priced WHERE price IS NOT NULL)
"""

# Reference SQL (DuckDB) of roi_report.
DAILY_ROI_SQL = _SETTLED_BETS + """
SELECT market, game_date, count(*) AS bets_placed, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(risk) AS DOUBLE) AS total_risk, round_even(100.0 * sum(profit) / sum(risk), 2) AS roi_percent
FROM bets GROUP BY market, game_date
"""

# Reference SQL (DuckDB) of total_roi.
TOTAL_ROI_SQL = _SETTLED_BETS + """
SELECT market, count(*) AS bets_placed, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(risk) AS DOUBLE) AS total_risk, round_even(100.0 * sum(profit) / sum(risk), 2) AS roi_percent
FROM bets GROUP BY market
"""
