"""Grading logged recommendations against box scores, accuracy and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.money import settle_result
from courtline.functions.names import with_name_key
from courtline.operators.windows import top_n_per_group
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.players import clean_player_games
from courtline.plans.reference_sql import PLAYED_PLAYER_GAMES_CTES, SETTLED_PICKS_CTES
from courtline.schema import DEFAULT_SEASON, MARKET_STATS
from courtline.session import store_dir
from courtline.sources.store import append_new_keys, overwrite, read_stored
from courtline.sources.tables import read_table

OUTCOME_COLUMNS = ["market", "player", "line", "actual", "game_date", "result", "recommendation",
                   "proba", "quoted_at", "over_price", "under_price"]
OUTCOME_KEY = ["market", "player", "game_date"]
OUTCOME_TABLE = "pick_outcomes"
ALERT_TABLE = "accuracy_alerts"
ACCURACY_FLOOR = 0.524


def keyed_player_games(box_scores: DataFrame, dictionary: DataFrame, drop_ambiguous: bool = True) -> DataFrame:
    """Played player-games with a name key; a key shared by two players on one day is dropped."""
    games = clean_player_games(box_scores, dictionary)
    if not drop_ambiguous:
        return games
    w = Window.partitionBy("name_key", "game_date")
    ambiguous = F.min("player_id").over(w) != F.max("player_id").over(w)
    return games.withColumn("_amb", ambiguous).where(~F.col("_amb")).drop("_amb")


def actionable_picks(pick_log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Latest Over/Under pick per (market, name key, day); a later no-bet never cancels a bet."""
    bets = pick_log.where(F.col("recommendation").isin("Over", "Under")).withColumn(
        "pick_day", F.to_date("quoted_at"))
    keyed = with_name_key(bets, "player", dictionary=dictionary)
    return top_n_per_group(keyed, ["market", "name_key", "pick_day"], [F.desc("quoted_at")], 1)


def settle(picks: DataFrame, games: DataFrame) -> DataFrame:
    """Join picks to the player's game that day and grade them."""
    actual = None
    for market, stat in MARKET_STATS.items():
        actual = (F.when(F.col("market") == market, F.col(stat)) if actual is None
                  else actual.when(F.col("market") == market, F.col(stat)))
    g = games.select("name_key", "game_date", *sorted(set(MARKET_STATS.values())))
    joined = picks.join(g, (picks["name_key"] == g["name_key"]) & (picks["pick_day"] == g["game_date"])).drop(g["name_key"])
    out = joined.withColumn("actual", actual.cast("long")).where(F.col("actual").isNotNull())
    return out.select(
        "market", F.col("name_key").alias("player"), F.col("line").cast("double").alias("line"), "actual",
        "game_date", settle_result(F.col("line"), F.col("actual")).alias("result"), "recommendation",
        "proba", "quoted_at", F.col("over_price").cast("long"), F.col("under_price").cast("long"),
    )


def settled_picks(spark: SparkSession, root: str) -> DataFrame:
    """Every actionable logged pick of every season, graded."""
    names = name_dictionary_table(spark, root)
    picks = actionable_picks(read_table(spark, root, "pick_log"), names)
    return settle(picks, keyed_player_games(read_table(spark, root, "box_scores"), names))


def season_bounds(season: int) -> tuple[str, str]:
    return f"{season}-10-01", f"{season + 1}-09-30"


def season_settlement(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Grade one season of picks and replace the outcome table with it."""
    start, end = season_bounds(season)
    rows = settled_picks(spark, root).where(
        F.col("game_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    path = f"{store_dir(spark, root)}/{OUTCOME_TABLE}"
    overwrite(rows.withColumn("game_date", F.col("game_date").cast("date")), path)
    return spark.read.parquet(path).select(*OUTCOME_COLUMNS)


def accuracy_by_day(outcomes: DataFrame) -> DataFrame:
    """Share of graded picks whose result matched the recommendation, per market and day."""
    agg = outcomes.groupBy("market", "game_date").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("result") == F.col("recommendation")).alias("correct"))
    return agg.select("market", "game_date", "bets", "correct",
                      (F.col("correct") / F.col("bets")).alias("accuracy"))


def alerts_of(accuracy: DataFrame, floor: float = ACCURACY_FLOOR) -> DataFrame:
    return accuracy.where(F.col("accuracy") < F.lit(floor))


def daily_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_by_day(settled_picks(spark, root))


def accuracy_alerts(spark: SparkSession, root: str, floor: float = ACCURACY_FLOOR) -> DataFrame:
    """Market-days below the break-even accuracy; written as the alerts table."""
    alerts = alerts_of(daily_accuracy(spark, root), floor)
    path = f"{store_dir(spark, root)}/{ALERT_TABLE}"
    overwrite(alerts, path)
    return spark.read.parquet(path).select("market", "game_date", "bets", "correct", "accuracy")


def latest_settled_day(spark: SparkSession, root: str):
    return settled_picks(spark, root).select(F.max("game_date")).first()[0]


def daily_settlement(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Grade one day's picks, append new keys to the outcome table, then refresh that day's accuracy and alerts."""
    day = str(day or latest_settled_day(spark, root))
    d = F.to_date(F.lit(day))
    names = name_dictionary_table(spark, root)
    picks = actionable_picks(read_table(spark, root, "pick_log").where(F.to_date("quoted_at") == d), names)
    games = keyed_player_games(read_table(spark, root, "box_scores").where(F.col("game_date") == d), names)
    rows = settle(picks, games)
    store = store_dir(spark, root)
    path = f"{store}/{OUTCOME_TABLE}"
    append_new_keys(spark, rows, path, OUTCOME_KEY)
    stored = spark.read.parquet(path)
    day_rows = stored.where(F.col("game_date") == d)
    accuracy = accuracy_by_day(day_rows)
    alerts = alerts_of(accuracy)
    append_new_keys(spark, alerts, f"{store}/{ALERT_TABLE}", ["market", "game_date"])
    return day_rows.select(*OUTCOME_COLUMNS)


_SETTLED = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + ",\n" + SETTLED_PICKS_CTES.strip() + "\n"

# Reference SQL (DuckDB) of season_settlement for the default season.
SEASON_SETTLEMENT_SQL = _SETTLED + f"""
SELECT * FROM settled
WHERE game_date BETWEEN DATE '{DEFAULT_SEASON}-10-01' AND DATE '{DEFAULT_SEASON + 1}-09-30'
"""

# Reference SQL (DuckDB) of daily_accuracy.
DAILY_ACCURACY_SQL = _SETTLED + """
SELECT market, game_date, count(*) AS bets, count(*) FILTER (WHERE result = recommendation) AS correct,
       count(*) FILTER (WHERE result = recommendation) / count(*) AS accuracy
FROM settled GROUP BY market, game_date
"""

# Reference SQL (DuckDB) of accuracy_alerts.
ACCURACY_ALERTS_SQL = "SELECT * FROM (" + DAILY_ACCURACY_SQL + f") WHERE accuracy < {ACCURACY_FLOOR}"

# Reference SQL (DuckDB) of daily_settlement for its default day, the latest day with a graded pick.
DAILY_SETTLEMENT_SQL = _SETTLED + """
SELECT * FROM settled WHERE game_date = (SELECT max(game_date) FROM settled)
"""

