"""Queries behind the picks page: today's picks, recent form, player cards and the player list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.names import display_name, with_name_key
from courtline.functions.parsing import format_minutes, season_start_year
from courtline.operators.windows import top_n_per_group
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.reference_sql import DISPLAY_NAME_SQL
from courtline.plans.settlement import keyed_player_games
from courtline.schema import DEFAULT_RUN_DATE
from courtline.sources.schedule import schedule_table
from courtline.sources.tables import read_table

PICK_COLUMNS = ["market", "name_key", "display_name", "line", "over_price", "under_price",
                "recommendation", "proba", "quoted_at"]


def picks_of_day(pick_log: DataFrame, dictionary: DataFrame, run_date: str) -> DataFrame:
    """The day's actionable picks, the latest per (market, name key); prices as logged."""
    day = pick_log.where((F.to_date("quoted_at") == F.to_date(F.lit(run_date)))
                         & F.col("recommendation").isin("Over", "Under"))
    keyed = with_name_key(day, "player", dictionary=dictionary)
    latest = top_n_per_group(keyed, ["market", "name_key"], [F.desc("quoted_at")], 1)
    return latest.withColumn("display_name", display_name(F.col("name_key"))).select(*PICK_COLUMNS)


def todays_picks(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return picks_of_day(read_table(spark, root, "pick_log"), name_dictionary_table(spark, root), run_date)


def available_players(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sorted display names of players with an actionable pick today."""
    return todays_picks(spark, root, run_date).select("display_name").distinct().orderBy("display_name")


def _picked_games(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Played games before the run day, in its season, of players picked today."""
    names = name_dictionary_table(spark, root)
    keys = todays_picks(spark, root, run_date).select("name_key").distinct()
    d = F.to_date(F.lit(run_date))
    games = keyed_player_games(read_table(spark, root, "box_scores"), names, drop_ambiguous=False)
    games = games.where((F.col("game_date") < d) & (F.col("season_start_year") == season_start_year(d)))
    return games.join(keys, "name_key", "left_semi")


def recent_form(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Last three games this season of each player picked today, with display columns."""
    games = _picked_games(spark, root, run_date)
    ranked = top_n_per_group(games, ["name_key"], [F.desc("game_date"), F.desc("game_id")], 3, "game_rank")
    teams = read_table(spark, root, "franchises").select(F.col("team_code").alias("_code"), "team_name")
    named = ranked.join(teams, ranked["team"] == F.col("_code"), "left")
    return named.select(
        "name_key", F.col("game_rank").cast("int"), "game_id", "game_date", "team_name",
        format_minutes(F.col("min")).alias("minutes"), "pts", "reb", "ast",
        (F.col("fg_pct") * 100).alias("fg_pct"), (F.col("fgthree__pct") * 100).alias("fgthree__pct"),
        (F.col("ft_pct") * 100).alias("ft_pct"), "plus_minus",
    )


def player_cards(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Card data per player picked today: resized headshot, team, logo and today's matchup."""
    names = name_dictionary_table(spark, root)
    keys = todays_picks(spark, root, run_date).select("name_key").distinct()
    d = F.to_date(F.lit(run_date))
    games = keyed_player_games(read_table(spark, root, "box_scores"), names, drop_ambiguous=False).where(
        F.col("game_date") < d)
    games = games.join(keys, "name_key", "left_semi")
    latest = top_n_per_group(games, ["name_key"], [F.desc("game_date"), F.desc("game_id")], 1).select(
        "name_key", F.col("team").alias("team_code"))
    heads = with_name_key(read_table(spark, root, "headshots"), "player", dictionary=names)
    resized = F.replace(F.replace(F.col("image_url"), F.lit("h=80"), F.lit("h=254")), F.lit("w=110"), F.lit("w=350"))
    images = heads.groupBy("name_key").agg(F.min(resized).alias("image_url"))
    teams = read_table(spark, root, "franchises").select("team_code", "team_name", "logo_url")
    sched = schedule_table(read_table(spark, root, "schedule_pages"), read_table(spark, root, "franchises"), run_date)
    today = sched.where(F.col("date") == d).select(
        F.col("team").alias("team_code"),
        F.concat_ws(" ", F.col("team"), F.when(F.col("home") == 1, F.lit("vs")).otherwise(F.lit("@")),
                    F.col("opponent")).alias("matchup"))
    today = today.groupBy("team_code").agg(F.min("matchup").alias("matchup"))
    cards = keys.join(latest, "name_key", "left").join(images, "name_key", "left")
    cards = cards.join(teams, "team_code", "left").join(today, "team_code", "left")
    return cards.select("name_key", "image_url", "team_code", "team_name", "logo_url", "matchup")


# Reference SQL (DuckDB) of todays_picks for the default run date.
TODAYS_PICKS_SQL = f"""
WITH aliases AS (SELECT alias, min(canonical) AS canonical FROM name_aliases GROUP BY alias),
keyed AS (
  SELECT p.*, coalesce(a.canonical, strip_accents(replace(trim(lower(p.player)), '.', ''))) AS name_key
  FROM pick_log p LEFT JOIN aliases a ON a.alias = strip_accents(replace(trim(lower(p.player)), '.', ''))
  WHERE CAST(p.quoted_at AS DATE) = DATE '{DEFAULT_RUN_DATE}' AND p.recommendation IN ('Over', 'Under'))
SELECT market, name_key, {DISPLAY_NAME_SQL.format(key="name_key")} AS display_name, line, over_price,
       under_price, recommendation, proba, quoted_at
FROM keyed
QUALIFY row_number() OVER (PARTITION BY market, name_key ORDER BY quoted_at DESC) = 1
"""

