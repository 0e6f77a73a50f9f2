"""Player-game tables and player history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.joins import join_dimension
from courtline.operators.windows import (capped_season_means, form_features, next_event,
                                         top_n_per_group)
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.reference_sql import PLAYED_PLAYER_GAMES_CTES
from courtline.plans.features import (ORDER, long_features, pivot_history, wide_features,
                                      with_season)
from courtline.schema import DEFAULT_SEASON, PLAYER_STATS
from courtline.session import store_dir
from courtline.sources.box_scores import PLAYER_GAME_COLUMNS, played_games, player_games
from courtline.sources.store import append_new_keys, overwrite, read_stored
from courtline.sources.tables import read_table

PLAYER_FEATURE_COLUMNS = ["game_id", "player_id", "stat", "game_date", "team", "player", "season",
                          "season_start_year", "value", "three_gm_avg", "season_avg", "momentum"]
PLAYER_KEY = ["game_id", "player_id"]
PLAYER_FEATURE_TABLE = "clean_player_data"
RAW_PLAYER_TABLE = "raw_player_games"


def clean_player_games(box_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Played player-games (minutes and all statistics present) with season columns and name key."""
    return with_season(played_games(player_games(box_scores, dictionary=dictionary)))


def player_games_of(spark: SparkSession, root: str) -> DataFrame:
    """Played player-games of the feeds under ``root``."""
    return clean_player_games(read_table(spark, root, "box_scores"), name_dictionary_table(spark, root))


def player_feature_rows(games: DataFrame) -> DataFrame:
    """Long feature rows of played player-games (one per game, player and statistic)."""
    wide = wide_features(games.drop("season", "season_start_year"), "player_id", PLAYER_STATS)
    ids = ["game_id", "player_id", "game_date", "team", "player", "season", "season_start_year"]
    return long_features(wide, ids, PLAYER_STATS).select(*PLAYER_FEATURE_COLUMNS)


def box_score_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw player-game table (latest payload per game) and return it."""
    path = f"{store_dir(spark, root)}/{RAW_PLAYER_TABLE}"
    games = player_games(read_table(spark, root, "box_scores"), dictionary=name_dictionary_table(spark, root))
    overwrite(games.select(*PLAYER_GAME_COLUMNS), path)
    return spark.read.parquet(path).select(*PLAYER_GAME_COLUMNS)


def player_features_backfill(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """Build the clean player table from all box scores.

    Appends only (game_id, player_id) keys not stored yet, partitioned by
    season; returns the stored table.  ``until`` (exclusive) limits the games,
    used to seed a store before daily runs.
    """
    rows = player_feature_rows(player_games_of(spark, root))
    if until is not None:
        rows = rows.where(F.col("game_date") < F.to_date(F.lit(until)))
    path = f"{store_dir(spark, root)}/{PLAYER_FEATURE_TABLE}"
    append_new_keys(spark, rows, path, PLAYER_KEY, partition_by="season_start_year")
    return read_stored(spark, path).select(*PLAYER_FEATURE_COLUMNS)


def player_features_for_day(box_scores: DataFrame, dictionary: DataFrame, stored: DataFrame | None,
                            day: str) -> DataFrame:
    """Feature rows of one day's games, from that day's payloads and the stored history.

    Only the day's payloads are flattened; history comes from stored rows of
    the day's players: their season so far and their three latest games.
    """
    d = F.to_date(F.lit(day))
    today = clean_player_games(box_scores.where(F.col("game_date") == d), dictionary).drop("name_key")
    if stored is None:
        history = None
    else:
        players = today.select("player_id").distinct()
        past = stored.where(F.col("game_date") < d)
        past = join_dimension(past, players, "player_id", "left_semi")
        keys = ["game_id", "player_id", "game_date", "team", "player", "season", "season_start_year"]
        wide = pivot_history(past, keys, PLAYER_STATS)
        season_now = today.select(F.max("season_start_year")).first()[0]
        latest3 = top_n_per_group(wide, ["player_id"], [F.desc("game_date"), F.desc("game_id")], 3)
        history = wide.where(F.col("season_start_year") == F.lit(season_now)).unionByName(latest3).distinct()
    games = today if history is None else today.unionByName(history.select(*today.columns))
    rows = player_feature_rows(games)
    return rows.where(F.col("game_date") == d)


def latest_game_day(spark: SparkSession, root: str):
    return read_table(spark, root, "box_scores").select(F.max("game_date")).first()[0]


def player_features_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily ingest of one day's box scores into the clean player table.

    Seeds the store from the games before the day when it is empty, appends the
    day's new keys (a rerun adds nothing; no write without games) and returns
    the day's rows.
    """
    day = str(day or latest_game_day(spark, root))
    path = f"{store_dir(spark, root)}/{PLAYER_FEATURE_TABLE}"
    stored = read_stored(spark, path)
    if stored is None:
        player_features_backfill(spark, root, until=day)
        stored = read_stored(spark, path)
    rows = player_features_for_day(read_table(spark, root, "box_scores"), name_dictionary_table(spark, root),
                                   stored, day)
    append_new_keys(spark, rows, path, PLAYER_KEY, partition_by="season_start_year")
    stored = read_stored(spark, path)
    return stored.where(F.col("game_date") == F.to_date(F.lit(day))).select(*PLAYER_FEATURE_COLUMNS)


CAPPED_COLUMNS = ["game_id", "player_id", "game_date"] + [f"{f}_season_capped" for f in PLAYER_STATS]


def capped_season_table(spark: SparkSession, root: str) -> DataFrame:
    """Season means over at most five earlier games from the latest season among them."""
    games = player_games_of(spark, root)
    out = capped_season_means(games, "player_id", ORDER, "season_start_year", PLAYER_STATS)
    return out.select(*CAPPED_COLUMNS)


FORM_COLUMNS = ([f"{f}_three_gm_form" for f in PLAYER_STATS] + [f"{f}_season_form" for f in PLAYER_STATS])


def next_game_form_rows(games: DataFrame) -> DataFrame:
    """Player-games with form means that include the game itself (features for the next game)."""
    return form_features(games, "player_id", ORDER, "season_start_year", PLAYER_STATS)


def next_game_form(spark: SparkSession, root: str) -> DataFrame:
    games = player_games_of(spark, root)
    out = next_game_form_rows(games)
    return out.select("game_id", "player_id", "game_date", "season_start_year", *FORM_COLUMNS)


def next_game_features(spark: SparkSession, root: str) -> DataFrame:
    """Each player-game with the id and date of the player's next game."""
    games = player_games_of(spark, root)
    out = next_event(games, "player_id", ORDER, {"game_id": "next_game_id", "game_date": "next_game_date"})
    return out.select("game_id", "player_id", "game_date", "next_game_id", "next_game_date")


def latest_player_rows(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Most recent player-game of each player in a season, with its form means."""
    games = player_games_of(spark, root)
    form = next_game_form_rows(games).where(F.col("season_start_year") == season)
    latest = top_n_per_group(form, ["player_id"], [F.desc("game_date"), F.desc("game_id")], 1)
    return latest.select("player_id", "season_start_year", "game_id", "game_date", "player", "team",
                         *[f"{f}_three_gm_form" for f in PLAYER_STATS])


# Reference SQL (DuckDB) of next_game_features.
NEXT_GAME_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + """
SELECT game_id, player_id, game_date,
       lead(game_id) OVER w AS next_game_id, lead(game_date) OVER w AS next_game_date
FROM played
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
"""


def _feature_sql() -> str:
    """Reference SQL (DuckDB) of the clean player table, built per statistic."""
    windows = ", ".join(
        f"CASE WHEN count({f}) OVER prev = 3 THEN avg({f}) OVER prev END AS {f}_three, avg({f}) OVER season AS {f}_season"
        for f in PLAYER_STATS)
    parts = " UNION ALL ".join(
        f"SELECT game_id, player_id, '{f}' AS stat, game_date, team, player, season, season_start_year, "
        f"CAST({f} AS DOUBLE) AS value, coalesce({f}_three, 0) AS three_gm_avg, coalesce({f}_season, 0) AS season_avg, "
        f"coalesce({f}_season - {f}_three, 0) AS momentum FROM feats"
        for f in PLAYER_STATS)
    return "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + f""",
feats AS (
  SELECT *, strip_accents(replace(trim(raw_name), '.', '')) AS player,
         CAST(season_start_year AS VARCHAR) || '-' || CAST(season_start_year + 1 AS VARCHAR) AS season, {windows}
  FROM played
  WINDOW prev AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         season AS (PARTITION BY player_id, season_start_year ORDER BY game_date, game_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
{parts}
"""


# Reference SQL (DuckDB) of player_features_backfill.
PLAYER_FEATURES_SQL = _feature_sql()

# Reference SQL (DuckDB) of capped_season_means.
CAPPED_SEASON_MEANS_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + """,
staged AS (
  SELECT game_id, player_id, game_date, """ + ", ".join(
    f"avg({f}) OVER capped AS c_{f}" for f in PLAYER_STATS) + """
  FROM played
  WINDOW capped AS (PARTITION BY player_id, season_start_year ORDER BY game_date, game_id
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT game_id, player_id, game_date, """ + ", ".join(
    f"lag(c_{f}) OVER w AS {f}_season_capped" for f in PLAYER_STATS) + """
FROM staged
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
"""

# Reference SQL (DuckDB) of box_score_flatten: every player of the latest payload, cleaned names.
BOX_SCORE_FLATTEN_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + """
SELECT game_id, game_date, team, player_id, strip_accents(replace(trim(raw_name), '.', '')) AS player,
       """ + ", ".join(PLAYER_STATS) + """
FROM dedup
"""

# Reference SQL (DuckDB) of next_game_form.
NEXT_GAME_FORM_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + """
SELECT game_id, player_id, game_date, season_start_year, """ + ", ".join(
    [f"CASE WHEN count({f}) OVER recent = 3 THEN avg({f}) OVER recent END AS {f}_three_gm_form" for f in PLAYER_STATS]
    + [f"avg({f}) OVER season AS {f}_season_form" for f in PLAYER_STATS]) + """
FROM played
WINDOW recent AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       season AS (PARTITION BY player_id, season_start_year ORDER BY game_date, game_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB) of latest_player_rows for the default season.
LATEST_PLAYER_ROWS_SQL = "SELECT player_id, season_start_year, game_id, game_date, player, team, " + ", ".join(
    f"{f}_three_gm_form" for f in PLAYER_STATS) + " FROM (" + NEXT_GAME_FORM_SQL.replace(
    "SELECT game_id, player_id, game_date, season_start_year, ",
    "SELECT game_id, player_id, game_date, season_start_year, team, "
    "strip_accents(replace(trim(raw_name), '.', '')) AS player, ", 1) + f""")
WHERE season_start_year = {DEFAULT_SEASON}
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) = 1
"""

