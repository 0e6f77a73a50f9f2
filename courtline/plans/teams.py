"""Team-game tables, team history features and opponent pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.joins import join_dimension
from courtline.operators.windows import form_features, top_n_per_group
from courtline.plans.features import ORDER, long_features, pivot_history, wide_features, with_season
from courtline.schema import MODEL_OPPONENT_STATS, TEAM_STATS
from courtline.session import store_dir
from courtline.sources.store import append_new_keys, overwrite, read_stored
from courtline.sources.tables import read_table
from courtline.sources.team_logs import TEAM_GAME_COLUMNS, played_team_games, team_games

TEAM_FEATURE_COLUMNS = ["game_id", "team_id", "stat", "game_date", "team", "team_name", "season_id",
                        "matchup", "wl", "season", "season_start_year", "value", "three_gm_avg",
                        "season_avg", "momentum"]
TEAM_KEY = ["game_id", "team_id"]
TEAM_FEATURE_TABLE = "clean_team_data"
RAW_TEAM_TABLE = "raw_team_games"
TEAM_IDS = ["game_id", "team_id", "game_date", "team", "team_name", "season_id", "matchup", "wl",
            "season", "season_start_year"]


def team_log_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw team-game table and return it."""
    path = f"{store_dir(spark, root)}/{RAW_TEAM_TABLE}"
    overwrite(team_games(read_table(spark, root, "team_logs")), path)
    return spark.read.parquet(path).select(*TEAM_GAME_COLUMNS)


def clean_team_games(team_logs: DataFrame) -> DataFrame:
    return with_season(played_team_games(team_games(team_logs)))


def team_wide_features(team_logs: DataFrame) -> DataFrame:
    """Zero-filled prior features of every played team-game, wide."""
    games = clean_team_games(team_logs).drop("season", "season_start_year")
    return wide_features(games, "team_id", TEAM_STATS)


def team_feature_rows(games: DataFrame) -> DataFrame:
    wide = wide_features(games.drop("season", "season_start_year"), "team_id", TEAM_STATS)
    return long_features(wide, TEAM_IDS, TEAM_STATS).select(*TEAM_FEATURE_COLUMNS)


def team_features_backfill(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """Build the clean team table from all game logs; appends only new (game_id, team_id) keys."""
    rows = team_feature_rows(clean_team_games(read_table(spark, root, "team_logs")))
    if until is not None:
        rows = rows.where(F.col("game_date") < F.to_date(F.lit(until)))
    path = f"{store_dir(spark, root)}/{TEAM_FEATURE_TABLE}"
    append_new_keys(spark, rows, path, TEAM_KEY, partition_by="season_start_year")
    return read_stored(spark, path).select(*TEAM_FEATURE_COLUMNS)


def team_features_for_day(team_logs: DataFrame, stored: DataFrame | None, day: str) -> DataFrame:
    """Feature rows of one day's team-games from the fetches since that day and stored history."""
    d = F.to_date(F.lit(day))
    # A game's result can only be in a fetch made on or after its day.
    recent = team_logs.where(F.to_date("fetched_at") >= d)
    today = clean_team_games(recent).where(F.col("game_date") == d)
    games = today
    if stored is not None:
        teams = today.select("team_id").distinct()
        past = join_dimension(stored.where(F.col("game_date") < d), teams, "team_id", "left_semi")
        wide = pivot_history(past, TEAM_IDS, TEAM_STATS)
        season_now = today.select(F.max("season_start_year")).first()[0]
        latest3 = top_n_per_group(wide, ["team_id"], [F.desc("game_date"), F.desc("game_id")], 3)
        history = wide.where(F.col("season_start_year") == F.lit(season_now)).unionByName(latest3).distinct()
        games = today.unionByName(history.select(*today.columns))
    return team_feature_rows(games).where(F.col("game_date") == d)


def latest_team_day(spark: SparkSession, root: str):
    return team_games(read_table(spark, root, "team_logs")).select(F.max("game_date")).first()[0]


def team_features_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily ingest of one day's team-games into the clean team table; returns the day's rows."""
    day = str(day or latest_team_day(spark, root))
    path = f"{store_dir(spark, root)}/{TEAM_FEATURE_TABLE}"
    stored = read_stored(spark, path)
    if stored is None:
        team_features_backfill(spark, root, until=day)
        stored = read_stored(spark, path)
    rows = team_features_for_day(read_table(spark, root, "team_logs"), stored, day)
    append_new_keys(spark, rows, path, TEAM_KEY, partition_by="season_start_year")
    stored = read_stored(spark, path)
    return stored.where(F.col("game_date") == F.to_date(F.lit(day))).select(*TEAM_FEATURE_COLUMNS)


OPPONENT_FEATURES = [f"{s}_{k}" for s in MODEL_OPPONENT_STATS for k in ("three_gm_avg", "season", "momentum")]


def opponent_pairs_of(wide: DataFrame) -> DataFrame:
    """Each team-game with the other team of the same game and its features, suffixed ``_opponent``.

    An equi-join on game_id with a theta condition on team_id; both sides are
    partitioned by game_id, so the join is one co-partitioned shuffle.
    """
    mine = wide.select("game_id", "team_id", "game_date", "team")
    theirs = wide.select(F.col("game_id").alias("_g"), F.col("team_id").alias("opponent_team_id"),
                         *[F.col(c).alias(f"{c}_opponent") for c in OPPONENT_FEATURES])
    return mine.join(theirs, (mine["game_id"] == theirs["_g"]) & (mine["team_id"] != theirs["opponent_team_id"])).drop("_g")


def opponent_pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs = opponent_pairs_of(team_wide_features(read_table(spark, root, "team_logs")))
    return pairs.select("game_id", "team_id", "opponent_team_id", "game_date",
                        *[f"{c}_opponent" for c in OPPONENT_FEATURES])


TEAM_FORM_STATS = MODEL_OPPONENT_STATS


def team_form_rows(team_logs: DataFrame) -> DataFrame:
    """Every flattened team-game with form means that include the game itself."""
    games = with_season(team_games(team_logs))
    return form_features(games, "team_id", ORDER, "season_start_year", TEAM_FORM_STATS)


def _team_log_sql() -> str:
    """Reference SQL (DuckDB) of team_log_flatten: cells looked up by their header in each payload."""
    headers = {"game_id": "GAME_ID", "game_date": "GAME_DATE", "team_id": "TEAM_ID", "team": "TEAM_ABBREVIATION",
               "team_name": "TEAM_NAME", "season_id": "SEASON_ID", "matchup": "MATCHUP", "wl": "WL",
               "min": "MIN", "fgm": "FGM", "fga": "FGA", "fg_pct": "FG_PCT", "fgthree_m": "FG3M",
               "fgthree_a": "FG3A", "fgthree__pct": "FG3_PCT", "ftm": "FTM", "fta": "FTA", "ft_pct": "FT_PCT",
               "oreb": "OREB", "dreb": "DREB", "reb": "REB", "ast": "AST", "stl": "STL", "blk": "BLK",
               "tov": "TOV", "pf": "PF", "pts": "PTS", "plus_minus": "PLUS_MINUS"}
    doubles = {"fg_pct", "fgthree__pct", "ft_pct", "plus_minus"}
    cols = []
    for out in TEAM_GAME_COLUMNS:
        cell = f"r[list_position(list_transform(h, lambda x: upper(x)), '{headers[out]}')]"
        if out == "game_date":
            cols.append(f"TRY_CAST(trim({cell}) AS DATE) AS {out}")
        elif out in doubles:
            cols.append(f"TRY_CAST(trim({cell}) AS DOUBLE) AS {out}")
        elif out == "team_id" or out in TEAM_STATS:
            cols.append(f"TRY_CAST(trim({cell}) AS BIGINT) AS {out}")
        else:
            cols.append(f"{cell} AS {out}")
    return f"""
WITH sets AS (
  SELECT fetch_id, fetched_at, payload.resultSets[1].headers AS h, unnest(payload.resultSets[1].rowSet) AS r
  FROM team_logs),
typed AS (SELECT fetch_id, fetched_at, {", ".join(cols)} FROM sets)
SELECT {", ".join(TEAM_GAME_COLUMNS)} FROM typed
WHERE game_id IS NOT NULL AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


# Reference SQL (DuckDB) of team_log_flatten.
TEAM_LOG_SQL = _team_log_sql()

