"""Team game-log result sets to team-game rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.schema import TEAM_STATS

TEAM_GAME_COLUMNS = ["game_id", "game_date", "team_id", "team", "team_name", "season_id",
                     "matchup", "wl"] + TEAM_STATS

# Header renames beyond the general rule.
HEADER_RENAMES = {"team_abbreviation": "team"}
DROPPED_HEADERS = ["video_available"]
COUNT_COLUMNS = {"min", "fgm", "fga", "fgthree_m", "fgthree_a", "ftm", "fta", "oreb", "dreb",
                 "reb", "ast", "stl", "blk", "tov", "pf", "pts"}
DOUBLE_COLUMNS = {"fg_pct", "fgthree__pct", "ft_pct", "plus_minus"}


def normalize_header(col: Column) -> Column:
    """Lower-case; '3' becomes 'three_' and '%' '_pct' (FG3_PCT gives fgthree__pct)."""
    name = F.replace(F.replace(F.lower(col), F.lit("3"), F.lit("three_")), F.lit("%"), F.lit("_pct"))
    for source, target in HEADER_RENAMES.items():
        name = F.when(name == source, F.lit(target)).otherwise(name)
    return name


def result_set_rows(team_logs: DataFrame) -> DataFrame:
    """One row per rowSet row of each payload's first result set, cells keyed by normalised header."""
    first = F.get(F.col("payload.resultSets"), 0)
    sets = team_logs.select("fetch_id", "fetched_at", first.alias("rs"))
    rows = sets.select(
        "fetch_id", "fetched_at",
        F.transform(F.col("rs.headers"), normalize_header).alias("headers"),
        F.explode("rs.rowSet").alias("cells"),
    )
    # Pair cells with headers by position; a short or long row pads with nulls.
    entries = F.filter(
        F.zip_with("headers", "cells", lambda h, v: F.struct(h.alias("key"), v.alias("value"))),
        lambda e: e["key"].isNotNull(),
    )
    return rows.select("fetch_id", "fetched_at", F.map_from_entries(entries).alias("cells"))


def _cell(name: str) -> Column:
    text = F.trim(F.try_element_at(F.col("cells"), F.lit(name)))
    if name == "game_date":
        return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).alias(name)
    if name in ("team_id",) or name in COUNT_COLUMNS:
        return text.try_cast("long").alias(name)
    if name in DOUBLE_COLUMNS:
        return text.try_cast("double").alias(name)
    return F.try_element_at(F.col("cells"), F.lit(name)).alias(name)


def team_games(team_logs: DataFrame) -> DataFrame:
    """The raw team-game table: one row per (game_id, team_id) from its latest fetch."""
    rows = result_set_rows(team_logs)
    typed = rows.select("fetched_at", "fetch_id", *[_cell(c) for c in TEAM_GAME_COLUMNS])
    typed = typed.where(F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
    latest = Window.partitionBy("game_id", "team_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (typed.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .select(*TEAM_GAME_COLUMNS))


def played_team_games(games: DataFrame) -> DataFrame:
    """Team-games with every statistic present (the feature inputs)."""
    cond = F.lit(True)
    for stat in TEAM_STATS:
        cond = cond & F.col(stat).isNotNull()
    return games.where(cond)
