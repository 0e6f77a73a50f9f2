"""History features of an entity-by-game panel, in long form.

Shared by players and teams: the same windows apply to any entity, ordered by
(game_date, game_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import season_label, season_start_year
from courtline.operators.windows import melt, prior_features

ORDER = ["game_date", "game_id"]
LONG_VALUES = {"value": "{}", "three_gm_avg": "{}_three_gm_avg", "season_avg": "{}_season",
               "momentum": "{}_momentum"}


def with_season(df: DataFrame) -> DataFrame:
    start = season_start_year(F.col("game_date"))
    return df.withColumn("season_start_year", start).withColumn("season", season_label(start))


def wide_features(games: DataFrame, entity: str, stats: list[str]) -> DataFrame:
    """Zero-filled history features per statistic, one row per entity-game (wide)."""
    feats = prior_features(with_season(games), entity, ORDER, "season_start_year", stats)
    filled = [f"{f}_{k}" for f in stats for k in ("three_gm_avg", "season", "momentum")]
    return feats.na.fill(0.0, subset=filled)


def long_features(wide: DataFrame, id_cols: list[str], stats: list[str]) -> DataFrame:
    """One row per entity-game and statistic: value, three_gm_avg, season_avg, momentum."""
    return melt(wide, id_cols, stats, "stat", LONG_VALUES)


def pivot_history(stored: DataFrame, key_cols: list[str], stats: list[str]) -> DataFrame:
    """Stored long rows back to one wide row per entity-game (statistic values only)."""
    return stored.groupBy(*key_cols).pivot("stat", stats).agg(F.first("value"))
