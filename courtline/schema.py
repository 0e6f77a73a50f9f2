"""Column vocabularies shared by the jobs."""

from __future__ import annotations

# Box-score statistics: JSON field of the feed and the column it becomes.
BOX_SCORE_FIELDS = [
    ("minutes", "min"),
    ("fieldGoalsMade", "fgm"),
    ("fieldGoalsAttempted", "fga"),
    ("fieldGoalsPercentage", "fg_pct"),
    ("threePointersMade", "fgthree_m"),
    ("threePointersAttempted", "fgthree_a"),
    ("threePointersPercentage", "fgthree__pct"),
    ("freeThrowsMade", "ftm"),
    ("freeThrowsAttempted", "fta"),
    ("freeThrowsPercentage", "ft_pct"),
    ("reboundsOffensive", "oreb"),
    ("reboundsDefensive", "dreb"),
    ("reboundsTotal", "reb"),
    ("assists", "ast"),
    ("steals", "stl"),
    ("blocks", "blk"),
    ("turnovers", "turnovers"),
    ("foulsPersonal", "pf"),
    ("points", "pts"),
    ("plusMinusPoints", "plus_minus"),
]

PLAYER_STATS = [column for _, column in BOX_SCORE_FIELDS]

# Fractions and other real-valued statistics; the rest are counts.
DOUBLE_STATS = {"min", "fg_pct", "fgthree__pct", "ft_pct", "plus_minus"}

# Team game-log statistics, in output order.
TEAM_STATS = [
    "min", "fgm", "fga", "fg_pct", "fgthree_m", "fgthree_a", "fgthree__pct",
    "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov",
    "pf", "pts", "plus_minus",
]

# Team game-log text columns, in output order.
TEAM_TEXT_COLUMNS = ["team", "team_name", "season_id", "matchup", "wl"]

# Player statistics feeding the points models, in feature order.
MODEL_PLAYER_STATS = [
    "min", "pts", "fga", "fgm", "fg_pct", "fgthree_m", "fgthree_a", "fgthree__pct",
    "ftm", "fta", "ft_pct", "ast", "reb", "turnovers", "plus_minus", "pf",
]

# Opponent team statistics feeding the points models, in feature order.
MODEL_OPPONENT_STATS = ["pts", "fga", "fg_pct", "fgthree_a", "fta", "reb", "plus_minus"]

FEATURE_KINDS = ["season", "three_gm_avg", "momentum"]


def model_features() -> list[str]:
    """The 70 model features in their fixed order."""
    names = [f"{stat}_{kind}" for stat in MODEL_PLAYER_STATS for kind in FEATURE_KINDS]
    names += [f"{stat}_{kind}_opponent" for stat in MODEL_OPPONENT_STATS for kind in FEATURE_KINDS]
    names.append("days_ago")
    return names


MODEL_FEATURES = model_features()

# Pick-log market and the box-score statistic that settles it.
MARKET_STATS = {
    "points": "pts",
    "rebounds": "reb",
    "assists": "ast",
    "threes_made": "fgthree_m",
}

# Odds-feed market and the pick-log market it corresponds to.
ODDS_MARKETS = {
    "player_points": "points",
    "player_rebounds": "rebounds",
    "player_assists": "assists",
    "player_threes": "threes_made",
}

NO_BET = "No Bet Recommendation"

DEFAULT_RUN_DATE = "2027-01-10"
DEFAULT_SEASON = 2026
