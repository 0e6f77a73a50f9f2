"""Bet settlement and payout rules.

Money is computed in integer cents where it is summed, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def settle_result(line: Column, actual: Column) -> Column:
    """Result of a settled pick: 'Under' if the line is above the actual value, else 'Over' (a tie is Over)."""
    return F.when(line > actual, F.lit("Under")).otherwise(F.lit("Over"))


def over_label(line: Column, actual: Column) -> Column:
    """Training label: 1 if the actual value beats the line, else 0 (a tie is 0)."""
    return F.when(actual > line, F.lit(1)).otherwise(F.lit(0))


def flat_stake_profit_cents(win: Column, price: Column) -> Column:
    """Profit in cents of a 100 stake: a loss is -100; a win pays 10000/|p| rounded to the cent if p < 0, else p."""
    won = F.when(price < 0, F.bround(F.lit(1_000_000.0) / F.abs(price), 0)).otherwise(price * 100.0)
    return F.when(win, won).otherwise(F.lit(-10_000.0)).cast("long")


def to_win_profit(win: Column, price: Column) -> Column:
    """Profit of a bet sized to win 100 at negative prices: win 100 or the price; lose |p| or 100."""
    return F.when(win, F.when(price < 0, F.lit(100)).otherwise(price)).otherwise(
        F.when(price < 0, -F.abs(price)).otherwise(F.lit(-100))
    )


def bet_risk(price: Column) -> Column:
    """Risk as the reports count it: 100 at a negative price, else the price."""
    return F.when(price < 0, F.lit(100)).otherwise(price)


def strategy_score(roi: Column, profit: Column, bets: Column) -> Column:
    """Weighted score of a betting strategy: 0.1 roi + 0.5 profit / 1000 + 0.4 ln(1 + bets)."""
    return F.lit(0.1) * roi + F.lit(0.5) * profit / F.lit(1000.0) + F.lit(0.4) * F.log1p(bets)


def threshold_grid(spark, steps: int = 6, width: float = 0.05):
    """Threshold pairs (0.5 + width*i, 0.5 - width*i) for i = 1..steps, rounded to 2 places."""
    rows = [(i, round(0.5 + width * i, 2), round(0.5 - width * i, 2)) for i in range(1, steps + 1)]
    return spark.createDataFrame(rows, "step int, over_threshold double, under_threshold double")
