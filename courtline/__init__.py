"""courtline: player-prop analytics on Spark.

Flattens landed box-score, game-log, schedule and odds payloads into tables,
derives leakage-free rolling and season features, joins them point-in-time to
market lines, trains points and Over/Under models with MLlib, backtests
betting thresholds and reports accuracy and return on investment.  Every step
is a DataFrame-to-DataFrame function, so the whole pipeline runs as Spark jobs.
"""

__version__ = "0.1.0"
