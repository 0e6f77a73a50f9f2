"""Audits of the bets and of the feeds: prices taken, games missed, probabilities that came true."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.names import with_name_key
from courtline.operators.windows import top_n_per_group
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.players import clean_player_games
from courtline.plans.quotes import quotes_of
from courtline.plans.reference_sql import CLOSING_QUOTES_CTES, PLAYED_PLAYER_GAMES_CTES
from courtline.schema import DEFAULT_RUN_DATE, MARKET_STATS, ODDS_MARKETS
from courtline.session import store_dir
from courtline.sources.box_scores import raw_player_games
from courtline.sources.odds import last_quote_per_day
from courtline.sources.schedule import schedule_table
from courtline.sources.store import overwrite
from courtline.sources.tables import read_table
from courtline.sources.team_logs import team_games

BET_KEY = ["market", "name_key", "pick_day"]
COMPARED_STATS = ["pts", "reb", "ast", "fgthree_m"]
GAP_TABLE = "game_gaps"
REFETCH_TABLE = "games_to_refetch"


def latest_picks(picks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The latest pick per market, name key and day; ties go to the greater probability, then the smaller line."""
    keyed = with_name_key(picks.withColumn("pick_day", F.to_date("quoted_at")), "player", dictionary=dictionary)
    return top_n_per_group(keyed, BET_KEY, [F.desc("quoted_at"), F.desc_nulls_last("proba"), F.asc("line")])


def audited_bets(bets: DataFrame, quotes: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Compare each bet with the best price then on offer and with the day's closing line.

    A bookmaker's offer is what its latest fetch up to the bet says: a line that it has
    since dropped is not on offer.  Bets without offers or a closing line keep nulls.
    """
    over = F.col("recommendation") == "Over"
    bets = bets.select(*BET_KEY, "recommendation", F.col("line").cast("double").alias("line"), "quoted_at",
                       F.when(over, F.col("over_price")).otherwise(F.col("under_price")).cast("long").alias("price"))
    market = reduce(lambda out, m: out.when(F.col("market") == m, F.lit(ODDS_MARKETS[m])), ODDS_MARKETS, F.when(F.lit(False), F.lit("")))
    quotes = quotes.withColumn("market", market)
    closing = last_quote_per_day(quotes).select("market", "name_key", F.col("quote_day").alias("pick_day"), F.col("point").cast("double").alias("closing_line"))
    known = bookmakers.select(F.col("book_key").alias("bookmaker")).distinct()
    offered = (quotes.join(known, "bookmaker", "left_semi")
               .select("market", "name_key", F.col("quote_day").alias("pick_day"), "bookmaker", "point", "fetched_at", F.col("over_price").alias("over_offer"), F.col("under_price").alias("under_offer"))
               .join(bets.drop("price"), BET_KEY).where(F.col("fetched_at") <= F.col("quoted_at")))
    offer = F.when(F.col("point") == F.col("line"), F.when(over, F.col("over_offer")).otherwise(F.col("under_offer")))
    # nulls come first in a struct's order, so the greatest one is the latest fetch with its best price on the line
    standing = offered.groupBy(*BET_KEY, "bookmaker").agg(F.max(F.struct("fetched_at", offer.alias("price")))["price"].alias("offer"))
    best = (standing.where("offer is not null").groupBy(*BET_KEY).agg(F.min(F.struct((-F.col("offer")).alias("cost"), "bookmaker")).alias("best"))
            .select(*BET_KEY, F.col("best.bookmaker").alias("best_bookmaker"), (-F.col("best.cost")).cast("int").alias("best_price")))
    gain = F.when(over, F.col("closing_line") - F.col("line")).otherwise(F.col("line") - F.col("closing_line"))
    return (bets.join(best, BET_KEY, "left").join(closing, BET_KEY, "left").withColumn("line_gain", gain)
            .select(*BET_KEY, "recommendation", "line", "quoted_at", "price", "best_bookmaker", "best_price", "closing_line", "line_gain", (F.col("line_gain") > 0).alias("beat_close")))


def bet_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every recommended bet: who offered the best price on its line, and whether it beat the closing line."""
    bets = read_table(spark, root, "pick_log").where(F.col("recommendation").isin("Over", "Under"))
    return audited_bets(latest_picks(bets, name_dictionary_table(spark, root)), quotes_of(spark, root), read_table(spark, root, "bookmakers"))


def game_gaps(schedule: DataFrame, team_rows: DataFrame, player_rows: DataFrame, run_date: str) -> DataFrame:
    """Which source holds each past team-game, its totals by either feed, and whether to fetch it again.

    The inputs have ``team`` and ``game_date``, the last two also COMPARED_STATS.  A game is fetched
    again if a feed lacks it or the feeds' totals differ; the schedule covers one season and has
    no say.  Each source is added up before the three meet in one aggregation.
    """
    sources = {"on_schedule": (schedule, None), "in_team_logs": (team_rows, "log"), "in_box_scores": (player_rows, "box")}
    parts = []
    for flag, (rows, prefix) in sources.items():
        totals = [F.sum(F.col(stat) if own == prefix else F.lit(None).cast("long")).cast("long").alias(f"{own}_{stat}") for stat in COMPARED_STATS for own in ("log", "box")]
        past = rows.where(F.col("team").isNotNull() & (F.col("game_date") < F.to_date(F.lit(run_date))))
        parts.append(past.groupBy("team", "game_date").agg(*totals).select("*", *[F.lit(flag == name).alias(name) for name in sources]))
    columns = [f"{own}_{stat}" for stat in COMPARED_STATS for own in ("log", "box")]
    found = reduce(DataFrame.unionByName, parts).groupBy("team", "game_date").agg(*[F.bool_or(x).alias(x) for x in sources], *[F.max(x).alias(x) for x in columns])
    differs = reduce(or_, [F.coalesce(F.col(f"log_{stat}") != F.col(f"box_{stat}"), F.lit(False)) for stat in COMPARED_STATS])
    return found.withColumn("refetch", ~F.col("in_team_logs") | ~F.col("in_box_scores") | differs)


def game_gap_audit(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Past team-games that the feeds lack or disagree on; those to fetch again are written as a table of their own."""
    schedule = schedule_table(read_table(spark, root, "schedule_pages"), read_table(spark, root, "franchises"), run_date)
    gaps = game_gaps(schedule.withColumnRenamed("date", "game_date"), team_games(read_table(spark, root, "team_logs")),
                     raw_player_games(read_table(spark, root, "box_scores")), run_date)
    store = store_dir(spark, root)
    overwrite(gaps, f"{store}/{GAP_TABLE}")
    stored = spark.read.parquet(f"{store}/{GAP_TABLE}").select(*gaps.columns)
    overwrite(stored.where("refetch"), f"{store}/{REFETCH_TABLE}")
    return stored


def calibration_bands(picks: DataFrame, games: DataFrame) -> DataFrame:
    """Observed Over rate and Brier score of picks per market and tenth of logged probability.

    Picks whose name key has no game on their day, or more than one, are left out.
    """
    stats = sorted(set(MARKET_STATS.values()))
    single = (games.groupBy("name_key", F.col("game_date").alias("pick_day")).agg(F.count("*").alias("games"), *[F.max(x).alias(x) for x in stats])
              .where("games = 1"))
    actual = F.coalesce(*[F.when(F.col("market") == market, F.col(stat)) for market, stat in MARKET_STATS.items()])
    graded = (picks.select(*BET_KEY, "line", F.col("proba").cast("double").alias("proba")).join(single, ["name_key", "pick_day"])
              .withColumn("actual", actual).where("actual is not null").withColumn("over", (F.col("actual") > F.col("line")).cast("double")))
    band = reduce(add, [(F.col("proba") >= F.lit(k / 10)).cast("int") for k in range(1, 10)])
    return graded.groupBy("market", band.alias("band")).agg(
        F.count("*").alias("picks"), F.avg("proba").alias("mean_proba"), F.avg("over").alias("over_rate"),
        F.avg((F.col("proba") - F.col("over")) * (F.col("proba") - F.col("over"))).alias("brier"))


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether logged Over probabilities come true, per market; picks without a bet count too."""
    names = name_dictionary_table(spark, root)
    picks = latest_picks(read_table(spark, root, "pick_log").where(F.col("proba").between(0, 1)), names)
    return calibration_bands(picks, clean_player_games(read_table(spark, root, "box_scores"), names))


_KEYED_PICKS = """
keyed_picks AS (
  SELECT p.*, coalesce(a.canonical, strip_accents(replace(trim(lower(p.player)), '.', ''))) AS name_key,
         CAST(p.quoted_at AS DATE) AS pick_day
  FROM pick_log p LEFT JOIN aliases a ON a.alias = strip_accents(replace(trim(lower(p.player)), '.', ''))
  WHERE {condition}),
last_picks AS (
  SELECT * FROM keyed_picks
  QUALIFY row_number() OVER (PARTITION BY market, name_key, pick_day
                             ORDER BY quoted_at DESC, proba DESC NULLS LAST, line) = 1)
"""

# Reference SQL (DuckDB) of probability_calibration.
PROBABILITY_CALIBRATION_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + "," + _KEYED_PICKS.format(condition="p.proba BETWEEN 0 AND 1") + """,
single_games AS (SELECT * FROM played QUALIFY count(*) OVER (PARTITION BY name_key, game_date) = 1),
graded AS (
  SELECT l.market, l.proba, l.line,
         CASE l.market WHEN 'points' THEN g.pts WHEN 'rebounds' THEN g.reb
                       WHEN 'assists' THEN g.ast WHEN 'threes_made' THEN g.fgthree_m END AS actual
  FROM last_picks l JOIN single_games g ON g.name_key = l.name_key AND g.game_date = l.pick_day),
marked AS (SELECT *, CASE WHEN actual > line THEN 1 ELSE 0 END AS went_over FROM graded WHERE actual IS NOT NULL)
SELECT market, (SELECT max(k) FROM range(10) t(k) WHERE k / 10.0::DOUBLE <= proba) AS band, count(*) AS picks,
       avg(proba) AS mean_proba, avg(went_over) AS over_rate, avg((proba - went_over) ** 2) AS brier
FROM marked GROUP BY ALL
"""

# Reference SQL (DuckDB) of bet_price_audit.
BET_PRICE_AUDIT_SQL = ("WITH aliases AS (SELECT alias, min(canonical) AS canonical FROM name_aliases GROUP BY alias),\n"
                       + CLOSING_QUOTES_CTES.strip() + "," + _KEYED_PICKS.format(condition="p.recommendation IN ('Over', 'Under')") + """,
markets AS (SELECT * FROM (VALUES ('points', 'player_points'), ('rebounds', 'player_rebounds'),
                                  ('assists', 'player_assists'), ('threes_made', 'player_threes')) t(market, odds_market)),
standing AS (
  SELECT l.market, l.name_key, l.pick_day, l.line, l.recommendation, q.bookmaker, q.point,
         CASE l.recommendation WHEN 'Over' THEN q.over_price ELSE q.under_price END AS offer
  FROM last_picks l JOIN markets m USING (market)
  JOIN quotes q ON q.market = m.odds_market AND q.name_key = l.name_key AND q.quote_day = l.pick_day AND q.fetched_at <= l.quoted_at
  WHERE q.bookmaker IN (SELECT book_key FROM bookmakers)
  QUALIFY q.fetched_at = max(q.fetched_at) OVER (PARTITION BY l.market, l.name_key, l.pick_day, q.bookmaker)),
best AS (
  SELECT * FROM standing WHERE point = line AND offer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, name_key, pick_day ORDER BY offer DESC, bookmaker) = 1),
told AS (
  SELECT l.market, l.name_key, l.pick_day, l.recommendation, l.line, l.quoted_at,
         CASE l.recommendation WHEN 'Over' THEN l.over_price ELSE l.under_price END AS price,
         b.bookmaker AS best_bookmaker, b.offer AS best_price, c.point AS closing_line,
         CASE l.recommendation WHEN 'Over' THEN c.point - l.line ELSE l.line - c.point END AS line_gain
  FROM last_picks l LEFT JOIN markets m USING (market)
  LEFT JOIN best b ON b.market = l.market AND b.name_key = l.name_key AND b.pick_day = l.pick_day
  LEFT JOIN closing c ON c.market = m.odds_market AND c.name_key = l.name_key AND c.quote_day = l.pick_day)
SELECT *, line_gain > 0 AS beat_close FROM told
""")
