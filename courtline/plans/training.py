"""Training data: labelled quotes, the regression training table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.money import over_label
from courtline.operators.joins import prior_event_id
from courtline.operators.positions import contiguous_folds, global_positions, holdout_by_position, row_at, train_size, walk_forward
from courtline.operators.windows import next_event, skip_first_n, without_repeated_keys
from courtline.plans.dictionary import name_dictionary_table
from courtline.plans.features import ORDER, wide_features
from courtline.plans.players import FORM_COLUMNS, NEXT_GAME_FORM_SQL, NEXT_GAME_SQL, clean_player_games, next_game_form_rows, player_games_of
from courtline.plans.reference_sql import CLOSING_QUOTES_CTES, PLAYED_PLAYER_GAMES_CTES
from courtline.plans.settlement import keyed_player_games
from courtline.plans.teams import opponent_pairs_of, team_wide_features
from courtline.schema import MODEL_FEATURES, PLAYER_STATS
from courtline.session import store_dir
from courtline.sources import odds
from courtline.sources.store import overwrite
from courtline.sources.tables import landed_version, read_table

LABELLED_COLUMNS = ["name_key", "quote_day", "point", "over_price", "under_price", "fetched_at",
                    "game_id", "player_id", "pts", "over", "prior_game_id"]
LABELLED_MARKET_COLUMNS = ["market", "name_key", "quote_day", "point", "over_price", "under_price", "fetched_at",
                           "game_id", "player_id", "actual", "over", "prior_game_id"]
# Markets besides points, with the box-score column that settles each.
OTHER_MARKETS = {"player_rebounds": "reb", "player_assists": "ast", "player_threes": "fgthree_m"}
NEXT_GAME_COLUMNS = ["name_key", "quote_day", "game_id", "player_id", "point", "over_price", "under_price", "over",
                     "form_game_id", "form_game_date", *FORM_COLUMNS]
LABELLED_TABLE = "labelled_odds"
TRAINING_TABLE = "training_table"
TRAINING_IDS = ["game_id", "player_id", "player", "game_date", "season_start_year", "team",
                "opponent_team_id", "pts", "weight"]
TRAINING_COLUMNS = ["game_id", "player_id", "feature", "feature_index", "player", "game_date",
                    "season_start_year", "team", "opponent_team_id", "pts", "weight", "value"]
TRAINING_ORDER = ["game_date", "game_id", "player_id"]


def labelled_quotes(prop_quotes: DataFrame, box_scores: DataFrame, dictionary: DataFrame,
                    market: str = "player_points", stat: str = "pts") -> DataFrame:
    """Closing quotes of one market labelled with that day's game result and the prior game id."""
    quotes = odds.last_quote_per_day(odds.fold_quotes(prop_quotes, dictionary=dictionary)).where(
        F.col("market") == market)
    games = keyed_player_games(box_scores, dictionary)
    g = games.select("name_key", F.col("game_date").alias("quote_day"), "game_id", "player_id",
                     F.col(stat).alias("pts"))
    joined = quotes.join(g, ["name_key", "quote_day"])
    labelled = joined.withColumn("over", over_label(F.col("point"), F.col("pts")))
    history = keyed_player_games(box_scores, dictionary, drop_ambiguous=False)
    events = history.select("player_id", F.col("game_date").alias("t"), "game_id")
    anchors = labelled.withColumnRenamed("quote_day", "t")
    prior = prior_event_id(events, anchors, "player_id", "t", "game_id", "prior_game_id")
    return prior.withColumnRenamed("t", "quote_day").select(*LABELLED_COLUMNS)


def labelled_market_quotes(prop_quotes: DataFrame, box_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Closing rebounds, assists and threes quotes labelled with that day's game result and the prior game id."""
    quotes = odds.last_quote_per_day(odds.fold_quotes(prop_quotes.where(F.col("market").isin(*OTHER_MARKETS)), dictionary=dictionary))
    games = without_repeated_keys(clean_player_games(box_scores, dictionary), ["name_key", "game_date"]).select(
        "name_key", F.col("game_date").alias("quote_day"), "game_id", "player_id", *OTHER_MARKETS.values())
    actual = F.coalesce(*[F.when(F.col("market") == market, F.col(stat)) for market, stat in OTHER_MARKETS.items()])
    labelled = quotes.join(games, ["name_key", "quote_day"]).withColumn("actual", actual.cast("long"))
    labelled = labelled.withColumn("over", over_label(F.col("point"), F.col("actual"))).withColumnRenamed("quote_day", "t")
    events = clean_player_games(box_scores, dictionary).select("player_id", F.col("game_date").alias("t"), "game_id")
    prior = prior_event_id(events, labelled, "player_id", "t", "game_id", "prior_game_id")
    return prior.withColumnRenamed("t", "quote_day").select(*LABELLED_MARKET_COLUMNS)


def labelled_market_odds(spark: SparkSession, root: str) -> DataFrame:
    """Label each player's last quote of each day in the other markets; written as a table of its own."""
    path = f"{store_dir(spark, root)}/labelled_market_odds"
    overwrite(labelled_market_quotes(read_table(spark, root, "prop_quotes"), read_table(spark, root, "box_scores"),
                                     name_dictionary_table(spark, root)), path)
    return spark.read.parquet(path).select(*LABELLED_MARKET_COLUMNS)


def labelled_odds_frame(spark: SparkSession, root: str) -> DataFrame:
    return labelled_quotes(read_table(spark, root, "prop_quotes"), read_table(spark, root, "box_scores"),
                           name_dictionary_table(spark, root))


def labelled_odds(spark: SparkSession, root: str) -> DataFrame:
    """Label each player's last points quote of each day; written as the labelled quote table."""
    path = f"{store_dir(spark, root)}/{LABELLED_TABLE}"
    overwrite(labelled_odds_frame(spark, root), path)
    return spark.read.parquet(path).select(*LABELLED_COLUMNS)


def quotes_with_form(labelled: DataFrame, games: DataFrame) -> DataFrame:
    """Labelled quotes with the player's form after the game before the quoted one.

    ``games`` are played player-games.  A form row belongs to the quote on its player's next
    game, so the quoted game never describes itself, a player's first game has no row, and a
    last game waits for the next quote.  A name that stands for several games that day is left out.
    """
    form = next_event(next_game_form_rows(games), "player_id", ORDER, {"game_id": "next_game_id"})
    form = form.select("player_id", F.col("next_game_id").alias("game_id"), F.col("game_id").alias("form_game_id"),
                       F.col("game_date").alias("form_game_date"), *FORM_COLUMNS)
    quotes = without_repeated_keys(labelled, ["name_key", "quote_day"])
    return quotes.join(form, ["player_id", "game_id"]).select(*NEXT_GAME_COLUMNS)


def next_game_join(spark: SparkSession, root: str) -> DataFrame:
    """Write each labelled points quote with the player's form before that game: rows to train classifiers on."""
    path = f"{store_dir(spark, root)}/next_game_rows"
    overwrite(quotes_with_form(labelled_odds_frame(spark, root), player_games_of(spark, root)), path)
    return spark.read.parquet(path).select(*NEXT_GAME_COLUMNS)


def training_rows(box_scores: DataFrame, team_logs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Wide training rows: player features, own team and opponent features, warm-up dropped, weighted."""
    players = wide_features(clean_player_games(box_scores, dictionary).drop("season", "season_start_year"),
                            "player_id", PLAYER_STATS)
    teams = team_wide_features(team_logs)
    own = teams.select("game_id", F.col("team").alias("_team"), F.col("team_id").alias("_team_id"))
    pairs = opponent_pairs_of(teams).withColumnRenamed("team_id", "_team_id").drop("game_date", "team")
    # teams first, so that the many player rows are joined once
    both = own.join(pairs, ["game_id", "_team_id"]).withColumnRenamed("_team", "team")
    joined = players.join(both, ["game_id", "team"])
    kept = skip_first_n(joined, ["player_id", "season_start_year"], ORDER, 3)
    latest = kept.agg(F.max("game_date").alias("_latest"))
    dated = kept.crossJoin(F.broadcast(latest)).withColumn(
        "days_ago", F.datediff(F.col("_latest"), F.col("game_date")).cast("double")).drop("_latest")
    weight = F.lit(1.0) / (F.lit(1.0) + F.log1p(F.col("days_ago")))
    return dated.withColumn("weight", weight).select(
        *TRAINING_IDS[:-1], "weight", *[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES])


_TRAINING_CACHE: dict[tuple[str, str, str], str] = {}


def feature_version(spark: SparkSession, root: str) -> str:
    """State of the tables that training features and labels come from."""
    return landed_version(spark, root, "box_scores", "team_logs", "prop_quotes", "name_aliases")


def training_wide(spark: SparkSession, root: str) -> DataFrame:
    """The wide training table, written once for each state of the feeds and read back.

    Writing it cuts the long lineage (two feature pipelines and three joins)
    before the splits, statistics and model fits that reuse it.
    """
    version = feature_version(spark, root)
    key = (spark.sparkContext.applicationId, root, version)
    path = f"{store_dir(spark, root)}/{TRAINING_TABLE}-{version}"
    if key not in _TRAINING_CACHE:
        rows = training_rows(read_table(spark, root, "box_scores"), read_table(spark, root, "team_logs"),
                             name_dictionary_table(spark, root))
        overwrite(rows, path)
        _TRAINING_CACHE[key] = path
    return spark.read.parquet(path)


def to_long(wide: DataFrame, id_cols: list[str], features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row per row and feature, with the feature's 1-based index."""
    structs = [F.struct(F.lit(name).alias("feature"), F.lit(i).alias("feature_index"),
                        F.col(name).cast("double").alias("value"))
               for i, name in enumerate(features, start=1)]
    return wide.select(*id_cols, F.inline(F.array(*structs)))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The regression training table in long form: one row per player-game and feature."""
    return to_long(training_wide(spark, root), TRAINING_IDS).select(*TRAINING_COLUMNS)


def positioned_training(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    wide = training_wide(spark, root)
    n = wide.count()
    return global_positions(wide, TRAINING_ORDER), n


def split_training(spark: SparkSession, root: str) -> DataFrame:
    """Wide training rows with position and chronological 80/20 split."""
    positioned, n = positioned_training(spark, root)
    return holdout_by_position(positioned, n)


def dated_split(spark: SparkSession, root: str) -> DataFrame:
    """Wide training rows with the split of ``split_training``, but no position.

    The first test row is found by counting; the rows themselves stay where they are.
    """
    wide = training_wide(spark, root)
    first = row_at(wide, TRAINING_ORDER, train_size(wide.count()))
    if first is None:
        return wide.withColumn("split", F.lit("train"))
    later = F.struct(*TRAINING_ORDER) >= F.struct(*[F.lit(first[name]).alias(name) for name in TRAINING_ORDER])
    return wide.withColumn("split", F.when(later, "test").otherwise("train"))


def chronological_holdout(spark: SparkSession, root: str) -> DataFrame:
    return split_training(spark, root).select("game_id", "player_id", "position", "split")


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    positioned, n = positioned_training(spark, root)
    return walk_forward(positioned, n).select(F.col("fold").cast("int"), "game_id", "player_id", "role")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    positioned, n = positioned_training(spark, root)
    train = holdout_by_position(positioned, n).where(F.col("split") == "train")
    return contiguous_folds(train, train_size(n)).select("game_id", "player_id", "fold")


def random_split(df: DataFrame, keys: list[str], seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split that depends only on each row's key and the seed."""
    bucket = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys], F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train"))


def random_holdout(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return random_split(training_wide(spark, root), ["game_id", "player_id"], seed).select(
        "game_id", "player_id", "split")


# Reference SQL (DuckDB) of labelled_odds.
LABELLED_ODDS_SQL = "WITH " + PLAYED_PLAYER_GAMES_CTES.strip() + ",\n" + CLOSING_QUOTES_CTES.strip() + """
SELECT c.name_key, c.quote_day, c.point, c.over_price, c.under_price, c.fetched_at, g.game_id, g.player_id, g.pts,
       CASE WHEN g.pts > c.point THEN 1 ELSE 0 END AS over,
       (SELECT p.game_id FROM played p WHERE p.player_id = g.player_id AND p.game_date < c.quote_day
        ORDER BY p.game_date DESC, p.game_id DESC LIMIT 1) AS prior_game_id
FROM closing c JOIN keyed_games g ON g.name_key = c.name_key AND g.game_date = c.quote_day
WHERE c.market = 'player_points'
"""

# Reference SQL (DuckDB) of next_game_join.
NEXT_GAME_JOIN_SQL = f"""
SELECT q.name_key, q.quote_day, q.game_id, q.player_id, q.point, q.over_price, q.under_price, q.over,
       f.game_id AS form_game_id, f.game_date AS form_game_date, {", ".join("f." + c for c in FORM_COLUMNS)}
FROM (SELECT * FROM ({LABELLED_ODDS_SQL}) QUALIFY count(*) OVER (PARTITION BY name_key, quote_day) = 1) q
JOIN ({NEXT_GAME_SQL}) n ON n.player_id = q.player_id AND n.next_game_id = q.game_id
JOIN ({NEXT_GAME_FORM_SQL}) f ON f.player_id = n.player_id AND f.game_id = n.game_id
"""
